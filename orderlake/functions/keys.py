"""Storage keys, file extensions and notification key decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_key(ingest_date: Column | str, uid: Column | str) -> Column:
    """'raw/YYYY/MM/DD/<uid>.eml' from the poll date."""
    return F.concat(
        F.lit("raw/"),
        F.date_format(_col(ingest_date), "yyyy/MM/dd"),
        F.lit("/"),
        _col(uid).cast("string"),
        F.lit(".eml"),
    )


def silver_key(raw: Column | str, ext: Column | str, filename: Column | str) -> Column:
    """'silver/<ext>/<segments 2-4 of the raw key>/<filename>'."""
    date_path = F.array_join(F.slice(F.split(_col(raw), "/"), 2, 3), "/")
    return F.concat(F.lit("silver/"), _col(ext), F.lit("/"), date_path, F.lit("/"), _col(filename))


def file_extension(filename: Column | str) -> Column:
    """Lower-cased text after the last dot; null without a filename or a dot."""
    name = _col(filename)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def url_decode(c: Column | str) -> Column:
    """Decode '+' as space and %XX as UTF-8 bytes; text with a broken escape keeps
    its escapes and only has '+' turned into spaces."""
    text = _col(c)
    return F.coalesce(F.try_url_decode(text), F.translate(text, "+", " "))
