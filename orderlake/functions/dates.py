"""Order-date parsing: three accepted formats, day first, and the 1970 default."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schema import DEFAULT_ORDER_DATE

# Shape of the whole text for each accepted format, and the Spark pattern that reads it.
# Four-digit years and two-digit days and months only; no white space or time part.
_ISO = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")
_DAY_FIRST = (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy")
_MONTH_FIRST = (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy")
_FORMATS = (_ISO, _DAY_FIRST, _MONTH_FIRST)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_format(text: Column, shape: str, pattern: str) -> Column:
    # The shape guard keeps Spark's lenient patterns from accepting '2025-3-4'.
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def parse_order_date(c: Column | str) -> Column:
    """The first accepted format that reads the whole text as a real date, else null."""
    text = _col(c)
    return F.coalesce(*[_try_format(text, shape, pattern) for shape, pattern in _FORMATS])


def default_order_date(parsed: Column | str) -> Column:
    """A parsed date, or 1970-01-01 when it is null."""
    return F.coalesce(_col(parsed), F.lit(_dt.date.fromisoformat(DEFAULT_ORDER_DATE)))


def date_format_label(c: Column | str) -> Column:
    """Name of the first format that parses the text, or 'default' when none does."""
    text = _col(c)
    expr = F.when(_try_format(text, *_ISO).isNotNull(), F.lit(_ISO[1]))
    expr = expr.when(_try_format(text, *_DAY_FIRST).isNotNull(), F.lit(_DAY_FIRST[1]))
    expr = expr.when(_try_format(text, *_MONTH_FIRST).isNotNull(), F.lit(_MONTH_FIRST[1]))
    return expr.otherwise(F.lit("default"))
