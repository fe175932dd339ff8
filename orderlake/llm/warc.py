"""Write pages as WARC archives and read archives back, damaged ones included."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.storage import scratch_path

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
FILE_RECORDS = 10_000
FETCHED_AT = "2025-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"


class Found(NamedTuple):
    """A record, or a gap of bytes in quarantine with the reason; ``start`` is in the file."""

    start: int
    length: int
    problem: str | None
    headers: dict[str, str]
    block: bytes


def _record(data: bytes, at: int) -> Found:
    """The record that begins at a version line, or what is wrong with it."""
    bad = lambda why: Found(at, 0, why, {}, b"")
    head = data.find(_END, at)
    if head < 0:
        return bad("header not ended")
    headers = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return bad("header line without a colon")
        headers[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    size = headers.get("content-length", "")
    if not re.fullmatch("[0-9]+", size):
        return bad("no content length")
    begin = head + len(_END)
    end = begin + int(size)
    if data[end : end + len(_END)] != _END:
        return bad("block does not end where its length says")
    block = data[begin:end]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and re.fullmatch("sha1:[0-9a-f]{40}", digest):
        if hashlib.sha1(payload(block)).hexdigest() != digest[5:]:
            return bad("payload digest differs")
    return Found(at, end + len(_END) - at, None, headers, block)


def payload(block: bytes) -> bytes:
    """What follows the HTTP header of a response."""
    return block.partition(_END)[2] if block.startswith(b"HTTP/") else block


def _plain(data: bytes, at: int, end: int) -> Iterator[Found]:
    """Records from ``at`` on; after a bad one, the next version line that begins a good one."""
    while at < end:
        found = _record(data, at) if _VERSION.match(data, at) else Found(at, 0, "no version line", {}, b"")
        if found.problem is None:
            yield found
            at += found.length
            continue
        why, start, good = found.problem, at, None
        for line in _VERSION.finditer(data, at + 1):
            good = _record(data, line.start())
            if good.problem is None:
                break
            good = None
        at = good.start if good else end
        yield Found(start, at - start, why, {}, b"")


def salvage(data: bytes) -> Iterator[Found]:
    """All records of an archive in order, and the gaps between them.

    Takes plain archives and gzip members, mixed too. A record whose length, end or digest
    is wrong goes to quarantine up to the next member or version line that begins a valid
    one. Of a member that fails to unpack, the records before the damage are kept and the
    rest is a gap. ``start`` and ``length`` of what is in a member are those of the member.
    """
    at = 0
    while at < len(data):
        if not data.startswith(_MEMBER, at):
            end = len(data)
            after = data.find(_MEMBER, at)
            while after >= 0:  # the magic bytes may also stand in a payload
                if _holds_records(data, after):
                    end = after
                    break
                after = data.find(_MEMBER, after + 1)
            yield from _plain(data[:end], at, end)
            at = end
            continue
        content, length = _unpacked(data, at)
        if length:
            for found in _plain(content, 0, len(content)):
                yield found._replace(start=at, length=length)
            at += length
            continue
        after = at + 1
        while after < len(data):
            member, line = data.find(_MEMBER, after), _VERSION.search(data, after)
            choices = [x for x in (member, line.start() if line else -1) if x >= 0]
            after = min(choices, default=len(data))
            if after == len(data) or (_holds_records(data, after) if after == member else _record(data, after).problem is None):
                break
            after += 1
        found = list(_plain(content, 0, len(content)))
        if found and (found[-1].problem or len(found) == 1 and found[0].length == len(content)):
            found.pop()  # the record in which the damage lies; the checksum of a single one speaks of it alone
        for one in [*found, Found(0, 0, "member does not unpack", {}, b"")]:
            yield one._replace(start=at, length=after - at)
        at = after


def _unpacked(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and packed length of the gzip member at a place; if damaged, what comes before that, and 0."""
    unpack = zlib.decompressobj(31)
    out, place = [], at
    for step in (1 << 20, 1 << 10, 1):  # an error takes all that its step unpacked, so smaller ones follow
        while place < len(data):
            before = unpack.copy()
            try:
                out.append(unpack.decompress(data[place : place + step]))
            except zlib.error:
                unpack = before
                break
            place = min(place + step, len(data))
            if unpack.eof:
                return b"".join(out), place - len(unpack.unused_data) - at
    return b"".join(out), 0


def _holds_records(data: bytes, at: int) -> bool:
    """Whether a gzip member begins at a place, with a valid record or empty."""
    content, length = _unpacked(data, at)
    return bool(length and not content) or any(f.problem is None for f in _plain(content, 0, len(content)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is always zero.

    That byte is the highest of the record's length. From 16 MB on it may not be zero;
    an empty member then follows.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            members = []
            for record in batch.column("value").slice(at, 500):
                member = gzip.compress(record.as_py().encode(), 4, mtime=0)
                members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["value"])


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    revisit_bytes: int = REVISIT_BYTES, fetched_at: str = FETCHED_AT,
) -> None:
    """Write one record per page, as WARC 1.1 files in a new folder, each record a gzip member.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the largest id
    is a response; the others are revisits that name it and hold no payload. Payloads are
    the HTML in UTF-8; null counts as empty. Rows that share the largest id are all
    responses. A page without a URL has its id as target, one without an id is never
    referred to by others.

    Spark's text writer makes the files, so any file system will do: the zero byte that
    ends every member is its line separator.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"),
        F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"),
    )
    kept = (
        rows.filter((F.col("size") >= revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    joined = rows.join(kept, "digest", "left")
    again = F.coalesce(F.col("first") != F.coalesce("id", F.lit(-1)), F.lit(False)) & (F.col("size") >= revisit_bytes)
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("none")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), name(F.col("id")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), name(F.col("id")), F.lit(f">\r\nWARC-Date: {fetched_at}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <"), name(F.col("first")), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"),
    )
    packed = joined.select(record.alias("value")).mapInArrow(_pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(path)


_SCHEMA = pa.schema([
    ("path", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary()),
])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)
    for batch in batches:
        for i in range(batch.num_rows):
            rows, size = [], 0
            for found in salvage(batch.column("content")[i].as_py()):
                rows.append((batch.column("path")[i].as_py(), *found[:3], list(found.headers.items()), found.block))
                size += len(found.block) + 500
                if size > 1 << 22:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(path, start, length, problem, headers, block): records and quarantined gaps of archives.

    Records have no ``problem``; header names are in lower case. A file is read by one task.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    kinds = "path string, start long, length long, problem string, headers map<string, string>, block binary"
    return files.mapInArrow(_read, kinds)


def archived_pages(archives: DataFrame, id_col: str = "page_id") -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of archives from ``write_archives``."""
    head = F.substring_index(F.decode(F.substring("block", 1, 200), "ISO-8859-1"), "\r\n\r\n", 1)
    content = F.expr("substring(block, length(head) + 5)")
    response = F.col("record_type") == "response"
    return (
        archives.filter("problem IS NULL")
        .withColumns({"record_type": F.col("headers")["warc-type"], "head": head})
        .select(
            F.expr("try_cast(substring_index(substr(headers['warc-record-id'], 11), '>', 1) AS BIGINT)").alias(id_col),
            F.when(response, F.octet_length(content)).otherwise(F.regexp_extract("head", r"Content-Length: ([0-9]+)", 1).cast("long")).cast("long").alias("payload_bytes"),
            F.when(response, F.sha1(content)).otherwise(F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
            "record_type",
            F.expr("try_cast(substring_index(substr(headers['warc-refers-to'], 11), '>', 1) AS BIGINT)").alias("refers_to"),
        )
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives and tell what reading them back gives."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return archived_pages(read_archives(spark, path))
