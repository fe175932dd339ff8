"""MIME parts, attachments and decoded rows of a mail table, as Spark jobs.

Each message is opaque bytes that cannot be split, so the unit of work is one
message inside a ``mapInArrow`` task: messages are never shuffled, the parse runs
where the bytes were read, and output leaves the Python worker in Arrow batches
bounded by rows and bytes. Only accepted attachments are decoded. A mailbox stored
in few row groups gives few tasks; repartition it on uid before calling if need be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import file_extension, raw_key, silver_key
from orderlake.schema import DECODED_ROW_SCHEMA, ORDER_FIELDS, SUPPORTED_EXTENSIONS
from orderlake.sources import decode

_BATCH_ROWS, _BATCH_BYTES = 2048, 16 << 20
_HALF_PAIR = re.compile("[\ud800-\udfff]")

PART_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("part_index", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("disposition", T.StringType()),
        T.StructField("filename", T.StringType()),
    ]
)

ATTACHMENT_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("part_index", T.IntegerType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("filename", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _storable(value):
    """Halves of surrogate pairs, as cut emoji leave them, cannot be stored; they become U+FFFD."""
    if isinstance(value, str):
        return _HALF_PAIR.sub("\ufffd", value)
    return [_storable(v) for v in value] if isinstance(value, list) else value


def _record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    try:
        return pa.RecordBatch.from_pylist(rows, schema=schema)
    except UnicodeEncodeError:
        return pa.RecordBatch.from_pylist([{k: _storable(v) for k, v in row.items()} for row in rows], schema=schema)


def _batched(rows: Iterator[dict], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    arrow = _arrow_schema(schema)
    buf: list[dict] = []
    size = 0
    for row in rows:
        buf.append(row)
        size += sum(len(v) for v in row.values() if isinstance(v, (bytes, str)))
        if len(buf) >= _BATCH_ROWS or size >= _BATCH_BYTES:
            yield _record_batch(buf, arrow)
            buf, size = [], 0
    if buf:
        yield _record_batch(buf, arrow)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row after the other: a batch can hold thousands of messages or attachments, which are
    not all copied to Python objects at once."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _messages(batches: Iterator[pa.RecordBatch]):
    for row in _rows(batches):
        if row["content"] is not None:
            yield row["uid"], row.get("ingest_date"), row["content"]


def _part_rows(batches):
    for uid, _day, content in _messages(batches):
        for index, ctype, disp, name, _part in decode.walk_parts(content):
            yield {"uid": uid, "part_index": index, "content_type": ctype, "disposition": disp, "filename": name}


def _attachment_rows(batches):
    for uid, day, content in _messages(batches):
        for index, _ctype, disp, name, part in decode.walk_parts(content):
            if disp != "attachment":
                continue
            payload = decode.part_payload(part) if decode.is_accepted(disp, name) else None
            yield {"uid": uid, "part_index": index, "ingest_date": day, "filename": name, "payload": payload}


def _attachment_names(batches):
    for uid, day, content in _messages(batches):
        for index, _ctype, disp, name, _part in decode.walk_parts(content):
            if disp == "attachment":
                yield {"uid": uid, "part_index": index, "ingest_date": day, "filename": name}


def _decoded_rows(uid, part_index, ext, payload):
    columns, rows, error = decode.decode_payload(ext, payload)
    if error is not None or not rows:
        marker = {f: None for f in ORDER_FIELDS}
        marker.update(uid=uid, part_index=part_index, row_index=None, columns=columns, error=error)
        yield marker
        return
    for i, row in enumerate(rows):
        out = dict(row)
        out.update(uid=uid, part_index=part_index, row_index=i, columns=columns, error=None)
        yield out


def _decode_attachment_rows(batches):
    for row in _rows(batches):
        yield from _decoded_rows(row["uid"], row["part_index"], row["ext"], row["payload"] or b"")


def _decode_message_rows(batches):
    for uid, _day, content in _messages(batches):
        for index, _ctype, disp, name, part in decode.walk_parts(content):
            if decode.is_accepted(disp, name):
                yield from _decoded_rows(uid, index, decode.extension(name), decode.part_payload(part))


def _map(df: DataFrame, fn, schema: T.StructType) -> DataFrame:
    return df.mapInArrow(lambda it: _batched(fn(it), schema), schema)


def explode_mime_parts(messages: DataFrame) -> DataFrame:
    """One row per MIME node of every fetched message, depth first from 0."""
    return _map(messages.select("uid", "content"), _part_rows, PART_SCHEMA)


def classify(attachments: DataFrame) -> DataFrame:
    """Add ext and skip_reason ('no_filename', 'unsupported_type' or null)."""
    ext = file_extension("filename")
    reason = F.when(F.col("ext").isNull(), F.lit("no_filename")).when(
        ~F.col("ext").isin(*SUPPORTED_EXTENSIONS), F.lit("unsupported_type")
    )
    return attachments.withColumn("ext", ext).withColumn("skip_reason", reason)


def attachment_parts(messages: DataFrame) -> DataFrame:
    """Every part whose disposition is 'attachment', classified; payload decoded for
    accepted ones only."""
    raw = _map(messages.select("uid", "ingest_date", "content"), _attachment_rows, ATTACHMENT_SCHEMA)
    return classify(raw)


def named_attachments(messages: DataFrame) -> DataFrame:
    """Every part whose disposition is 'attachment', classified by name; no payload is decoded."""
    names = T.StructType([f for f in ATTACHMENT_SCHEMA.fields if f.name != "payload"])
    return classify(_map(messages.select("uid", "ingest_date", "content"), _attachment_names, names))


def classify_attachments(messages: DataFrame) -> DataFrame:
    return named_attachments(messages).select("uid", "part_index", "filename", "ext", "skip_reason")


def extract_attachments(messages: DataFrame) -> DataFrame:
    """Accepted attachments with their original bytes."""
    return (
        attachment_parts(messages)
        .where(F.col("skip_reason").isNull())
        .select("uid", "part_index", "ingest_date", "filename", "ext", "payload")
    )


def with_silver_key(attachments: DataFrame) -> DataFrame:
    """Add the silver_key a filename-keyed store would use; never used as a path here."""
    return attachments.withColumn("silver_key", silver_key(raw_key("ingest_date", "uid"), "ext", "filename"))


def decode_attachments(attachments: DataFrame) -> DataFrame:
    """Decode accepted attachments (uid, part_index, ext, payload) into order rows as
    text; a failed or empty file gives one marker row with null row_index."""
    return _map(attachments.select("uid", "part_index", "ext", "payload"), _decode_attachment_rows, DECODED_ROW_SCHEMA)


def attachment_rows(messages: DataFrame) -> DataFrame:
    """Decoded rows of every accepted attachment, in one pass over the messages."""
    return _map(messages.select("uid", "content"), _decode_message_rows, DECODED_ROW_SCHEMA)


INTAKE_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("sender", T.StringType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("undecodable", T.LongType()),
        T.StructField("part_index", T.IntegerType()),
        T.StructField("row_index", T.LongType()),
        *[T.StructField(f, T.StringType()) for f in ORDER_FIELDS],
    ]
)


def _intake_rows(batches):
    for uid, day, content in _messages(batches):
        known = {"uid": uid, "ingest_date": day}
        accepted = undecodable = 0
        for index, _ctype, disp, name, part in decode.walk_parts(content):
            if index == 0:
                known["sender"] = decode.sender(part)
            if not decode.is_accepted(disp, name):
                continue
            _columns, rows, error = decode.decode_payload(decode.extension(name), decode.part_payload(part))
            accepted += 1
            undecodable += error is not None
            for i, row in enumerate(rows if error is None else ()):
                yield {**row, **known, "part_index": index, "row_index": i}
        yield {**known, "accepted": accepted, "undecodable": undecodable}


def message_intake(messages: DataFrame) -> DataFrame:
    """Decoded rows with the sender of their message, and one row per message, without
    row_index, that counts its accepted and undecodable attachments; one pass."""
    return _map(messages.select("uid", "ingest_date", "content"), _intake_rows, INTAKE_SCHEMA)


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("part_index", T.IntegerType()),
        T.StructField("filename", T.StringType()),
        T.StructField("ext", T.StringType()),
        T.StructField("skip_reason", T.StringType()),
        T.StructField("payload_length", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _skip_reason(ext):
    if ext is None:
        return "no_filename"
    if ext not in SUPPORTED_EXTENSIONS:
        return "unsupported_type"
    return None


def _outcome_rows(batches):
    for uid, day, content in _messages(batches):
        for index, _ctype, disp, name, part in decode.walk_parts(content):
            if disp != "attachment":
                continue
            ext = decode.extension(name)
            reason = _skip_reason(ext)
            row = {"uid": uid, "ingest_date": day, "part_index": index, "filename": name, "ext": ext, "skip_reason": reason,
                   "payload_length": None, "n_rows": None, "error": None}
            if reason is None:
                payload = decode.part_payload(part)
                _columns, rows, error = decode.decode_payload(ext, payload)
                row.update(payload_length=len(payload), n_rows=len(rows), error=error)
            yield row


def attachment_outcomes(messages: DataFrame) -> DataFrame:
    """One row per attachment part: its message's uid and ingest_date, its
    classification and, for accepted ones, the payload length, decoded row count and
    decode error; one pass over the messages, emitting no row data."""
    return _map(messages.select("uid", "ingest_date", "content"), _outcome_rows, OUTCOME_SCHEMA)


class _MimeParts:
    def eval(self, content: bytes):
        for index, content_type, disposition, filename, _part in decode.walk_parts(content or b""):
            yield index, *map(_storable, (content_type, disposition, filename))


class _OrderRows:
    def eval(self, content: bytes):
        for row in _decode_message_rows([pa.RecordBatch.from_pydict({"uid": [0], "content": pa.array([content], pa.binary())})]):
            yield tuple(_storable(row[f.name]) for f in DECODED_ROW_SCHEMA.fields[1:])


def register_functions(spark: SparkSession) -> None:
    """Make the MIME walk and the attachment decoding table functions of SQL:

    ``SELECT uid, p.* FROM mailbox_messages, LATERAL mime_parts(content) p`` gives the rows of
    ``explode_mime_parts``, and ``order_rows(content)`` those of ``attachment_rows``."""
    for name, handler, schema in (("mime_parts", _MimeParts, PART_SCHEMA), ("order_rows", _OrderRows, DECODED_ROW_SCHEMA)):
        spark.udtf.register(name, F.udtf(handler, returnType=T.StructType(schema.fields[1:])))
