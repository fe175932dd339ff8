"""Per-payload helpers that run inside executor tasks.

Each function handles one message or one attachment with the standard library
(``email``, ``csv``, ``json``) or pyarrow; Spark distributes the messages and
attachments over tasks through ``mapInArrow`` (see ``orderlake.sources.mime``).
"""

from __future__ import annotations

import csv
import datetime as _dt
import decimal
import email
import email.header
import email.message
import email.policy
import functools
import io
import json
import math
import sys

from orderlake.schema import ORDER_FIELDS, SUPPORTED_EXTENSIONS


# Cells may be as long as the file; the limit holds for the whole Python process.
csv.field_size_limit(sys.maxsize)

_UUENCODED = ("x-uuencode", "uuencode", "uue", "x-uue")

# The standard policy parses a header anew each time it is read, some ten times for each part.
_POLICY = email.policy.default.clone(header_factory=functools.lru_cache(maxsize=64)(email.policy.default.header_factory))


def _headers(part) -> tuple[str, str | None, str | None]:
    """Content type, disposition and filename; raises what a malformed header makes the parser raise."""
    part.get("content-transfer-encoding")  # read again when the body is decoded
    return part.get_content_type(), part.get_content_disposition(), part.get_filename()


def _plain_name(name: str | None) -> str | None:
    """A filename that the older parser left with encoded words, decoded where it can be."""
    try:
        return None if name is None else str(email.header.make_header(email.header.decode_header(name)))
    except Exception:
        return name


def _parsed(content: bytes, policy) -> list:
    try:
        return list(email.message_from_bytes(content, policy=policy).walk())
    except Exception:  # the parser reads some headers while it looks for parts
        return []


def walk_parts(content: bytes):
    """Yield (part_index, content_type, disposition, filename, part) depth first,
    the message itself first, descending into enclosed messages.

    Where the standard parser fails on a malformed header, the older, more lenient one
    reads the part instead. A message that neither can read is one part without a name."""
    parts, lenient = _parsed(content, _POLICY), None
    if not parts:
        parts = lenient = _parsed(content, email.policy.compat32) or [email.message.Message()]
    for index, part in enumerate(parts):
        try:
            content_type, disposition, filename = _headers(part)
        except Exception:
            lenient = lenient or _parsed(content, email.policy.compat32)
            part = lenient[index] if index < len(lenient) else email.message.Message()
            try:
                content_type, disposition, filename = _headers(part)
            except Exception:
                content_type, disposition, filename = part.get_content_type(), None, None
        if lenient and part is lenient[min(index, len(lenient) - 1)]:
            filename = _plain_name(filename)
        yield index, content_type, disposition, filename, part


def extension(filename: str | None) -> str | None:
    if filename is None or "." not in filename:
        return None
    return filename.rsplit(".", 1)[1].lower()


def is_accepted(disposition: str | None, filename: str | None) -> bool:
    return disposition == "attachment" and extension(filename) in SUPPORTED_EXTENSIONS


def sender(message) -> str | None:
    """The first address of the message's From header, lower-cased, without display name."""
    try:
        addresses = message["from"].addresses
    except Exception:  # no such header, or a malformed one
        return None
    known = [a.addr_spec.lower() for a in addresses if a.username and a.domain]
    return known[0] if known else None


def part_payload(part) -> bytes:
    """The body with base64 or quoted-printable undone; other encodings as they are."""
    if part.is_multipart():
        return b""
    if str(part.get("content-transfer-encoding", "")).strip().lower() in _UUENCODED:
        return part.get_payload().encode("ascii", "surrogateescape")
    data = part.get_payload(decode=True)
    return data if data is not None else b""


def cell_text(value) -> str | None:
    """A decoded value as text: strings as is, integers in decimal, floats in
    shortest round-trip form with a fractional digit."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return repr(value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).decode("utf-8", "replace")
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, (_dt.datetime, _dt.date, _dt.time)):
        return value.isoformat()
    if isinstance(value, (dict, list)):
        return json.dumps(value, ensure_ascii=False)
    return str(value)


def _first_positions(names):
    pos = {}
    for i, name in enumerate(names):
        pos.setdefault(name, i)
    return pos


def _decode_csv(payload: bytes):
    text = payload.decode("utf-8-sig")
    records = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
    if not records:
        return [], []
    header, data = records[0], records[1:]
    pos = _first_positions(header)
    rows = []
    for record in data:
        row = {}
        for name, i in pos.items():
            cell = record[i] if i < len(record) else None
            row[name] = None if cell == "" else cell
        rows.append(row)
    return header, rows


def _columns_of(records):
    names = {}
    for rec in records:
        for k in rec:
            names.setdefault(k, None)
    return list(names)


def _decode_json(payload: bytes):
    text = payload.decode("utf-8-sig")
    try:
        doc = json.loads(text)
    except ValueError:
        doc = [json.loads(line) for line in text.split("\n") if line.strip()]
        if not all(isinstance(d, dict) for d in doc):
            raise ValueError("JSON Lines file holds a line that is not an object")
    if isinstance(doc, list):
        if not all(isinstance(d, dict) for d in doc):
            raise ValueError("JSON array holds an element that is not an object")
        return _columns_of(doc), doc
    if isinstance(doc, dict):
        if doc and all(isinstance(v, dict) for v in doc.values()):
            # An object of columns: {column: {row key: value}}.
            keys = {}
            for col in doc.values():
                for k in col:
                    keys.setdefault(k, None)
            rows = [{name: col.get(k) for name, col in doc.items()} for k in keys]
            return list(doc), rows
        return list(doc), [doc]
    raise ValueError("JSON document is neither an object nor an array")


def _parquet_table(payload: bytes):
    """The table in a Parquet file.

    Attachments are small, and opening one as a dataset takes longer than reading it. That is
    left to files that cannot be read directly or repeat a column name, for its error messages."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    try:
        table = pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
        if len(set(table.column_names)) == table.num_columns:
            return table
    except Exception:
        pass
    return pq.read_table(io.BytesIO(payload))


def _decode_parquet(payload: bytes):
    table = _parquet_table(payload)
    names = list(table.column_names)
    columns = {n: table.column(n).to_pylist() for n in dict.fromkeys(names) if n in ORDER_FIELDS}
    rows = [{n: vals[i] for n, vals in columns.items()} for i in range(table.num_rows)]
    return names, rows


_DECODERS = {"csv": _decode_csv, "json": _decode_json, "parquet": _decode_parquet}


def decode_payload(ext: str, payload: bytes):
    """(columns, rows, error) for one attachment; rows are dicts of cell text."""
    try:
        columns, rows = _DECODERS[ext](payload)
        text_rows = [{f: cell_text(r.get(f)) for f in ORDER_FIELDS} for r in rows]
        return [str(c) for c in columns], text_rows, None
    except Exception as exc:  # one bad file fails alone
        return [], [], f"{type(exc).__name__}: {exc}"
