"""MIME walk, attachment classification and decoding, on messages built here.

Every message, address and order below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import email
import email.headerregistry
import email.policy
import io
import os
import tracemalloc
from email.message import EmailMessage

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.plans import mail
from orderlake.sources import decode, mime

CSV_REORDERED = b'status,order_id,product,quantity,unit_price\r\nshipped,SO-1,"Desk, oak",2,10.50\r\n,SO-2,Lamp,,3\r\n'
JSON_LINES = b'{"order_id": "SO-3", "quantity": 1, "unit_price": 12.0}\n{"order_id": "SO-4", "quantity": "3"}\n'
JSON_COLUMNS = b'{"order_id": {"0": "SO-5", "1": "SO-6"}, "unit_price": {"0": 1.5, "1": null}}'


def _parquet_bytes() -> bytes:
    table = pa.table({"order_id": ["SO-7"], "quantity": pa.array([4], pa.int64()), "unit_price": [2.25]})
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def _message(attachments, subject="orders") -> bytes:
    msg = EmailMessage()
    msg["From"] = "exports@example.invalid"
    msg["To"] = "inbox@example.invalid"
    msg["Subject"] = subject
    msg.set_content("See attached.")
    for name, data, subtype in attachments:
        msg.add_attachment(data, maintype="application", subtype=subtype, filename=name)
    return msg.as_bytes()


def _forwarding(inner: bytes) -> bytes:
    outer = EmailMessage()
    outer["From"] = "colleague@example.invalid"
    outer["Subject"] = "Fwd: orders"
    outer.set_content("Forwarding.")
    outer.add_attachment(email.message_from_bytes(inner, policy=email.policy.default))
    return outer.as_bytes()


@pytest.fixture(scope="module")
def messages(spark):
    first = _message(
        [
            ("Q2.Orders.CSV", CSV_REORDERED, "octet-stream"),
            ("lines.json", JSON_LINES, "json"),
            ("cols.json", JSON_COLUMNS, "json"),
            ("report.pdf", b"%PDF-1.4 made up", "pdf"),
            ("orders.csv.gz", b"\x1f\x8b made up", "gzip"),
            ("noext", b"x", "octet-stream"),
        ]
    )
    second = _forwarding(_message([("data.parquet", _parquet_bytes(), "octet-stream"),
                                   ("broken.parquet", b"PAR1 not parquet", "octet-stream"),
                                   ("header_only.csv", b"order_id,product\r\n", "csv")]))
    rows = [(1, dt.date(2025, 3, 4), first), (2, dt.date(2025, 3, 5), second), (3, dt.date(2025, 3, 5), None)]
    return spark.createDataFrame(rows, "uid long, ingest_date date, content binary")


def _walk(content: bytes):
    msg = email.message_from_bytes(content, policy=email.policy.default)
    return [(i, p.get_content_type(), p.get_content_disposition(), p.get_filename()) for i, p in enumerate(msg.walk())]


def test_parts_follow_a_depth_first_walk(messages):
    got = sorted(
        (r.uid, r.part_index, r.content_type, r.disposition, r.filename)
        for r in mime.explode_mime_parts(messages.where("content is not null")).collect()
    )
    want = sorted(
        (r.uid, *part) for r in messages.where("content is not null").collect() for part in _walk(r.content)
    )
    assert got == want
    # the forwarded message is descended into
    assert any(r[0] == 2 and r[4] == "data.parquet" for r in got)


def test_classification(messages):
    listed = mime.classify_attachments(messages).collect()
    rows = {r.filename: (r.ext, r.skip_reason) for r in listed}
    assert rows["Q2.Orders.CSV"] == ("csv", None)
    assert rows["orders.csv.gz"] == ("gz", "unsupported_type")
    assert rows["report.pdf"] == ("pdf", "unsupported_type")
    assert rows["noext"] == (None, "no_filename")
    assert rows["data.parquet"] == ("parquet", None)
    # Text bodies give no row; the forwarded message is a nameless attachment.
    assert sum(r.uid == 1 for r in listed) == 6
    assert rows[None] == (None, "no_filename")


def test_attachment_bytes_are_original(messages):
    got = {r.filename: bytes(r.payload) for r in mime.extract_attachments(messages).collect()}
    assert got["Q2.Orders.CSV"] == CSV_REORDERED
    assert got["data.parquet"] == _parquet_bytes()


def test_decoded_rows_bind_by_name(messages):
    rows = mime.attachment_rows(messages).collect()
    by_id = {r.order_id: r for r in rows if r.row_index is not None}
    assert (by_id["SO-1"].product, by_id["SO-1"].status, by_id["SO-1"].quantity) == ("Desk, oak", "shipped", "2")
    assert by_id["SO-2"].status is None and by_id["SO-2"].quantity is None  # empty CSV cells
    assert by_id["SO-1"].columns == ["status", "order_id", "product", "quantity", "unit_price"]
    assert (by_id["SO-3"].quantity, by_id["SO-3"].unit_price) == ("1", "12.0")
    assert by_id["SO-4"].quantity == "3"
    assert [by_id["SO-5"].unit_price, by_id["SO-6"].unit_price] == ["1.5", None]
    assert (by_id["SO-7"].quantity, by_id["SO-7"].unit_price) == ("4", "2.25")
    markers = [r for r in rows if r.row_index is None]
    assert len(markers) == 2
    assert sum(r.error is not None for r in markers) == 1  # broken parquet fails alone
    assert sum(r.error is None for r in markers) == 1  # header-only csv has no rows


def test_parse_counts_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = mail.parse_counts(spark, data_dir).collect()[0]
    table = pq.read_table(os.path.join(data_dir, "mailbox_messages.parquet")).to_pydict()
    from orderlake.sources import decode

    parsed = skipped = failed = 0
    for content in table["content"]:
        if content is None:
            failed += 1
            continue
        for _i, _t, disp, name, part in decode.walk_parts(content):
            if disp != "attachment":
                continue
            ext = decode.extension(name)
            if ext not in ("csv", "json", "parquet"):
                skipped += 1
            elif decode.decode_payload(ext, decode.part_payload(part))[2] is None:
                parsed += 1
            else:
                failed += 1
    assert (got.parsed, got.skipped, got.failed) == (parsed, skipped, failed)


def test_silver_round_trip(spark, messages, scratch):
    stored = mail.write_silver(spark, messages, scratch)
    got = {(r.uid, r.part_index): bytes(r.payload) for r in stored.collect()}
    want = {(r.uid, r.part_index): bytes(r.payload) for r in mime.extract_attachments(messages).collect()}
    assert got == want
    assert stored.where(F.col("ext") == "parquet").count() == 2


def test_messages_of_a_batch_are_copied_one_at_a_time():
    content = pa.array([b"x" * 100_000] * 500, pa.binary())  # made up for the test
    batch = pa.RecordBatch.from_pydict({"uid": list(range(500)), "content": content})
    tracemalloc.start()
    try:
        assert sum(len(text) for _uid, _day, text in mime._messages(iter([batch]))) == 50_000_000
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()


def test_each_header_of_a_message_is_parsed_once(monkeypatch):
    message = EmailMessage()  # made up for the test
    message.set_content("two exports")
    for name in ("parsed-once-1.csv", "parsed-once-2.csv"):
        message.add_attachment(b"order_id", maintype="text", subtype="x-parsed-once", filename=name)
    content, header, seen = message.as_bytes(), email.headerregistry.ContentDispositionHeader, []
    parse = header.value_parser
    monkeypatch.setattr(header, "value_parser", staticmethod(lambda value: seen.append(value) or parse(value)))
    names = [name for _index, _type, _disposition, name, _part in decode.walk_parts(content)]
    assert names == [None, None, "parsed-once-1.csv", "parsed-once-2.csv"]
    assert len(seen) == len(set(seen)) == 2


def _parquet_file(names) -> bytes:
    table = pa.Table.from_arrays([pa.array(["7"]) for _ in names], names=names)
    pq.write_table(table, out := io.BytesIO())
    return out.getvalue()


def test_parquet_attachment_is_not_opened_as_a_dataset(monkeypatch):
    payload = _parquet_file(["order_id", "note"])
    monkeypatch.setattr(pq, "read_table", None)
    columns, rows, error = decode.decode_payload("parquet", payload)
    assert (columns, rows[0]["order_id"], error) == (["order_id", "note"], "7", None)


def test_parquet_attachment_with_a_repeated_column_fails():
    for names in (["order_id", "order_id"], ["order_id", "note", "note"]):
        columns, rows, error = decode.decode_payload("parquet", _parquet_file(names))
        assert (columns, rows) == ([], []) and "Multiple matches" in error
