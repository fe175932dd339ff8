"""Messages with malformed headers or cut characters fail alone; all other rows arrive.

All messages are made up for the test.
"""

import datetime
import json

import pytest

from orderlake.plans import mail
from orderlake.sources import mime
from tests.test_repeated_runs import COLUMNS, DAY, mailbox_table, message, order

CUT = "\\ud83d"  # half of an emoji, as JSON writes it


def with_headers(*headers, body=None):
    """A message whose attachment, a one-row JSON export, has further or other headers."""
    body = body or json.dumps(order("odd"))
    head = "\r\n".join(["Content-Type: application/json", 'Content-Disposition: attachment; filename="x.json"', *headers])
    return f"From: a@b.example\r\nMIME-Version: 1.0\r\nContent-Type: multipart/mixed; boundary=b\r\n\r\n--b\r\n{head}\r\n\r\n{body}\r\n--b--\r\n".encode("latin-1")


BROKEN = {
    "cut cell": message("a.json", json.dumps(order("cut")).replace('"new"', f'"{CUT}"')),
    "cut column": message("a.json", json.dumps(order("column"))[:-1] + f', "{CUT}": 1}}'),
    "cut key": message("a.json", json.dumps(order("id")).replace('"id"', f'"id{CUT}"')),
    "disposition": with_headers("X: y").replace(b'attachment; filename="x.json"', b"attachment; \xe9*0*"),
    "type": with_headers("X: y").replace(b"Content-Type: application/json", b"Content-Type: a/b; \xe9*0*=x; =;;*"),
    "outer type": with_headers("X: y").replace(b"multipart/mixed; boundary=b", b"multipart/mixed; \xe9*0*; boundary=b"),
    "encoding": with_headers("Content-Transfer-Encoding: \xe9*0*;;=?"),
    "sender": with_headers("X: y").replace(b"a@b.example", b"=?utf-8?q?=ff?= <\xed\xa0\xbd@\xff>, ,;<"),
    "name": with_headers("X: y").replace(b'"x.json"', b'"\xed\xa0\xbd.json"'),
    "deep": b"Content-Type: message/rfc822\r\n\r\n" * 3000 + b"end",
    "empty": b"",
    "noise": bytes(range(256)) * 20,
}


@pytest.fixture(scope="module")
def folder(spark):
    from orderlake.storage import scratch_path

    path = scratch_path(spark, "broken-mail")
    good = [(uid, DAY, message("g.json", json.dumps(order(f"good{uid}", price="900")))) for uid in (1, 900)]
    mailbox_table(spark, path, good + [(i, DAY, content) for i, content in enumerate(BROKEN.values(), 2)])
    events = [(uid, datetime.datetime(2025, 3, 1), json.dumps({"Records": [{"s3": {"bucket": {"name": "m"}, "object": {"key": f"raw/2025/03/01/{uid}.eml"}}}]})) for uid in (1, *range(2, 14), 900)]
    spark.createDataFrame(events, "event_id long, sent_at timestamp, body string").write.parquet(f"{path}/arrival_events.parquet")
    return path


def test_every_mail_job_outlives_broken_messages(spark, folder):
    rows = mail.attachment_rows(spark, folder).collect()
    orders = {r.order_id for r in rows if r.row_index is not None}
    assert {"good1", "good900", "cut", "column", "id�"} <= orders
    assert next(r.status for r in rows if r.order_id == "cut") == "�"
    assert next(r.columns for r in rows if r.order_id == "column") == [*COLUMNS, "�"]
    assert len({r.uid for r in mail.explode_mime_parts(spark, folder).collect()}) == len(BROKEN) + 2
    for job in (mail.classify_attachments, mail.extract_attachments, mail.land_silver, mail.silver_name_collisions, mail.parse_counts,
                mail.attachment_format_mix, mail.sender_quality, mail.failed_attachments, mail.parse_arrivals):
        job(spark, folder).collect()
    for job in (mail.mail_live_orders, mail.mail_alerts, mail.mail_to_gold):
        assert {"good1", "good900"} <= {r.order_id for r in job(spark, folder).collect()}
    assert mail.mail_to_revenue(spark, folder, database="broken").first().revenue >= 3600


def test_lenient_parser_still_finds_attachments(spark, folder):
    found = {r.uid: r.filename for r in mail.extract_attachments(spark, folder).collect()}
    names = dict(enumerate(BROKEN, 2))
    assert {"type", "outer type", "encoding", "sender", "name"} <= {names.get(uid) for uid in found}


def test_sql_table_functions_give_the_rows_of_the_jobs(spark, folder):
    mime.register_functions(spark)
    spark.read.parquet(f"{folder}/mailbox_messages.parquet").createOrReplaceTempView("broken_mail")
    for function, job in (("mime_parts", mail.explode_mime_parts), ("order_rows", mail.attachment_rows)):
        found = spark.sql(f"SELECT uid, p.* FROM broken_mail, LATERAL {function}(content) p")
        expected = job(spark, folder)
        assert found.columns == expected.columns
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
