"""Jobs run twice on the same folders, and text that is easily lost on the way."""

import datetime
import json
import logging

from pyspark.sql import functions as F

from orderlake.functions.amounts import cold_quantity
from orderlake.operators import live, reports
from orderlake.plans import export_rows, live_view, mail
from orderlake.sources import decode, mime

DAY = datetime.date(2025, 3, 1)
EXPORT = "file_id long, row_index long, ext string, ingest_date date, columns array<string>, order_id string, customer_id string, product string, category string, quantity string, unit_price string, order_date string, status string"
COLUMNS = ["order_id", "customer_id", "product", "category", "quantity", "unit_price", "order_date", "status"]


def message(name, body):
    return (
        "MIME-Version: 1.0\r\nContent-Type: multipart/mixed; boundary=b\r\n\r\n--b\r\nContent-Type: application/octet-stream\r\n"
        f'Content-Disposition: attachment; filename="{name}"\r\nContent-Transfer-Encoding: 8bit\r\n\r\n{body}\r\n--b--\r\n'
    ).encode()


def order(order_id, product="pen", quantity="2", price="1.5", status="new"):
    return dict(zip(COLUMNS, [order_id, "c", product, "k", quantity, price, "2025-03-01", status]))


def mailbox_table(spark, folder, messages):
    rows = [(uid, datetime.datetime(2025, 3, 1), day, content) for uid, day, content in messages]
    spark.createDataFrame(rows, "uid long, received_at timestamp, ingest_date date, content binary").write.mode("overwrite").parquet(f"{folder}/mailbox_messages.parquet")


def exports(spark, folder, *orders):
    rows = [(1, i, "csv", DAY, COLUMNS, *o.values()) for i, o in enumerate(orders)]
    spark.createDataFrame(rows, EXPORT).write.mode("overwrite").parquet(f"{folder}/export_rows.parquet")


def test_text_at_the_edges(spark):
    cells = spark.createDataFrame([("3",), ("3\n",), ("",)], "q string")
    assert [r[0] for r in cells.select(cold_quantity("q")).collect()] == [3, None, None]
    days = spark.createDataFrame([(DAY, c, c) for c in ("", "a", "b", None, "")], "order_date_clean date, customer_id string, order_id string")
    assert reports.approx_distinct_customers_by_day(days).first().customers_est == 3
    part = next(p for *_, p in decode.walk_parts(b"Content-Transfer-Encoding: x-uuencode\r\n\r\nbegin 644 a\r\n#0V%T\r\n`\r\nend\r\n"))
    assert decode.part_payload(part).startswith(b"begin 644 a")


def test_large_attachments_leave_in_several_batches():
    rows = ({"uid": i, "part_index": 0, "payload": bytes(9 << 20)} for i in range(4))
    assert [b.num_rows for b in mime._batched(rows, mime.ATTACHMENT_SCHEMA)] == [2, 2]


def test_quarantine_and_alert_tables_return_the_rows_of_their_run(spark, scratch):
    exports(spark, scratch, order("a", price="900"), order("b", price="x"), order("c", product=None))
    mailbox_table(spark, scratch, [(1, DAY, message("a.json", json.dumps(order("a", price="900")))), (2, DAY, message("b.json", "{broken"))])
    jobs = (live_view.alert_messages, live_view.live_reject_malformed, export_rows.rejected_rows, mail.failed_attachments, mail.mail_alerts)
    for n, job in enumerate(jobs):
        first, second = (job(spark, scratch, f"{scratch}/out{n}").collect() for _ in range(2))
        assert first == second and len(first) == 1
        assert spark.read.parquet(f"{scratch}/out{n}").count() == 2


def test_a_stored_item_without_values_is_updated(spark):
    stored = spark.createDataFrame([("a", None, None)], "order_id string, status string, total decimal(38,2)")
    latest = stored.select("order_id", F.lit("new").alias("status"), "total")
    assert live.live_changes(stored, latest).first().change == "update"
