"""Cleaning, live view, gold modes and streaming replays on small rows built here."""

from __future__ import annotations

import datetime as dt

from orderlake import streaming
from orderlake.operators import cleaning, live
from orderlake.operators.cleaning import EXPORT_ARRIVAL

EXPORT_SCHEMA = (
    "file_id long, row_index long, ext string, ingest_date date, columns array<string>, "
    "order_id string, customer_id string, product string, category string, quantity string, "
    "unit_price string, order_date string, status string"
)
ALL = ["order_id", "customer_id", "product", "category", "quantity", "unit_price", "order_date", "status"]
D1, D2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)


def _rows(spark):
    rows = [
        (1, 0, "csv", D1, ALL, "SO-1", "C1", "Desk", None, "2", "10.00", "2025-04-30", "pending"),
        (1, 0, "csv", D1, ALL, "SO-1", "C1", "Desk", None, "2", "10.00", "2025-04-30", "pending"),  # exact repeat
        (2, 0, "json", D2, ALL, "SO-1", "C1", "Desk", "Home", "3", "10.00", "01/05/2025", "shipped"),  # re-sent
        (2, 1, "json", D2, ALL, "SO-2", "C2", None, "Toys", "1", "2000", "TBD", None),  # no product
        (2, 2, "csv", D2, ALL, "SO-3", "C3", "Lamp", "", "two", "N/A", "2025-13-01", ""),  # bad amounts
        (3, 0, "parquet", D2, ["order_id", "product"], "so-1", None, "Desk", None, None, None, None, None),
        (3, 1, "csv", D2, ALL, None, "C4", "Chair", None, "1", "5", "2025-05-01", "x"),  # no id
    ]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def test_cold_path(spark):
    out = {r.order_id: r for r in cleaning.reconcile_text_rows(_rows(spark)).collect()}
    assert set(out) == {"SO-1", "SO-3", "so-1"}
    assert (out["SO-1"].quantity, out["SO-1"].category, out["SO-1"].order_date_clean) == (3, "Home", dt.date(2025, 5, 1))
    assert (out["SO-3"].quantity, out["SO-3"].unit_price, out["SO-3"].category, out["SO-3"].status) == (None, None, "", "")
    assert out["SO-3"].order_date_clean == dt.date(1970, 1, 1)
    again = cleaning.reconcile_text_rows(
        cleaning.reconcile_text_rows(_rows(spark)).selectExpr(
            "*", "cast(quantity as string) as q", "cast(unit_price as string) as p",
            "date'2025-01-01' as ingest_date", "0L as file_id", "0L as row_index")
        .drop("quantity", "unit_price", "order_date_clean").withColumnRenamed("q", "quantity").withColumnRenamed("p", "unit_price")
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cleaning.reconcile_text_rows(_rows(spark)).collect()))


def test_hot_path(spark):
    valid = live.valid_live_rows(_rows(spark))
    latest = {r.order_id: (r.status, str(r.total)) for r in live.live_orders(valid, EXPORT_ARRIVAL).collect()}
    # SO-3 has malformed amounts; so-1 has no amount columns, so its total is 0.
    assert latest == {"SO-1": ("shipped", "30.00"), "SO-2": ("unknown", "2000.00"), "so-1": ("unknown", "0.00")}
    alerts = live.alert_messages(valid).collect()
    assert [a.message for a in alerts] == ["High-value order SO-2: $2000.00"]
