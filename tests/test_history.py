"""Order versions, revenue at month ends and repaired ids against plain Python."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import cleaning, history, live, reports
from orderlake.plans import export_rows, live_view


def test_order_history_matches_plain_python(spark, data_root):
    data = os.path.join(data_root, "odd")
    rows = live.valid_live_rows(spark.read.parquet(f"{data}/export_rows.parquet"))
    expected, orders = [], defaultdict(list)
    for r in rows.select("order_id", "ingest_date", "file_id", "row_index", "status", "total").collect():
        orders[r.order_id].append(r[1:])
    for order, copies in orders.items():
        versions = []
        for day, _, _, status, total in sorted(copies):
            if not versions or versions[-1][:2] != (status, total):
                versions.append((status, total, day))
        ends = [v[2] for v in versions[1:]] + [None]
        expected += [(order, i + 1, *v, end) for i, (v, end) in enumerate(zip(versions, ends))]
    got = live_view.order_history(spark, data).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_revenue_as_of_is_that_of_rows_landed_by_then(spark, data_root):
    data = os.path.join(data_root, "odd")
    got = defaultdict(dict)
    for r in export_rows.revenue_as_of(spark, data).collect():
        got[r.as_of][r.order_date_clean] = r.revenue
    rows = spark.read.parquet(f"{data}/export_rows.parquet")
    ends = sorted(r[0] for r in rows.select(F.last_day("ingest_date")).distinct().collect() if r[0])
    assert sorted(got) == ends
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        then = reports.revenue_by_day(cleaning.reconcile_text_rows(rows.where(F.col("ingest_date") <= end))).collect()
        assert got[end] == pytest.approx({r.order_date_clean: r.revenue for r in then}, nan_ok=True)


def test_ids_stored_as_floats_get_their_text_back(spark):
    items = [("7.0", "nan"), ("8.0", "open"), ("9.0", "None"), ("9", "paid"), ("5.0", "open"), ("07.0", "open"), ("x", None)]
    live_items = spark.createDataFrame([(i, s, 1) for i, s in items], "order_id string, status string, total int")
    known = spark.createDataFrame([(i,) for i in ("007", "8", "08", "9", "9", "7\n", None)], "order_id string")
    got = {r.stored_order_id: (r.order_id, r.status, r.dropped) for r in history.repair_live_items(live_items, known).collect()}
    assert got == {
        "7.0": ("007", "unknown", False), "8.0": ("8.0", "open", False), "9.0": ("9", "unknown", True), "9": ("9", "paid", False),
        "5.0": ("5.0", "open", False), "07.0": ("07.0", "open", False), "x": ("x", None, False),
    }
