"""Physical plans: pruning and pushdown reach the scan, and only MIME work runs Python."""

from __future__ import annotations

import datetime as dt
import os

from orderlake.operators import cleaning, live, reports
from orderlake.sources.tables import read_table

PYTHON_NODES = ("MapInArrow", "PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_its_columns(spark, data_root):
    daily = reports.revenue_by_day(read_table(spark, os.path.join(data_root, "sf0.001"), "gold_orders"))
    plan = _plan(daily)
    assert "ReadSchema: struct<quantity:int,unit_price:double,order_date_clean:date>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_cleaning_and_live_paths_stay_in_the_jvm(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "export_rows")
    for df in (cleaning.reconcile_text_rows(rows), live.live_orders(live.valid_live_rows(rows), cleaning.EXPORT_ARRIVAL)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_required_fields_filter_is_pushed_to_the_scan(spark, data_root):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "export_rows")
    plan = _plan(cleaning.drop_incomplete(rows.select("order_id", "product")))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product)]" in plan or "PushedFilters: [IsNotNull(product), IsNotNull(order_id)]" in plan
