"""The approximate reports against exact answers computed from the same rows."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from orderlake.plans import gold_reports


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def gold_rows(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, pq.read_table(os.path.join(data_dir, "gold_orders.parquet")).to_pandas()


def test_distinct_estimates_within_five_percent(spark, gold_rows):
    data_dir, rows = gold_rows
    exact_customers = rows.groupby("order_date_clean")["customer_id"].nunique()
    exact_orders = rows.groupby("order_date_clean")["order_id"].nunique()
    sizes = rows.groupby("order_date_clean").size()
    for r in gold_reports.approx_distinct_customers_by_day(spark, data_dir).collect():
        want = exact_customers[r.order_date_clean]
        assert r.rows == sizes[r.order_date_clean]
        assert abs(r.customers_est - want) <= 0.05 * want
    for r in gold_reports.approx_distinct_orders_by_day(spark, data_dir).collect():
        want = exact_orders[r.order_date_clean]
        assert abs(r.orders_est - want) <= 0.05 * want


def test_quantiles_within_one_percent_of_rank(spark, gold_rows):
    data_dir, rows = gold_rows
    usable = rows[rows["quantity"].notna() & rows["unit_price"].notna() & ~rows["unit_price"].isna()]
    usable = usable.assign(total=usable["quantity"].astype(float) * usable["unit_price"])
    usable = usable[usable["total"].map(lambda x: not math.isnan(x))]
    for r in gold_reports.approx_line_total_quantiles(spark, data_dir).collect():
        totals = sorted(usable[usable["category"] == r.category]["total"])
        n = len(totals)
        assert r.n == n
        assert r.p50 <= r.p90 <= r.p99
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(t < value for t in totals)
            at_or_below = sum(t <= value for t in totals)
            # some position of the returned value lies within 1% of n of the target rank
            assert below - 0.01 * n - 1 <= q * n <= at_or_below + 0.01 * n + 1, (r.category, q)
