"""Running revenue over made-up orders, with a restart between two files."""

import datetime as dt

from orderlake import streaming

SCHEMA = (
    "order_id string, customer_id string, product string, category string, quantity string, unit_price string, "
    "order_date string, status string, ingest_date date, file_id long, row_index long"
)


def _order(order_id, price, day, file_id, row_index=0, product="cup"):
    return (order_id, "c", product, "k", "2", price, day, "new", dt.date(2025, 3, 1), file_id, row_index)


def test_resent_orders_move_revenue_after_a_restart(spark, tmp_path):
    source, log, checkpoint = (str(tmp_path / name) for name in ("rows", "revenue", "checkpoint"))
    assert streaming.read_latest_revenue(spark, log).count() == 0

    def run(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        streaming.run_available(streaming.revenue_by_day_stream(streaming.read_stream(spark, source, SCHEMA), log, checkpoint))
        return {r.order_date_clean.day: r.revenue for r in streaming.read_latest_revenue(spark, log).collect()}

    huge = "1" + "0" * 40
    assert run([_order("a", "5", "2025-01-01", 2), _order("b", "1", "2025-01-01", 2, 1), _order("c", huge, "2025-01-03", 2, 2)]) == {1: 12.0, 3: 2e40}
    # a moves to another day, b's late older copy and a row without a product change nothing
    assert run([_order("a", "7", "2025-01-02", 3), _order("b", "9", "2025-01-01", 1), _order("b", "9", "2025-01-01", 4, product=None)]) == {1: 2.0, 2: 14.0, 3: 2e40}

    plan = streaming.read_latest_revenue(spark, log)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
