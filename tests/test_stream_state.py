"""Where streams keep their state per order."""

import pytest

from orderlake import streaming

SCHEMA = (
    "order_id string, customer_id string, product string, category string, quantity string, unit_price string, order_date string, "
    "status string, ingest_date date, file_id long, row_index long, ext string, columns array<string>"
)


@pytest.mark.parametrize("job", ["live_order_stream", "reconcile_stream", "revenue_by_day_stream"])
def test_state_is_kept_outside_the_heap(spark, tmp_path, job):
    source, log, checkpoint = (str(tmp_path / name) for name in ("rows", "log", "checkpoint"))
    order = ("a", "c", "cup", "k", "2", "5", "2025-01-01", "new", None, 1, 0, "json", SCHEMA.replace(" string", "").split(", ")[:8])
    spark.createDataFrame([order], SCHEMA).coalesce(1).write.parquet(source)
    query = streaming.run_available(getattr(streaming, job)(streaming.read_stream(spark, source, SCHEMA), log, checkpoint))
    state = query.recentProgress[0].stateOperators[0]
    assert state.numRowsTotal == 1 and any(name.startswith("rocksdb") for name in state.customMetrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None  # the session's settings stay
