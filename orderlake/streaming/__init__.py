"""The batch jobs as Structured Streaming queries over file-source streams.

Every job takes a streaming DataFrame and the folders it writes to, starts one
query with its own checkpoint, and returns the ``StreamingQuery``. Sinks are
exactly-once: append-only Parquet file sinks, or ``foreachBatch`` writers that
overwrite a ``batch_id=<n>`` folder, so a replayed micro-batch replaces itself.
No job sets a watermark: late rows are never dropped.
"""

from orderlake.streaming.jobs import (
    alert_stream,
    arrival_event_stream,
    attachment_stream,
    live_order_stream,
    publish_gold_log,
    raw_landing_stream,
    read_stream,
    reconcile_stream,
    revenue_by_day_stream,
    run_available,
)
from orderlake.streaming.views import read_gold_log, read_latest_revenue, read_batch_log

__all__ = [
    "alert_stream",
    "arrival_event_stream",
    "attachment_stream",
    "live_order_stream",
    "publish_gold_log",
    "raw_landing_stream",
    "read_batch_log",
    "read_gold_log",
    "read_latest_revenue",
    "read_stream",
    "reconcile_stream",
    "revenue_by_day_stream",
    "run_available",
]
