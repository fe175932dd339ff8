"""Streaming jobs: raw landing, arrival events, attachments, live view, alerts,
gold and running revenue.

Each job shares its transforms with the batch job of the same name, so a stream
run to the end over some input gives the batch result over that input.

Sinks and replays:

- Row-wise jobs (raw landing, arrival events, alerts) append to Parquet file
  sinks, whose commit log makes each micro-batch land exactly once.
- Keyed jobs (live view, gold, revenue) keep the latest row per order in the state store
  and emit, per micro-batch, only the orders it changed (``update`` mode). A
  ``foreachBatch`` writer overwrites that batch's own ``batch_id=<n>`` folder, so a
  replay replaces itself; readers take the row of the greatest (batch_id, arrival).

State grows with the number of orders and never expires. It is kept in RocksDB, on disk and in
a bounded part of an executor's memory, unless the session sets
``spark.sql.streaming.stateStore.providerClass``. A checkpoint keeps the provider it began with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import line_total
from orderlake.operators import cleaning, live
from orderlake.operators.cleaning import EXPORT_ARRIVAL
from orderlake.plans import live_log
from orderlake.schema import ALERT_THRESHOLD, GOLD_COLUMNS, ORDER_FIELDS
from orderlake.sources import events, mail, mime
from orderlake.streaming.views import BATCH_COLUMN, batch_path

AVAILABLE_NOW = {"availableNow": True}

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def read_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType | str,
    max_files_per_trigger: int = 1,
    max_file_age: str = "36500d",
) -> DataFrame:
    """A Parquet file-source stream over the folder ``source``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch. The
    long ``maxFileAge`` keeps backfilled files from being skipped as too old."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .option("maxFileAge", max_file_age)
        .parquet(source)
    )


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish; re-raise
    its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _start_keyed(spark: SparkSession, writer, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    """Start a query with state per order; it takes over the session's settings as it starts."""
    own = {} if spark.conf.get(f"{_STATE_STORE}.providerClass", None) else {k: v for k, v in _ROCKSDB.items() if spark.conf.get(k, None) is None}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        return _start(writer, checkpoint, trigger, name)
    finally:
        for key in own:
            spark.conf.unset(key)


def _file_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()):
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def raw_landing_stream(
    messages: DataFrame, raw_root: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Land each fetched message once in the raw table, partitioned by ingest_date.

    Progress lives in ``checkpoint``: the first run starts at the beginning, a
    restart continues after the last committed micro-batch."""
    rows = mail.raw_rows(messages)
    return _start(_file_sink(rows, raw_root, ["ingest_date"]), checkpoint, trigger, name)


def arrival_event_stream(
    notifications: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Decode arrival notifications into (event_id, record_index, bucket, key) rows."""
    records = events.decode_arrival_events(notifications)
    return _start(_file_sink(records, out_root), checkpoint, trigger, name)


def attachment_stream(
    messages: DataFrame,
    classified_root: str,
    silver_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Per micro-batch: classify every attachment part of the new messages and land
    the accepted ones in silver (partitioned by ext and ingest_date).

    Each message is walked once per batch; the parts are kept for the two writes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = mime.attachment_parts(batch.where(F.col("content").isNotNull())).persist()
        try:
            (
                parts.select("uid", "part_index", "filename", "ext", "skip_reason")
                .write.mode("overwrite")
                .parquet(batch_path(classified_root, batch_id))
            )
            accepted = mime.with_silver_key(parts.where(F.col("skip_reason").isNull()))
            (
                accepted.select("uid", "part_index", "filename", "silver_key", "payload", "ext", "ingest_date")
                .write.mode("overwrite")
                .partitionBy("ext", "ingest_date")
                .parquet(batch_path(silver_root, batch_id))
            )
        finally:
            parts.unpersist()

    writer = messages.select("uid", "ingest_date", "content").writeStream.foreachBatch(write)
    return _start(writer, checkpoint, trigger, name)


def _latest_in_state(rows: DataFrame, arrival: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Streaming keyed aggregate: per order the carried fields and arrival of its
    greatest arrival so far (kept in the state store)."""
    rank = F.struct(*[F.col(c) for c in arrival])
    item = F.struct(*[F.col(c) for c in carry], *[F.col(c).alias(f"_a_{c}") for c in arrival])
    latest = rows.groupBy("order_id").agg(F.max_by(item, rank).alias("_item"))
    return latest.select(
        "order_id",
        *[F.col(f"_item.{c}").alias(c) for c in carry],
        *[F.col(f"_item._a_{c}").alias(c) for c in arrival],
    )


def live_order_stream(
    rows: DataFrame,
    log_root: str,
    checkpoint: str,
    arrival: Sequence[str] = EXPORT_ARRIVAL,
    csv_blank_is_missing: bool = True,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keyed upsert of the live view: per micro-batch the changed items go to the
    live change log; ``live_log.read_view`` gives the current view."""
    valid = live.valid_live_rows(rows, csv_blank_is_missing)
    latest = _latest_in_state(valid, arrival, live_log.ITEM_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        live_log.write_batch(batch.sparkSession, log_root, batch_id, batch, arrival)

    writer = latest.writeStream.outputMode("update").foreachBatch(write)
    return _start_keyed(rows.sparkSession, writer, checkpoint, trigger, name)


def alert_stream(
    rows: DataFrame,
    alerts_root: str,
    checkpoint: str,
    keep: Sequence[str] = ("file_id", "row_index"),
    threshold: float = ALERT_THRESHOLD,
    csv_blank_is_missing: bool = True,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append one alert per qualifying row, before any deduplication."""
    alerts = live.alert_messages(live.valid_live_rows(rows, csv_blank_is_missing), threshold)
    out = alerts.select(*keep, "order_id", "total", "message")
    return _start(_file_sink(out, alerts_root), checkpoint, trigger, name)


def _cleaned(rows: DataFrame, arrival: Sequence[str]) -> DataFrame:
    typed = cleaning.cast_order_text(rows.select(*ORDER_FIELDS, *arrival))
    return cleaning.clean_orders(typed)


def reconcile_stream(
    rows: DataFrame,
    log_root: str,
    checkpoint: str,
    arrival: Sequence[str] = EXPORT_ARRIVAL,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep gold current: per micro-batch the orders whose latest complete row
    changed are written to that batch's folder of the gold change log.
    ``views.read_gold_log`` gives current gold at any time; ``publish_gold_log``
    writes it, partitioned by order_date_clean, to a fresh folder, so an order that
    changed date leaves no stale copy behind.

    The log folders are not split by date: a micro-batch touches many dates with
    few rows each, and date folders per batch would multiply small files."""
    carry = [c for c in GOLD_COLUMNS if c != "order_id"]
    latest = _latest_in_state(_cleaned(rows, arrival), arrival, carry)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*GOLD_COLUMNS, *arrival).write.mode("overwrite").parquet(batch_path(log_root, batch_id))

    writer = latest.writeStream.outputMode("update").foreachBatch(write)
    return _start_keyed(rows.sparkSession, writer, checkpoint, trigger, name)


def publish_gold_log(spark: SparkSession, log_root: str, gold_root: str, arrival: Sequence[str] = EXPORT_ARRIVAL) -> str:
    """Write current gold from the change log to ``gold_root`` (a folder that must not
    exist yet), partitioned by order_date_clean; returns the folder holding gold."""
    from orderlake.plans import gold
    from orderlake.streaming.views import read_gold_log

    return gold.write_gold(spark, read_gold_log(spark, log_root, arrival), gold_root, "append")


def revenue_by_day_stream(
    rows: DataFrame,
    revenue_root: str,
    checkpoint: str,
    arrival: Sequence[str] = EXPORT_ARRIVAL,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep revenue per order date current: per micro-batch, the date and line total of the
    orders it changed go to that batch's folder of a change log. A re-sent order counts once,
    with its latest values, so a day's revenue can fall. ``views.read_latest_revenue`` sums
    the log, of which it reads only these narrow columns."""
    terms = _cleaned(rows, arrival).withColumn("total", line_total("quantity", "unit_price"))
    latest = _latest_in_state(terms, arrival, ["order_date_clean", "total"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("order_id", "order_date_clean", "total", *arrival).write.mode("overwrite").parquet(batch_path(revenue_root, batch_id))

    writer = latest.writeStream.outputMode("update").foreachBatch(write)
    return _start_keyed(rows.sparkSession, writer, checkpoint, trigger, name)


__all__ = [
    "AVAILABLE_NOW",
    "BATCH_COLUMN",
    "alert_stream",
    "arrival_event_stream",
    "attachment_stream",
    "live_order_stream",
    "raw_landing_stream",
    "read_stream",
    "publish_gold_log",
    "reconcile_stream",
    "revenue_by_day_stream",
    "run_available",
]
