"""Hot-path jobs over the decoded export rows and the stored live view.

Valid rows, the live item and alerts follow ``orderlake.operators.live``; here they
are bound to tables and sinks. The live view is stored as a change log (see
``orderlake.plans.live_log``) so that upserts on plain Parquet are replay-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import history, live
from orderlake.operators.cleaning import EXPORT_ARRIVAL
from orderlake.plans import live_log
from orderlake.sources.tables import read_table
from orderlake.storage import add_run, scratch_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_rows")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.valid_live_rows(_rows(spark, data_dir))


def live_require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that carry an order id."""
    return live.live_require_key(_rows(spark, data_dir)).select("file_id", "row_index", "order_id")


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed rows with quantity and unit price read as floating-point amounts."""
    keyed = live.live_require_key(_rows(spark, data_dir))
    return live.coerce_amounts(keyed).select("file_id", "row_index", "quantity_amount", "unit_price_amount")


def live_reject_malformed(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Keyed rows with a missing, non-numeric, NaN or infinite amount, quarantined."""
    keyed = live.live_require_key(_rows(spark, data_dir))
    bad = live.live_reject_malformed(live.coerce_amounts(keyed)).select(
        "file_id", "row_index", "order_id", "reason", "quantity", "unit_price"
    )
    return add_run(bad, quarantine_root or scratch_path(spark, "live_malformed"))


def live_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live item of every valid row."""
    return _valid(spark, data_dir).select("file_id", "row_index", "order_id", "status", "amount", "total")


def high_value_orders(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Valid rows whose unrounded amount is strictly above the threshold."""
    valid = _valid(spark, data_dir)
    kept = live.high_value_orders(valid) if threshold is None else live.high_value_orders(valid, threshold)
    return kept.select("file_id", "row_index", "order_id", "amount")


def alert_messages(spark: SparkSession, data_dir: str, alerts_root: str | None = None) -> DataFrame:
    """One alert per high-value row, appended to an alert table."""
    alerts = live.alert_messages(_valid(spark, data_dir)).select(
        "file_id", "row_index", "order_id", "total", "message"
    )
    return add_run(alerts, alerts_root or scratch_path(spark, "alerts"))


def live_orders(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Latest valid item per order, written to the live view's change log."""
    latest = live.live_orders(_valid(spark, data_dir), EXPORT_ARRIVAL)
    root = log_root or scratch_path(spark, "live_view")
    live_log.write_batch(spark, root, live_log.next_batch(spark, root), latest)
    return live_log.read_view(spark, root)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status and total each order had, and from when to when."""
    return history.order_history(_valid(spark, data_dir))


def repair_live_items(
    spark: SparkSession, data_dir: str, log_root: str | None = None, quarantine_root: str | None = None
) -> DataFrame:
    """Give items whose ids were stored as floats their original ids, in a new live log.

    Items whose original id has an item already go to a quarantine table. ``log_root`` must
    not hold a log yet."""
    known = read_table(spark, data_dir, "export_rows").select("order_id").union(read_table(spark, data_dir, "gold_orders").select("order_id"))
    repaired = history.repair_live_items(read_table(spark, data_dir, "live_items"), known)
    repaired.where("dropped").drop("dropped").write.mode("append").parquet(quarantine_root or scratch_path(spark, "dropped_live_items"))
    path = live_log.batch_path(log_root or scratch_path(spark, "live_view"), 0)
    repaired.where("NOT dropped").drop("dropped").write.parquet(path)
    return spark.read.parquet(path)


def live_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items the export rows insert or change relative to the stored live view."""
    latest = live.live_orders(_valid(spark, data_dir), EXPORT_ARRIVAL)
    return live.live_changes(read_table(spark, data_dir, "live_items"), latest)


def live_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose status an upsert of the export rows changes, per old and new status."""
    moved = live_changes(spark, data_dir).where("change = 'update' AND status <> old_status")
    return moved.groupBy("old_status", F.col("status").alias("new_status")).agg(F.count(F.lit(1)).alias("items"))


def update_live_view(
    spark: SparkSession,
    data_dir: str,
    log_root: str | None = None,
    alerts_root: str | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Merge the valid export rows into the stored live view.

    A new log begins with the stored view as batch 0. What this run changes, compared
    with the log as it stands, is its next batch. To replay a run that failed, give its
    ``batch_id``: the batch and the alerts of the same number are then written anew.
    """
    root = log_root or scratch_path(spark, "live_view")
    if not live_log.has_batch(spark, root, 0):
        live_log.write_batch(spark, root, 0, read_table(spark, data_dir, "live_items"))
    replayed = batch_id is not None
    batch_id = batch_id if replayed else live_log.next_batch(spark, root)
    valid = _valid(spark, data_dir)
    changes = live.live_orders(valid, EXPORT_ARRIVAL)
    if not replayed:  # a replay writes all its items, since the log may hold part of them
        changes = live.live_changes(live_log.read_view(spark, root), changes)
    changes = changes.select("order_id", "status", "total")
    live_log.write_batch(spark, root, batch_id, changes)
    alerts = live.alert_messages(valid).select("file_id", "row_index", "order_id", "total", "message")
    alert_root = alerts_root or scratch_path(spark, "alerts")
    alerts.write.mode("overwrite").parquet(f"{alert_root}/batch_id={int(batch_id)}")
    return live_log.read_view(spark, root)


def alert_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid live rows and alerts per landing day."""
    return live.alert_rate_by_day(_valid(spark, data_dir))


def compact_live_log(
    spark: SparkSession, log_root: str, out_root: str | None = None, arrival: Sequence[str] = ()
) -> DataFrame:
    """Compact a live change log into one current row per order, stored as a new log
    that replaces the old one for readers."""
    out = out_root or scratch_path(spark, "live_view_compacted")
    live_log.compact(spark, log_root, out, arrival)
    return live_log.read_view(spark, out)



# Reference SQL (DuckDB, tables as views under their names) for the hot-path jobs;
# the tests compare each job with its statement. A cell is missing when null, or
# empty in a CSV row; an amount column the file lacks counts as 0.0.
def _hot_amount_sql(cell: str) -> str:
    return f"""CASE
        WHEN NOT COALESCE(list_contains(columns, '{cell}'), false) THEN 0.0::DOUBLE
        WHEN {cell} IS NULL OR (ext = 'csv' AND {cell} = '') THEN NULL
        WHEN regexp_full_match({cell}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST({cell} AS DOUBLE)
        WHEN regexp_full_match(lower({cell}), '[+-]?nan') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(lower({cell}), '[+]?inf(inity)?') THEN 'inf'::DOUBLE
        WHEN regexp_full_match(lower({cell}), '-inf(inity)?') THEN '-inf'::DOUBLE
    END"""


def _bad_sql(x: str) -> str:
    return f"({x} IS NULL OR isnan({x}) OR isinf({x}))"


_HOT_CTES = f"""
keyed AS (
    SELECT * FROM export_rows WHERE NOT (order_id IS NULL OR (ext = 'csv' AND order_id = ''))
),
amounts AS (
    SELECT *, {_hot_amount_sql('quantity')} AS quantity_amount,
              {_hot_amount_sql('unit_price')} AS unit_price_amount
    FROM keyed
),
valid AS (
    SELECT file_id, row_index, ingest_date, order_id,
           CASE WHEN COALESCE(list_contains(columns, 'status'), false)
                     AND NOT (status IS NULL OR (ext = 'csv' AND status = ''))
                THEN status ELSE 'unknown' END AS status,
           quantity_amount * unit_price_amount AS amount,
           round_even(quantity_amount * unit_price_amount, 2)::DECIMAL(38, 2) AS total
    FROM amounts
    WHERE NOT {_bad_sql('quantity_amount')} AND NOT {_bad_sql('unit_price_amount')}
),
latest AS (
    SELECT order_id, status, total FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC, file_id DESC, row_index DESC) = 1
)"""

LIVE_REQUIRE_KEY_SQL = f"WITH {_HOT_CTES} SELECT file_id, row_index, order_id FROM keyed"

COERCE_AMOUNTS_SQL = f"WITH {_HOT_CTES} SELECT file_id, row_index, quantity_amount, unit_price_amount FROM amounts"

LIVE_REJECT_MALFORMED_SQL = f"""WITH {_HOT_CTES}
SELECT file_id, row_index, order_id,
       CASE WHEN {_bad_sql('quantity_amount')} THEN 'quantity' ELSE 'unit_price' END AS reason,
       quantity, unit_price
FROM amounts WHERE {_bad_sql('quantity_amount')} OR {_bad_sql('unit_price_amount')}"""

LIVE_PROJECTION_SQL = f"WITH {_HOT_CTES} SELECT file_id, row_index, order_id, status, amount, total FROM valid"

HIGH_VALUE_ORDERS_SQL = f"WITH {_HOT_CTES} SELECT file_id, row_index, order_id, amount FROM valid WHERE amount > 1000.0"

ALERT_MESSAGES_SQL = f"""WITH {_HOT_CTES}
SELECT file_id, row_index, order_id, total,
       'High-value order ' || order_id || ': $' || CAST(total AS VARCHAR) AS message
FROM valid WHERE amount > 1000.0"""

LIVE_ORDERS_SQL = f"WITH {_HOT_CTES} SELECT order_id, status, total FROM latest"

UPDATE_LIVE_VIEW_SQL = f"""WITH {_HOT_CTES}
SELECT COALESCE(n.order_id, o.order_id) AS order_id,
       CASE WHEN n.order_id IS NOT NULL THEN n.status ELSE o.status END AS status,
       CASE WHEN n.order_id IS NOT NULL THEN n.total ELSE o.total END AS total
FROM latest n FULL OUTER JOIN live_items o ON n.order_id = o.order_id"""

LIVE_CHANGES_SQL = f"""WITH {_HOT_CTES}
SELECT n.order_id, CASE WHEN o.order_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       n.status, n.total, o.status AS old_status, o.total AS old_total
FROM latest n LEFT JOIN live_items o ON n.order_id = o.order_id
WHERE o.order_id IS NULL OR n.status IS DISTINCT FROM o.status OR n.total IS DISTINCT FROM o.total"""

ALERT_RATE_BY_DAY_SQL = f"""WITH {_HOT_CTES}
SELECT ingest_date, COUNT(*)::BIGINT AS valid_rows, COUNT_IF(amount > 1000.0)::BIGINT AS alerts
FROM valid GROUP BY ingest_date"""
