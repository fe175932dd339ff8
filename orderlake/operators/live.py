"""The hot path: a keyed live view of each order's latest state, and alerts.

Rows come with the file's column names (``columns``) so that an absent column
(amount 0) can be told from a blank cell (row skipped). A cell is missing when it
is null, or, for rows decoded straight from CSV text, empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import alert_message, hot_amount, is_bad_amount, round_total
from orderlake.schema import ALERT_THRESHOLD, LIVE_STATUS_DEFAULT


def missing(cell: str, csv_blank_is_missing: bool = True) -> Column:
    """Null, or an empty cell of a CSV row."""
    c = F.col(cell)
    if not csv_blank_is_missing:
        return c.isNull()
    return c.isNull() | ((F.col("ext") == F.lit("csv")) & (c == F.lit("")))


def present(name: str) -> Column:
    """Whether the row's file has the named column."""
    return F.coalesce(F.array_contains(F.col("columns"), F.lit(name)), F.lit(False))


def live_require_key(rows: DataFrame, csv_blank_is_missing: bool = True) -> DataFrame:
    """Drop rows without an order id; product is not required."""
    return rows.where(~missing("order_id", csv_blank_is_missing))


def coerce_amounts(rows: DataFrame, csv_blank_is_missing: bool = True) -> DataFrame:
    """Add quantity_amount and unit_price_amount as doubles (absent column -> 0.0)."""
    out = rows
    for cell in ("quantity", "unit_price"):
        out = out.withColumn(
            f"{cell}_amount",
            hot_amount(cell, present(cell), missing(cell, csv_blank_is_missing)),
        )
    return out


def _malformed() -> Column:
    return is_bad_amount("quantity_amount") | is_bad_amount("unit_price_amount")


def live_reject_malformed(amounts: DataFrame) -> DataFrame:
    """Rows whose amount is missing, non-numeric, NaN or infinite, with the reason."""
    reason = F.when(is_bad_amount("quantity_amount"), F.lit("quantity")).otherwise(F.lit("unit_price"))
    return amounts.where(_malformed()).withColumn("reason", reason)


def live_projection(amounts: DataFrame, csv_blank_is_missing: bool = True) -> DataFrame:
    """Valid rows with the live item: order_id, status ('unknown' default), amount, total."""
    status = F.when(
        present("status") & ~missing("status", csv_blank_is_missing), F.col("status")
    ).otherwise(F.lit(LIVE_STATUS_DEFAULT))
    amount = F.col("quantity_amount") * F.col("unit_price_amount")
    return (
        amounts.where(~_malformed())
        .withColumn("status", status)
        .withColumn("amount", amount)
        .withColumn("total", round_total("amount"))
    )


def valid_live_rows(rows: DataFrame, csv_blank_is_missing: bool = True) -> DataFrame:
    """Key check, amount coercion and rejection in one step."""
    keyed = live_require_key(rows, csv_blank_is_missing)
    return live_projection(coerce_amounts(keyed, csv_blank_is_missing), csv_blank_is_missing)


def high_value_orders(valid: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Valid rows whose unrounded amount is strictly above the threshold."""
    return valid.where(F.col("amount") > F.lit(float(threshold)))


def alert_messages(valid: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One alert text per high-value row; re-sent orders alert again."""
    return high_value_orders(valid, threshold).withColumn("message", alert_message("order_id", "total"))


def live_orders(valid: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Keyed upsert: per order_id the status and total of its latest valid row.

    ``max_by`` over an arrival struct is combined map-side, so the shuffle carries
    at most one candidate per order and task.
    """
    rank = F.struct(*[F.col(c) for c in arrival])
    item = F.struct("status", "total")
    return (
        valid.groupBy("order_id")
        .agg(F.max_by(item, rank).alias("_item"))
        .select("order_id", F.col("_item.status").alias("status"), F.col("_item.total").alias("total"))
    )


def update_live_view(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply per-order latest items over the stored view; nothing is deleted."""
    old = current.select("order_id", F.col("status").alias("_old_status"), F.col("total").alias("_old_total"))
    new = latest.select("order_id", F.lit(True).alias("_has_new"), "status", "total")
    joined = old.join(new, "order_id", "full_outer")
    has_new = F.coalesce(F.col("_has_new"), F.lit(False))
    return joined.select(
        "order_id",
        F.when(has_new, F.col("status")).otherwise(F.col("_old_status")).alias("status"),
        F.when(has_new, F.col("total")).otherwise(F.col("_old_total")).alias("total"),
    )


def live_changes(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Items the new rows insert or change relative to the stored view."""
    old = current.select("order_id", F.lit(True).alias("_stored"), F.col("status").alias("old_status"), F.col("total").alias("old_total"))
    joined = latest.join(old, "order_id", "left")
    is_new = F.col("_stored").isNull()
    changed = ~F.col("status").eqNullSafe(F.col("old_status")) | ~F.col("total").eqNullSafe(F.col("old_total"))
    change = F.when(is_new, F.lit("insert")).when(changed, F.lit("update"))
    return (
        joined.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("order_id", "change", "status", "total", "old_status", "old_total")
    )


def alert_rate_by_day(valid: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per landing day, valid live rows and how many of them alerted."""
    return valid.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.col("amount") > F.lit(float(threshold))).cast("long").alias("alerts"),
    )


def hot_cold_disagreement(rows: DataFrame, csv_blank_is_missing: bool = True) -> DataFrame:
    """Rows kept by only one path, or by both with different totals (NaN equals NaN).

    Row-level expressions only: no join back to the input, so repeated rows stay
    repeated exactly as often as they occur.
    """
    from orderlake.operators.cleaning import cold_total

    amounts = coerce_amounts(rows, csv_blank_is_missing)
    hot_kept = ~missing("order_id", csv_blank_is_missing) & ~_malformed()
    hot_total = F.when(hot_kept, F.col("quantity_amount") * F.col("unit_price_amount"))
    cold_kept = F.col("order_id").isNotNull() & F.col("product").isNotNull()
    out = amounts.select(
        "file_id",
        "row_index",
        "order_id",
        hot_kept.alias("hot_kept"),
        cold_kept.alias("cold_kept"),
        hot_total.alias("hot_total"),
        cold_total().alias("cold_total"),
    )
    differs = (F.col("hot_kept") != F.col("cold_kept")) | (
        F.col("hot_kept") & ~F.col("hot_total").eqNullSafe(F.col("cold_total"))
    )
    return out.where(differs)
