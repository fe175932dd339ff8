"""What orders and revenue looked like earlier, and repair of ids an older writer changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions import line_total
from orderlake.operators import cleaning
from orderlake.operators.cleaning import EXPORT_ARRIVAL
from orderlake.schema import LIVE_STATUS_DEFAULT, ORDER_FIELDS

# A whole number that was stored as a float, such as '123.0'.
FLOAT_LIKE_ID = r"^(0|[1-9][0-9]*)\.0\z"
# Texts that an older writer stored for a missing status.
NULL_STATUS_TEXTS = ("nan", "None")


def order_history(valid: DataFrame, arrival: Sequence[str] = EXPORT_ARRIVAL) -> DataFrame:
    """Versions of each order's status and total, with the landing days they held for.

    Rows that change nothing are dropped within each landing day first. An order that is
    re-sent very often is so spread over its days, and only its changes meet in one task."""
    state = F.struct("status", "total")

    def changes(rows: DataFrame, *keys: str) -> DataFrame:
        before = F.lag(state).over(Window.partitionBy(*keys).orderBy(*arrival, "status", "total"))
        return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(state)).drop("_before")

    daily = changes(valid.select("order_id", "status", "total", *arrival), "order_id", "ingest_date")
    versions = Window.partitionBy("order_id").orderBy(*arrival, "status", "total")
    return changes(daily, "order_id").select(
        "order_id",
        F.row_number().over(versions).alias("version"),
        "status",
        "total",
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(versions).alias("valid_to"),
    )


def revenue_as_of(rows: DataFrame, arrival: Sequence[str] = EXPORT_ARRIVAL) -> DataFrame:
    """Revenue per order date as it stood at the end of each month in which rows landed.

    Each order's copy holds from the month it landed until a later month replaces it. Copies
    are summed per order date and span of months before the spans are laid out by month, so
    what is laid out grows with the calendar and not with the orders."""
    landed = rows.where(F.col("ingest_date").isNotNull())
    month = F.trunc("ingest_date", "month")
    months = landed.select(month.alias("month")).distinct()
    last = months.agg(F.max("month")).first()[0]
    cleaned = cleaning.clean_orders(cleaning.cast_order_text(landed.select(*ORDER_FIELDS, *arrival)))
    copy = F.struct("order_date_clean", line_total().alias("term"))
    copies = cleaned.groupBy("order_id", month.alias("since")).agg(F.max_by(copy, F.struct(*arrival)).alias("copy"))
    replaced = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    until = F.coalesce(F.add_months(replaced, -1), F.lit(last).cast("date"))
    spans = (
        copies.select("since", until.alias("until"), "copy.*")
        .groupBy("order_date_clean", "since", "until").agg(F.sum("term").alias("revenue"))
    )
    by_month = spans.withColumn("month", F.explode(F.expr("sequence(since, until, interval 1 month)")))
    return (
        by_month.join(months, "month", "left_semi")
        .groupBy(F.last_day("month").alias("as_of"), "order_date_clean").agg(F.sum("revenue").alias("revenue"))
    )


def repair_live_items(items: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Every live item with its repaired order_id and status, its stored_order_id, and whether it is ``dropped``.

    An id like '123.0' becomes the one digit text among ``known_ids`` (order_id) of the same
    value, leading zeros included; it stays as it is if there is none, or more than one. If
    that id has an item of its own, the older item is dropped."""
    number = lambda text: F.regexp_replace(text, r"^0+(?=[0-9])", "")
    texts = (
        known_ids.where(F.col("order_id").rlike(r"^[0-9]+\z")).groupBy(number("order_id").alias("number"))
        .agg(F.min("order_id").alias("known"), F.max("order_id").alias("other")).where("known = other").drop("other")
    )
    one = items.groupBy("order_id").agg(F.max(F.struct("status", "total")).alias("item")).select("order_id", "item.*")
    legacy = F.when(F.col("order_id").rlike(FLOAT_LIKE_ID), F.regexp_replace("order_id", r"\.0\z", ""))
    matched = one.withColumn("number", legacy).join(texts, "number", "left")
    taken = one.select(F.col("order_id").alias("known"), F.lit(True).alias("taken"))
    status = F.when(F.col("status").isin(*NULL_STATUS_TEXTS), F.lit(LIVE_STATUS_DEFAULT)).otherwise(F.col("status"))
    return matched.join(taken, "known", "left").select(
        F.coalesce("known", "order_id").alias("order_id"),
        F.col("order_id").alias("stored_order_id"),
        status.alias("status"),
        "total",
        F.coalesce("taken", F.lit(False)).alias("dropped"),
    )
