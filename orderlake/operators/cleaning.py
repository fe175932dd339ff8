"""Cold-path cleaning: cast, parse dates, fill, drop incomplete rows, deduplicate.

Input is a table of order rows whose eight fields are text (decoded export rows) or
already typed (file scans). Arrival order is data, given as a list of columns that
rank copies of one order; the greatest wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    cold_price,
    cold_quantity,
    date_format_label,
    default_order_date,
    parse_order_date,
)
from orderlake.schema import (
    FILL_FIELDS,
    FILL_VALUE,
    GOLD_COLUMNS,
    ORDER_FIELDS,
    REQUIRED_FIELDS,
)

# Arrival order of decoded export rows.
EXPORT_ARRIVAL = ("ingest_date", "file_id", "row_index")
# Arrival order of rows decoded from mail.
MAIL_ARRIVAL = ("uid", "part_index", "row_index")


def with_parsed_dates(df: DataFrame, source: str = "order_date") -> DataFrame:
    """Add order_date_parsed and order_date_clean (never null)."""
    parsed = parse_order_date(source)
    return df.withColumn("order_date_parsed", parsed).withColumn(
        "order_date_clean", default_order_date("order_date_parsed")
    )


def fill_unknown(df: DataFrame, fields: Sequence[str] = FILL_FIELDS, value: str = FILL_VALUE) -> DataFrame:
    """Null category and status become 'Unknown'; empty strings stay."""
    return df.na.fill(value, list(fields))


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows whose order_id and product are both present (empty counts as present).

    Written as plain not-null predicates, which reach the Parquet scan as pushed
    filters (``na.drop`` plans as an expression the scan cannot use)."""
    keep = F.lit(True)
    for name in required:
        keep = keep & F.col(name).isNotNull()
    return df.where(keep)


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows the cleaning drops, with reason 'missing_order_id' or 'missing_product'."""
    reason = F.when(F.col("order_id").isNull(), F.lit("missing_order_id")).otherwise(
        F.lit("missing_product")
    )
    return df.where(F.col("order_id").isNull() | F.col("product").isNull()).withColumn("reason", reason)


def cast_order_text(df: DataFrame) -> DataFrame:
    """Cold-path casts of text cells: strict int quantity, decimal-numeral price."""
    return df.withColumn("quantity", cold_quantity("quantity")).withColumn(
        "unit_price", cold_price("unit_price")
    )


def latest_per_order(df: DataFrame, arrival: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per order_id: the one with the greatest arrival.

    An aggregate rather than a window: ``max_by`` is combined map-side, so each
    task ships at most one row per order to the shuffle, and a heavily repeated
    order never gathers its copies in one place.
    """
    rank = F.struct(*[F.col(c) for c in arrival])
    item = F.struct(*[F.col(c) for c in carry])
    return (
        df.groupBy("order_id")
        .agg(F.max_by(item, rank).alias("_item"))
        .select("order_id", *[F.col("_item")[c].alias(c) for c in carry])
    )


def clean_orders(df: DataFrame) -> DataFrame:
    """Typed order rows -> cleaned rows with order_date_clean, before deduplication."""
    out = with_parsed_dates(df).drop("order_date_parsed")
    out = fill_unknown(out)
    return drop_incomplete(out)


def reconcile_text_rows(df: DataFrame, arrival: Sequence[str] = EXPORT_ARRIVAL) -> DataFrame:
    """Text order rows -> gold rows: one per order_id, the latest complete arrival."""
    typed = cast_order_text(df.select(*ORDER_FIELDS, *arrival))
    cleaned = clean_orders(typed)
    carry = [c for c in GOLD_COLUMNS if c != "order_id"]
    return latest_per_order(cleaned, arrival, carry).select(*GOLD_COLUMNS)


def dedupe_orders(df: DataFrame, arrival: Sequence[str] = EXPORT_ARRIVAL) -> DataFrame:
    """The surviving arrival of each complete order."""
    complete = drop_incomplete(df.select("order_id", "product", *arrival))
    return latest_per_order(complete, arrival, list(arrival))


def reconcile_counts(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """records_read and records_kept of one cleaning run, 0 on empty input."""
    read = rows.select(F.lit(1).alias("_read"), F.lit(0).alias("_kept"))
    kept_n = kept.select(F.lit(0).alias("_read"), F.lit(1).alias("_kept"))
    return read.unionByName(kept_n).agg(
        F.coalesce(F.sum("_read"), F.lit(0)).cast("long").alias("records_read"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("records_kept"),
    )


def date_format_profile(rows: DataFrame) -> DataFrame:
    """Rows per (ext, recognised date format), the 1970 default included."""
    return (
        rows.select("ext", date_format_label("order_date").alias("date_format"))
        .groupBy("ext", "date_format")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def order_ingest_lag(rows: DataFrame) -> DataFrame:
    """Rows per whole-day lag between the parsed order date and the landing day."""
    parsed = parse_order_date("order_date")
    return (
        rows.select(F.datediff("ingest_date", parsed).cast("int").alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def cross_format_duplicates(rows: DataFrame) -> DataFrame:
    """Complete orders whose rows come in at least two file formats.

    Partial counts per (order_id, ext) first, so that each order reaches the final
    aggregate as at most three small rows.
    """
    per_format = (
        drop_incomplete(rows.select("order_id", "product", "ext"))
        .groupBy("order_id", "ext")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_format.groupBy("order_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_formats"), F.sum("n").alias("n_rows"))
        .where(F.col("n_formats") >= 2)
    )


def cold_total() -> Column:
    """The cold path's line total of a text row, computed whether or not it is kept."""
    return cold_quantity("quantity").cast("double") * cold_price("unit_price")
