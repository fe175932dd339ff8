"""Revenue reports and gold audits.

Revenue is quantity times unit price in floating point, summed per group: null
terms add nothing, an all-null group gives null and a NaN term gives NaN, which is
what Spark's ``sum`` does. Cancelled orders count; there is no tax or currency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.functions import line_total, round_total
from orderlake.schema import DEFAULT_ORDER_DATE, GOLD_COLUMNS


def _revenue():
    return F.sum(line_total()).alias("revenue")


def revenue_by_day(gold: DataFrame) -> DataFrame:
    """Revenue per order_date_clean, the 1970-01-01 bucket included."""
    return gold.groupBy("order_date_clean").agg(_revenue())


def revenue_timeline(daily: DataFrame) -> DataFrame:
    """Daily revenue in ascending date order; missing days are not filled in."""
    return daily.orderBy("order_date_clean")


def revenue_by_category(gold: DataFrame) -> DataFrame:
    """Revenue per exact category text."""
    return gold.groupBy("category").agg(_revenue())


def revenue_by_day_category(gold: DataFrame) -> DataFrame:
    """Revenue per (order_date_clean, category)."""
    return gold.groupBy("order_date_clean", "category").agg(_revenue())


def revenue_by_customer(gold: DataFrame) -> DataFrame:
    """Stored rows and revenue per customer; null customers form one group."""
    return gold.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"), _revenue())


def orders_by_status(gold: DataFrame) -> DataFrame:
    """Stored rows and revenue per exact status text, so revenue held by cancelled,
    legacy (``nan``, ``None``) and ``Unknown`` statuses is visible; the partial
    aggregate is combined map-side, so a dominant status costs one row per task."""
    return gold.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), _revenue())


def gold_duplicate_orders(gold: DataFrame) -> DataFrame:
    """Orders stored more than once, with their number of distinct versions.

    Two aggregations instead of a distinct count: the first collapses exact repeats
    map-side (grouping treats nulls as equal and normalises NaN), the second sees
    one row per version.
    """
    versions = gold.groupBy(*GOLD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("order_id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def _distinct_estimate(column: str, lg_k: int) -> Column:
    """A DataSketches HLL estimate of distinct non-null values.

    Small sets stay in the sketch's exact coupon list, so a day with a dozen
    customers is counted as a dozen; large sets have a relative standard error of
    about 1.04 / sqrt(2 ** lg_k) (0.8% at the default). Sketches merge map-side, so
    a hot customer or order costs no more than any other."""
    sketched = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0))
    blank = F.coalesce(F.max((F.col(column) == "").cast("int")), F.lit(0))  # sketches pass over empty text
    return (sketched + blank).cast("double")


def approx_distinct_customers_by_day(gold: DataFrame, lg_k: int = 14) -> DataFrame:
    """Stored rows and an estimate of distinct customers per day."""
    return gold.groupBy("order_date_clean").agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_estimate("customer_id", lg_k).alias("customers_est"),
    )


def approx_distinct_orders_by_day(gold: DataFrame, lg_k: int = 14) -> DataFrame:
    """Stored rows and an estimate of distinct orders per day."""
    return gold.groupBy("order_date_clean").agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_estimate("order_id", lg_k).alias("orders_est"),
    )


def approx_line_total_quantiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of line totals per category (rank error 1/accuracy)."""
    lt = line_total()
    usable = gold.where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    ).select("category", lt.alias("line_total"))
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    return (
        usable.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def customer_retention(gold: DataFrame) -> DataFrame:
    """Per month of first orders and number of months later, how many of its customers order.

    A customer's orders shrink to their distinct months before any shuffle, so a customer
    with very many orders is one small row. Rows without a customer or with the default date
    of unreadable ones are left out.
    """
    dated = gold.where(F.col("customer_id").isNotNull() & (F.col("order_date_clean") != F.lit(DEFAULT_ORDER_DATE).cast("date")))
    number = F.year("order_date_clean") * 12 + F.month("order_date_clean") - 1
    months = dated.groupBy("customer_id").agg(F.collect_set(number).alias("months"))
    each = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = each.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("first"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return active.select(cohort.alias("cohort"), "months_later", size.alias("customers"), "active")


def live_gold_mismatch(live: DataFrame, gold: DataFrame) -> DataFrame:
    """Orders in both outputs whose live total equals no rounded gold line total."""
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    gold_totals = gold.select(
        "order_id", F.when(usable, round_total(line_total())).alias("line_total")
    )
    per_order = (
        live.select("order_id", F.col("total").alias("live_total"))
        .join(gold_totals, "order_id")
        .groupBy("order_id", "live_total")
        .agg(
            F.count(F.lit(1)).alias("gold_rows"),
            F.max(F.coalesce(F.col("line_total") == F.col("live_total"), F.lit(False))).alias("_matched"),
        )
    )
    return per_order.where(~F.col("_matched")).select("order_id", "live_total", "gold_rows")
