"""Dashboard reports and audits over the published gold orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import reports
from orderlake.sources.tables import read_table


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gold_orders")


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cleaned order date, ascending."""
    return reports.revenue_timeline(reports.revenue_by_day(_gold(spark, data_dir)))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category."""
    return reports.revenue_by_category(_gold(spark, data_dir))


def revenue_by_day_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cleaned order date and category."""
    return reports.revenue_by_day_category(_gold(spark, data_dir))


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and revenue per customer."""
    return reports.revenue_by_customer(_gold(spark, data_dir))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and revenue per status."""
    return reports.orders_by_status(_gold(spark, data_dir))


def gold_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders stored more than once, exact repeats told from differing versions."""
    return reports.gold_duplicate_orders(_gold(spark, data_dir))


def approx_distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and estimated distinct customers per day."""
    return reports.approx_distinct_customers_by_day(_gold(spark, data_dir))


def approx_distinct_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and estimated distinct orders per day."""
    return reports.approx_distinct_orders_by_day(_gold(spark, data_dir))


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of line totals per category."""
    return reports.approx_line_total_quantiles(_gold(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers order again in later months."""
    return reports.customer_retention(_gold(spark, data_dir))


def live_gold_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose live total matches no rounded line total in gold."""
    return reports.live_gold_mismatch(read_table(spark, data_dir, "live_items"), _gold(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) for the reports above;
# the tests compare each report with its statement.
REVENUE_BY_DAY_SQL = """
SELECT order_date_clean, SUM(quantity * unit_price) AS revenue
FROM gold_orders GROUP BY order_date_clean ORDER BY order_date_clean
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT category, SUM(quantity * unit_price) AS revenue
FROM gold_orders GROUP BY category
"""

REVENUE_BY_DAY_CATEGORY_SQL = """
SELECT order_date_clean, category, SUM(quantity * unit_price) AS revenue
FROM gold_orders GROUP BY order_date_clean, category
"""

REVENUE_BY_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*)::BIGINT AS rows, SUM(quantity * unit_price) AS revenue
FROM gold_orders GROUP BY customer_id
"""

ORDERS_BY_STATUS_SQL = """
SELECT status, COUNT(*)::BIGINT AS rows, SUM(quantity * unit_price) AS revenue
FROM gold_orders GROUP BY status
"""

GOLD_DUPLICATE_ORDERS_SQL = """
WITH versions AS (
    SELECT order_id, customer_id, product, category, quantity, unit_price, order_date, status,
           order_date_clean, COUNT(*) AS n
    FROM gold_orders
    GROUP BY ALL
)
SELECT order_id, SUM(n)::BIGINT AS n_rows, COUNT(*)::BIGINT AS n_versions
FROM versions GROUP BY order_id HAVING SUM(n) >= 2
"""

CUSTOMER_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date_clean)::DATE AS month
    FROM gold_orders WHERE customer_id IS NOT NULL AND order_date_clean <> DATE '1970-01-01'
), firsts AS (SELECT customer_id, MIN(month) AS cohort FROM months GROUP BY customer_id)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later,
       (SELECT COUNT(*) FROM firsts f WHERE f.cohort = o.cohort)::BIGINT AS customers, COUNT(*)::BIGINT AS active
FROM months JOIN firsts o USING (customer_id) GROUP BY cohort, month
"""

LIVE_GOLD_MISMATCH_SQL = """
WITH totals AS (
    SELECT order_id,
           CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
                THEN round_even(quantity * unit_price, 2)::DECIMAL(38, 2) END AS line_total
    FROM gold_orders
)
SELECT l.order_id, l.total AS live_total, COUNT(*)::BIGINT AS gold_rows
FROM live_items l JOIN totals t ON l.order_id = t.order_id
GROUP BY l.order_id, l.total
HAVING NOT COALESCE(bool_or(t.line_total = l.total), false)
"""
