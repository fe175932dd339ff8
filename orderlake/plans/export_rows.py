"""Cold-path jobs over the decoded export rows: cleaning steps, reconciliation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, history, reports
from orderlake.sources.tables import read_table
from orderlake.storage import add_run, scratch_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_rows")


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its parsed order date and the 1970-defaulted clean date."""
    rows = _rows(spark, data_dir).select("file_id", "row_index", "order_date")
    return cleaning.with_parsed_dates(rows)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with null category and status replaced by 'Unknown'."""
    rows = _rows(spark, data_dir).select("file_id", "row_index", "category", "status")
    return cleaning.fill_unknown(rows)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that carry both an order id and a product."""
    rows = _rows(spark, data_dir).select("file_id", "row_index", "order_id", "product")
    return cleaning.drop_incomplete(rows)


def rejected_rows(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Rows the cleaning drops, with the reason, written to a quarantine table."""
    rows = _rows(spark, data_dir).select("file_id", "row_index", "order_id", "product", "order_date")
    rejected = cleaning.rejected_rows(rows).select(
        "file_id", "row_index", "reason", "order_id", "product", "order_date"
    )
    return add_run(rejected, quarantine_root or scratch_path(spark, "rejected_rows"))


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival (ingest_date, file_id, row_index) of each order's surviving row."""
    return cleaning.dedupe_orders(_rows(spark, data_dir))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows from export rows: cast, parse dates, fill, drop, keep the latest copy."""
    return cleaning.reconcile_text_rows(_rows(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read and records kept by one cleaning run."""
    rows = _rows(spark, data_dir)
    return cleaning.reconcile_counts(rows, cleaning.reconcile_text_rows(rows))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source format and recognised date format."""
    return cleaning.date_format_profile(_rows(spark, data_dir))


def order_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per whole-day lag between order date and landing day."""
    return cleaning.order_ingest_lag(_rows(spark, data_dir))


def cross_format_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose complete rows arrive in two or more file formats."""
    return cleaning.cross_format_duplicates(_rows(spark, data_dir))


def revenue_by_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue over the reconciled export rows, in date order."""
    return reports.revenue_timeline(reports.revenue_by_day(reconcile_rows(spark, data_dir)))


def revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue as it stood at each month's end, before later copies of orders landed."""
    return history.revenue_as_of(_rows(spark, data_dir))


def revenue_by_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category over the reconciled export rows."""
    return reports.revenue_by_category(reconcile_rows(spark, data_dir))


def hot_cold_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the live path and the cleaning path treat differently."""
    from orderlake.operators import live

    return live.hot_cold_disagreement(_rows(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above;
# the tests compare each job with its statement. Dates are read only when the whole
# text has the shape of the format, as the jobs do.
_PARSED_DATE_SQL = """COALESCE(
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(order_date, '%d/%m/%Y')::DATE END,
    CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(order_date, '%m/%d/%Y')::DATE END)"""

PARSE_ORDER_DATE_SQL = f"""
SELECT file_id, row_index, order_date, {_PARSED_DATE_SQL} AS order_date_parsed,
       COALESCE({_PARSED_DATE_SQL}, DATE '1970-01-01') AS order_date_clean
FROM export_rows
"""

FILL_UNKNOWN_SQL = """
SELECT file_id, row_index, COALESCE(category, 'Unknown') AS category, COALESCE(status, 'Unknown') AS status
FROM export_rows
"""

DROP_INCOMPLETE_SQL = """
SELECT file_id, row_index, order_id, product FROM export_rows
WHERE order_id IS NOT NULL AND product IS NOT NULL
"""

REJECTED_ROWS_SQL = """
SELECT file_id, row_index,
       CASE WHEN order_id IS NULL THEN 'missing_order_id' ELSE 'missing_product' END AS reason,
       order_id, product, order_date
FROM export_rows WHERE order_id IS NULL OR product IS NULL
"""

DEDUPE_ORDERS_SQL = """
SELECT order_id, ingest_date, file_id, row_index FROM export_rows
WHERE order_id IS NOT NULL AND product IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC, file_id DESC, row_index DESC) = 1
"""

RECONCILE_ROWS_SQL = f"""
SELECT order_id, customer_id, product, COALESCE(category, 'Unknown') AS category,
       CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(unit_price AS DOUBLE)
            WHEN unit_price = 'NaN' THEN 'NaN'::DOUBLE END AS unit_price,
       order_date, COALESCE(status, 'Unknown') AS status,
       COALESCE({_PARSED_DATE_SQL}, DATE '1970-01-01') AS order_date_clean
FROM export_rows
WHERE order_id IS NOT NULL AND product IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC, file_id DESC, row_index DESC) = 1
"""

RECONCILE_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM export_rows)::BIGINT AS records_read,
       (SELECT COUNT(*) FROM ({RECONCILE_ROWS_SQL}))::BIGINT AS records_kept
"""

DATE_FORMAT_PROFILE_SQL = """
SELECT ext,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
            WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy'
            ELSE 'default' END AS date_format,
       COUNT(*)::BIGINT AS rows
FROM export_rows GROUP BY ALL
"""

ORDER_INGEST_LAG_SQL = f"""
SELECT (ingest_date - {_PARSED_DATE_SQL})::INTEGER AS lag_days, COUNT(*)::BIGINT AS rows
FROM export_rows WHERE {_PARSED_DATE_SQL} IS NOT NULL GROUP BY ALL
"""

CROSS_FORMAT_DUPLICATES_SQL = """
SELECT order_id, COUNT(DISTINCT ext)::INTEGER AS n_formats, COUNT(*)::BIGINT AS n_rows
FROM export_rows WHERE order_id IS NOT NULL AND product IS NOT NULL
GROUP BY order_id HAVING COUNT(DISTINCT ext) >= 2
"""

REVENUE_BY_DAY_ROWS_SQL = f"""
SELECT order_date_clean, SUM(quantity * unit_price) AS revenue
FROM ({RECONCILE_ROWS_SQL}) GROUP BY order_date_clean ORDER BY order_date_clean
"""

REVENUE_BY_CATEGORY_ROWS_SQL = f"""
SELECT category, SUM(quantity * unit_price) AS revenue
FROM ({RECONCILE_ROWS_SQL}) GROUP BY category
"""


def _hot_cold_sql() -> str:
    from orderlake.plans.live_view import _bad_sql, _hot_amount_sql

    cold_quantity = "CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END"
    cold_price = (
        "CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(unit_price AS DOUBLE) "
        "WHEN unit_price = 'NaN' THEN 'NaN'::DOUBLE END"
    )
    return f"""
WITH amounts AS (
    SELECT file_id, row_index, order_id,
           NOT (order_id IS NULL OR (ext = 'csv' AND order_id = '')) AS keyed,
           {_hot_amount_sql('quantity')} AS qa, {_hot_amount_sql('unit_price')} AS pa,
           ({cold_quantity}) * ({cold_price}) AS cold_total,
           order_id IS NOT NULL AND product IS NOT NULL AS cold_kept
    FROM export_rows
),
flagged AS (
    SELECT *, keyed AND NOT {_bad_sql('qa')} AND NOT {_bad_sql('pa')} AS hot_kept FROM amounts
)
SELECT file_id, row_index, order_id, hot_kept, cold_kept,
       CASE WHEN hot_kept THEN qa * pa END AS hot_total, cold_total
FROM flagged
WHERE hot_kept <> cold_kept
   OR (hot_kept AND cold_kept AND (CASE WHEN hot_kept THEN qa * pa END) IS DISTINCT FROM cold_total)
"""


HOT_COLD_DISAGREEMENT_SQL = _hot_cold_sql()
