"""Schemas and business constants shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of an order export, in the order a CSV export lists them.
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "product",
    "category",
    "quantity",
    "unit_price",
    "order_date",
    "status",
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# Every field as text, for readers that cast on their own terms.
ORDER_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ORDER_FIELDS])

GOLD_COLUMNS = ORDER_FIELDS + ("order_date_clean",)

# Columns of the catalog table: the gold files without the raw order_date text.
GOLD_TABLE_COLUMNS = (
    "order_id",
    "customer_id",
    "product",
    "category",
    "quantity",
    "unit_price",
    "status",
    "order_date_clean",
)

# Accepted order-date formats, tried in this order (day first when ambiguous).
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
DEFAULT_ORDER_DATE = "1970-01-01"

# Fields the cold path requires; rows missing either are dropped.
REQUIRED_FIELDS = ("order_id", "product")
FILL_FIELDS = ("category", "status")
FILL_VALUE = "Unknown"

# Status of a live item whose export carries none.
LIVE_STATUS_DEFAULT = "unknown"

# Attachment extensions the parser accepts.
SUPPORTED_EXTENSIONS = ("csv", "json", "parquet")

# Alert threshold on the unrounded line total.
ALERT_THRESHOLD = 1000.0

LIVE_TOTAL_TYPE = T.DecimalType(38, 2)

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total", LIVE_TOTAL_TYPE),
    ]
)

# Rows decoded from one attachment: arrival, the eight fields as text, the file's
# column names and the decode error of a failed file.
DECODED_ROW_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("part_index", T.IntegerType()),
        T.StructField("row_index", T.LongType()),
        *[T.StructField(f, T.StringType()) for f in ORDER_FIELDS],
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)
