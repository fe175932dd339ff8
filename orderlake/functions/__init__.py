"""Column expressions: all run inside the JVM, none needs a Python UDF."""

from orderlake.functions.amounts import (
    alert_message,
    cold_price,
    cold_quantity,
    hot_amount,
    is_bad_amount,
    line_total,
    round_total,
)
from orderlake.functions.dates import (
    date_format_label,
    default_order_date,
    parse_order_date,
)
from orderlake.functions.keys import (
    file_extension,
    raw_key,
    silver_key,
    url_decode,
)

__all__ = [
    "alert_message",
    "cold_price",
    "cold_quantity",
    "date_format_label",
    "default_order_date",
    "file_extension",
    "hot_amount",
    "is_bad_amount",
    "line_total",
    "parse_order_date",
    "raw_key",
    "round_total",
    "silver_key",
    "url_decode",
]
