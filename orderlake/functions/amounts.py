"""Amount casts of the two paths, line totals, rounding and the alert text.

The cold (cleaning) path is strict: an integer quantity and a plain decimal price.
The hot (live view) path reads both amounts as floating point, fractions allowed,
and treats a column the file does not have as zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schema import LIVE_TOTAL_TYPE

_INT_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Floating-point text of the hot path: sign, digits, fraction and exponent.
_FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN_TEXT = r"^(?i)[+-]?nan\z"
_POS_INF_TEXT = r"^(?i)\+?inf(inity)?\z"
_NEG_INF_TEXT = r"^(?i)-inf(inity)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cold_quantity(c: Column | str) -> Column:
    """Text to int: an optional '-' and digits within 32 bits, else null."""
    text = _col(c)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def cold_price(c: Column | str, specials: tuple[tuple[str, float], ...] = (("NaN", float("nan")),)) -> Column:
    """Text to double: a decimal numeral or one of the exact special spellings, else null."""
    text = _col(c)
    expr = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    for spelling, value in specials:
        expr = expr.when(text == F.lit(spelling), F.lit(value).cast("double"))
    return expr


def hot_amount(cell: Column | str, present: Column, missing: Column) -> Column:
    """Hot-path amount: 0.0 when the column is absent, null when the cell is missing
    or not a number, else the value with NaN and infinities allowed."""
    text = _col(cell)
    number = (
        F.when(text.rlike(_FLOAT_TEXT), text.try_cast("double"))
        .when(text.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
    )
    return F.when(~present, F.lit(0.0)).when(missing, F.lit(None).cast("double")).otherwise(number)


def is_bad_amount(c: Column | str) -> Column:
    """Null, NaN or infinite."""
    x = _col(c)
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price in floating point; null when either is null."""
    return _col(quantity).cast("double") * _col(unit_price).cast("double")


def round_total(amount: Column | str) -> Column:
    """Round to cents, half to even, as decimal(38,2)."""
    return F.bround(_col(amount), 2).try_cast(LIVE_TOTAL_TYPE)


def alert_message(order_id: Column | str, total: Column | str) -> Column:
    """'High-value order <id>: $<total>' with two decimals and no thousands separator."""
    return F.concat(
        F.lit("High-value order "),
        _col(order_id),
        F.lit(": $"),
        _col(total).cast("decimal(38,2)").cast("string"),
    )
