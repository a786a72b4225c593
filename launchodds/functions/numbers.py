"""Strict number and date parsing, and safe division helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, expr, lit, rint, try_divide, when

_INTEGER = r"\A-?\d+\z"
_DECIMAL = r"\A-?(?:\d++\.?\d*+|\.\d++)\z"
_SCIENTIFIC = r"\A\s*+[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?\s*+\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; return null for other input or on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal point as a double; return null for other input."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_scientific(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null for other input, including ``NaN``."""
    return when(text.rlike(_SCIENTIFIC), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``True`` and ``False`` as booleans; return null for other input."""
    return when(text.isin("True", "False"), text == "True")


def parse_iso_date(column: str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null for other input."""
    return expr(f"if({column} RLIKE r'{_ISO_DATE}', try_cast({column} AS date), NULL)")


def null_as_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return null_as_zero(try_divide(numerator, denominator))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    return try_divide(100.0 * numerator, denominator)


def quantize_for_ranking(value: Column) -> Column:
    """Scale the value by 1e9 and round it, so floating-point noise doesn't affect rankings."""
    return rint(value * 1e9)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
