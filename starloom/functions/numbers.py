"""Expressions that parse and round numbers, returning null for invalid or out-of-range values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_plain_decimal_sql(text: str) -> str:
    """Match an optional minus sign, digits and an optional fraction; no exponent or spaces."""
    return rf"({text} RLIKE r'^-?[0-9]+(\.[0-9]+)?\z')"


def parse_digits_sql(text: str) -> str:
    """Parse 1-18 ASCII digits as a bigint; return null for any other string."""
    return rf"IF({text} RLIKE r'^[0-9]{{1,18}}\z', try_cast({text} AS BIGINT), NULL)"


def parse_digits(text: str) -> Column:
    """Parse 1-18 ASCII digits as a bigint; return null for any other string."""
    return F.expr(parse_digits_sql(text))


def round_to_bigint_sql(number: str) -> str:
    """Round a double half away from zero to a bigint; null beyond 18 digits and for NaN."""
    # Twice the fraction truncates to +1 or -1 exactly when its magnitude is at least 0.5.
    # Unlike round(), this avoids allocating a BigDecimal per row.
    integer_part = f"try_cast({number} AS BIGINT)"
    return f"IF(abs({number}) < 1e18, {integer_part} + try_cast(({number} - {integer_part}) * 2 AS BIGINT), NULL)"


def nearest_whole(number: str) -> Column:
    """Round a double half away from zero to a bigint; null beyond 18 digits and for NaN."""
    return F.expr(round_to_bigint_sql(number))
