"""Parse numeric values from CSV text.

Spark's casts accept formats that a flow meter never writes (``1d``, ``0x1p3``, ``inf``), so text is
validated against a regex before casting. Invalid input returns null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide, when

NUMBER_PATTERN = (
    r"(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)"
)
_NUMBER_FIELD_PATTERN = rf"^ *+{NUMBER_PATTERN} *+\z"
_INTEGER_FIELD_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"

# Column types from the narrowest to the widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

_LARGEST_EXACT_DOUBLE = 2.0**53
_DECIMAL_TYPE = "decimal(37, 22)"
_DECIMAL_UNDERFLOW_THRESHOLD = 1e-23


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_FIELD_PATTERN)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    return when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or overflows 64 bits."""
    return when(text.rlike(_INTEGER_FIELD_PATTERN), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Like :func:`parse_integer`, but also accept integers in float notation (``1.17E+08``)."""
    number = parse_number(text)
    is_exact_integer = (F.abs(number) < _LARGEST_EXACT_DOUBLE) & (
        number == rint(number)
    )
    return coalesce(
        parse_integer(text), when(is_exact_integer, number.try_cast("bigint"))
    )


def type_rank(text: Column) -> Column:
    """Return the :data:`TYPE_WIDENING_ORDER` index of the narrowest type for a non-empty field."""
    int_value = parse_integer(text)
    return (
        when(int_value.between(-(2**31), 2**31 - 1), 0)
        .when(int_value.isNotNull(), 1)
        .when(is_number(text), 2)
        .when(text != "", 3)
    )


def as_written(text: Column) -> Column:
    """Parse a finite number as a decimal to avoid floating-point error when rounding.

    Returns null for magnitudes of 10^15 or more, where a double cannot represent hundredths.
    """
    underflows = F.abs(text.try_cast("double")) < _DECIMAL_UNDERFLOW_THRESHOLD
    return when(underflows, lit("0")).otherwise(text).try_cast(_DECIMAL_TYPE)


def percent(count_col: str, total_col: str) -> Column:
    return try_divide(col(count_col) * 100.0, total_col)


def rounded_percent(count_col: str, total_col: str) -> Column:
    """Compute an exact percentage from two counts and round it half-even to two decimal places."""
    hundredths = f"(10000 * {count_col} DIV {total_col})"
    twice_remainder = f"2 * (10000 * {count_col} % {total_col})"
    return expr(
        f"({hundredths} + int({twice_remainder} + {hundredths} % 2 > {total_col})) / 100D"
    )
