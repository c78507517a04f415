"""Row-level expressions over all feature columns.

They are built as SQL strings so that each takes a single JVM call, regardless of column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, expr, get

from flowwarden.functions.binding import evaluate_once
from flowwarden.schema import FEATURE_COLUMNS, Field, quoted


def feature_array(feature_cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Combine ``feature_cols`` into an array of doubles, for use in a ``select``."""
    values = ", ".join(f"double({quoted(name)})" for name in feature_cols)
    return evaluate_once(expr(f"array({values})")).alias("features")


def is_complete(array_col: str = "features") -> Column:
    """Check that a feature array contains no nulls or NaNs.

    ``array_contains`` returns true for a NaN and null for a null, so only false means complete.
    """
    return expr(f"array_contains({array_col}, double('NaN')) <=> false")


def is_all_finite(array_col: str = "features") -> Column:
    is_bounded = (array_min(array_col) > float("-inf")) & (
        array_max(array_col) < float("inf")
    )
    return is_complete(array_col) & is_bounded


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up a name in a constant list by its 0-based index."""
    return get(string_array(names), index)


def string_array(values: Sequence[str]) -> Column:
    """Build an array of string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return expr("array(" + ", ".join(f"'{value}'" for value in escaped) + ")")


def fingerprint(fields: Sequence[Field]) -> Column:
    """Compute a 128-bit row hash so that row comparisons shuffle only 16 bytes per row.

    Null equals null and NaN equals NaN. Spark's hash skips nulls, so per-column null flags are
    hashed too. The probability of any collision among 10^12 distinct rows is about 10^-15.
    """
    values = [f"{field.sql_type}({quoted(field.column)})" for field in fields]
    hash_args = ", ".join([*values, *(f"isnull({value})" for value in values)])
    hash_sql = f"named_struct('high', xxhash64(1L, {hash_args}), 'low', xxhash64(2L, {hash_args}))"
    return evaluate_once(expr(hash_sql)).alias("fingerprint")
