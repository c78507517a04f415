"""Join large, possibly skewed DataFrames to lookup tables with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of a stored or materialized table and add a broadcast hint if it is small.

    Spark overestimates the size of an aggregate of a large table. By the time runtime statistics
    correct the estimate, the other side of the join has already been shuffled.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to a lookup table on ``key``, using null-safe equality.

    Unless the lookup is broadcast, AQE splits a skewed key across tasks. It skips this if a later
    aggregation by the key could reuse the join's partitioning, so the key is wrapped in a struct.
    """
    join_key = struct(key).alias("_key")
    return (
        rows.select("*", join_key)
        .join(lookup.select("*", join_key).drop(key), "_key")
        .drop("_key")
    )


def with_group_total(
    rows: DataFrame, source: DataFrame, key: str, total: Column
) -> DataFrame:
    """Join a per-key aggregate of ``source`` to ``rows``. Unlike a window, this tolerates skew."""
    return join_lookup(rows, source.groupBy(key).agg(total), key)
