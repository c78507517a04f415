"""Order-dependent operations that avoid moving an entire table or group into one task.

A window with ``ORDER BY`` sorts each of its partitions in a single task. These operators instead
range-partition the rows, aggregate each range and combine only the partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from flowwarden.sources.storage import materialize

# A block spans 2^12 consecutive integers, so it contains at most 4,096 distinct keys.
BLOCK_BITS = 12

# The rank error of an approximate percentile is at most the row count divided by this value.
_SKETCH_ACCURACY = 2000

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_WINDOW_FRAME_ENDS = {
    "before": -1,
    "so_far": Window.currentRow,
    "all": Window.unboundedFollowing,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``column`` over a window frame within an ordered group.

    ``over`` selects the frame: ``so_far`` (up to and including the current row), ``before``
    (preceding rows only; null for the first row) or ``all`` (the entire group).
    """

    aggregate: Literal["sum", "min", "max"]
    column: Column | str
    over: Literal["so_far", "before", "all"] = "so_far"

    def within_range(self, rows: WindowSpec) -> Column:
        frame = rows.rowsBetween(
            Window.unboundedPreceding, _WINDOW_FRAME_ENDS[self.over]
        )
        return _AGGREGATES[self.aggregate](self.column).over(frame)

    def carry(self, window: WindowSpec) -> Column:
        """Aggregate over the preceding ranges, or over all ranges. Requires grouping by range."""
        agg_func = _AGGREGATES[self.aggregate]
        frame_end = _WINDOW_FRAME_ENDS["all" if self.over == "all" else "before"]
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return agg_func(agg_func(self.column)).over(frame)

    def merge(self, carry: Column, local: Column) -> Column:
        if self.over == "all":
            return carry
        if self.aggregate == "sum":
            return coalesce(carry + local, carry, local)
        return (
            least(carry, local) if self.aggregate == "min" else greatest(carry, local)
        )


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates. ``order_by`` must be unique within each group.

    Groups can be arbitrarily large because they can span multiple range partitions. Each window
    processes at most one range of rows, or one partial aggregate per range.
    """
    group_key = struct(*partition_by) if partition_by else lit(0)
    # Range boundaries are sampled, so materialize to keep them stable across the two reads.
    partitioned = materialize(
        rows.repartitionByRange(*partition_by, *order_by).withColumns(
            {"_group": group_key, "_range": spark_partition_id()}
        )
    )
    range_keys = ["_group", "_range"]
    local_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    results = {name: agg.within_range(local_window) for name, agg in aggregates.items()}
    if partitioned.rdd.getNumPartitions() > 1:
        carry_window = Window.partitionBy("_group").orderBy("_range")
        carries = partitioned.groupBy(*range_keys).agg(
            *(
                agg.carry(carry_window).alias(f"_{name}_carry")
                for name, agg in aggregates.items()
            )
        )
        partitioned = partitioned.join(carries, range_keys)
        results = {
            name: agg.merge(col(f"_{name}_carry"), results[name])
            for name, agg in aggregates.items()
        }
    return partitioned.select(
        *rows.columns, *(value.alias(name) for name, value in results.items())
    )


def get_block_id(key: str) -> Column:
    """Return the block ID of an integer key, aliased as ``_block``."""
    return shiftright(key, BLOCK_BITS).alias("_block")


def build_position_index(rows: DataFrame, key: str) -> DataFrame:
    """Compute each block's ``size``, ``low`` and ``high`` key, and first and last row index."""
    block_stats = rows.groupBy(get_block_id(key)).agg(
        count("*").alias("size"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    return with_running_aggregates(
        block_stats, ["_block"], so_far=RunningAggregate("sum", "size")
    ).selectExpr("*", "so_far - size AS _first", "so_far - 1 AS _last")


def with_row_index(
    rows: DataFrame,
    key: str,
    output_column: str,
    skip: int = 0,
    limit: int | None = None,
    position_index: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row index, ordered by the unique integer ``key``.

    Returns at most ``limit`` rows, starting at index ``skip``. Per-block row counts are computed
    from the key column alone, unless the result of :func:`build_position_index` is passed. Full
    rows are then read for the selected blocks only, shuffled once and ranked within each block.
    """
    if skip < 0 or (limit is not None and limit < 0):
        raise ValueError("skip and limit must not be negative")

    def overlaps_slice(first: str, last: str) -> Column:
        reaches_start = col(last) >= skip
        return (
            reaches_start
            if limit is None
            else reaches_start & (col(first) - skip < limit)
        )

    blocks = (
        build_position_index(rows, key) if position_index is None else position_index
    )
    if skip or limit is not None:
        blocks = blocks.filter(overlaps_slice("_first", "_last"))
        min_key, max_key = blocks.agg(F.min("low"), F.max("high")).first()
        rows = rows.filter(col(key).between(lit(min_key), lit(max_key)))
    # Rank before joining so that the join can reuse the window's shuffle and sort.
    return (
        rows.select("*", get_block_id(key))
        .withColumn(
            output_column, row_number().over(Window.partitionBy("_block").orderBy(key))
        )
        .join(blocks.select("_block", "_first"), "_block")
        .withColumn(output_column, col("_first") + col(output_column) - 1)
        .filter(overlaps_slice(output_column, output_column))
        .drop("_block", "_first")
    )


def with_grand_totals(summary: DataFrame, **totals: str) -> DataFrame:
    """Add grand totals of the given columns to every row, evaluating ``summary`` only once."""
    summary = materialize(summary)
    return summary.withColumns(
        {name: summary.agg(F.sum(column)).scalar() for name, column in totals.items()}
    )


def top_n_per_group(
    rows: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    Each task keeps only its local top rows before the shuffle, so skewed groups are safe.
    """
    if not partition_by:
        rows = rows.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def exact_percentile(rows: DataFrame, column: str, percent: int) -> float | None:
    """Return the smallest value with at least ``percent`` percent of the values at or below it.

    Approximate percentiles first narrow the search interval, so only values within it are sorted.
    """
    margin = 2 / _SKETCH_ACCURACY
    quantiles = [max(percent / 100 - margin, 0.0), min(percent / 100 + margin, 1.0)]
    total, bounds = rows.agg(
        count(column), percentile_approx(column, quantiles, _SKETCH_ACCURACY)
    ).first()
    if not total:
        return None
    # Clamp smaller values to the lower bound so that they still count toward the rank.
    clamped = greatest(column, lit(bounds[0])).alias("value")
    counts = rows.filter(col(column) <= bounds[1]).groupBy(clamped).count()
    ranked = with_running_aggregates(
        counts, ["value"], rank=RunningAggregate("sum", "count")
    )
    return (
        ranked.filter(col("rank") * 100 >= total * percent)
        .agg(F.min("value"))
        .first()[0]
    )
