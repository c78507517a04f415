"""Compute pairwise co-moments of many variables in a single scan.

Thousands of separate ``covar`` aggregates would overload the query planner. Instead, each task uses
matrix multiplication to emit one partial aggregate per pair of variables, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

_SUMMARY_SCHEMA = "a int, b int, n long, mean_a double, mean_b double, aa double, bb double, ab double"


def compute_comoments(
    vectors: DataFrame, rescale: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> DataFrame:
    """Compute the means and co-moments for each pair of array indices ``a <= b``.

    ``vectors`` must have a single column of equal-length arrays of finite values. ``rescale`` is
    applied to the values first. Empty input yields an empty result.

    ``n`` is the row count; ``aa``, ``bb`` and ``ab`` are the sums of products of the deviations
    from ``mean_a`` and ``mean_b``. They are exactly 0 for a constant variable.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        origin, num_rows, mean, comoments = None, 0, 0.0, 0.0
        for batch in filter(len, batches):
            values = rescale(
                batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            )
            # Subtract the first row so that constant variables are exactly zero.
            origin = values[0].copy() if origin is None else origin
            values = values - origin
            batch_mean = values.mean(axis=0)
            values -= batch_mean
            delta = batch_mean - mean
            weight = len(batch) / (num_rows + len(batch))
            comoments = (
                comoments
                + values.T @ values
                + np.outer(delta, delta) * num_rows * weight
            )
            num_rows = num_rows + len(batch)
            mean = mean + delta * weight
        if num_rows:
            a, b = (
                indices.astype(np.int32) for indices in np.triu_indices(len(origin))
            )
            mean = mean + origin
            yield pa.record_batch(
                {
                    "a": a,
                    "b": b,
                    "n": np.full(len(a), num_rows),
                    "mean_a": mean[a],
                    "mean_b": mean[b],
                    "aa": comoments[a, a],
                    "bb": comoments[b, b],
                    "ab": comoments[a, b],
                }
            )

    # Each pair has one partial aggregate per task, so this window stays small at any data volume.
    pair_window = Window.partitionBy("a", "b")
    partials = vectors.mapInArrow(aggregate_partition, _SUMMARY_SCHEMA)
    for side in "ab":
        mean, num_rows = col(f"mean_{side}"), col("n")
        partials = partials.withColumn(
            "_above_least", mean - F.min(mean).over(pair_window)
        ).withColumn(
            f"shift_{side}",
            col("_above_least")
            - F.sum(num_rows * col("_above_least")).over(pair_window)
            / F.sum(num_rows).over(pair_window),
        )
    return partials.groupBy("a", "b").agg(
        F.sum("n").alias("n"),
        expr("min(mean_a - shift_a) AS mean_a"),
        expr("min(mean_b - shift_b) AS mean_b"),
        expr("sum(aa + n * shift_a * shift_a) AS aa"),
        expr("sum(bb + n * shift_b * shift_b) AS bb"),
        expr("sum(ab + n * shift_a * shift_b) AS ab"),
    )
