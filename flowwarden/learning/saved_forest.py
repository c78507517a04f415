"""Score flows with a random forest stored as a node table (see :mod:`.node_table`).

Joining flows to nodes would shuffle every flow once for each tree and level. Instead the trees are
broadcast as flat arrays, and each task traverses all of them level by level for its own flows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    avg,
    col,
    concat,
    count_if,
    element_at,
    expr,
    get,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from flowwarden.functions.rows import is_complete, name_at, string_array
from flowwarden.learning.node_table import describe_nodes
from flowwarden.schema import FEATURE_COLUMNS
from flowwarden.sources.storage import materialize
from flowwarden.sources.tables import create_range_df

logger = logging.getLogger(__name__)

# At 32 bytes per node, a broadcast stays below 64 MB.
MAX_BROADCAST_NODES = 2_000_000
# The smallest mean vote that exceeds 0.5 when rounded to 9 decimals. Rounding prevents
# floating-point summation order from breaking ties.
_ALERT_THRESHOLD = 0.5000000005
# Number of (row, tree) pairs traversed at once, small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 32_768


class SavedForest:
    """Scores rows that have a ``features`` array.

    A forest of at most ``max_nodes`` nodes is broadcast, so scoring is map-only and also works on
    streams. A larger one is applied in several passes, each broadcasting as many trees as fit.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str] = FEATURE_COLUMNS,
        max_nodes: int = MAX_BROADCAST_NODES,
    ) -> None:
        self.features = tuple(features)
        self._nodes = describe_nodes(nodes, features)
        unknown_count = count_if(
            ~array_contains(string_array(features), col("feature"))
        )
        trees = sorted(
            nodes.groupBy("tree_no")
            .agg(F.count("*"), unknown_count.alias("odd"))
            .collect()
        )
        if total_unknown := sum(tree.odd for tree in trees):
            logger.warning(
                "%d nodes ask for an unknown feature and count as leaves", total_unknown
            )
        self.trees = len(trees)
        *self._earlier_passes, last_pass = _group_trees_for_broadcast(
            [tree[:2] for tree in trees], max_nodes
        )
        self._last_trees = self._broadcast(*last_pass)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``attack_probability`` and ``prediction``, both null if a feature is null or NaN."""
        mean_vote = when(is_complete(), element_at("vote_sums", -1) / self.trees)
        score_columns = {
            "attack_probability": mean_vote,
            "prediction": (mean_vote >= _ALERT_THRESHOLD).cast("double"),
        }
        return self._with_vote_sums(rows).withColumns(score_columns).drop("vote_sums")

    def predict_by_size(self, rows: DataFrame) -> DataFrame:
        """Return each row's ``prediction`` from the first ``trees_used`` trees, for every size.

        The rows must have no null or NaN features. A single traversal covers all forest sizes.
        """
        return (
            self._with_vote_sums(rows, every_tree=True)
            .selectExpr("*", "posexplode_outer(vote_sums) AS (_at, _votes)")
            .selectExpr(
                "* EXCEPT (vote_sums, _at, _votes)",
                "_at + 1 AS trees_used",
                f"double(_votes / (_at + 1) >= {_ALERT_THRESHOLD}D) AS prediction",
            )
        )

    def size_curve(self, examples: DataFrame) -> DataFrame:
        """Return the confusion counts and accuracy of the first n trees, for every n."""
        metrics_by_size = (
            self.predict_by_size(examples)
            .selectExpr(
                "trees_used", "binary_label = 1 AS attack", "prediction = 1 AS alarm"
            )
            .groupBy("trees_used")
            .agg(
                expr("count_if(attack AND alarm) AS true_positives"),
                expr("count_if(NOT attack AND alarm) AS false_positives"),
                expr("count_if(attack AND NOT alarm) AS false_negatives"),
                expr("count_if(NOT attack AND NOT alarm) AS true_negatives"),
                expr("count_if(attack = alarm) / count(*) AS accuracy"),
            )
        )
        return (
            create_range_df(examples.sparkSession, self.trees, "at")
            .selectExpr("at + 1 AS trees_used")
            .join(metrics_by_size, "trees_used", "left")
            .fillna(0, metrics_by_size.columns[1:-1])
        )

    def explain(self, rows: DataFrame, count: int = 3) -> DataFrame:
        """Return each row's top ``count`` features by attack contribution, ranked in ``place``.

        Each split attributes to its feature the change in attack fraction from the node to the
        child taken. A ``contribution`` is a feature's attribution averaged over the trees, so all
        contributions plus the roots' ``base_probability`` sum to the row's attack probability.
        """
        base_probability = self._nodes.where("node_no = 1").agg(avg("vote")).first()[0]
        sort_keys = f"transform(credits, (own, at) -> struct(-round(own / {self.trees}, 9), at AS at))"
        top_features = posexplode(
            expr(f"slice(sort_array({sort_keys}).at, 1, {count})")
        )
        return (
            self._in_passes(rows, _add_feature_contributions)
            .select("*", top_features.alias("_rank", "_at"))
            .select(
                *rows.columns,
                (col("_rank") + 1).alias("place"),
                name_at(self.features, "_at").alias("feature"),
                get("features", "_at").alias("feature_value"),
                (get("credits", "_at") / self.trees).alias("contribution"),
                lit(base_probability).alias("base_probability"),
            )
        )

    def _with_vote_sums(self, rows: DataFrame, every_tree: bool = False) -> DataFrame:
        """Add ``vote_sums``: the cumulative votes per pass, or per tree if ``every_tree``."""
        return self._in_passes(rows, partial(_add_votes, every_tree=every_tree))

    def _in_passes(
        self, rows: DataFrame, apply_trees: Callable[..., DataFrame]
    ) -> DataFrame:
        for first_tree, last_tree in self._earlier_passes:
            trees = self._broadcast(first_tree, last_tree)
            rows = materialize(apply_trees(rows, trees))
            trees.unpersist()
        return apply_trees(rows, self._last_trees)

    def _broadcast(self, first_tree: int, last_tree: int) -> Broadcast:
        """Broadcast a range of trees as flat arrays in which each leaf points to itself."""
        selected_nodes = self._nodes.where(
            col("tree_no").between(first_tree, last_tree)
        )
        nodes = (
            selected_nodes.toArrow()
            .to_pandas()
            .set_index(["tree_no", "node_no"])
            .sort_index()
        )
        tree_no, node_no = (nodes.index.get_level_values(level) for level in range(2))
        is_split = nodes["feature_no"].notna().to_numpy()
        left_child_idx = nodes.index.get_indexer(
            pd.MultiIndex.from_arrays([tree_no, node_no * 2])
        )
        return selected_nodes.sparkSession.sparkContext.broadcast(
            {
                "roots": np.flatnonzero(node_no == 1),
                "depth": int(node_no.max()).bit_length() - 1,
                "left": np.where(is_split, left_child_idx, np.arange(len(nodes))),
                "feature": nodes["feature_no"].fillna(0).to_numpy(np.intp),
                "threshold": np.where(is_split, nodes["threshold"], np.inf),
                "vote": nodes["vote"].to_numpy(),
            }
        )


def _group_trees_for_broadcast(
    tree_sizes: Sequence[tuple[int, int]], max_nodes: int
) -> list[tuple[int, int]]:
    """Return the first and last ``tree_no`` of each range of trees that fits in one broadcast."""
    if not tree_sizes:
        raise ValueError("The forest has no trees")
    passes, remaining_capacity = [], 0
    for tree_no, num_nodes in tree_sizes:
        if num_nodes > max_nodes:
            raise ValueError(f"Tree {tree_no} alone has more than {max_nodes} nodes")
        if num_nodes > remaining_capacity:
            passes.append((tree_no, tree_no))
            remaining_capacity = max_nodes
        passes[-1] = (passes[-1][0], tree_no)
        remaining_capacity -= num_nodes
    return passes


def _add_votes(rows: DataFrame, trees: Broadcast, every_tree: bool) -> DataFrame:
    sums = _make_vote_sum_udf(trees, every_tree)("features")
    if "vote_sums" in rows.columns:
        previous_total = element_at("vote_sums", -1)
        sums = concat(
            "vote_sums", transform(sums, lambda votes: previous_total + votes)
        )
    return rows.withColumn("vote_sums", sums)


def _add_feature_contributions(rows: DataFrame, trees: Broadcast) -> DataFrame:
    """Accumulate the feature contributions along each row's decision paths into ``credits``."""

    @arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        forest = trees.value
        values = features.flatten().to_numpy()
        offsets = features.offsets.to_numpy() - features.offsets[0].as_py()
        contributions = np.zeros(len(values))
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // len(forest["roots"]))
        for start in range(0, len(features), batch_size):
            batch_offsets = offsets[:-1][start : start + batch_size, None]
            node_idx = np.tile(forest["roots"], (len(batch_offsets), 1))
            for _ in range(forest["depth"]):
                value_idx = batch_offsets + forest["feature"].take(node_idx)
                parent_votes = forest["vote"].take(node_idx)
                node_idx = forest["left"].take(node_idx) + (
                    values.take(value_idx) > forest["threshold"].take(node_idx)
                )
                np.add.at(
                    contributions,
                    value_idx.ravel(),
                    (forest["vote"].take(node_idx) - parent_votes).ravel(),
                )
        return pa.ListArray.from_arrays(offsets, contributions)

    contributions = compute_contributions("features")
    if "credits" in rows.columns:
        contributions = zip_with("credits", contributions, lambda acc, x: acc + x)
    return rows.withColumn("credits", contributions)


def _make_vote_sum_udf(trees: Broadcast, every_tree: bool) -> Callable[[str], Column]:
    @arrow_udf("array<double>")
    def vote_sums(features: pa.Array) -> pa.Array:
        forest = trees.value
        roots = forest["roots"]
        values = features.flatten().to_numpy(zero_copy_only=False)
        row_offsets = (
            features.offsets.to_numpy()[:-1, None] - features.offsets[0].as_py()
        )
        votes = np.empty((len(features), len(roots)))
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // len(roots))
        for start in range(0, len(features), batch_size):
            batch_offsets = row_offsets[start : start + batch_size]
            node_idx = np.tile(roots, (len(batch_offsets), 1))
            for _ in range(forest["depth"]):
                value = values.take(batch_offsets + forest["feature"].take(node_idx))
                node_idx = forest["left"].take(node_idx) + (
                    value > forest["threshold"].take(node_idx)
                )
            votes[start : start + batch_size] = forest["vote"].take(node_idx)
        sums = votes.cumsum(axis=1)[:, 0 if every_tree else -1 :]
        offsets = np.arange(len(features) + 1, dtype=np.int32) * sums.shape[1]
        return pa.ListArray.from_arrays(offsets, sums.ravel())

    # The UDF is deterministic; the flag only stops Spark from duplicating the call into filters.
    return vote_sums.asNondeterministic()
