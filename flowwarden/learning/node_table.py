"""Random forests stored as node tables, for scoring and inspection without MLlib.

A node has a ``tree_no``, a ``node_no`` (the root is 1 and node n has the children 2n and 2n+1), a
``feature``, a ``threshold``, and the ``benign_weight`` and ``attack_weight`` of the training rows
that reached it. A flow goes to child 2n if its value is at most the threshold, and a tree's vote
is the attack fraction of the leaf that the flow reaches.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, shiftright, when

from flowwarden.functions.rows import name_at, string_array
from flowwarden.learning.forest import TOP_FEATURES, Detector
from flowwarden.operators.ordering import top_n_per_group
from flowwarden.schema import FEATURE_COLUMNS
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import create_range_df


def describe_nodes(
    nodes: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute each node's ``vote`` and, for split nodes, the ``feature_no`` and Gini ``gain``.

    A split needs a known feature, a threshold and both children. Every other node is a leaf.
    """
    weighted_nodes = nodes.selectExpr(
        "*",
        "double(benign_weight) + attack_weight AS weight",
        "attack_weight / (double(benign_weight) + attack_weight) AS vote",
    )
    # For two classes, the decrease in weighted Gini impurity is a multiple of the squared
    # difference between the children's votes. Unlike a difference of impurities, this is exactly 0
    # for an uninformative split.
    gain_expr = (
        "2 * min(weight) * max(weight) / sum(weight) * pow(max(vote) - min(vote), 2)"
    )
    parent_gains = (
        weighted_nodes.groupBy("tree_no", shiftright("node_no", 1).alias("node_no"))
        .agg(F.count("*").alias("children"), expr(gain_expr).alias("gain"))
        .where("children = 2")
    )
    feature_position = array_position(string_array(features), col("feature")).cast(
        "int"
    )
    is_split = (feature_position > 0) & expr(
        "threshold IS NOT NULL AND children IS NOT NULL"
    )
    return weighted_nodes.join(parent_gains, ["tree_no", "node_no"], "left").select(
        "tree_no",
        "node_no",
        when(is_split, feature_position - 1).alias("feature_no"),
        "threshold",
        "vote",
        when(is_split, col("gain")).alias("gain"),
    )


def top_features(
    nodes: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    count: int = TOP_FEATURES,
) -> DataFrame:
    """Return the top features by importance: Gini gain normalized per tree, then averaged."""
    normalized_gains = (
        describe_nodes(nodes, features)
        .where("gain > 0")
        .groupBy("tree_no", "feature_no")
        .agg(F.sum("gain").alias("gain"))
        .withColumn(
            "share", col("gain") / F.sum("gain").over(Window.partitionBy("tree_no"))
        )
        .select("feature_no", "share")
    )
    zero_gains = create_range_df(
        nodes.sparkSession, len(features), "feature_no"
    ).selectExpr("*", "0D")
    # Each tree's shares sum to 1, so the window sum over the per-feature rows gives the tree count.
    importances = (
        normalized_gains.union(zero_gains)
        .groupBy("feature_no")
        .agg(
            expr(
                "zeroifnull(try_divide(sum(share), sum(sum(share)) OVER ())) AS importance"
            )
        )
    )
    return top_n_per_group(
        importances, count, [desc(F.round("importance", 14)), "feature_no"]
    ).select("place", name_at(features, "feature_no").alias("feature"), "importance")


def export_nodes(
    spark: SparkSession, model_location: str, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Convert a saved MLlib binary classification forest to a node table."""
    nodes = spark.read.parquet(f"{model_location}/data").select(
        expr("bigint(treeID) AS tree_no"),
        expr("bigint(nodeData.id) AS node_no"),
        name_at(features, "nodeData.split.featureIndex").alias("feature"),
        expr("get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold"),
        expr("bigint(nodeData.impurityStats[0]) AS benign_weight"),
        expr("bigint(nodeData.impurityStats[1]) AS attack_weight"),
        "nodeData.leftChild",
        "nodeData.rightChild",
    )

    def renumber_nodes(tree: pd.DataFrame) -> pd.DataFrame:
        # MLlib numbers nodes from 0 in preorder, so a parent comes before its children.
        tree = tree.sort_values("node_no")
        node_no_by_id = {0: 1}
        for node in tree[tree["leftChild"] >= 0].itertuples():
            node_no_by_id[node.leftChild] = 2 * node_no_by_id[node.node_no]
            node_no_by_id[node.rightChild] = 2 * node_no_by_id[node.node_no] + 1
        return tree.assign(node_no=tree["node_no"].map(node_no_by_id))

    renumbered_nodes = nodes.groupBy("tree_no").applyInPandas(
        renumber_nodes, nodes.schema
    )
    # With very few rows, a tree's bootstrap sample may be empty. Such a tree has no vote.
    return renumbered_nodes.where("benign_weight + attack_weight > 0").drop(
        "leftChild", "rightChild"
    )


def extract_nodes(spark: SparkSession, detector: Detector) -> DataFrame:
    """Return the node table of a fitted binary detector."""
    location = f"{create_scratch_folder(spark, 'detector')}/model"
    detector.save(spark, location)
    return export_nodes(spark, location, detector.features)
