"""Connected components of the graph of duplicate pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from flowwarden.llm.exchange import lookup_join, checkpoint_and_cleanup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (``node``, ``parent``) edges, set each node's parent to its component's minimum id.

    The minimum node itself has no output row. Alternates large-star and small-star steps (Kiveris
    et al., 2014), which never increase the edge count and converge in a polylogarithmic number of
    iterations, even on a path graph.
    """
    edges = pairs.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = checkpoint_and_cleanup(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_cleanup(_small_star(_large_star(edges)).distinct())
    return edges


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each row's ``node``."""
    joined = lookup_join(df, components, ["node"], "left")
    return joined.withColumn("component_id", coalesce("parent", "node")).drop("parent")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a task-local union-find and return each node's minimum connected index."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's other parents to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    nodes = endpoints.groupBy("id").agg(
        (F.max("has_parent") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
