"""Near-duplicate embedding detection using tiled int8 matrix products with strict error bounds.

A unit vector is quantised as ``x = s q + e``, with int8 codes ``q``. Given another unit vector
``y = t r + f``, Cauchy-Schwarz gives ``x·y <= s t (q·r) + |e| + |f| + |e| |f|``. Pairs whose
bound is below the threshold cannot match, so pruning them introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from flowwarden.llm.arrays import flatten, groups
from flowwarden.llm.components import (
    connected_components,
    union_components,
    with_component_id,
)
from flowwarden.llm.exchange import lookup_join, checkpoint_and_cleanup

_TILE_KEYS = ["dimensions", "row", "column"]
_STRIP_ROWS = 128
_RECOMPUTE_BATCH_VALUES = 1 << 20
# Well above the total rounding error of the bound, which is computed in float32.
_ROUNDING_TOLERANCE = 1e-5
# Dot products of up to this many int8 codes stay below 2^24, so they are exact in float32.
_MAX_EXACT_TERMS = 1024


def near_duplicate_vectors(
    vectors_df: DataFrame, min_cosine: float = 0.9, block_vectors: int = 4096
) -> DataFrame:
    """Link ``embedding`` vectors whose float64 cosine similarity is at least ``min_cosine``.

    Distinct vectors are hash-partitioned into blocks of about ``block_vectors``, and each block
    pair is compared once as a tile of int8 codes. Full vectors are shuffled only to tiles where
    they have a candidate match. Tiles emit counts and a spanning forest rather than all pairs. The
    search is exact, so compute is quadratic in the number of distinct vectors. Shuffle size is
    inversely proportional to block size.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its
    connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Vectors that are null, empty or zero, or contain null or non-finite values, have no links.
    Identical vectors are linked; vectors of different dimensions are not. Rows are deduplicated by
    id, keeping the minimum vector, and rows with a null id are dropped. Other columns are ignored,
    and empty input produces empty output.
    """
    deduped_df = (
        vectors_df.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("embedding").cast("array<double>")).alias("vector"))
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = deduped_df.filter(is_finite & exists("vector", lambda value: value != 0))
    nodes_df = checkpoint_and_cleanup(
        valid_df.groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumns(
            {"dimensions": size("vector"), "codes": _quantise_column(col("vector"))}
        )
    )
    edges_df = checkpoint_and_cleanup(_search(nodes_df, min_cosine, block_vectors))
    components_df = connected_components(edges_df.select("node", "parent"))

    degrees_df = edges_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    summary_df = with_component_id(
        nodes_df.join(degrees_df, "node", "left"), components_df
    ).selectExpr(
        "vector", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(deduped_df, summary_df, ["vector"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def quantise(vectors: np.ndarray) -> np.ndarray:
    """Normalise and quantise vectors to int8 ``codes``, a ``scale`` and an L2 ``error``."""
    unit_vectors = _rescale_vectors(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantised = np.empty(len(unit_vectors), _quantised_dtype(unit_vectors.shape[1]))
    quantised["scale"] = np.abs(unit_vectors).max(axis=1) / 127
    scales = quantised["scale"].astype(np.float64)[:, None]
    quantised["codes"] = np.rint(unit_vectors / scales)
    quantised["error"] = np.linalg.norm(
        unit_vectors - scales * quantised["codes"], axis=1
    )
    return quantised


def cosine_upper_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a matrix of upper bounds on pairwise cosine similarity from quantised vectors."""
    # NumPy matmul is only fast for floats, so use one that represents these integer sums exactly.
    exact_dtype = (
        np.float32 if left["codes"].shape[1] <= _MAX_EXACT_TERMS else np.float64
    )
    bounds = left["codes"].astype(exact_dtype) @ right["codes"].astype(exact_dtype).T
    bounds *= left["scale"][:, None]
    bounds *= right["scale"].copy()
    bounds += left["error"][:, None] * (1 + right["error"].max(initial=0))
    bounds += right["error"] + _ROUNDING_TOLERANCE
    return bounds


def _search(nodes_df: DataFrame, min_cosine: float, block_vectors: int) -> DataFrame:
    """Return each tile's linked nodes with their match count (``partners``) and root (``parent``)."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for left, right in _iter_candidate_pairs(tile, min_cosine):
            is_candidate[left] = is_candidate[right] = True
        return tile.drop_columns("codes").filter(is_candidate)

    def verify_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _rescale_vectors(
            pc.list_flatten(tile["vector"]).to_numpy().reshape(len(tile), -1)
        )
        norms = np.linalg.norm(vectors, axis=1)
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _iter_candidate_pairs(tile, min_cosine):
            cosines = (vectors[left] * vectors[right]).sum(axis=1) / (
                norms[left] * norms[right]
            )
            left = left[cosines >= min_cosine]
            right = right[cosines >= min_cosine]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = union_components(roots, left, right)
        edges = pa.table({"node": ids, "parent": ids[roots], "partners": degrees})
        return edges.filter(degrees > 0)

    block_counts_df = nodes_df.groupBy("dimensions").agg(
        ceil(count("*") / block_vectors).alias("blocks")
    )
    tiles_df = (
        lookup_join(
            nodes_df.select("dimensions", "node", "codes"),
            block_counts_df,
            ["dimensions"],
        )
        .withColumn("block", pmod(xxhash64("node"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"row": least("block", "partner"), "column": greatest("block", "partner")}
        )
        .select(*_TILE_KEYS, "block", "node", "codes")
    )
    candidates_df = tiles_df.groupBy(_TILE_KEYS).applyInArrow(
        filter_candidates, tiles_df.drop("codes").schema
    )
    joined_df = lookup_join(candidates_df, nodes_df.drop("dimensions"), ["node"])
    return joined_df.groupBy(_TILE_KEYS).applyInArrow(
        verify_pairs, "node long, parent long, partners long"
    )


def _iter_candidate_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs whose cosine upper bound meets the threshold."""
    dimensions, row, column = (tile[name][0].as_py() for name in _TILE_KEYS)
    quantised = flatten(tile["codes"].combine_chunks())[0].view(
        _quantised_dtype(dimensions)
    )
    row_idx, col_idx = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (row, column)
    )
    col_vectors = quantised[col_idx]
    batch_size = _RECOMPUTE_BATCH_VALUES // dimensions + 1
    for strip_start in range(0, len(row_idx), _STRIP_ROWS):
        strip = row_idx[strip_start : strip_start + _STRIP_ROWS]
        candidates = np.flatnonzero(
            cosine_upper_bounds(quantised[strip], col_vectors) >= min_cosine
        )
        for start in range(0, len(candidates), batch_size):
            left, right = np.divmod(
                candidates[start : start + batch_size], len(col_idx)
            )
            left, right = strip[left], col_idx[right]
            is_unique_pair = (left < right) | (row != column)
            yield left[is_unique_pair], right[is_unique_pair]


def _quantise_column(vector: Column) -> Column:
    @arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        encoded = np.empty(len(vectors), object)
        for dimensions, indices in groups(pc.list_value_length(vectors).to_numpy()):
            values = vectors.take(indices).flatten().to_numpy().reshape(-1, dimensions)
            encoded[indices] = [quantised.tobytes() for quantised in quantise(values)]
        return pa.array(encoded, pa.binary())

    return encode(vector)


def _quantised_dtype(dimensions: int) -> np.dtype:
    return np.dtype([("scale", "f4"), ("error", "f4"), ("codes", "i1", (dimensions,))])


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid overflow when squaring, preserving cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
