"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

Each signature is split into chunks. If two signatures differ in fewer than
``chunks * (errors + 1)`` positions, some chunk has at most ``errors`` mismatches (Norouzi, Punjani
and Fleet, 2012). Each chunk is indexed once per combination of positions allowed to mismatch, so
all such pairs share a key.

Pairs that are already connected are skipped, which keeps the cost linear for large duplicate
clusters. Each text is first compared with the leaders (minimum node IDs) of its buckets. Buckets
that still contain multiple components are then searched exhaustively, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    word_hashes,
)
from flowwarden.llm.components import connected_components, with_component_id
from flowwarden.llm.exchange import (
    flat_map,
    lookup_join,
    find_duplicate_key_records,
    checkpoint_and_cleanup,
)

_SLICE_BYTES = 1 << 19
_LEADERS_TRIED = 2
# When sizing tiles, each text is weighted by its shingle count, with this lower bound.
_MIN_WEIGHT = 500
_INDEX_ENTRY_DTYPE = np.dtype(
    [("key", "i8"), ("node", "i8"), ("probe", "i2"), ("weight", "i4")]
)


@dataclass(frozen=True)
class MinHash:
    """MinHash signature and index parameters. The defaults suit a Jaccard similarity >= 0.75."""

    shingle_words: int = 5
    bits: int = 16
    chunks: int = 26
    chunk_length: int = 5
    chunk_errors: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_length):
            raise ValueError(
                "bits must be from 1 to 16, and chunk_errors below chunk_length"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which a signature pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts of this similarity are within ``max_distance``."""
        p_mismatch = (1 - similarity) * (1 - 2**-self.bits)
        return sum(
            comb(self.length, distance)
            * p_mismatch**distance
            * (1 - p_mismatch) ** (self.length - distance)
            for distance in range(self.max_distance + 1)
        )

    def probes(self) -> np.ndarray:
        """Return the signature positions that form the key of each index."""
        positions = range(self.chunk_length)
        key_positions = np.array(
            list(combinations(positions, len(positions) - self.chunk_errors))
        )
        return np.vstack(
            [
                key_positions + start
                for start in range(0, self.length, self.chunk_length)
            ]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's key in every index."""
        position_hashes = mix64(
            signatures + np.arange(1, self.length + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return sum(position_hashes[:, positions] for positions in self.probes().T)

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and MinHash signature."""
        shingle_sets = _hash_shingles(texts, self.shingle_words)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        offsets = lengths_to_offsets(sizes)[:-1]
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=self.length, dtype="u4"
        )
        non_empty = np.flatnonzero(sizes)
        min_hashes = np.zeros((self.length, len(texts)), np.uint64)
        for position, multiplier in enumerate(multipliers | 1):
            min_hashes[position, non_empty] = np.minimum.reduceat(
                values * multiplier, offsets[non_empty]
            )
        return sizes, (mix64(min_hashes.T) >> (64 - self.bits)).astype(np.uint16)


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    scheme: MinHash = MinHash(),
    tile_texts: int = 256,
) -> DataFrame:
    """Cluster documents with a word-shingle Jaccard similarity of at least ``min_percent`` percent.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle length forms a single shingle. Every match is verified on the full shingle sets of the
    complete texts. A true match is missed only if the signatures are too far apart, which
    ``scheme.recall`` estimates at 1 in 8,000 for pairs exactly at the default threshold.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in
    its connected component) and ``kept`` (whether the two IDs are equal). Null or blank texts have
    no shingles and no matches. Rows are deduplicated by ID, keeping the text with the smallest
    digest, and rows with a null ID are dropped. Other columns are ignored. Empty input produces
    empty output.
    """
    docs = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    docs = docs.withColumn("digest", unhex(sha2("text", 256)))
    signatures = checkpoint_and_cleanup(
        docs.select(
            "doc_id", "digest", _minhash_signature(col("text"), scheme).alias("signed")
        )
        .groupBy("doc_id")
        .agg(F.min(struct("digest", "signed.*")).alias("chosen"))
        .select("doc_id", "chosen.*")
    )
    # Collapse exact duplicates into one node, identified by their minimum doc_id.
    nodes = checkpoint_and_cleanup(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("node"))
    )
    entries = find_duplicate_key_records(
        nodes.drop("digest"),
        partial(_index_entries, scheme=scheme),
        _INDEX_ENTRY_DTYPE,
        expected_records=nodes.count() * len(scheme.probes()),
    )
    candidates = checkpoint_and_cleanup(
        docs.withColumnRenamed("doc_id", "node")
        .join(nodes.join(entries.select("node").distinct(), "node"), ["node", "digest"])
        .dropDuplicates(["node", "digest"])
        .select("node", "signature", col("text").cast("binary"))
    )

    verify_links = partial(
        _verify_candidate_links,
        candidates=candidates,
        scheme=scheme,
        percent=min_percent,
    )
    leader_components = connected_components(verify_links(_leader_tiles(entries)))
    components = connected_components(
        verify_links(_bucket_tiles(entries, leader_components, tile_texts)).union(
            leader_components
        )
    )

    members = lookup_join(
        signatures.drop("signature"), nodes.select("digest", "node"), ["digest"], "left"
    )
    members = with_component_id(
        members.withColumn("node", coalesce("node", "doc_id")), components
    )
    return members.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def _minhash_signature(text: Column, scheme: MinHash) -> Column:
    @arrow_udf("n_shingles long, signature binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        batches = [
            scheme.sign(texts[batch_slice])
            for batch_slice in text_slices(texts, _SLICE_BYTES)
        ]
        sizes, signatures = map(np.concatenate, zip(*batches, strict=True))
        columns = [
            pa.array(sizes),
            pa.array([signature.tobytes() for signature in signatures]),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    return compute_signatures(text)


def _hash_shingles(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    words, word_counts = word_hashes(texts)
    # Zero-pad each text so that a short text still produces one shingle.
    offsets = lengths_to_offsets(word_counts + length)
    padded = np.zeros(offsets[-1] + length, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words
    rolling_hashes = padded[:-length]
    for shift in range(1, length):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + padded[shift : shift - length]
    hashes = mix64(rolling_hashes)
    ends = offsets[:-1] + np.maximum(word_counts - length + 1, word_counts > 0)
    return [
        distinct(hashes[start:end]) for start, end in zip(offsets, ends, strict=False)
    ]


def _index_entries(batch: pa.RecordBatch, scheme: MinHash) -> np.ndarray:
    keys = scheme.keys(
        flatten(batch["signature"])[0].view(np.uint16).reshape(-1, scheme.length)
    )
    entries = np.empty(keys.shape, _INDEX_ENTRY_DTYPE)
    entries["key"], entries["probe"] = keys, np.arange(keys.shape[1])
    entries["node"] = batch["node"].to_numpy()[:, None]
    entries["weight"] = batch["n_shingles"].to_numpy().clip(min=_MIN_WEIGHT)[:, None]
    return entries.ravel()


def _leader_tiles(entries: DataFrame) -> DataFrame:
    """Pair each node with the bucket leaders (minimum node IDs) it shares the most keys with."""
    leaders = entries.groupBy("key").agg(F.min("node").alias("leader"))
    grouped_pairs = (
        lookup_join(entries, leaders, ["key"])
        .filter("node != leader")
        .groupBy("node", "leader")
    )
    rank_window = Window.partitionBy("node").orderBy(desc("keys"), "leader")
    return (
        grouped_pairs.agg(count("*").alias("keys"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= _LEADERS_TRIED)
        .selectExpr(
            "struct(leader, node, 0 AS probe, 0 AS row, 1 AS column)",
            "posexplode(array(leader, node))",
        )
        .toDF("tile", "block", "node")
        .withColumn("component_id", col("node"))
    )


def _bucket_tiles(
    entries: DataFrame, components: DataFrame, tile_texts: int
) -> DataFrame:
    """Build tiles covering every pair of nodes that share a key but are in different components.

    Each bucket is hash-partitioned into blocks, and a tile is a pair of blocks. The last blocks are
    reserved for the component with the highest total weight and are never paired with each other.
    """
    bucket_keys = ["key", "probe"]
    block_capacity = tile_texts * _MIN_WEIGHT
    members = checkpoint_and_cleanup(with_component_id(entries, components))
    component_weights = members.groupBy(*bucket_keys, "component_id").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy(bucket_keys).agg(
        F.max(struct("weight", "component_id")).component_id.alias("heaviest"),
        ceil(F.max("weight") / block_capacity).alias("heavy_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_capacity).alias(
            "light_blocks"
        ),
    )
    is_heaviest = col("component_id") == col("heaviest")
    node_hash = xxhash64("node")
    light_blocks = col("light_blocks")
    heavy_blocks = col("heavy_blocks")
    block = when(is_heaviest, light_blocks + pmod(node_hash, heavy_blocks))
    n_partner_blocks = light_blocks + when(is_heaviest, 0).otherwise(heavy_blocks)
    return (
        lookup_join(members, layouts.filter(light_blocks > 0), bucket_keys)
        .withColumn("block", block.otherwise(pmod(node_hash, light_blocks)))
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"row": least("block", "partner"), "column": greatest("block", "partner")}
        )
        .select(
            struct(*bucket_keys, "row", "column").alias("tile"),
            "block",
            "node",
            "component_id",
        )
    )


def _verify_candidate_links(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHash, percent: int
) -> DataFrame:
    """Return edges that connect the near-duplicates in each tile.

    Pairs are filtered by signature distance first, so full texts are shuffled only to the tiles
    that need them.
    """
    probes = scheme.probes()

    def filter_by_signature(row: dict) -> Iterator[tuple]:
        pairs = _find_candidate_pairs(
            row["tile"], row["members"], probes, scheme.max_distance
        )
        for index in distinct(pairs.ravel()):
            member = row["members"][index]
            yield row["tile"], member["block"], member["node"], member["component_id"]

    def verify_pairs(row: dict) -> Iterator[tuple]:
        members = row["members"]
        get_shingles = cache(
            lambda index: _shingles(members[index]["text"], scheme.shingle_words)
        )
        roots = np.array([member["component_id"] for member in members])
        for left, right in _find_candidate_pairs(
            row["tile"], members, probes, scheme.max_distance
        ).tolist():
            if roots[left] != roots[right] and _meets_jaccard_threshold(
                get_shingles(left), get_shingles(right), percent
            ):
                yield roots[left], roots[right]
                roots[roots == max(roots[left], roots[right])] = min(
                    roots[left], roots[right]
                )

    def group_by_tile(assignments: DataFrame, *columns: str) -> DataFrame:
        member = struct("block", "node", "component_id", *columns)
        joined = lookup_join(assignments, candidates.select("node", *columns), ["node"])
        return joined.groupBy("tile").agg(collect_list(member).alias("members"))

    tile_type = tiles.schema["tile"].dataType.simpleString()
    schema = f"tile {tile_type}, block long, node long, component_id long"
    filtered_tiles = flat_map(
        group_by_tile(tiles, "signature"), filter_by_signature, schema
    )
    # A tile's spanning edges depend on member order, so checkpoint now to keep them stable.
    return checkpoint_and_cleanup(
        flat_map(
            group_by_tile(filtered_tiles, "signature", "text"),
            verify_pairs,
            "node long, parent long",
        )
    )


def _find_candidate_pairs(
    tile: dict, members: list[dict], probes: np.ndarray, distance: int
) -> np.ndarray:
    """Return a tile's unconnected pairs within the given Hamming ``distance``.

    Pairs that share a key in an earlier index are skipped, since that index covers them.
    """
    signatures = np.array(
        [np.frombuffer(member["signature"], np.uint16) for member in members]
    )
    blocks, roots = np.array(
        [(member["block"], member["component_id"]) for member in members]
    ).T
    column_members = np.flatnonzero(blocks == tile["column"])
    pairs = [np.empty((0, 2), int)]
    for left in np.flatnonzero(blocks == tile["row"]):
        right = (
            column_members[column_members > left]
            if tile["row"] == tile["column"]
            else column_members
        )
        right = right[roots[right] != roots[left]]
        mismatches = signatures[right] != signatures[left]
        within_distance = np.count_nonzero(mismatches, axis=1) <= distance
        if within_distance.any():
            right = right[within_distance][
                mismatches[within_distance][:, probes[: tile["probe"]]]
                .any(axis=2)
                .all(axis=1)
            ]
            pairs.append(np.column_stack([np.full(len(right), left), right]))
    return np.concatenate(pairs)


def _shingles(text: bytes, length: int) -> set[bytes]:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(length, len(words))))
    return set(map(b" ".join, zip(*shifted, strict=False)))


def _meets_jaccard_threshold(left: set[bytes], right: set[bytes], percent: int) -> bool:
    intersection_size = len(left & right)
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )
