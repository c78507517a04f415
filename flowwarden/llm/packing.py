"""Training sequence packing that reduces padding and keeps related documents in separate bins."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowwarden.llm.exchange import checkpoint_and_cleanup
from flowwarden.llm.vocabularies import ENGLISH_VOCABULARY, token_count


class _Bin(NamedTuple):
    room: int
    number: int
    sources: int
    clusters: int


def pack_texts(
    docs: DataFrame, capacity: int = 2048, vocabulary: str = ENGLISH_VOCABULARY
) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``, ``source``) and pack them with ``pack_documents``.

    Each non-null, non-empty text gets an extra end-of-text token. Identical texts are assigned to
    the same cluster.
    """
    n_tokens = token_count("text", vocabulary) + (col("text") != "").cast("long")
    docs_with_counts = docs.withColumns(
        {"cluster": xxhash64("text"), "n_tokens": n_tokens}
    )
    return pack_documents(docs_with_counts, capacity)


def pack_documents(
    docs: DataFrame, capacity: int = 2048, shard_pieces: int = 4096
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``, ``source``, ``cluster``) by best-fit decreasing.

    Each bin holds at most ``capacity`` tokens, one piece per source and one piece per duplicate
    cluster. Only documents longer than ``capacity`` are split, into full-size pieces and a
    remainder. Pieces are hash-partitioned into independently packed shards of about
    ``shard_pieces`` rows, so a skewed source or cluster is spread across all shards.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``token_start`` (the offset in
    the document), ``n_tokens``, ``bin_id`` and ``bin_offset``. Pieces of equal size are placed in
    ID order, and ties between bins go to the one opened first. A null source or cluster never
    conflicts, and null IDs are packed like any other. A document with a zero or null token count
    produces one row with 0 tokens and no bin. Duplicate rows count as one document, and other
    columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or shard_pieces < 1:
        raise ValueError("capacity and shard_pieces must be positive")
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    pieces = checkpoint_and_cleanup(
        docs.select("doc_id", "source", "cluster", length)
        .distinct()
        .withColumn("token_start", explode(starts))
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .drop("length")
    )
    columns = pieces.columns
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in columns[:-1]),
    ]

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.select(columns).sort_by(sort_keys)
        sizes = shard["n_tokens"].to_pylist()
        assignments = best_fit(
            sizes, _bits(shard["source"]), _bits(shard["cluster"]), capacity
        )
        bin_numbers, offsets = zip(*assignments, strict=True)
        base_bin_id = key[0].as_py() << 32
        shard = shard.append_column(
            "bin_id", pa.array([base_bin_id + number for number in bin_numbers])
        )
        return shard.append_column("bin_offset", pa.array(offsets))

    non_empty_pieces = pieces.filter("n_tokens > 0")
    n_shards = non_empty_pieces.count() // shard_pieces + 1
    empty_pieces = pieces.filter("n_tokens = 0").withColumns(
        dict.fromkeys(["bin_id", "bin_offset"], lit(None).cast("long"))
    )
    sharded_pieces = non_empty_pieces.withColumn(
        "shard", pmod(xxhash64(*columns), lit(n_shards))
    )
    return (
        sharded_pieces.groupBy("shard")
        .applyInArrow(pack_shard, empty_pieces.schema)
        .union(empty_pieces)
    )


def best_fit(
    sizes: Iterable[int],
    source_masks: Iterable[int],
    cluster_masks: Iterable[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin number and offset, given one-hot source and cluster bitmasks.

    Open bins are sorted by remaining capacity. The search starts at the fullest bin that fits the
    piece and scans forward until it finds one with no source or cluster conflict.
    """
    open_bins: list[_Bin] = []
    n_bins = 0
    for size, source_mask, cluster_mask in zip(
        sizes, source_masks, cluster_masks, strict=True
    ):
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            target_bin = open_bins[index]
            if not (
                target_bin.sources & source_mask or target_bin.clusters & cluster_mask
            ):
                del open_bins[index]
                break
        else:
            target_bin = _Bin(capacity, n_bins, 0, 0)
            n_bins = n_bins + 1
        yield target_bin.number, capacity - target_bin.room
        if remaining_capacity := target_bin.room - size:
            updated_masks = (
                target_bin.sources | source_mask,
                target_bin.clusters | cluster_mask,
            )
            insort(
                open_bins, _Bin(remaining_capacity, target_bin.number, *updated_masks)
            )


def _bits(values: pa.ChunkedArray) -> list[int]:
    """Encode each value as a one-hot bitmask, using 0 for null."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
