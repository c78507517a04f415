"""Exact substring deduplication across a corpus, using suffix sorting.

Sorting all suffixes would shuffle about 50 bytes per byte of text, so the input is first pruned
losslessly. Text is split into passages, each a run of windows with the same minimizer. Duplicate
documents and passages are dropped so that only the first occurrence is sorted. Because equal
windows have the same minimizer, passages with a unique minimizer are skipped. The remaining
passages are trimmed of leading and trailing windows that cannot match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from flowwarden.functions.binding import let
from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    flatten,
    merge_spans,
    lengths_to_offsets,
    pack,
    concat_ranges,
    text_slices,
    unpack_all,
)
from flowwarden.llm.difference_cover import (
    KEYS_PER_RANGE,
    BlockedText,
    find_repeated_prefixes,
)
from flowwarden.llm.exchange import (
    flat_map,
    lookup_join,
    find_duplicate_key_records,
    checkpoint_and_cleanup,
    staging,
    total,
)

# Number of windows hashed at a time, small enough to fit in the CPU cache.
_SEGMENT_LENGTH = 30_000
# Passage bytes trimmed at a time. Their hashes use about 30 times as much memory.
_TRIM_BYTES = 1 << 18
_DOCUMENT_KEYS = ["doc_id", "digest"]
# A run of consecutive windows: `key` is their minimizer and `digest` identifies the text.
_RUN_DTYPE = np.dtype(
    [("key", "i8"), ("digest", "i8"), ("start", "i4"), ("windows", "i2")]
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 2 << 20,
    windows_per_sort: int = 1 << 35,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Matches may overlap, never cross documents, and are evaluated on the original input. Returns one
    row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal spans as byte ``start`` and
    exclusive ``end``) and ``kept`` (the remaining UTF-8 bytes, possibly split mid-character).

    Null text is treated as empty. Duplicate rows count as one document and get the same result;
    different texts with the same ID are ordered by hash. Rows with a null ID are left intact and
    excluded from matching. Other columns are ignored, and empty input produces empty output.

    ``block_bytes`` controls how much of the sort each task handles, even within a very long text.
    If there are more than ``windows_per_sort`` candidates, the sort is sharded by minimizer to
    bound the sample used to choose splitters. Neither setting affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = coalesce("text", lit("")).cast("binary")
    rows = docs.select(
        col("doc_id").cast("long"), xxhash64(data).alias("digest"), data.alias("data")
    )
    eligible_docs = rows.filter(
        col("doc_id").isNotNull() & (F.length("data") >= min_bytes)
    )
    with staging() as stage:
        hashed_docs = eligible_docs.selectExpr(
            *_DOCUMENT_KEYS,
            "0 AS start",
            "length(data) AS end",
            "unhex(sha2(data, 256)) AS data",
        )
        unique_docs, duplicate_docs = _split_first_and_duplicates(
            stage(hashed_docs), stage
        )
        passages = stage(
            _find_candidate_passages(eligible_docs, unique_docs, min_bytes)
        )
        unique_passages, duplicate_passages = _split_first_and_duplicates(
            passages, stage
        )
        spans = [
            checkpoint_and_cleanup(
                _merge_removed_spans(
                    duplicate_docs.union(duplicate_passages)
                ).selectExpr(*_DOCUMENT_KEYS, "inline(removed)")
            )
        ]

        shared_keys = unique_passages.groupBy("key").count().filter("count > 1")
        # A sort-merge join keeps passages with the same key adjacent, so they can be trimmed.
        passages_by_key = lookup_join(
            unique_passages, shared_keys.hint("merge"), ["key"]
        )
        trimmed = stage(_trim_passages(passages_by_key, min_bytes))
        num_shards = -(
            -total(trimmed, F.length("data") - min_bytes + 1) // windows_per_sort
        )
        shard_id = pmod(xxhash64("key"), lit(num_shards))
        shard_blocks = [
            _blocks(trimmed.filter(shard_id == shard), min_bytes, block_bytes)
            for shard in range(num_shards)
        ]
    spans += (
        _find_repeated_spans(blocks, min_bytes, block_bytes) for blocks in shard_blocks
    )
    return _apply_removals(
        rows, _merge_removed_spans(reduce(DataFrame.unionByName, spans))
    )


def _split_first_and_duplicates(
    spans: DataFrame, stage: Callable
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate spans by content, returning first occurrences and the locations of duplicates."""
    location_cols = [*_DOCUMENT_KEYS, "start", "end"]
    content_cols = [name for name in spans.columns if name not in location_cols]
    first_spans = spans.groupBy(content_cols).agg(
        F.min(struct(*location_cols)).alias("first")
    )
    first_spans = stage(first_spans.select("first.*", *content_cols))
    return first_spans, spans.select(location_cols).join(
        first_spans.select(location_cols), location_cols, "anti"
    )


def _find_candidate_passages(
    rows: DataFrame, unique_docs: DataFrame, window: int
) -> DataFrame:
    """Return the passages of ``unique_docs`` whose minimizer (``key``) occurs more than once."""
    runs = find_duplicate_key_records(
        rows.select("digest", "data"),
        partial(_minimizer_runs, window=window),
        _RUN_DTYPE,
        expected_records=4 * total(unique_docs, "end") // window,
    )
    run = struct(
        "key", "start", (col("start") + col("windows") + window - 1).alias("end")
    )
    # Duplicate texts emit the same runs, so deduplicate them to keep the collected list small.
    runs_by_digest = (
        runs.distinct().groupBy("digest").agg(collect_list(run).alias("runs"))
    )

    def extract_passages(data: Column) -> Column:
        return transform(
            "runs",
            lambda span: span.withField(
                "data", _slice_bytes(data, span.start, span.end)
            ),
        )

    candidate_docs = rows.join(
        unique_docs.select(_DOCUMENT_KEYS).join(runs_by_digest, "digest"),
        _DOCUMENT_KEYS,
    )
    return candidate_docs.select(
        *_DOCUMENT_KEYS, inline(let(col("data"), extract_passages))
    )


def _minimizer_runs(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Split each text's windows into runs that share one occurrence of their minimizer."""
    data, offsets = flatten(batch["data"])
    digests = batch["digest"].to_numpy()
    last_starts = offsets[1:] - window
    run_arrays = [np.empty(0, _RUN_DTYPE)]
    for low, high in _stretches(offsets, window):
        hashes = _substring_hashes(data[low:high], (window + 1) // 2)
        minimizers = _sliding_minimum(hashes, window // 2 + 1)
        is_run_start = changes(minimizers)
        text_bounds = offsets[slice(*np.searchsorted(offsets, [low + 1, high]))] - low
        is_run_start[text_bounds] = is_run_start[text_bounds - window + 1] = True
        # Split a run where its minimizer first recurs, so both parts count as duplicate keys.
        repeats = np.flatnonzero(
            (hashes[-len(minimizers) :] == minimizers) & ~is_run_start
        )
        is_run_start[
            repeats[changes(np.searchsorted(np.flatnonzero(is_run_start), repeats))]
        ] = True

        starts = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(offsets, low + starts, "right") - 1
        runs = np.empty(len(starts), _RUN_DTYPE)
        runs["key"], runs["digest"] = minimizers[starts], digests[text_idx]
        runs["start"] = low + starts - offsets[text_idx]
        runs["windows"] = np.diff(starts, append=len(minimizers))
        run_arrays.append(runs[low + starts <= last_starts[text_idx]])
    return np.concatenate(run_arrays, dtype=_RUN_DTYPE)


def _stretches(offsets: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Yield byte ranges that cover each window once, spanning whole texts or part of a long one."""
    text_idx = 0
    while text_idx < len(offsets) - 1:
        start = int(offsets[text_idx])
        text_idx = max(
            np.searchsorted(offsets, start + _SEGMENT_LENGTH, "right") - 1, text_idx + 1
        )
        end = int(offsets[text_idx])
        for low in range(start, end - window + 1, _SEGMENT_LENGTH):
            yield low, min(low + _SEGMENT_LENGTH + window - 1, end)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes, covered = data * GOLDEN_GAMMA, 1
    while step := min(covered, length - covered):
        left = hashes[:-step]
        hashes = (left ^ (left >> 29)) * GOLDEN_GAMMA + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while step := min(covered, length - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _trim_passages(passages: DataFrame, window: int) -> DataFrame:
    """Trim the leading and trailing windows of each passage that cannot have a duplicate.

    A window can only have a duplicate if both of its halves recur among the windows of its ``key``.
    This can be checked when all ``count`` passages for the key fall in one slice of a batch.
    Passages for other keys are left intact, so a hot key never has to be collected in one task.
    """
    half_window = (window + 1) // 2

    def trim_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten(chunk["data"])
        hashes = _substring_hashes(data, half_window)
        window_counts = np.diff(offsets) - window + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        left_repeats, right_repeats = (
            _count_occurrences(hashes[starts + shift]) > 1
            for shift in (0, window - half_window)
        )
        is_incomplete = (
            _count_occurrences(chunk["key"].to_numpy()) < chunk["count"].to_numpy()
        )
        candidates = starts[
            (left_repeats & right_repeats) | np.repeat(is_incomplete, window_counts)
        ]

        bounds = np.searchsorted(candidates, offsets)
        passage_idx = np.flatnonzero(np.diff(bounds))
        low = candidates[bounds[passage_idx]]
        high = candidates[bounds[passage_idx + 1] - 1] + window
        doc_shifts = chunk["start"].to_numpy()[passage_idx] - offsets[passage_idx]
        trimmed_data = [
            data[start:end].tobytes() for start, end in zip(low, high, strict=True)
        ]
        return pa.record_batch(
            {
                **{
                    name: chunk[name].take(passage_idx)
                    for name in (*_DOCUMENT_KEYS, "key")
                },
                "start": (low + doc_shifts).astype(np.int32),
                "end": (high + doc_shifts).astype(np.int32),
                "data": pa.array(trimmed_data, pa.binary()),
            }
        )

    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                trim_chunk(batch[part])
                for part in text_slices(batch["data"], _TRIM_BYTES)
            )

    schema = "doc_id long, digest long, key long, start int, end int, data binary"
    return passages.mapInArrow(trim_batches, schema)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each element in ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _blocks(passages: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Pack passages into suffix sort blocks in corpus order, merging adjacent passages."""
    sort_cols = [*_DOCUMENT_KEYS, "start"]

    def build_block(chunk: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, digests, starts, ends = (
            chunk[name].to_numpy() for name in (*sort_cols, "end")
        )
        is_span_start = (
            changes(doc_ids)
            | changes(digests)
            | (starts != np.roll(ends, 1) - window + 1)
        )
        data, offsets = flatten(chunk["data"])
        new_bytes = np.diff(offsets) - (window - 1) * ~is_span_start
        bounds = lengths_to_offsets(new_bytes)[np.append(is_span_start, True)]
        block = {
            "symbols": data[
                concat_ranges(offsets[1:] - new_bytes, new_bytes)
            ].tobytes(),
            "starts": pack(
                concat_ranges(bounds[:-1], np.diff(bounds) - window + 1).astype(
                    np.int32
                )
            ),
            "places": [bounds, *np.array([doc_ids, digests, starts])[:, is_span_start]],
        }
        return pa.RecordBatch.from_pylist([block])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_block(batch[part])
                for part in text_slices(batch["data"], block_bytes)
            )

    return checkpoint_and_cleanup(
        passages.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            build_blocks, "symbols binary, starts binary, places array<array<long>>"
        )
        .withColumn("block", monotonically_increasing_id())
    )


def _find_repeated_spans(blocks: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return the document spans in ``blocks`` covered by windows that also occur earlier."""

    def to_document_spans(block: dict) -> Iterator[tuple]:
        offsets, doc_ids, digests, starts = map(np.array, block["places"])
        repeat_starts = unpack_all(block["replies"], np.int32)
        low, high = merge_spans(repeat_starts, repeat_starts + window)
        # Split spans that cross passage boundaries within the block.
        first, last = (
            np.searchsorted(offsets, pos, "right") - 1 for pos in (low, high - 1)
        )
        idx = concat_ranges(first, last - first + 1)
        bounds = np.repeat([low, high], last - first + 1, axis=1).clip(
            offsets[idx], offsets[idx + 1]
        )
        return zip(
            doc_ids[idx],
            digests[idx],
            *(bounds - offsets[idx] + starts[idx]),
            strict=True,
        )

    text = BlockedText(blocks.drop("places"), symbol_bytes=1)
    locations = blocks.select("block", "places")
    matches = find_repeated_prefixes(
        text, window, min(block_bytes, KEYS_PER_RANGE), onto=locations
    )
    return checkpoint_and_cleanup(
        flat_map(
            matches, to_document_spans, "doc_id long, digest long, start int, end int"
        )
    )


def _merge_removed_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array."""
    endpoints = spans.groupBy(_DOCUMENT_KEYS).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    starts = expr("filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1))").alias(
        "start"
    )
    ends = expr(
        "filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1))"
    )
    return endpoints.select(
        *_DOCUMENT_KEYS, arrays_zip(starts, ends.alias("end")).alias("removed")
    )


def _apply_removals(rows: DataFrame, removals: DataFrame) -> DataFrame:
    removed = coalesce("removed", array())

    def extract_retained_slices(data: Column) -> Column:
        return zip_with(
            array_prepend(removed.end, 0),
            array_append(removed.start, F.length(data)),
            lambda start, end: _slice_bytes(data, start, end).cast("string"),
        )

    return rows.join(removals, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        array_join(let(col("data"), extract_retained_slices), "")
        .cast("binary")
        .alias("kept"),
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Slice a value bound with ``let``. A plain binary column would be fully copied per slice."""
    return data.substr(start + 1, end - start)
