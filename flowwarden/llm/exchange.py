"""Shuffle utilities for workloads with roughly one record per word or byte of a corpus.

These records are too small to justify a Spark row each, so they are packed into one compressed row
per batch and bucket. The bucket count scales with the data so that each bucket fits in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    groups,
    mix64,
    pack,
    run_bounds,
    unpack_all,
)
from flowwarden.session import setting
from flowwarden.sources.storage import materialize, scratch_table

BUCKET_RECORDS = 1 << 19

_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_cleanup(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files."""
    with setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        # This config is read at DataFrame creation, so select("*") is needed to pick it up.
        return materialize(frame.select("*"))


@contextmanager
def staging() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages large results in scratch tables.

    Works like :func:`checkpoint_and_cleanup`, but the tables are dropped when the context exits.
    """
    with ExitStack() as stack:

        def stage(frame: DataFrame) -> DataFrame:
            with setting(frame.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
                return stack.enter_context(scratch_table(frame, "staged"))

        yield stage


def total(frame: DataFrame, column: Column | str) -> int:
    return frame.agg(F.sum(column)).first()[0] or 0


def bucket_count(records: int) -> int:
    return records // BUCKET_RECORDS + 1


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into buckets, preserving hash order."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join against a lookup table with one row per key.

    Wrapping the join keys in a struct stops them from matching any upstream or downstream
    partitioning, which lets adaptive query execution (AQE) split skewed keys across tasks.
    """
    join_key = struct(*keys).alias("_key")
    return (
        rows.select("*", join_key)
        .join(lookup_df.select("*", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def flat_map(
    frame: DataFrame, expand: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map rows one at a time, for large units of work such as blocks or tiles."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                for output_row in expand(row.as_py()):
                    buffer.append(output_row)
                    buffer_bytes += sum(
                        len(value) for value in output_row if isinstance(value, bytes)
                    )
                    if len(buffer) == _BATCH_ROWS or buffer_bytes >= _BATCH_BYTES:
                        yield _to_record_batch(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)
        _release_memory()

    return frame.mapInArrow(expand_partition, schema)


def scatter_gather(
    blocks_df: DataFrame,
    build_requests: Callable[[dict], Iterable[tuple[int, bool, bytes]]],
    handle_requests: Callable[[int, list[bytes]], Iterable[bytes]],
    onto: DataFrame | None = None,
) -> DataFrame:
    """Scatter requests from blocks to buckets and return each ``block`` with its ``replies``.

    ``build_requests`` maps a block's row to (bucket, isolated, request) tuples. ``handle_requests``
    receives a bucket and its requests in block order, and returns one reply per request. Isolated
    requests are processed separately to avoid skewing their bucket. Replies are sorted by bucket.

    If given, ``onto`` must have one row per ``block`` and is joined to the replies before
    checkpointing. Joining after the checkpoint would reshuffle the replies on every read.
    """

    def route_requests(row: dict) -> Iterator[tuple]:
        for bucket, isolated, request in build_requests(row):
            yield bucket, row["block"] if isolated else None, row["block"], request

    def process_bucket(requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("block")
        replies = handle_requests(
            requests["bucket"][0].as_py(), requests["question"].to_pylist()
        )
        return requests.select(["block", "bucket"]).append_column(
            "reply", pa.array(list(replies))
        )

    replies_df = (
        flat_map(
            blocks_df,
            route_requests,
            "bucket long, owner long, block long, question binary",
        )
        .groupBy("bucket", "owner")
        .applyInArrow(process_bucket, "block long, bucket long, reply binary")
        .groupBy("block")
        .agg(sort_array(collect_list(struct("bucket", "reply"))).reply.alias("replies"))
    )
    return checkpoint_and_cleanup(
        replies_df if onto is None else onto.join(replies_df, "block")
    )


def find_duplicate_key_records(
    rows: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    record_dtype: np.dtype,
    expected_records: int,
) -> DataFrame:
    """Return a DataFrame of records that share their hash ``key`` with a different record.

    ``extract_records`` returns the records for a batch. Identical records may appear once or
    multiple times. To avoid skew from hot keys, each batch sends only one record per key to that
    key's bucket. The rest are already known to have duplicate keys and are salted across all buckets.
    """
    buckets = bucket_count(expected_records)
    flagged_dtype = np.dtype([("record", record_dtype), ("recurs", "?")])
    arrow_schema = pa.schema(
        (name, pa.from_numpy_dtype(record_dtype[name])) for name in record_dtype.names
    )

    def bucket_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in filter(len, map(extract_records, batches)):
            entries = np.zeros(len(records), flagged_dtype)
            entries["record"] = records
            entries = _mark_duplicate_keys(entries)
            entries = entries[entries["recurs"] | changes(entries["record"]["key"])]
            keys = entries["record"]["key"].astype(np.uint64)
            salt = np.arange(len(entries), dtype=np.uint64) * ~changes(keys)
            bucket_indices = dict(
                groups(assign_buckets(mix64(keys + salt * GOLDEN_GAMMA), buckets))
            )
            packed = [
                pack(entries.take(indices)) for indices in bucket_indices.values()
            ]
            yield pa.record_batch({"bucket": list(bucket_indices), "records": packed})
        _release_memory()

    def find_duplicates(bucket_table: pa.Table) -> pa.Table:
        entries = _mark_duplicate_keys(
            unpack_all(bucket_table["records"].to_pylist(), flagged_dtype)
        )
        duplicates = entries["record"][entries["recurs"]]
        return pa.table(
            [duplicates[name].copy() for name in record_dtype.names],
            schema=arrow_schema,
        )

    # Bucket assignment depends on batch boundaries, so persist it to keep task retries consistent.
    with scratch_table(
        rows.mapInArrow(bucket_records, "bucket long, records binary"), "records"
    ) as bucketed_df:
        return checkpoint_and_cleanup(
            bucketed_df.groupBy("bucket").applyInArrow(
                find_duplicates, from_arrow_schema(arrow_schema)
            )
        )


def _mark_duplicate_keys(entries: np.ndarray) -> np.ndarray:
    """Sort by key and flag all records of a key if any is already flagged or any two differ."""
    entries = entries.take(np.argsort(entries["record"]["key"]))
    keys = entries["record"]["key"]
    is_duplicate = entries["recurs"] | (changes(entries["record"]) & ~changes(keys))
    bounds = run_bounds(keys)
    entries["recurs"] = np.repeat(
        np.logical_or.reduceat(is_duplicate, bounds[:-1]), np.diff(bounds)
    )
    return entries


def _release_memory() -> None:
    """Release unused memory to the OS, since reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(rows: list[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows, strict=True))), schema=arrow_schema
    )
