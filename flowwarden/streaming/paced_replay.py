"""Rate-limited replay of a flow table as a message stream."""

from __future__ import annotations

import hashlib
import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from flowwarden.operators.messages import encode
from flowwarden.operators.ordering import build_position_index
from flowwarden.operators.replay import compute_chunk_size, index_flows, get_slice_end
from flowwarden.sources import storage
from flowwarden.sources.tables import overwrite
from flowwarden.sources.topics import Topic
from flowwarden.streaming.runner import Schedule, run_stream

logger = logging.getLogger(__name__)

DEFAULT_RATE = 500
# Seconds of messages per micro-batch. Interrupts only take effect at batch boundaries.
BATCH_SECONDS = 5
REPORT_SECONDS = 5

_RELEASES_PER_SECOND = 50
_RATE_PER_TASK = 10_000
_BATCH_ROWS_PER_CORE = 1 << 20


class ReplayResult(NamedTuple):
    """The number of rows sent and the offset from which the next run should resume."""

    sent_rows: int
    next_skip: int


def replay_paced(
    flows: DataFrame,
    topic: Topic,
    workspace: str,
    rate: float = DEFAULT_RATE,
    skip: int = 0,
    limit: int | None = None,
    batch_seconds: float = BATCH_SECONDS,
    interrupted: Callable[[], bool] | None = None,
) -> ReplayResult:
    """Publish a slice of the flows in order at ``rate`` messages per second (0 for unthrottled).

    The rate is never exceeded, even to catch up after the short pause between batches. Once
    ``interrupted`` returns True, the in-flight batch is delivered and the run stops.

    The workspace stores only a position index, used to look up each batch's range of flow IDs, and
    the rate source's checkpoint. Calling again with the same arguments resumes the previous run.
    A workspace created for a different table is rejected.
    """
    if min(rate, skip, limit or 0) < 0 or batch_seconds <= 0:
        raise ValueError(
            "rate, skip and limit must not be negative, and batches must take time"
        )
    spark = flows.sparkSession
    index = _get_or_create_index(flows, workspace)
    end = get_slice_end(index.agg(F.sum("size")).first()[0] or 0, skip, limit)
    while (
        resume_position := _read_resume_position(
            spark, _get_run_folder(workspace, skip, end)
        )
    ) is not None:
        skip = resume_position
    sender = _ReplayBatchSender(
        flows,
        index,
        topic,
        _get_run_folder(workspace, skip, end),
        rate,
        skip,
        end,
        interrupted,
    )

    max_batch_rows = spark.sparkContext.defaultParallelism * _BATCH_ROWS_PER_CORE
    batch_rows = math.ceil(rate * batch_seconds) or min(
        compute_chunk_size(end - skip), max_batch_rows
    )
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", batch_rows)
        .load()
    )
    writer = rate_stream.writeStream.foreachBatch(sender.send)
    run_stream(writer, f"{sender.folder}/checkpoint", Schedule(0), until=sender.poll)
    return ReplayResult(sender.sent, sender.next_skip)


@dataclass
class _ReplayBatchSender:
    """Publishes flows per micro-batch, using rate source values as row offsets from ``skip``."""

    flows: DataFrame
    index: DataFrame
    topic: Topic
    folder: str
    rate: float
    skip: int
    end: int
    interrupted: Callable[[], bool] | None
    sent: int = 0
    last_index: int | None = None
    next_skip: int | None = None
    started: float = field(default_factory=time.monotonic)
    reports: int = 0

    def send(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.next_skip is not None:
            return
        offset, batch_size = batch_df.agg(F.min("value"), count("*")).first()
        start = min(self.skip + offset, self.end)
        if start == self.end:
            # Receiving a batch past the end confirms that the last batch of flows was committed.
            self.next_skip = start
        elif self.last_index is not None and self.interrupted and self.interrupted():
            # The rate source keeps advancing while nothing is sent, so the next call needs a new
            # checkpoint.
            storage.write_text(
                self.flows.sparkSession, f"{self.folder}/next-skip", str(start)
            )
            self.next_skip = start
        else:
            batch_size = min(batch_size, self.end - start)
            indexed_flows = index_flows(self.flows, start, batch_size, self.index)
            messages = (
                _throttle_messages(indexed_flows, self.rate)
                if self.rate
                else encode(indexed_flows)
            )
            run_id = hashlib.sha256(self.folder.encode()).hexdigest()[:16]
            self.sent += self.topic.publish(messages, start, f"{run_id}.{batch_id}")
            self.last_index = start + batch_size - 1

    def poll(self) -> bool:
        """Log progress periodically and return whether the run has finished."""
        elapsed = time.monotonic() - self.started
        if elapsed // REPORT_SECONDS > self.reports:
            self.reports, rate = int(elapsed // REPORT_SECONDS), self.sent / elapsed
            logger.info(
                "Sent %d flows up to row %s at %.1f/s", self.sent, self.last_index, rate
            )
        return self.next_skip is not None


def _throttle_messages(indexed_flows: DataFrame, rate: float) -> DataFrame:
    """Encode flows as messages that each task timestamps and emits in small rate-limited chunks."""
    num_tasks = math.ceil(rate / _RATE_PER_TASK)
    seconds_per_row = num_tasks / rate
    chunk_size = math.ceil(rate / num_tasks / _RELEASES_PER_SECOND)

    def throttle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        emit_at = time.monotonic()
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                now = time.monotonic()
                emit_at = max(emit_at + len(chunk) * seconds_per_row, now)
                time.sleep(emit_at - now)
                yield chunk.append_column(
                    "ingest_ts", pa.repeat(time.time(), len(chunk))
                )

    partition_id = (col("dataset_row_index") % num_tasks).cast("int")
    partitioned = indexed_flows.drop("ingest_ts").repartitionById(
        num_tasks, partition_id
    )
    schema = partitioned.selectExpr("*", "double(NULL) AS ingest_ts").schema
    timestamped = partitioned.sortWithinPartitions("dataset_row_index").mapInArrow(
        throttle_partition, schema
    )
    return encode(timestamped, sent_at=col("ingest_ts"))


def _get_or_create_index(flows: DataFrame, workspace: str) -> DataFrame:
    """Load or build the workspace's position index, which is valid only for its source table."""
    spark = flows.sparkSession
    index_path = f"{workspace}/index"
    digest_path = f"{workspace}/table"
    id_stats = flows.agg(count("*"), bit_xor(xxhash64("flow_id"))).first()
    table_signature = repr([sorted(flows.inputFiles()), flows.dtypes, *id_stats])
    digest = hashlib.sha256(table_signature.encode()).hexdigest()
    if not storage.is_committed(spark, index_path):
        storage.write_text(spark, digest_path, digest)
        overwrite(build_position_index(flows, "flow_id"), index_path)
    elif storage.read_text(spark, digest_path) != digest:
        raise ValueError(f"The workspace {workspace} was made for another table")
    return spark.read.parquet(index_path)


def _get_run_folder(workspace: str, skip: int, end: int) -> str:
    return f"{workspace}/rows-{skip}-to-{end}"


def _read_resume_position(spark: SparkSession, folder: str) -> int | None:
    resume_path = f"{folder}/next-skip"
    text = storage.exists(spark, resume_path) and storage.read_text(spark, resume_path)
    return int(text) if text else None
