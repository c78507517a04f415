"""Consume messages from a topic into the typed flow store."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    get,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming.listener import SourceProgress, StreamingQueryProgress
from pyspark.sql.types import StructType

from flowwarden.operators.messages import decode, quarantine_reason, payload_text
from flowwarden.schema import (
    FLOW_FIELDS,
    REPLAY_FIELDS,
    Field,
    get_column_names,
    quoted,
)
from flowwarden.sources import storage
from flowwarden.sources.tables import create_dataframe
from flowwarden.sources.topics import Topic
from flowwarden.streaming.batch_table import BatchTable
from flowwarden.streaming.runner import CATCH_UP, Schedule, run_stream

logger = logging.getLogger(__name__)

STORE_SCHEDULE = Schedule(every_seconds=10)
PREVIEW_SCHEDULE = Schedule(every_seconds=5, timeout_seconds=60)
PREVIEW_ROWS = 5

# Derive the record id from the offset and partition, so it is stable when a batch is replayed.
_RECORD_ID_EXPR = "shiftleft(offset_no, 16) | partition_no AS record_id"
_PROGRESS_SCHEMA = (
    "started_at timestamp, messages bigint, batch_seconds double, messages_per_second double,"
    " consumed_so_far bigint, backlog_messages bigint"
)


def consume(
    messages: DataFrame,
    store_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    fields: Sequence[Field] = FLOW_FIELDS,
    keep_replay_columns: bool = False,
    schedule: Schedule = CATCH_UP,
    progress: ProgressReport | None = None,
) -> None:
    """Append each streamed message to the store exactly once, with its batch's processing time.

    If ``quarantine_path`` is set, invalid messages are routed there. Otherwise they are stored with
    nulls for unparseable fields. ``keep_replay_columns`` also stores the send time and row index,
    which distinguish duplicate deliveries from separate flows with identical values.

    With a quarantine or a ``progress`` report, the store is partitioned by batch. An existing store
    cannot switch between the partitioned and unpartitioned layouts.
    """
    spark = messages.sparkSession
    all_fields = (*fields, *REPLAY_FIELDS)
    decoded_df = decode(
        messages.withColumn("processing_ts", current_timestamp()), all_fields
    )
    value_columns = get_column_names(all_fields if keep_replay_columns else fields)
    output_exprs = [_RECORD_ID_EXPR, *map(quoted, value_columns), "processing_ts"]
    store_table = BatchTable(store_path)

    partition_by_batch = quarantine_path or progress
    if (
        storage.exists(spark, f"{store_path}/_spark_metadata")
        if partition_by_batch
        else store_table.has_batches(spark)
    ):
        raise ValueError(
            f"{store_path} was begun with other settings for quarantine and progress"
        )
    if not partition_by_batch:
        writer = (
            decoded_df.selectExpr(*output_exprs)
            .writeStream.format("parquet")
            .option("path", store_path)
        )
        run_stream(writer, checkpoint, schedule)
        return

    for location in filter(None, (store_path, quarantine_path)):
        BatchTable(location).require_checkpoint(spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.time()
        with storage.cached(batch_df):
            store_table.write(batch_df.filter("fault IS NULL").drop("fault"), batch_id)
            if quarantine_path:
                invalid_df = batch_df.filter("fault IS NOT NULL").select("fault.*")
                BatchTable(quarantine_path).write(invalid_df, batch_id)
            if progress:
                progress.record(batch_id, batch_df.count(), start_time)

    validated_df = (
        _with_error_details(decoded_df)
        if quarantine_path
        else decoded_df.withColumn("fault", lit(None))
    )
    writer = validated_df.selectExpr(*output_exprs, "fault").writeStream.foreachBatch(
        process_batch
    )
    run_stream(writer, checkpoint, schedule, on_progress=progress and progress.complete)


def _with_error_details(decoded_df: DataFrame) -> DataFrame:
    error_details = struct(
        "partition_no",
        "offset_no",
        "reason",
        get("mistyped_keys", 0).alias("first_mistyped_key"),
        payload_text().alias("payload_text"),
    )
    with_reason_df = decoded_df.withColumn("reason", quarantine_reason())
    return with_reason_df.withColumn("fault", when(isnotnull("reason"), error_details))


class ProgressReport:
    """A table recording the size, throughput and backlog of every batch of :func:`consume`.

    Each batch's row is written before the commit, so an interruption cannot leave it unreported.
    """

    def __init__(self, spark: SparkSession, topic: Topic, location: str) -> None:
        self._spark = spark
        self._table = BatchTable(location)
        self._backlog = topic.backlog_gauge(spark)
        self._consumed_before: dict[int, int] = {}
        self._without_backlog: dict[int, tuple] = {}

    def record(self, batch_id: int, batch_size: int, start_time: float) -> None:
        if (previous_total := self._consumed_before.get(batch_id)) is None:
            previous_batches_df = self.read().filter(col("batch_id") < batch_id)
            previous_total = previous_batches_df.agg(F.sum("messages")).first()[0] or 0
        total_consumed = previous_total + batch_size
        duration = time.time() - start_time
        self._consumed_before = {batch_id + 1: total_consumed}
        started_at = datetime.fromtimestamp(start_time, UTC)
        self._write(
            batch_id,
            (started_at, batch_size, duration, batch_size / duration, total_consumed),
            None,
        )

    def complete(self, progress: StreamingQueryProgress) -> None:
        """Backfill the backlog for brokers that report it only after the batch is committed."""
        if metrics := self._without_backlog.pop(progress.batchId, None):
            self._write(progress.batchId, metrics, progress.sources[0])

    def read(self) -> DataFrame:
        progress_df = self._table.read(
            self._spark, StructType.fromDDL(_PROGRESS_SCHEMA)
        )
        return progress_df.selectExpr("batch_id", "* EXCEPT (batch_id)")

    def _write(
        self, batch_id: int, metrics: tuple, source_progress: SourceProgress | None
    ) -> None:
        _, batch_size, _, rate, total_consumed = metrics
        backlog = self._backlog(total_consumed, source_progress)
        self._table.write(
            create_dataframe(self._spark, [(*metrics, backlog)], _PROGRESS_SCHEMA),
            batch_id,
        )
        if backlog is None:
            self._without_backlog[batch_id] = metrics
        else:
            logger.info(
                "Batch %d: %d rows at %.0f/s, %d left",
                batch_id,
                batch_size,
                rate,
                backlog,
            )


def preview(
    messages: DataFrame,
    fields: Sequence[Field] = FLOW_FIELDS,
    schedule: Schedule = PREVIEW_SCHEDULE,
    stop_after: int | None = None,
) -> DataFrame:
    """Print the first parsed flows of every batch and return them with their ``batch_id``.

    The preview stops at the schedule's timeout, or once ``stop_after`` messages are processed.
    Spark's console sink would collect the whole batch to print five rows; this collects only five.
    """
    spark = messages.sparkSession
    folder = storage.create_scratch_folder(spark, "preview")
    preview_table = BatchTable(f"{folder}/shown")
    batch_sizes = []

    def parse_messages(df: DataFrame) -> DataFrame:
        return decode(df, fields).drop("topic", "payload", "mistyped_keys")

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        head_df = batch_df.orderBy("broker_ts", "partition_no", "offset_no").limit(
            PREVIEW_ROWS
        )
        # Materialize first, or Spark would push parsing below the limit and sort the whole batch.
        preview_table.write(parse_messages(storage.materialize(head_df)), batch_id)
        batch_size = batch_df.count()
        print(f"Batch {batch_id}: {batch_size} messages")
        preview_table.read_batch(batch_df.sparkSession, batch_id).show(
            PREVIEW_ROWS, truncate=True
        )
        batch_sizes.append(batch_size)

    def should_stop() -> bool:
        return stop_after is not None and sum(batch_sizes) >= stop_after

    timestamped_df = messages.withColumn("processing_ts", current_timestamp())
    writer = timestamped_df.writeStream.foreachBatch(show_batch)
    run_stream(writer, f"{folder}/checkpoint", schedule, until=should_stop)
    return preview_table.read(spark, parse_messages(timestamped_df).schema)
