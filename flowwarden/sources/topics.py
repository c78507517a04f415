"""Flow message topics, backed by Kafka or by a folder that emulates a broker.

Both are read with :data:`LOG_SCHEMA`, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

import pyspark
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming.listener import SourceProgress

from flowwarden.functions.times import wall_clock
from flowwarden.sources import storage
from flowwarden.sources.tables import stream_table, write_table

FLOW_TOPIC = "network-flows"
LOG_SCHEMA = "topic string, partition_no long, offset_no long, broker_ts timestamp, payload binary"

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

OffsetRanges = Mapping[int, tuple[int, int]]
# Takes the total messages consumed and the source progress (None before the commit).
# Returns the backlog, or None if it is unknown.
BacklogCallback = Callable[[int, SourceProgress | None], int | None]

_MESSAGES_PER_TASK = 250_000


class Topic(Protocol):
    """The broker interface used by jobs."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""

    def read_offsets(self, spark: SparkSession, ranges: OffsetRanges) -> DataFrame:
        """Read the messages in the given inclusive offset range of each partition."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def publish(self, messages: DataFrame, first_index: int, send_id: str) -> int:
        """Publish encoded flows indexed from ``first_index``, unkeyed, and return the count sent.

        ``send_id`` is an idempotency key that stays the same across retries of a send.
        """

    def backlog_gauge(self, spark: SparkSession) -> BacklogCallback:
        """Return a callback that cheaply measures consumer lag, in messages, for each batch."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, whose sink has at-least-once delivery."""

    servers: str
    name: str = FLOW_TOPIC
    messages_per_batch: int | None = None

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this, read parallelism is limited to one task per topic partition.
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }

    def stream_options(self, cores: int) -> dict[str, str]:
        """Return streaming options. By default, batches are capped at two tasks per core."""
        batch_size = self.messages_per_batch or 2 * cores * _MESSAGES_PER_TASK
        return {**self.source_options(), "maxOffsetsPerTrigger": str(batch_size)}

    def range_options(self, ranges: OffsetRanges) -> dict[str, str]:
        def to_topic_json(value) -> str:
            return json.dumps({self.name: value})

        return {
            "kafka.bootstrap.servers": self.servers,
            "assign": to_topic_json(list(ranges)),
            "startingOffsets": to_topic_json(
                {part: first for part, (first, _) in ranges.items()}
            ),
            "endingOffsets": to_topic_json(
                {part: last + 1 for part, (_, last) in ranges.items()}
            ),
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.linger.ms": "5",
            "kafka.acks": "1",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        with _explain_missing_connector():
            return to_log_schema(
                spark.read.load(format="kafka", **self.source_options())
            )

    def read_offsets(self, spark: SparkSession, ranges: OffsetRanges) -> DataFrame:
        with _explain_missing_connector():
            return to_log_schema(
                spark.read.load(format="kafka", **self.range_options(ranges))
            )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = self.stream_options(spark.sparkContext.defaultParallelism)
        with _explain_missing_connector():
            return to_log_schema(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, first_index: int, send_id: str) -> int:
        observation = Observation()
        values_df = messages.selectExpr("payload AS value").observe(
            observation, count("*").alias("rows")
        )
        with _explain_missing_connector():
            values_df.write.save(format="kafka", mode="append", **self.sink_options())
        return observation.get["rows"]

    def backlog_gauge(self, spark: SparkSession) -> BacklogCallback:
        def get_backlog(
            total_consumed: int, source_progress: SourceProgress | None
        ) -> int | None:
            if source_progress is None:
                return None
            latest_offsets = json.loads(source_progress.latestOffset)[self.name]
            end_offsets = json.loads(source_progress.endOffset)[self.name]
            return sum(
                offset - end_offsets.get(part, 0)
                for part, offset in latest_offsets.items()
            )

        return get_backlog


@contextmanager
def _explain_missing_connector() -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        hint = f"start Spark with spark.jars.packages={KAFKA_CONNECTOR}"
        raise RuntimeError(f"The Kafka connector is missing: {hint}") from error


def to_log_schema(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to :data:`LOG_SCHEMA`."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS offset_no",
        "timestamp AS broker_ts",
        "value AS payload",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic in a Parquet-backed broker log; ``name=None`` reads all topics in the log.

    Each send is written to a hidden staging folder and then renamed to ``<end offset>-<send id>``,
    making it atomic for readers and idempotent on retry. A folder supports only one producer at
    a time.
    """

    location: str
    name: str | None = FLOW_TOPIC
    files_per_batch: int | None = None
    partitions: int = 3

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, LOG_SCHEMA)

    def read_sent(self, spark: SparkSession) -> DataFrame:
        """Read messages with the ``dataset_row_index`` and ``flow_id`` recorded at publish time."""
        return self._read(
            spark, f"{LOG_SCHEMA}, dataset_row_index bigint, flow_id bigint"
        )

    def read_offsets(self, spark: SparkSession, ranges: OffsetRanges) -> DataFrame:
        predicates = (
            f"(partition_no = {partition} AND offset_no BETWEEN {first} AND {last})"
            for partition, (first, last) in ranges.items()
        )
        return self.read(spark).filter(" OR ".join(predicates))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._own(
            stream_table(spark, self.location, LOG_SCHEMA, self.files_per_batch)
        )

    def end_offset(self, spark: SparkSession) -> int:
        """Return the starting offset of the next send, which is the same for all partitions."""
        latest_folder = storage.find_last_name(spark, self.location, "[0-9]*-*")
        return int(latest_folder.partition("-")[0]) if latest_folder else 0

    def publish(self, messages: DataFrame, first_index: int, send_id: str) -> int:
        spark = messages.sparkSession
        if storage.find_last_name(spark, self.location, f"[0-9]*-{send_id}"):
            return 0
        start_offset = self.end_offset(spark)
        relative_offset = f"(dataset_row_index - {first_index}) DIV {self.partitions}"
        log_df = messages.select(
            lit(self.name).alias("topic"),
            expr(f"dataset_row_index % {self.partitions} AS partition_no"),
            expr(f"{start_offset} + {relative_offset} AS offset_no"),
            wall_clock().alias("broker_ts"),
            expr("binary(payload) AS payload"),
            "dataset_row_index",
            "flow_id",
        )
        staging_path = f"{self.location}/_sending-{uuid.uuid4().hex}"
        metrics = write_table(
            log_df,
            staging_path,
            end=expr(f"coalesce(max(offset_no) + 1, {start_offset})"),
        )
        storage.rename(
            spark, staging_path, f"{self.location}/{metrics['end']:019d}-{send_id}"
        )
        return metrics["rows"]

    def backlog_gauge(self, spark: SparkSession) -> BacklogCallback:
        """Count existing messages up front and return a callback that scans only new files."""
        seen_files, total_messages = set(), 0

        def get_backlog(
            total_consumed: int, source_progress: SourceProgress | None
        ) -> int:
            nonlocal total_messages
            if new_files := set(self.read(spark).inputFiles()) - seen_files:
                patterns = (
                    re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
                    for uri in new_files
                )
                total_messages += self._own(
                    spark.read.schema(LOG_SCHEMA).parquet(*patterns)
                ).count()
                seen_files.update(new_files)
            return total_messages - total_consumed

        get_backlog(0, None)
        return get_backlog

    def _read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._own(
            spark.read.schema(schema).parquet(self.location, recursiveFileLookup=True)
        )

    def _own(self, log_df: DataFrame) -> DataFrame:
        return log_df if self.name is None else log_df.filter(col("topic") == self.name)


def create_folder_topic(
    spark: SparkSession, location: str, name: str = FLOW_TOPIC
) -> FolderTopic:
    """Create a folder topic that is readable before any message is published."""
    storage.make_folder(spark, location)
    return FolderTopic(location, name)
