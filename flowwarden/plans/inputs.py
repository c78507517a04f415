"""Shared readers for query inputs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators.captures import Captures
from flowwarden.sources.tables import (
    is_underpartitioned,
    read_table,
    repartition_if_small,
    table_path,
)
from flowwarden.sources.topics import FLOW_TOPIC, FolderTopic


def captures(spark: SparkSession, data_dir: str) -> Captures:
    """Read the raw captures with the default feature set."""
    return Captures(
        read_table(spark, data_dir, "capture_files"),
        read_table(spark, data_dir, "capture_lines"),
    )


def read_repartitioned_captures(spark: SparkSession, data_dir: str) -> Captures:
    """Read the captures, repartitioning if needed so per-field processing uses all cores."""
    raw_captures = captures(spark, data_dir)
    return Captures(
        raw_captures.files,
        repartition_if_small(raw_captures.lines, "file_id", "line_no"),
    )


def topic(data_dir: str, name: str | None = FLOW_TOPIC) -> FolderTopic:
    """Return a handle to one topic in the broker log, or to all topics if ``name`` is None."""
    return FolderTopic(table_path(data_dir, "flow_messages"), name)


def read_repartitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow topic, repartitioning if needed so payload processing uses all cores."""
    return repartition_if_small(
        topic(data_dir).read(spark), "partition_no", "offset_no"
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow topic as a stream, repartitioning if needed to use all cores."""
    stream = topic(data_dir).read_stream(spark)
    if is_underpartitioned(topic(data_dir).read(spark)):
        return stream.repartition(spark.sparkContext.defaultParallelism, "offset_no")
    return stream
