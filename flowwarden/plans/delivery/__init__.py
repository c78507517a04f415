"""Queries on the replay of ``unified_flows`` and on its broker log, ``flow_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.replay import backfill_missing_flows, replay, resume_replay
from flowwarden.operators import delivery
from flowwarden.operators.messages import decode, detect_schema_drift
from flowwarden.operators.replay import build_chunk_plan
from flowwarden.plans import inputs
from flowwarden.schema import get_fields
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table
from flowwarden.sources.topics import FolderTopic
from flowwarden.streaming.paced_replay import DEFAULT_RATE


def replay_flows_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all flows as numbered JSON messages and return the topic's contents."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    replay(read_table(spark, data_dir, "unified_flows"), topic)
    return topic.read_sent(spark).selectExpr(
        "dataset_row_index", "flow_id", "topic", "string(payload) AS payload"
    )


def replay_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan three replay runs that together send every flow exactly once."""
    return build_chunk_plan(read_table(spark, data_dir, "unified_flows"))


def replay_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the replay after the last flow in the broker log and return the new messages."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    flows = read_table(spark, data_dir, "unified_flows")
    resume_replay(
        flows, topic, archived=inputs.read_repartitioned_messages(spark, data_dir)
    )
    return _read_sent_flows(spark, topic)


def replay_interrupt_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a rate-limited replay after one second and resume from its reported ``next_skip``.

    Returns the messages published by both runs.
    """
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    flows = read_table(spark, data_dir, "unified_flows")

    def has_messages() -> bool:
        return topic.end_offset(spark) > 0

    next_skip = replay(
        flows, topic, DEFAULT_RATE, batch_seconds=1, interrupted=has_messages
    ).next_skip
    second_run_offset = topic.end_offset(spark)
    replay(flows, topic, skip=next_skip)
    output_columns = ["dataset_row_index", "label", "source_file"]
    return decode(
        topic.read(spark), get_fields(*output_columns, "ingest_ts")
    ).selectExpr(
        *output_columns,
        f"if(offset_no < {second_run_offset}, 1, 2) AS run_no",
        f"{next_skip}L AS reported_skip",
        "ingest_ts",
    )


def replay_missing_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill flows missing from the broker log (lost or unsent) and return the new messages."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    flows = read_table(spark, data_dir, "unified_flows")
    backfill_missing_flows(
        flows, topic, archived=inputs.read_repartitioned_messages(spark, data_dir)
    )
    return _read_sent_flows(spark, topic)


def replay_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report producer throughput and progress in five-second windows."""
    return delivery.throughput(inputs.read_repartitioned_messages(spark, data_dir))


def delivery_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic size and the first three messages of each partition."""
    return delivery.probe_topic(spark, inputs.topic(data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect message schema drift: added keys, missing keys and type mismatches."""
    return detect_schema_drift(inputs.read_repartitioned_messages(spark, data_dir))


def row_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered message counts with source flow counts, overall and per file."""
    flows = read_table(spark, data_dir, "unified_flows")
    return delivery.reconcile_row_counts(
        flows, inputs.read_repartitioned_messages(spark, data_dir)
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each flow's message was lost, duplicated or altered."""
    flows = read_table(spark, data_dir, "unified_flows")
    return delivery.reconcile_delivery(
        flows, inputs.read_repartitioned_messages(spark, data_dir)
    )


def delivery_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replay skip and limit needed to backfill each gap in the topic."""
    flows = read_table(spark, data_dir, "unified_flows")
    return delivery.find_missing_ranges(
        inputs.read_repartitioned_messages(spark, data_dir), flows.count()
    )


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute producer-to-broker latency percentiles by partition and hour."""
    return delivery.delay_percentiles(
        inputs.read_repartitioned_messages(spark, data_dir)
    )


def _read_sent_flows(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    payload_columns = ["destination_port", "label", "source_file"]
    sent_flows = decode(topic.read_sent(spark), get_fields(*payload_columns))
    return sent_flows.select("dataset_row_index", "flow_id", *payload_columns)
