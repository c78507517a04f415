"""Queries that run a streaming job over a table until it has caught up, and return its output."""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from flowwarden.learning.saved_forest import SavedForest
from flowwarden.operators.messages import decode
from flowwarden.plans import inputs
from flowwarden.plans.inputs import read_message_stream
from flowwarden.schema import LABEL, SOURCE_FILE, infer_flow_fields
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table, stream_table, table_path
from flowwarden.sources.topics import create_folder_topic
from flowwarden.streaming import consumer, scoring
from flowwarden.streaming.batch_table import BatchTable
from flowwarden.streaming.monitors import accuracy, attacks, labels, ports, sessions
from flowwarden.streaming.paced_replay import DEFAULT_RATE, replay_paced


def stream_paced_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``unified_flows`` to a topic in order, with rate limiting disabled.

    Returns each flow with the second it would be sent at the default rate.
    """
    scratch_dir = create_scratch_folder(spark, "paced-replay")
    topic = create_folder_topic(spark, f"{scratch_dir}/topic")
    replay_paced(
        read_table(spark, data_dir, "unified_flows"), topic, scratch_dir, rate=0
    )
    return decode(topic.read_sent(spark), [LABEL, SOURCE_FILE]).selectExpr(
        "dataset_row_index",
        "flow_id",
        f"dataset_row_index DIV {DEFAULT_RATE} AS due_second",
        "label",
        "source_file",
    )


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return five parsed flows every five seconds, for a minute or until the log ends."""
    topic = inputs.topic(data_dir)
    fields = infer_flow_fields(read_table(spark, data_dir, "unified_flows").schema)
    return consumer.preview(
        topic.read_stream(spark), fields, stop_after=topic.read(spark).count()
    )


def stream_flows_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a store using the column types of ``unified_flows``.

    Returns the stored flows without ``processing_ts``.
    """
    scratch_dir = create_scratch_folder(spark, "store")
    fields = infer_flow_fields(read_table(spark, data_dir, "unified_flows").schema)
    store_path = f"{scratch_dir}/flows"
    checkpoint_path = f"{scratch_dir}/checkpoint"
    consumer.consume(
        read_message_stream(spark, data_dir), store_path, checkpoint_path, fields=fields
    )
    return spark.read.parquet(store_path).drop("processing_ts")


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages, quarantine invalid ones and return the latter with a reason."""
    scratch_dir = create_scratch_folder(spark, "store")
    store_path = f"{scratch_dir}/flows"
    quarantine_path = f"{scratch_dir}/quarantine"
    consumer.consume(
        read_message_stream(spark, data_dir),
        store_path,
        f"{scratch_dir}/checkpoint",
        quarantine_path,
    )
    return BatchTable(quarantine_path).read(spark).drop("batch_id")


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a store and return each batch's message count, rate and backlog."""
    scratch_dir = create_scratch_folder(spark, "store")
    report = consumer.ProgressReport(
        spark, inputs.topic(data_dir), f"{scratch_dir}/progress"
    )
    store_path = f"{scratch_dir}/flows"
    checkpoint_path = f"{scratch_dir}/checkpoint"
    consumer.consume(
        read_message_stream(spark, data_dir),
        store_path,
        checkpoint_path,
        progress=report,
    )
    return report.read()


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running count, share and latest arrival time of each label."""
    return _run_monitor_to_completion(labels, read_message_stream(spark, data_dir))


def stream_attack_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume per attack type in one-minute windows on send time, sliding every 10 seconds."""
    return _run_monitor_to_completion(attacks, read_message_stream(spark, data_dir))


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages per topic and partition, splitting on gaps longer than 15 seconds."""
    return _run_monitor_to_completion(
        sessions, inputs.topic(data_dir, name=None).read_stream(spark)
    )


def stream_heavy_ports_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter ports that receive at least 1% of live traffic."""
    return _run_monitor_to_completion(ports, read_message_stream(spark, data_dir))


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``flow_scores`` and compute hourly accuracy for each detector."""
    return _run_monitor_to_completion(
        accuracy, stream_table(spark, table_path(data_dir, "flow_scores"))
    )


def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each live flow that the saved forest classifies as an attack."""
    forest = SavedForest(read_table(spark, data_dir, "forest_nodes"))
    scratch_dir = create_scratch_folder(spark, "alerts")
    return scoring.raise_alerts(
        read_message_stream(spark, data_dir), forest, scratch_dir
    )


def _run_monitor_to_completion(monitor: ModuleType, stream: DataFrame) -> DataFrame:
    scratch_dir = create_scratch_folder(stream.sparkSession, "monitor")
    monitor.track(stream, scratch_dir)
    return monitor.view(stream.sparkSession, scratch_dir)
