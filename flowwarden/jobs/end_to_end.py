"""End-to-end pipeline from raw captures to an evaluated, saved detector."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.replay import replay
from flowwarden.jobs.training import prepare_training_table, train_binary
from flowwarden.jobs.unify import unify_captures
from flowwarden.learning.forest import STANDARD_FOREST, ForestSettings
from flowwarden.operators import metrics, traffic
from flowwarden.operators.captures import Captures
from flowwarden.operators.replay import DEFAULT_NUM_CHUNKS, compute_chunk_size
from flowwarden.schema import infer_flow_fields
from flowwarden.sources import storage
from flowwarden.sources.tables import create_dataframe
from flowwarden.sources.topics import create_folder_topic
from flowwarden.streaming.consumer import consume

_SUMMARY_COLUMN_TYPES = {
    "records_read": "bigint",
    "unified_rows": "bigint",
    "messages_sent": "bigint",
    "stored_rows": "bigint",
    "benign_rows": "bigint",
    "attack_rows": "bigint",
    "usable_rows": "bigint",
    "test_rows": "bigint",
    "accuracy": "double",
    "weighted_f1": "double",
}


def build_detector(
    captures: Captures, output_dir: str, settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Clean, replay, consume, prepare and train, returning a single row of summary statistics.

    Writes ``unified``, ``topic``, ``store``, ``training``, ``model`` and ``results`` under
    ``output_dir``. Each completed stage saves its statistics in ``stages`` and is skipped on
    restart. An interrupted stage is rerun; all stages are idempotent, so no rows are duplicated.
    """
    spark = captures.files.sparkSession
    unified_path, store_path, training_path = (
        f"{output_dir}/{name}" for name in ("unified", "store", "training")
    )
    topic = create_folder_topic(spark, f"{output_dir}/topic")
    stats = {}

    def clean() -> dict:
        report = unify_captures(captures, unified_path)
        return {
            "records_read": report.records_read,
            "unified_rows": report.unified_rows,
        }

    def send() -> dict:
        flows = spark.read.parquet(unified_path)
        chunk_size = compute_chunk_size(stats["unified_rows"])
        for chunk in range(DEFAULT_NUM_CHUNKS):
            replay(
                flows,
                topic,
                skip=chunk * chunk_size,
                limit=chunk_size,
                send_id=f"chunk{chunk}",
            )
        return {"messages_sent": topic.read(spark).count()}

    def receive() -> dict:
        fields = infer_flow_fields(spark.read.parquet(unified_path).schema)
        consume(
            topic.read_stream(spark),
            store_path,
            f"{output_dir}/checkpoint",
            fields=fields,
        )
        overview = traffic.build_overview(spark.read.parquet(store_path)).first()
        return {
            "stored_rows": overview.total_flows,
            "benign_rows": overview.benign_count,
            "attack_rows": overview.total_flows - overview.benign_count,
        }

    def prepare() -> dict:
        row_count = prepare_training_table(
            spark.read.parquet(store_path), training_path, stats["unified_rows"]
        )
        return {"training_rows": row_count}

    def train() -> dict:
        flows = spark.read.parquet(training_path)
        run = train_binary(
            flows, f"{output_dir}/model", f"{output_dir}/results", settings
        )
        test_metrics = metrics.overall_metrics(run.confusion).first()
        return {
            "usable_rows": run.used_rows,
            "test_rows": test_metrics.flows or 0,
            "accuracy": test_metrics.accuracy,
            "weighted_f1": test_metrics.weighted_f1,
        }

    for stage in (clean, send, receive, prepare, train):
        stats |= _run_stage_once(
            spark, f"{output_dir}/stages/{stage.__name__}.json", stage
        )
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _SUMMARY_COLUMN_TYPES.items()
    )
    return create_dataframe(
        spark, [[stats[name] for name in _SUMMARY_COLUMN_TYPES]], schema
    )


def _run_stage_once(
    spark: SparkSession, marker_path: str, stage: Callable[[], dict]
) -> dict:
    # The completion marker is empty if the job was interrupted between creating and closing it.
    if storage.exists(spark, marker_path) and (
        text := storage.read_text(spark, marker_path)
    ):
        return json.loads(text)
    stats = stage()
    storage.write_text(spark, marker_path, json.dumps(stats))
    return stats
