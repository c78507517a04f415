"""Flow count, traffic share and latest arrival time per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when, zeroifnull

from flowwarden.functions.labels import is_attack, is_benign
from flowwarden.functions.numbers import percent
from flowwarden.operators.messages import decode
from flowwarden.schema import LABEL
from flowwarden.sources.storage import cached
from flowwarden.streaming.live_tables import SnapshotTable
from flowwarden.streaming.runner import CATCH_UP, Schedule

_SUMMARY_SCHEMA = "label string, traffic_type string, flows bigint, percent_of_all double, last_seen timestamp"


def track(messages: DataFrame, folder: str, schedule: Schedule = CATCH_UP) -> None:
    """Overwrite the ``summary`` table on each batch, since any message changes all percentages."""
    traffic_type = (
        when(is_benign(), "Benign").when(is_attack(), "Attack").otherwise("Unlabelled")
    )
    summary = _summary_table(folder)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            batch_df.union(
                summary.read(batch_df.sparkSession, batch_id).select(batch_df.columns)
            )
            .groupBy("label")
            .agg(F.sum("flows").alias("flows"), F.max("last_seen").alias("last_seen"))
        )
        with cached(counts):
            total = counts.agg(zeroifnull(F.sum("flows"))).first()[0]
            label_stats = counts.withColumn("total", lit(total)).select(
                "label",
                traffic_type.alias("traffic_type"),
                "flows",
                percent("flows", "total").alias("percent_of_all"),
                "last_seen",
            )
            summary.write(label_stats, batch_id)

    label_events = decode(messages, [LABEL]).selectExpr(
        "label", "1L AS flows", "broker_ts last_seen"
    )
    summary.follow(label_events, f"{folder}/checkpoint", schedule, update_summary)


def view(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per label. Unlabelled and malformed messages are grouped under null."""
    return _summary_table(folder).read(spark)


def _summary_table(folder: str) -> SnapshotTable:
    return SnapshotTable(f"{folder}/summary", _SUMMARY_SCHEMA)
