"""Flow counts per attack type over sliding event-time windows, based on send time.

The stream counts each message once, in its slide interval. Window totals are the sum of their
slide counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor

from flowwarden.functions.labels import is_attack
from flowwarden.functions.times import floor_to, has_sent_time
from flowwarden.operators.lookups import with_group_total
from flowwarden.operators.messages import decode
from flowwarden.schema import INGEST_TS, LABEL
from flowwarden.streaming.live_tables import CompactingTable
from flowwarden.streaming.runner import CATCH_UP, Schedule

WINDOW_SECONDS = 60
SLIDE_SECONDS = 10

_SLIDE_COUNTS_SCHEMA = "slide bigint, label string, flows bigint"


def track(messages: DataFrame, folder: str, schedule: Schedule = CATCH_UP) -> None:
    """Count messages with a send time by slide interval and label. Late data is never dropped."""
    timestamped = decode(messages, [LABEL, INGEST_TS]).filter(has_sent_time())
    slide = floor_to(floor("ingest_ts"), SLIDE_SECONDS).alias("slide")
    counts = timestamped.select(slide, "label", expr("1L AS flows"))
    _slide_counts_table(folder).follow(counts, f"{folder}/checkpoint", schedule)


def view(spark: SparkSession, folder: str) -> DataFrame:
    """Return each attack type's flow count per window and its share of the window's messages."""
    window_starts = expr(
        f"sequence(slide - {WINDOW_SECONDS - SLIDE_SECONDS}, slide, {SLIDE_SECONDS})"
    )
    slide_counts = (
        _slide_counts_table(folder)
        .read(spark)
        .withColumn("window_start_s", explode(window_starts))
    )
    attack_counts = (
        slide_counts.filter(is_attack())
        .groupBy("window_start_s", col("label").alias("attack_type"))
        .agg(F.sum("flows").alias("flows"))
    )
    window_flows = F.sum("flows").alias("window_flows")
    windows = with_group_total(
        attack_counts, slide_counts, "window_start_s", window_flows
    )
    return windows.selectExpr("*", "flows / window_flows AS share")


def _slide_counts_table(folder: str) -> CompactingTable:
    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("slide", "label").agg(F.sum("flows").alias("flows"))

    return CompactingTable(f"{folder}/slides", _SLIDE_COUNTS_SCHEMA, sum_counts)
