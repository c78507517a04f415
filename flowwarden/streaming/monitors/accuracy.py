"""Hourly accuracy per detector, computed from the prediction stream.

A redelivered prediction must be counted only once, however late it arrives. ``dropDuplicates``
would need unbounded executor state, so predictions are stored in a log sorted by record ID instead.
Each batch is deduplicated against the log, and only new predictions are added to the hourly counts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from flowwarden.functions.times import utc_hour
from flowwarden.operators.lookups import broadcast_if_small
from flowwarden.operators.verdicts import filter_labelled_predictions
from flowwarden.sources.storage import cached
from flowwarden.streaming.live_tables import CompactingTable
from flowwarden.streaming.runner import CATCH_UP, Schedule

_PREDICTIONS_SCHEMA = (
    "record_id bigint, model_id bigint, binary_label double, prediction double,"
    " attack_probability double, scored_at timestamp"
)
_HOURLY_COUNTS_SCHEMA = (
    "model_id long, hour_start timestamp, verdicts long, false_alarms long, misses long"
)
_LOOKUP_RANGES = 32


def track(verdicts: DataFrame, folder: str, schedule: Schedule = CATCH_UP) -> None:
    """Append deduplicated predictions to ``verdicts`` and merge their counts into ``hours``."""
    log_table = CompactingTable(
        f"{folder}/verdicts", _PREDICTIONS_SCHEMA, _sort_by_record
    )
    hourly_table = _hourly_counts_table(folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            _filter_new_predictions(
                batch_df, log_table.read(batch_df.sparkSession, batch_id)
            )
        ) as new_predictions:
            counts = new_predictions.select(
                "model_id",
                utc_hour("scored_at").alias("hour_start"),
                expr("1L AS verdicts"),
                expr("bigint(prediction > binary_label) AS false_alarms"),
                expr("bigint(prediction < binary_label) AS misses"),
            )
            hourly_table.write(counts, batch_id)
            log_table.write(new_predictions, batch_id)

    hourly_table.follow(
        filter_labelled_predictions(verdicts),
        f"{folder}/checkpoint",
        schedule,
        upsert_batch,
    )


def view(spark: SparkSession, folder: str) -> DataFrame:
    """Return prediction counts, error counts and accuracy per detector and UTC hour."""
    accuracy = "(verdicts - false_alarms - misses) / verdicts AS accuracy"
    return _sum_hourly_counts(_hourly_counts_table(folder).read(spark)).selectExpr(
        "*", accuracy
    )


def _hourly_counts_table(folder: str) -> CompactingTable:
    return CompactingTable(f"{folder}/hours", _HOURLY_COUNTS_SCHEMA, _sum_hourly_counts)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("verdicts", "false_alarms", "misses"))
    return counts.groupBy("model_id", "hour_start").agg(*sums)


def _sort_by_record(verdicts: DataFrame) -> DataFrame:
    return verdicts.orderBy(verdicts.columns)


def _filter_new_predictions(batch_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return predictions not yet in the log, shuffling only log rows with a matching record ID."""
    record_ids = broadcast_if_small(batch_df.select("record_id").distinct())
    row_struct = struct(*log_df.columns).alias("verdict")
    matched_df = log_df.filter(_build_record_range_filter(batch_df)).join(
        record_ids, "record_id", "left_semi"
    )
    return (
        batch_df.select(row_struct)
        .subtract(matched_df.select(row_struct))
        .select("verdict.*")
    )


def _build_record_range_filter(batch_df: DataFrame) -> Column:
    """Build a range predicate covering the batch's record IDs so the scan skips most of the log."""
    min_id, max_id = batch_df.agg(F.min("record_id"), F.max("record_id")).first()
    bucket_width = 1 if min_id is None else (max_id - min_id) // _LOOKUP_RANGES + 1
    buckets = batch_df.groupBy(expr(f"record_id DIV {bucket_width}"))
    ranges = buckets.agg(F.min("record_id"), F.max("record_id")).collect()
    return reduce(
        or_, (col("record_id").between(*row[1:]) for row in ranges), lit(False)
    )
