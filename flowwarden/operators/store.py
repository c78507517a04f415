"""Ingestion history and data quality reports for the stream store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    unix_micros,
)

from flowwarden.functions.labels import is_attack
from flowwarden.functions.rows import fingerprint
from flowwarden.functions.times import MICROS_PER_SECOND
from flowwarden.operators.ordering import RunningAggregate, with_running_aggregates
from flowwarden.schema import get_column_names, infer_flow_fields, quoted


def audit_duplicates(store: DataFrame) -> DataFrame:
    """Count the duplicate rows stored for each source file."""
    row_fingerprint = fingerprint(infer_flow_fields(store.schema))
    fingerprints = store.select("source_file", "processing_ts", row_fingerprint)
    flow_counts = fingerprints.groupBy("source_file", "fingerprint").agg(
        count("*").alias("copies"),
        (F.min("processing_ts") != F.max("processing_ts")).alias("in_several_batches"),
    )
    return flow_counts.groupBy("source_file").agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("distinct_flows"),
        (F.sum("copies") - count("*")).alias("surplus_rows"),
        count_if("in_several_batches").alias("flows_in_several_batches"),
        F.max("copies").alias("most_copies"),
    )


def compute_batch_volume(store: DataFrame) -> DataFrame:
    """Compute each stored batch's row count, time since the previous batch and throughput."""
    flow_columns = get_column_names(infer_flow_fields(store.schema))
    all_null_expr = " AND ".join(f"{quoted(name)} IS NULL" for name in flow_columns)
    batches = store.groupBy("processing_ts").agg(
        count("*").alias("stored_rows"),
        expr(f"count_if({all_null_expr}) AS empty_rows"),
    )
    history = with_running_aggregates(
        batches,
        ["processing_ts"],
        stored_so_far=RunningAggregate("sum", "stored_rows"),
        previous_ts=RunningAggregate("max", "processing_ts", "before"),
    )
    gap = (
        unix_micros("processing_ts") - unix_micros("previous_ts")
    ) / MICROS_PER_SECOND
    rate_columns = {"gap_seconds": gap, "rows_per_second": col("stored_rows") / gap}
    return history.withColumns(rate_columns).drop("previous_ts")


def summarize_by_day(archive: DataFrame) -> DataFrame:
    """Compute row, batch and attack counts and the record ID range for each ``stored_day``."""
    return archive.groupBy("stored_day").agg(
        count("*").alias("stored_rows"),
        count_distinct("processing_ts").alias("batches"),
        count_if(is_attack()).alias("attack_rows"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )
