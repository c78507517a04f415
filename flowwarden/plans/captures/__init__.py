"""Queries on the raw captures: ``capture_files`` and ``capture_lines``."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from flowwarden.jobs.end_to_end import build_detector
from flowwarden.jobs.unify import MergedTable, quarantine_captures
from flowwarden.operators import capture_audits, traffic
from flowwarden.operators.cleaning import clean_captures
from flowwarden.plans import inputs
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table

logger = logging.getLogger(__name__)


def capture_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its column name and report whether its file matches the schema."""
    return capture_audits.header_names(inputs.captures(spark, data_dir))


def capture_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type per file and its common type across all files."""
    return capture_audits.infer_types(
        inputs.read_repartitioned_captures(spark, data_dir)
    )


def capture_load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by load outcome to detect silent data loss."""
    return capture_audits.count_line_outcomes(inputs.captures(spark, data_dir))


def capture_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records separately and return the invalid ones with a reason."""
    output_path = f"{create_scratch_folder(spark, 'capture-quarantine')}/records"
    return quarantine_captures(
        inputs.read_repartitioned_captures(spark, data_dir), output_path
    )


def label_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw label spelling to its normalized label."""
    return capture_audits.label_spellings(inputs.captures(spark, data_dir))


def label_distribution_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent labels after cleaning."""
    return traffic.get_top_labels(
        capture_audits.cleaned_label_counts(inputs.captures(spark, data_dir))
    )


def rate_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the byte and packet rates that cleaning sets to zero, by file and cause."""
    return capture_audits.count_rate_repairs(
        inputs.read_repartitioned_captures(spark, data_dir)
    )


def cleaned_capture_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table: all labelled records as typed flows with repaired rates."""
    return clean_captures(inputs.read_repartitioned_captures(spark, data_dir)).flows


def merge_captures_into_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the captures into a copy of ``unified_flows`` and summarize it by file and label.

    Runs two incremental loads: files up to the median arrival time, then the remaining files.
    """
    captures = inputs.read_repartitioned_captures(spark, data_dir)
    table = MergedTable(spark, create_scratch_folder(spark, "merged-flows"))
    table.adopt(read_table(spark, data_dir, "unified_flows"))
    median_arrival = captures.files.agg(percentile_approx("arrived_at", 0.5)).scalar()
    table.load(
        replace(
            captures, files=captures.files.filter(col("arrived_at") <= median_arrival)
        )
    )
    table.load(captures)
    logger.info(
        "Rejected %d files whose header does not fit", table.rejected_files().count()
    )
    return table.summary()


def captures_to_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (captures, topic, store, saved detector) and return counts per stage."""
    captures = inputs.read_repartitioned_captures(spark, data_dir)
    return build_detector(
        captures, create_scratch_folder(spark, "captures-to-detector")
    )
