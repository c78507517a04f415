"""Queries on the traffic in the stream store, ``flow_store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.archive import archive_store
from flowwarden.operators import store, traffic
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table, table_path


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow and feature counts and the benign and attack percentages."""
    return traffic.build_overview(read_table(spark, data_dir, "flow_store"))


def attack_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attack types by flow count and compute each one's percentage of all attacks."""
    return traffic.attack_types(read_table(spark, data_dir, "flow_store"))


def binary_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training class balance and the number of null labels counted as attacks."""
    return traffic.compute_class_balance(read_table(spark, data_dir, "flow_store"))


def label_mix_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by capture file and label, with percentages of the file and label totals."""
    return traffic.compute_label_distribution(read_table(spark, data_dir, "flow_store"))


def top_ports_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 destination ports per attack type, with each port's benign flow count."""
    return traffic.get_top_ports(read_table(spark, data_dir, "flow_store"))


def distinct_ports_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct port counts per capture file and label to help identify port scans."""
    return traffic.estimate_distinct_ports(read_table(spark, data_dir, "flow_store"))


def store_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows duplicated by overlapping replays, per source file."""
    return store.audit_duplicates(read_table(spark, data_dir, "flow_store"))


def store_batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, empty row count, inter-batch gap and ingest rate of each batch."""
    return store.compute_batch_volume(read_table(spark, data_dir, "flow_store"))


def archive_compacted_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted, verified archive of the store and summarize it by day."""
    archive_path = f"{create_scratch_folder(spark, 'archive')}/flows"
    return store.summarize_by_day(
        archive_store(spark, table_path(data_dir, "flow_store"), archive_path)
    )
