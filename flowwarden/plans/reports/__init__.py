"""Dashboard queries on the result files of past runs, ``report_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import run_reports
from flowwarden.sources.tables import read_table


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics from ``flow_store`` and the latest run's files."""
    return run_reports.build_dashboard(
        read_table(spark, data_dir, "flow_store"),
        read_table(spark, data_dir, "report_files"),
    )


def run_metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four metric cards for each run."""
    return run_reports.build_metric_cards(read_table(spark, data_dir, "report_files"))


def run_confusion_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2x2 confusion matrix (actual vs. predicted class) for each run."""
    return run_reports.pivot_confusion_matrix(
        read_table(spark, data_dir, "report_files")
    )


def run_importance_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importance chart data per run, with the number of runs listing each feature."""
    return run_reports.build_importance_chart(
        read_table(spark, data_dir, "report_files")
    )


def scalability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's training time by data size, with the increase between consecutive sizes."""
    return run_reports.build_scalability_report(
        read_table(spark, data_dir, "report_files")
    )
