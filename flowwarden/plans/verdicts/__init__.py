"""Queries that compare detectors using their logged predictions, ``flow_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.scoring import publish_confusion, publish_metrics
from flowwarden.operators import verdicts
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts per detector and write them as CSV."""
    output_dir = f"{create_scratch_folder(spark, 'detectors')}/confusion"
    return publish_confusion(read_table(spark, data_dir, "flow_scores"), output_dir)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and weighted precision, recall and F1 per detector and write them as CSV."""
    output_dir = f"{create_scratch_folder(spark, 'detectors')}/metrics"
    return publish_metrics(read_table(spark, data_dir, "flow_scores"), output_dir)


def detection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives for each detector."""
    return verdicts.count_outcomes(read_table(spark, data_dir, "flow_scores"))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, since benign flows dominate weighted metrics."""
    return verdicts.build_classification_report(
        read_table(spark, data_dir, "flow_scores")
    )


def detection_rate_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection rate per detector and attack type."""
    return verdicts.detection_by_attack(
        read_table(spark, data_dir, "flow_scores"),
        read_table(spark, data_dir, "flow_store"),
    )


def false_alarms_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 destination ports with the most false alarms for each detector."""
    return verdicts.false_alarms_by_port(
        read_table(spark, data_dir, "flow_scores"),
        read_table(spark, data_dir, "flow_store"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector's trade-off between true and false positives across thresholds."""
    return verdicts.sweep_thresholds(read_table(spark, data_dir, "flow_scores"))


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics per detector: exact ROC AUC and average precision."""
    return verdicts.compute_ranking_metrics(read_table(spark, data_dir, "flow_scores"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector's probability calibration across 10 equal-width bins."""
    return verdicts.compute_calibration(read_table(spark, data_dir, "flow_scores"))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disagreements and correct predictions for each detector pair on shared records."""
    return verdicts.compute_pairwise_disagreement(
        read_table(spark, data_dir, "flow_scores")
    )
