"""Queries that profile the features in ``flow_store`` and prepare them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from flowwarden.operators import examples, feature_stats
from flowwarden.operators.drift import compute_feature_drift
from flowwarden.operators.messages import decode
from flowwarden.operators.thresholds import find_best_thresholds
from flowwarden.plans import inputs
from flowwarden.schema import FEATURES
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table, repartition_if_small


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the feature vector and binary label of each record with no null or NaN features.

    If ``strict`` is set, invalid records fail the query. Otherwise they are dropped and counted
    in the ``set_aside`` metric of ``observation``.
    """
    store = read_table(spark, data_dir, "flow_store")
    vectors = examples.assemble_features(
        store, strict=strict, observation=observation or Observation()
    )
    return vectors.select("record_id", "features", "binary_label")


def feature_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify features that are uninformative or would cause training to fail."""
    return feature_stats.audit_feature_validity(
        _read_repartitioned_store(spark, data_dir)
    )


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, mean and dispersion per class (benign or attack)."""
    return feature_stats.profile_by_class(_read_repartitioned_store(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations and each feature's correlation with the class."""
    return feature_stats.compute_correlations(
        _read_repartitioned_store(spark, data_dir)
    )


def feature_bin_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins per feature to show a forest's split resolution."""
    return feature_stats.estimate_bin_edges(_read_repartitioned_store(spark, data_dir))


def single_feature_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best single threshold for each feature, as a baseline for evaluating a forest."""
    return find_best_thresholds(_read_repartitioned_store(spark, data_dir))


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in ``flow_messages`` against the store, as a signal for retraining."""
    live_flows = decode(inputs.read_repartitioned_messages(spark, data_dir), FEATURES)
    return compute_feature_drift(_read_repartitioned_store(spark, data_dir), live_flows)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 80/20 split that is reproducible across clusters and file layouts."""
    return examples.split(read_table(spark, data_dir, "flow_store"))


def fraction_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the 25%, 50% and 100% samples used to measure scalability."""
    return examples.sample_by_fractions(read_table(spark, data_dir, "flow_store"))


def _read_repartitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "flow_store"), "record_id")
