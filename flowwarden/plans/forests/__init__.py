"""Queries that train detectors on ``flow_store`` or apply the saved forest, ``forest_nodes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from flowwarden.jobs.promotion import retrain_and_promote
from flowwarden.jobs.scoring import explain_alerts, score_store
from flowwarden.learning import node_table
from flowwarden.learning.anomaly import score_anomalies
from flowwarden.learning.saved_forest import SavedForest
from flowwarden.operators.examples import assemble_features
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table, repartition_if_small


def score_store_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored flows with the saved forest, then write and return the predictions."""
    output_path = f"{create_scratch_folder(spark, 'scores')}/predictions"
    forest = SavedForest(read_table(spark, data_dir, "forest_nodes"))
    score_store(read_table(spark, data_dir, "flow_store"), forest, output_path)
    return spark.read.parquet(output_path)


def explain_forest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each stored flow the saved forest flags."""
    forest = SavedForest(read_table(spark, data_dir, "forest_nodes"))
    return explain_alerts(read_table(spark, data_dir, "flow_store"), forest)


def retrain_and_promote_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger forest and promote it if it outperforms a copy of the saved forest.

    Both models are evaluated on the latest day of data.
    """
    store = read_table(spark, data_dir, "flow_store")
    scratch_dir = create_scratch_folder(spark, "service")
    read_table(spark, data_dir, "forest_nodes").write.parquet(f"{scratch_dir}/forest")
    return retrain_and_promote(store, f"{scratch_dir}/forest", f"{scratch_dir}/results")


def saved_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved forest's top 15 features by importance."""
    return node_table.top_features(read_table(spark, data_dir, "forest_nodes"))


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate detection by number of trees to check whether a smaller forest is sufficient."""
    forest = SavedForest(read_table(spark, data_dir, "forest_nodes"))
    store = repartition_if_small(read_table(spark, data_dir, "flow_store"), "record_id")
    return forest.size_curve(assemble_features(store))
