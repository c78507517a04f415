"""Retrain the production random forest and promote the new model only if it performs better."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_date

from flowwarden.functions.times import utc_date
from flowwarden.jobs.training import examples_of
from flowwarden.learning.forest import STANDARD_FOREST, ForestSettings, fit_forest
from flowwarden.learning.node_table import extract_nodes
from flowwarden.learning.saved_forest import SavedForest
from flowwarden.operators import metrics
from flowwarden.schema import get_feature_columns
from flowwarden.sources import results
from flowwarden.sources.storage import materialize
from flowwarden.sources.tables import overwrite

logger = logging.getLogger(__name__)


def retrain_and_promote(
    store: DataFrame,
    forest_location: str,
    results_folder: str,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Train a new forest and compare it with the saved one, holding out the latest UTC day.

    The node table at ``forest_location``, used for scoring and alerts, is overwritten if the new
    forest classifies more flows correctly. It is left unchanged if there is no earlier day to train
    on. Confusion counts and metrics are written to ``saved`` and ``new`` in the results folder.
    Returns both probabilities for every test record, and whether the new forest was ``promoted``.
    """
    spark = store.sparkSession
    features = get_feature_columns(store.schema)
    examples = examples_of(store, settings)
    day = unix_date(utc_date("processing_ts"))
    is_latest_day = day == lit(examples.agg(F.max(day)).first()[0])

    forests = {"saved": spark.read.parquet(forest_location)}
    if not (train_df := examples.filter(~is_latest_day)).isEmpty():
        forests["new"] = materialize(
            extract_nodes(spark, fit_forest(train_df, settings, features))
        )

    test_df = examples.filter(is_latest_day).select(
        "record_id", "binary_label", "features"
    )
    correct_counts = {}
    for name, nodes in forests.items():
        scored_df = materialize(SavedForest(nodes, features).score(test_df))
        correct_counts[name] = _write_evaluation(scored_df, f"{results_folder}/{name}")
        test_df = scored_df.withColumnRenamed(
            "attack_probability", f"{name}_probability"
        )

    promoted = correct_counts.get("new", 0) > correct_counts["saved"]
    if promoted:
        overwrite(forests["new"], forest_location)
    logger.info(
        "Right verdicts: %s; the %s forest serves",
        correct_counts,
        "new" if promoted else "saved",
    )
    return test_df.select(
        "record_id",
        "binary_label",
        "saved_probability",
        (
            "new_probability"
            if "new" in forests
            else expr("double(NULL) AS new_probability")
        ),
        lit(promoted).alias("promoted"),
    )


def _write_evaluation(scored_df: DataFrame, folder: str) -> int:
    """Write a forest's confusion counts and metrics. Returns the number of correct predictions."""
    confusion = materialize(metrics.confusion_counts(scored_df))
    results.write_result(
        confusion.orderBy("actual", "predicted"), results.CONFUSION_FILE, folder
    )
    results.write_result(
        metrics.weighted_metrics(confusion), results.METRICS_FILE, folder
    )
    return sum(row.flows for row in confusion.collect() if row.actual == row.predicted)
