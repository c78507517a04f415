"""Score the store with a saved forest, and publish evaluation metrics for logged detectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull

from flowwarden.learning.saved_forest import SavedForest
from flowwarden.operators import metrics
from flowwarden.operators.examples import assemble_features, with_features
from flowwarden.operators.verdicts import confusion_by_detector
from flowwarden.sources.results import (
    CONFUSION_FILE,
    METRICS_FILE,
    write_result_per_key,
)
from flowwarden.sources.storage import materialize
from flowwarden.sources.tables import repartition_if_small, write_table

logger = logging.getLogger(__name__)


def score_store(store: DataFrame, forest: SavedForest, location: str) -> int:
    """Overwrite a table with each record's prediction. Returns the number of unscored records."""
    scored_df = forest.score(
        with_features(repartition_if_small(store, "record_id"), forest.features)
    )
    predictions = scored_df.select(
        "record_id", "binary_label", "attack_probability", "prediction"
    )
    write_metrics = write_table(
        predictions, location, unscored=count_if(isnull("prediction"))
    )
    logger.info("Of %(rows)d records, %(unscored)d could not be scored", write_metrics)
    return write_metrics["unscored"]


def explain_alerts(store: DataFrame, forest: SavedForest) -> DataFrame:
    """Return the top three contributing features for each record predicted to be an attack."""
    examples = assemble_features(
        repartition_if_small(store, "record_id"), forest.features
    ).select("record_id", "features")
    return forest.explain(forest.score(examples).filter("prediction = 1")).select(
        "record_id",
        "place",
        "feature",
        "feature_value",
        "contribution",
        "base_probability",
        "attack_probability",
    )


def publish_confusion(predictions: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder with each detector's confusion counts as CSV, and return them."""
    counts = materialize(confusion_by_detector(predictions))
    write_result_per_key(counts, CONFUSION_FILE, "model_id", folder)
    return counts


def publish_metrics(predictions: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder with each detector's weighted metrics as CSV, and return them."""
    model_metrics = materialize(
        metrics.weighted_metrics(confusion_by_detector(predictions), ["model_id"])
    )
    write_result_per_key(model_metrics, METRICS_FILE, "model_id", folder)
    return model_metrics
