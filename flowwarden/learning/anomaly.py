"""Anomaly scoring against a baseline fitted on benign traffic only.

The score is the Mahalanobis distance from the benign mean, on a signed logarithmic scale because
sizes and times span many orders of magnitude. It is high both for outlying values and for unusual
combinations of typical values. Fitting takes a single scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from flowwarden.functions.rows import is_all_finite
from flowwarden.operators.moments import compute_comoments
from flowwarden.operators.ordering import exact_percentile
from flowwarden.sources.storage import materialize

# Added to every variance to keep the covariance invertible with constant or duplicate features.
_RIDGE = 1e-4


def score_anomalies(examples: DataFrame, benign_percentile: int = 99) -> DataFrame:
    """Score examples with finite features; flag those above the given percentile of benign scores.

    Without benign examples there is no baseline, so the score and flag are null.
    """
    finite_df = examples.where(is_all_finite())
    distance = _distance_from_baseline(finite_df.where("binary_label = 0")).alias(
        "anomaly_score"
    )
    scores = materialize(finite_df.select("record_id", "binary_label", distance))
    threshold = exact_percentile(
        scores.where("binary_label = 0"), "anomaly_score", benign_percentile
    )
    return scores.withColumn("flagged", col("anomaly_score") > lit(threshold))


def _distance_from_baseline(benign_df: DataFrame) -> Column:
    def signed_log(values: np.ndarray) -> np.ndarray:
        return np.copysign(np.log1p(np.abs(values)), values)

    comoments = (
        compute_comoments(benign_df.select("features"), signed_log)
        .toArrow()
        .to_pandas()
    )
    if comoments.empty:
        return lit(None).cast("double")
    num_features = comoments["b"].max() + 1
    mean = np.zeros(num_features)
    covariance = np.zeros((num_features, num_features))
    mean[comoments["a"]] = comoments["mean_a"]
    covariance[comoments["b"], comoments["a"]] = comoments["ab"] / comoments["n"]
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(num_features))
    )

    @arrow_udf("double")
    def mahalanobis_distance(features: pa.Array) -> pa.Array:
        deviations = (
            signed_log(features.flatten().to_numpy().reshape(-1, num_features)) - mean
        )
        squared_distances = np.zeros(len(features))
        # Use row-wise sums instead of a matrix product, whose floating-point rounding depends on
        # the row's position in the batch: identical flows must get identical scores.
        for weights in whitening:
            squared_distances += np.einsum("ij,j->i", deviations, weights) ** 2
        return pa.array(np.sqrt(squared_distances))

    return mahalanobis_distance("features")
