"""Detect feature drift between a detector's training data and live traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flowwarden.functions.numbers import is_finite
from flowwarden.operators.feature_stats import unpivot_features, with_feature_name
from flowwarden.schema import FEATURE_COLUMNS

# By convention, a population stability index (PSI) above this value indicates significant drift.
PSI_DRIFT_THRESHOLD = 0.25

# Bin by sign times the bit length of the integer part. These 127 fixed bins need no extra scan.
_BIN_EXPR = "int(signum(value)) * length(bin(bigint(least(abs(value), 9e18))))"
# Additive smoothing for both counts in every bin keeps PSI finite when a bin is empty on one side.
_SMOOTHING = "0.5D"


def compute_feature_drift(
    training_flows: DataFrame,
    live_flows: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Compute the population stability index of each feature with finite values in both datasets.

    Each dataset is scanned once, and tasks shuffle only their partial counts by feature and bin.
    """
    values = unpivot_features(
        training_flows, features, lit(False).alias("is_live")
    ).unionByName(unpivot_features(live_flows, features, lit(True).alias("is_live")))
    proportion_exprs = (
        f"({dataset} + {_SMOOTHING}) / sum({dataset} + {_SMOOTHING}) OVER (PARTITION BY feature_no)"
        f" AS {dataset}_share"
        for dataset in ("trained", "live")
    )
    psi = expr("sum((live_share - trained_share) * ln(live_share / trained_share))")
    drift = (
        values.filter(is_finite("value"))
        .groupBy("feature_no", expr(_BIN_EXPR))
        .agg(
            expr("count_if(NOT is_live) AS trained"), expr("count_if(is_live) AS live")
        )
        .selectExpr("feature_no", "trained", "live", *proportion_exprs)
        .groupBy("feature_no")
        .agg(
            F.sum("trained").alias("trained_values"),
            F.sum("live").alias("live_values"),
            psi.alias("stability_index"),
            (psi > PSI_DRIFT_THRESHOLD).alias("drifted"),
        )
    )
    return with_feature_name(
        drift.filter("trained_values > 0 AND live_values > 0"), features
    )
