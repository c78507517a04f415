"""Compute statistics for all features at once.

Features are unpivoted to (``feature_no``, ``value``) rows and partially aggregated in the same
task, so the long-format data is never shuffled and the generated code stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    stddev_samp,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from flowwarden.functions.labels import binary_label
from flowwarden.functions.numbers import is_finite
from flowwarden.functions.rows import feature_array, is_all_finite, name_at
from flowwarden.operators.examples import with_features
from flowwarden.operators.moments import compute_comoments
from flowwarden.schema import FEATURE_COLUMNS, quoted
from flowwarden.sources.tables import create_range_df

# At this sketch size, 99% of bin edges have a normalized rank error below 0.04%.
_SKETCH_SIZE = 8192
_SKETCHES_PER_MERGE = 64


def audit_feature_validity(
    flows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Report which features are constant and which have nulls or NaNs that block training."""
    # Doubles lose integer precision above 2^53, so integral columns are also compared as integers.
    int_columns = {
        field.name for field in flows.schema if isinstance(field.dataType, IntegralType)
    }
    int_exprs = ", ".join(
        quoted(name) if name in int_columns else "0L" for name in features
    )
    counts = (
        unpivot_features(flows, features, expr(f"array({int_exprs}) AS wholes"))
        .withColumn("finite", when(is_finite("value"), col("value")))
        .groupBy("feature_no")
        .agg(
            expr("count_if(value IS NULL) AS null_values"),
            expr("count_if(isnan(value)) AS nan_values"),
            expr("count_if(abs(value) = double('Infinity')) AS infinite_values"),
            expr("count(finite) AS finite_values"),
            expr("count_if(finite < 0) AS negative_values"),
            expr(
                "min(finite) < max(finite) OR min(wholes[feature_no]) < max(wholes[feature_no])"
            ).alias("varies"),
        )
    )
    feature_indices = create_range_df(flows.sparkSession, len(features), "feature_no")
    return (
        feature_indices.join(counts, "feature_no", "left")
        .fillna(0)
        .select(
            name_at(features, "feature_no").alias("feature"),
            expr("* EXCEPT (varies)"),
            expr("null_values + nan_values > 0 AS blocks_training"),
            expr("varies IS NOT TRUE AS is_constant"),
        )
    )


def profile_by_class(
    flows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute count, min, max, mean and stddev of finite values per feature and binary class."""
    finite_value = when(is_finite("value"), col("value"))
    profile = (
        unpivot_features(flows, features, binary_label())
        .groupBy("feature_no", "binary_label")
        .agg(
            count(finite_value).alias("finite_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("std_value"),
        )
    )
    return with_feature_name(profile, features)


def estimate_bin_edges(
    flows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, num_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature's finite values.

    Each task builds KLL sketches of its own rows. The sketches are merged in two stages, so no
    single task has to merge one sketch per input partition of a very large table.
    """
    sketch_exprs = ", ".join(
        f"kll_sketch_agg_double(if(abs({value}) < double('inf'), {value}, NULL), {_SKETCH_SIZE})"
        for value in (f"double({quoted(name)})" for name in features)
    )
    quantiles = ", ".join(f"{edge / num_bins}D" for edge in range(1, num_bins))
    edges = (
        flows.groupBy(expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"))
        .agg(expr(f"array({sketch_exprs}) AS sketches"))
        .selectExpr("posexplode(sketches) AS (feature_no, sketch)")
        .groupBy("feature_no")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("finite_values", kll_sketch_get_n_double("sketch"))
        .filter("finite_values > 0")
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_double(sketch, array({quantiles})))",
        )
        .selectExpr(
            "feature_no", "pos + 1 AS edge_no", "col AS edge_value", "finite_values"
        )
    )
    return with_feature_name(edges, features)


def compute_correlations(
    flows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the binary label.

    The correlation is null if either variable is constant. An initial scan finds a power-of-two
    factor that scales each feature to unit magnitude, so that products cannot overflow.
    """
    variables = [*features, "binary_label"]
    finite_flows = with_features(flows, features).filter(is_all_finite())
    max_abs = finite_flows.selectExpr(
        *(f"max(abs(features[{i}]))" for i in range(len(features)))
    )
    exponents = np.frexp([*(value or 0.0 for value in max_abs.first()), 1.0])[1]
    vectors = finite_flows.select(array_append("features", col("binary_label")))
    moments = compute_comoments(
        vectors, rescale=lambda values: np.ldexp(values, -exponents)
    )
    pairs = create_range_df(flows.sparkSession, len(features), "a").selectExpr(
        "a", f"explode(sequence(a + 1, {len(features)})) AS b"
    )
    coefficient = expr("greatest(-1D, least(1D, ab / sqrt(aa) / sqrt(bb)))")
    return pairs.join(moments, ["a", "b"], "left").select(
        name_at(variables, "a").alias("feature_a"),
        name_at(variables, "b").alias("feature_b"),
        when(expr("aa > 0 AND bb > 0"), coefficient).alias("correlation"),
        zeroifnull("n").alias("rows_used"),
    )


def unpivot_features(
    flows: DataFrame, features: Sequence[str], *passthrough_columns: Column
) -> DataFrame:
    """Unpivot to one (``feature_no``, ``value``) row per flow and feature."""
    vectors = flows.select(*passthrough_columns, feature_array(features))
    return vectors.selectExpr("*", "posexplode_outer(features) AS (feature_no, value)")


def with_feature_name(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``feature_no`` with the feature name, as a leading ``feature`` column."""
    return df.select(name_at(features, "feature_no").alias("feature"), "*").drop(
        "feature_no"
    )
