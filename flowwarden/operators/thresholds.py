"""Find the exact best split threshold for each feature without sorting every value.

A threshold's scaled separation (``lead``) is the fraction of attacks at or below it minus the same
fraction of benign flows, multiplied by both class sizes. This makes it an integer, so ties are exact.

The first scan counts each class in narrow value buckets (``band``), with partial aggregation before
the shuffle. This gives the separation at each bucket's maximum value and a bound on the separation
within the bucket. The second scan evaluates individual values only in the few buckets whose bound
reaches the best separation from the first scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from flowwarden.functions.labels import binary_label
from flowwarden.functions.numbers import is_finite
from flowwarden.operators.feature_stats import unpivot_features, with_feature_name
from flowwarden.operators.ordering import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from flowwarden.schema import FEATURE_COLUMNS
from flowwarden.sources.storage import materialize

# Non-decreasing in the value. Each bucket is about 1% wide, and there are at most 32,769.
_BUCKET_EXPR = (
    "int(signum(value) * least(sqrt(sqrt(sqrt(sqrt(abs(value))))), 16) * 1024)"
)
_BUCKET_KEYS = ["feature_no", "band"]


def find_best_thresholds(
    flows: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Find each feature's threshold of maximum class separation (Kolmogorov-Smirnov statistic).

    Ties go to the smallest threshold. Features without finite values in both classes are omitted.
    """
    values = (
        unpivot_features(flows, features, (binary_label() == 1).alias("attack"))
        .filter(is_finite("value"))
        .selectExpr("feature_no", "value", "attack", f"{_BUCKET_EXPR} AS band")
    )
    buckets = materialize(_find_candidate_buckets(values))
    # Safe to broadcast at any data volume: at most two small integers per feature and bucket.
    multi_value_buckets = broadcast(
        buckets.filter("bottom < top").select(*_BUCKET_KEYS)
    )
    cumulative_counts = with_running_aggregates(
        _count_classes(
            values.join(multi_value_buckets, _BUCKET_KEYS, "left_semi"),
            [*_BUCKET_KEYS, "value"],
        ),
        ["value"],
        _BUCKET_KEYS,
        attacks_in_band=RunningAggregate("sum", "attacks"),
        benign_in_band=RunningAggregate("sum", "benign"),
    ).drop("attacks", "benign")
    single_value_counts = buckets.filter("bottom = top").selectExpr(
        *_BUCKET_KEYS,
        "top AS value",
        "attacks AS attacks_in_band",
        "benign AS benign_in_band",
    )
    candidates = (
        cumulative_counts.unionByName(single_value_counts)
        .join(buckets, _BUCKET_KEYS)
        .selectExpr(
            "feature_no",
            "value AS threshold",
            f"abs(lead_below + {_separation_expr('attacks_in_band', 'benign_in_band')}) AS lead",
            "double(all_attacks) * all_benign AS pairs",
            "all_attacks - attacks_below - attacks_in_band AS attacks_above",
            "all_benign - benign_below - benign_in_band AS benign_above",
        )
    )
    best = top_n_per_group(
        candidates, 1, [desc("lead"), "threshold"], ["feature_no"]
    ).selectExpr(
        "feature_no",
        "threshold",
        "lead / pairs AS separation",
        "attacks_above",
        "benign_above",
    )
    return with_feature_name(best, features)


def _find_candidate_buckets(values: DataFrame) -> DataFrame:
    """Return buckets that may contain a feature's best threshold, with class counts below each."""
    feature_window = "(PARTITION BY feature_no)"
    running_window = "(PARTITION BY feature_no ORDER BY band)"
    bounds = (F.min("value").alias("bottom"), F.max("value").alias("top"))
    return (
        _count_classes(values, _BUCKET_KEYS, *bounds)
        .selectExpr(
            "*",
            f"sum(attacks) OVER {feature_window} AS all_attacks",
            f"sum(benign) OVER {feature_window} AS all_benign",
            f"sum(attacks) OVER {running_window} - attacks AS attacks_below",
            f"sum(benign) OVER {running_window} - benign AS benign_below",
        )
        .filter("all_attacks > 0 AND all_benign > 0")
        .selectExpr(
            "*", f"{_separation_expr('attacks_below', 'benign_below')} AS lead_below"
        )
        .selectExpr(
            "*",
            f"max(abs(lead_below + {_separation_expr('attacks', 'benign')})) OVER {feature_window} AS best_top",
        )
        # Separation within a bucket is most extreme when all flows of one class sort first.
        .filter(
            f"lead_below + {_separation_expr('attacks', '0')} >= best_top"
            f" OR lead_below + {_separation_expr('0', 'benign')} <= -best_top"
        )
    )


def _count_classes(
    values: DataFrame, group_keys: Sequence[str], *extra_aggs
) -> DataFrame:
    return values.groupBy(*group_keys).agg(
        expr("count_if(attack) AS attacks"),
        expr("count_if(NOT attack) AS benign"),
        *extra_aggs,
    )


def _separation_expr(attacks: str, benign: str) -> str:
    # Cast to decimal because the product of two counts overflows 64 bits at a few billion rows.
    attacks, benign = (f"CAST({count} AS decimal(15))" for count in (attacks, benign))
    return f"({attacks} * all_benign - {benign} * all_attacks)"
