"""Evaluate and compare binary detectors using their logged predictions.

Each prediction row has a ``model_id``, the store's ``record_id``, the true ``binary_label``, a
``prediction``, an ``attack_probability`` and a ``scored_at`` timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count, desc, sort_array

from flowwarden.functions.labels import class_name, is_attack
from flowwarden.operators import metrics
from flowwarden.operators.ordering import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
)

# Maps each outcome to its (actual, predicted) confusion matrix cell. Attack is the positive class.
OUTCOMES = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}


def filter_labelled_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows whose true and predicted classes are both 0 or 1."""
    return predictions.filter("binary_label IN (0, 1) AND prediction IN (0, 1)")


def confusion_by_detector(predictions: DataFrame) -> DataFrame:
    """Return confusion matrix counts per detector, omitting empty cells."""
    return metrics.confusion_counts(
        filter_labelled_predictions(predictions), ["model_id"]
    )


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per detector and class (benign or attack)."""
    report = metrics.class_metrics(
        confusion_by_detector(predictions), ["model_id"], always=(0, 1)
    )
    with_class_names = report.withColumn("class_no", class_name("class_no"))
    return with_class_names.withColumnRenamed("class_no", "class_name")


def count_outcomes(predictions: DataFrame) -> DataFrame:
    """Count the four confusion matrix outcomes per detector, with false alarm and miss rates."""
    count_exprs = {
        name: F.expr(f"count_if(binary_label = {actual} AND prediction = {predicted})")
        for name, (actual, predicted) in OUTCOMES.items()
    }
    counts = predictions.groupBy("model_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        (count("*") - sum(count_exprs.values())).alias("unjudged"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(false_positives, false_positives + true_negatives) AS false_alarm_rate",
        "try_divide(false_negatives, false_negatives + true_positives) AS miss_rate",
    )


def detection_by_attack(predictions: DataFrame, store: DataFrame) -> DataFrame:
    """Compute the detection rate per detector and attack type."""
    attacks = store.filter(is_attack()).selectExpr("record_id", "label AS attack_type")
    stored_counts = attacks.groupBy("attack_type").agg(count("*").alias("flows_stored"))
    detection_stats = (
        _aggregate_alarms_by_record(predictions)
        .join(attacks, "record_id")
        .groupBy("model_id", "attack_type")
        .agg(
            F.sum("verdicts").alias("verdicts"),
            F.sum("alarms").alias("detected"),
            (F.sum("alarms") / F.sum("verdicts")).alias("detection_rate"),
            count("*").alias("flows_scored"),
        )
    )
    return detection_stats.join(stored_counts, "attack_type").select(
        *detection_stats.columns, "flows_stored"
    )


def false_alarms_by_port(
    predictions: DataFrame, store: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the destination ports with the most false alarms for each detector."""
    ports = store.select("record_id", "destination_port").filter(
        "destination_port IS NOT NULL"
    )
    false_alarm_counts = (
        _aggregate_alarms_by_record(predictions.filter("binary_label = 0"))
        .join(ports, "record_id")
        .groupBy("model_id", "destination_port")
        .agg(
            F.sum("verdicts").alias("benign_verdicts"),
            F.sum("alarms").alias("false_alarms"),
        )
        .filter("false_alarms > 0")
    )
    return top_n_per_group(
        false_alarm_counts,
        top_n,
        [desc("false_alarms"), "destination_port"],
        ["model_id"],
    ).selectExpr(
        "model_id",
        "place",
        "destination_port",
        "benign_verdicts",
        "false_alarms",
        "false_alarms / benign_verdicts AS false_alarm_rate",
    )


def _aggregate_alarms_by_record(predictions: DataFrame) -> DataFrame:
    """Pre-aggregate by record and detector to avoid join skew from frequently rescored records."""
    return (
        predictions.filter("prediction IN (0, 1)")
        .groupBy("record_id", "model_id")
        .agg(count("*").alias("verdicts"), F.expr("count_if(prediction = 1) AS alarms"))
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts, precision and recall per detector at thresholds from 0 to 100%.

    Predictions are first bucketed by the number of thresholds their probability exceeds, so at
    most 102 rows per detector are exploded across the thresholds.
    """
    nearest_percent_sql = "int(attack_probability * 100 + 0.5)"
    exceeded_count_sql = f"{nearest_percent_sql} + int(attack_probability > {nearest_percent_sql} / 100D) AS exceeded"
    counts = (
        _class_histogram(predictions, exceeded_count_sql)
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_percent")
        .selectExpr("*", "threshold_percent < exceeded AS alarm")
        .groupBy("model_id", "threshold_percent")
        .agg(
            F.expr("sum(if(alarm, attacks, 0)) AS true_positives"),
            F.expr("sum(if(alarm, benign, 0)) AS false_positives"),
            F.expr("sum(if(alarm, 0, attacks)) AS false_negatives"),
            F.expr("sum(if(alarm, 0, benign)) AS true_negatives"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS alarm_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS attack_recall",
    )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each detector."""
    cumulative_counts = with_running_aggregates(
        _class_histogram(predictions, "attack_probability"),
        [desc("attack_probability")],
        ["model_id"],
        attacks_from_here=RunningAggregate("sum", "attacks"),
        benign_from_here=RunningAggregate("sum", "benign"),
    )
    return cumulative_counts.groupBy("model_id").agg(
        F.sum("attacks").alias("attack_rows"),
        F.sum("benign").alias("benign_rows"),
        F.expr("""try_divide(sum(benign * (attacks_from_here - attacks / 2)),
                          double(sum(attacks)) * sum(benign)) AS roc_auc"""),
        F.expr("""try_divide(
                   sum(attacks * (attacks_from_here / (attacks_from_here + benign_from_here))),
                   sum(attacks)) AS average_precision"""),
    )


def compute_calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed attack rates per detector in equal-width probability bins."""
    bin_no = F.expr(
        f"least(int(attack_probability * {num_bins}) + 1, {num_bins}) AS bin_no"
    )
    return (
        _filter_valid_scores(predictions)
        .groupBy("model_id", bin_no)
        .agg(
            count("*").alias("verdicts"),
            avg("attack_probability").alias("mean_probability"),
            avg("binary_label").alias("attack_share"),
            F.expr("avg(pow(attack_probability - binary_label, 2)) AS brier_score"),
        )
    )


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        "binary_label IN (0, 1) AND attack_probability BETWEEN 0 AND 1"
    )


def _class_histogram(predictions: DataFrame, bucket_sql: str) -> DataFrame:
    return (
        _filter_valid_scores(predictions)
        .groupBy("model_id", F.expr(bucket_sql))
        .agg(
            F.expr("count_if(binary_label = 1) AS attacks"),
            F.expr("count_if(binary_label = 0) AS benign"),
        )
    )


def compute_pairwise_disagreement(predictions: DataFrame) -> DataFrame:
    """Compare the latest predictions of each detector pair on the records that both scored.

    To avoid a self-join, records are grouped by prediction pattern (one entry per detector).
    Detector pairs are then generated only for the few distinct patterns.
    """
    latest_predictions = (
        filter_labelled_predictions(predictions)
        .groupBy("record_id", "model_id")
        # Pack (timestamp, prediction, label) into one integer; a struct forces a sort aggregate.
        .agg(
            F.expr(
                "max(4 * unix_micros(scored_at) + int(2 * prediction + binary_label)) & 3 AS last"
            )
        )
        .selectExpr(
            "*",
            "struct(model_id, last > 1 AS alarm, last IN (0, 3) AS right) AS verdict",
        )
    )
    pattern_counts = (
        latest_predictions.groupBy("record_id")
        .agg(sort_array(collect_list("verdict")).alias("pattern"))
        .groupBy("pattern")
        .agg(count("*").alias("flows"))
    )
    pairs = pattern_counts.selectExpr("*", "posexplode(pattern) AS (at, a)").selectExpr(
        "flows", "a", "explode(slice(pattern, at + 2, size(pattern))) AS b"
    )
    conditions = {
        "shared_flows": "true",
        "different_predictions": "a.alarm != b.alarm",
        "both_right": "a.right AND b.right",
        "only_a_right": "a.right AND NOT b.right",
        "only_b_right": "b.right AND NOT a.right",
        "both_wrong": "NOT a.right AND NOT b.right",
    }
    return pairs.groupBy(
        F.expr("a.model_id AS model_a"), F.expr("b.model_id AS model_b")
    ).agg(
        *(
            F.expr(f"sum(if({condition}, flows, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
