"""Summary aggregations over labelled flows.

Every operator aggregates flows to counts first, so map-side partial aggregation absorbs skewed
labels and ports before the shuffle. Ranks and proportions are computed from those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    when,
    zeroifnull,
)

from flowwarden.functions.labels import binary_label, is_attack, is_benign
from flowwarden.functions.numbers import percent, rounded_percent
from flowwarden.operators.lookups import with_group_total
from flowwarden.operators.ordering import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
    with_grand_totals,
)
from flowwarden.schema import get_feature_columns
from flowwarden.sources.storage import materialize

# A HyperLogLog sketch with 2^14 buckets has a standard error below 1%.
_PORT_SKETCH_BITS = 14


def count_by_label(flows: DataFrame) -> DataFrame:
    """Count ``flows`` per ``label``, including null labels."""
    return flows.groupBy("label").agg(count("*").alias("flows"))


def get_top_labels(label_counts: DataFrame, top_n: int = 30) -> DataFrame:
    """Return the most frequent labels from :func:`count_by_label`, with their rank in ``place``."""
    return top_n_per_group(label_counts, top_n, [desc("flows"), "label"]).select(
        "place", "label", "flows"
    )


def get_frequent_labels(flows: DataFrame, support_denominator: int) -> list[str]:
    """Return the labels that account for at least ``1 / support_denominator`` of all flows.

    The result has at most ``support_denominator`` labels, sorted by descending frequency.
    """
    label_counts = with_grand_totals(count_by_label(flows), total="flows")
    frequent_rows = label_counts.filter(
        col("flows") * support_denominator >= col("total")
    ).collect()
    return [
        row.label
        for row in sorted(frequent_rows, key=lambda row: (-row.flows, row.label))
    ]


def build_overview(flows: DataFrame) -> DataFrame:
    """Return one row with flow and feature counts and the benign and attack percentages."""
    unit_counts = flows.select("label", lit(1).alias("flows"))
    return build_overview_from_counts(
        unit_counts, len(get_feature_columns(flows.schema))
    )


def build_overview_from_counts(
    label_counts: DataFrame, feature_count: int
) -> DataFrame:
    """Build the :func:`build_overview` result from the output of :func:`count_by_label`.

    Unlabelled flows count as neither benign nor attack.
    """
    flow_count = col("flows")
    return label_counts.agg(
        zeroifnull(F.sum(flow_count)).alias("total_flows"),
        lit(feature_count).alias("feature_count"),
        zeroifnull(F.sum(when(is_benign(), flow_count))).alias("benign_count"),
        zeroifnull(F.sum(when(is_attack(), flow_count))).alias("attack_count"),
    ).withColumns(
        {
            "benign_percent": percent("benign_count", "total_flows"),
            "attack_percent": percent("attack_count", "total_flows"),
        }
    )


def attack_types(flows: DataFrame) -> DataFrame:
    """Rank attack types by flow count and compute each one's percentage of all attacks."""
    ranked = with_running_aggregates(
        count_by_label(flows.filter(is_attack())),
        [desc("flows"), "label"],
        place=RunningAggregate("sum", lit(1)),
        attacks=RunningAggregate("sum", "flows", "all"),
    )
    return ranked.select(
        col("label").alias("attack_type"),
        "flows",
        rounded_percent("flows", "attacks").alias("percentage"),
        col("place").cast("int"),
    )


def compute_class_balance(flows: DataFrame) -> DataFrame:
    """Return the flow count, null-label count and share of each binary class."""
    counts = flows.agg(
        count("*").alias("total"),
        count_if(binary_label() == 1).alias("attacks"),
        count_if(isnull("label")).alias("unlabelled"),
    )
    class_counts = counts.selectExpr(
        "total",
        """stack(2, 0D, total - attacks, 0L, 1D, attacks, unlabelled)
           AS (binary_label, flows, null_label_flows)""",
    )
    return class_counts.filter("flows > 0").selectExpr(
        "* EXCEPT (total)", "flows / total AS share"
    )


def compute_label_distribution(flows: DataFrame) -> DataFrame:
    """Count flows by capture file and label, with percentages of the file and label totals."""
    file_label_counts = materialize(
        flows.groupBy("source_file", "label").agg(
            count("*").alias("flows"),
            F.min("processing_ts").alias("first_stored"),
            F.max("processing_ts").alias("last_stored"),
        )
    )
    with_file_totals = with_group_total(
        file_label_counts,
        file_label_counts,
        "source_file",
        F.sum("flows").alias("file_flows"),
    )
    return with_group_total(
        with_file_totals,
        file_label_counts,
        "label",
        F.sum("flows").alias("label_flows"),
    ).select(
        "source_file",
        "label",
        "flows",
        percent("flows", "file_flows").alias("percent_of_file"),
        percent("flows", "label_flows").alias("percent_of_label"),
        "first_stored",
        "last_stored",
    )


def get_top_ports(flows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top destination ports per attack type, with each port's benign flow count."""
    port_counts = materialize(
        flows.filter("destination_port IS NOT NULL AND label IS NOT NULL")
        .groupBy("label", "destination_port")
        .agg(count("*").alias("flows"))
    )
    attack_counts = port_counts.filter(is_attack())
    benign_counts = port_counts.filter(is_benign()).selectExpr(
        "destination_port", "flows AS benign_flows"
    )
    top_ports = top_n_per_group(
        attack_counts, top_n, [desc("flows"), "destination_port"], ["label"]
    )
    return (
        with_group_total(
            top_ports, attack_counts, "label", F.sum("flows").alias("attack_flows")
        )
        .join(benign_counts, "destination_port", "left")
        .select(
            col("label").alias("attack_type"),
            "place",
            "destination_port",
            "flows",
            percent("flows", "attack_flows").alias("percent_of_attack"),
            zeroifnull("benign_flows").alias("benign_flows"),
        )
    )


def estimate_distinct_ports(flows: DataFrame) -> DataFrame:
    """Estimate the number of distinct destination ports per capture file and label."""
    sketch = hll_sketch_agg("destination_port", _PORT_SKETCH_BITS)
    return flows.groupBy("source_file", "label").agg(
        count("*").alias("flows"), hll_sketch_estimate(sketch).alias("distinct_ports")
    )
