"""Test the properties that keep the operators fast and safe on very large, skewed tables."""

import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, spark_partition_id

from flowwarden.operators.lookups import join_lookup, broadcast_if_small
from flowwarden.operators.ordering import (
    RunningAggregate,
    exact_percentile,
    with_row_index,
    with_running_aggregates,
)
from flowwarden.plans import reports, store
from flowwarden.session import setting
from flowwarden.sources.tables import create_dataframe, repartition_if_small
from tests.compare import assert_rows_equal, get_query_plan, collect_rows


def make_skewed_df(spark, num_rows):
    """Create a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 100) AS key"
    )


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("like_a_cluster")
def test_running_aggregates_match_window_functions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", None]), i, rng.choice([None, i % 17]))
        for i in range(300)
    ]
    df = create_dataframe(spark, rows, "key string, at int, value bigint")
    frame_ends = {"before": -1, "so_far": 0, "all": Window.unboundedFollowing}
    aggs = {
        f"{fn}_{frame}": RunningAggregate(fn, "value", frame)
        for fn in ("sum", "min", "max")
        for frame in frame_ends
    }

    def to_window_expr(agg):
        window = Window.partitionBy("key").orderBy(desc("at"))
        window_frame = window.rowsBetween(
            Window.unboundedPreceding, frame_ends[agg.over]
        )
        return getattr(F, agg.aggregate)("value").over(window_frame)

    expected = df.select("*", *map(to_window_expr, aggs.values()))
    assert_rows_equal(
        with_running_aggregates(df, [desc("at")], ["key"], **aggs), expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_running_aggregates_avoid_single_partition_sort(spark):
    result = with_running_aggregates(
        spark.range(8000), ["id"], place=RunningAggregate("sum", lit(1))
    )
    assert max_partition_fraction(result.filter("place = id + 1")) < 0.6


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("skip", "limit"), [(0, None), (2, 4), (5, 100), (9, None)])
def test_row_index_handles_extreme_keys(spark, skip, limit):
    keys = [-(2**63), -4097, -1, 0, 4095, 4096, 10**12, 2**63 - 1]
    df = create_dataframe(spark, [(key,) for key in reversed(keys)], "key bigint")
    expected = [(key, i) for i, key in enumerate(keys)][skip:][:limit]
    assert_rows_equal(with_row_index(df, "key", "at", skip, limit), expected)


def test_row_index_slice_pushes_down_key_range_filter(awkward):
    plan = get_query_plan(
        with_row_index(awkward("unified_flows"), "flow_id", "at", skip=50, limit=10)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(flow_id.*LessThanOrEqual\(flow", plan
    )


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_percentile_is_exact(spark, percent):
    df = make_skewed_df(spark, 20_001).selectExpr("double(key * id) AS value")
    sorted_values = sorted(value for (value,) in collect_rows(df))
    expected = sorted_values[math.ceil(len(sorted_values) * percent / 100) - 1]
    assert exact_percentile(df, "value", percent) == expected


def test_small_lookup_is_broadcast_with_auto_broadcast_disabled(spark):
    lookup = spark.range(100).selectExpr("id AS key", "string(id) AS name")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_query_plan(
            join_lookup(make_skewed_df(spark, 1000), broadcast_if_small(lookup), "key")
        )
    assert "BroadcastHashJoin" in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_large_lookup_uses_adaptive_skew_join(spark):
    lookup = spark.range(100).selectExpr("id AS key", "id AS weight")
    with (
        # AQE only splits partitions over 5x the median size, which needs enough shuffle partitions.
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        joined = join_lookup(
            make_skewed_df(spark, 100_000), broadcast_if_small(lookup), "key"
        )
        totals = joined.groupBy("key").agg(
            count("*").alias("rows"), expr("sum(id * weight)")
        )
        assert sum(row.rows for row in totals.collect()) == 100_000
    assert "SortMergeJoin(skew=true)" in get_query_plan(totals)


def test_table_with_many_files_is_not_repartitioned(spark, tmp_path):
    num_files = 2 * spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=num_files).write.parquet(f"{tmp_path}/table")
    assert "Exchange" not in get_query_plan(
        repartition_if_small(spark.read.parquet(f"{tmp_path}/table"), "id")
    )


@pytest.mark.parametrize(
    "query", [store.dataset_overview, store.binary_class_distribution]
)
def test_summaries_prune_all_columns_except_label(spark, awkward_dir, query):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_query_plan(query(spark, awkward_dir))
    )
    assert read_schemas == ["struct<label:string>"]


@pytest.mark.parametrize(
    "query",
    [reports.run_metric_cards, reports.run_confusion_pivot, reports.scalability_report],
)
def test_run_reports_push_down_filters_and_avoid_shuffles(spark, awkward_dir, query):
    plan = get_query_plan(query(spark, awkward_dir))
    assert "EqualTo(file_name" in plan
    assert "Exchange" not in plan
