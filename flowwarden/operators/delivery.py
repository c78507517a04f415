"""Delivery metrics for a topic and reconciliation against the replayed source table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    floor,
    lit,
    percentile_approx,
    sort_array,
    when,
)

from flowwarden.functions.rows import fingerprint
from flowwarden.functions.times import epoch_seconds, floor_to, has_sent_time, utc_hour
from flowwarden.operators.gates import validate_row_count
from flowwarden.operators.messages import decode
from flowwarden.operators.ordering import (
    RunningAggregate,
    get_block_id,
    top_n_per_group,
    with_running_aggregates,
    with_grand_totals,
)
from flowwarden.operators.replay import index_flows
from flowwarden.schema import (
    INGEST_TS,
    REPLAY_FIELDS,
    ROW_INDEX,
    SOURCE_FILE,
    get_fields,
    infer_flow_fields,
)
from flowwarden.sources.tables import create_dataframe
from flowwarden.sources.topics import LOG_SCHEMA, Topic

# The rank error of an approximate percentile is at most the message count divided by this value.
_PERCENTILE_ACCURACY = 2000


def probe_topic(spark: SparkSession, topic: Topic, limit: int = 3) -> DataFrame:
    """Return the first ``limit`` messages per partition, with partition and topic message counts.

    A single scan counts the topic's offsets by block, then only the leading blocks are fetched.
    """
    block_stats = (
        topic.read(spark)
        .groupBy("partition_no", get_block_id("offset_no"))
        .agg(
            count("*").alias("size"),
            expr("array(struct(min(offset_no), max(offset_no), count(*))) AS blocks"),
        )
    )
    # Aggregate in two stages to keep the lists short, even for partitions with many blocks.
    for keys in (["partition_no", get_block_id("_block")], ["partition_no"]):
        first_blocks = F.slice(sort_array(flatten(collect_list("blocks"))), 1, limit)
        block_stats = block_stats.groupBy(*keys).agg(
            F.sum("size").alias("size"), first_blocks.alias("blocks")
        )

    partitions = block_stats.collect()
    offset_ranges = {}
    for partition, _, blocks in partitions:
        min_offsets, max_offsets, counts = zip(*blocks, strict=True)
        offset_ranges[partition] = (
            min_offsets[0],
            max_offsets[sum(total < limit for total in accumulate(counts[:-1]))],
        )
    messages = (
        topic.read_offsets(spark, offset_ranges)
        if offset_ranges
        else create_dataframe(spark, [], LOG_SCHEMA)
    )
    sizes = create_dataframe(
        spark, [row[:2] for row in partitions], "partition_no long, size long"
    )
    first_messages = top_n_per_group(
        messages, limit, ["offset_no"], ["partition_no"]
    ).join(sizes, "partition_no")
    payload_cols = ["label", "destination_port", "ingest_ts"]
    return decode(first_messages, get_fields(*payload_cols)).select(
        "partition_no",
        "offset_no",
        *payload_cols,
        col("size").alias("partition_messages"),
        lit(sum(row.size for row in partitions)).cast("bigint").alias("topic_messages"),
    )


def throughput(messages: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Compute producer progress and throughput per tumbling window of send time."""
    windows = (
        decode(messages, REPLAY_FIELDS)
        .filter(has_sent_time())
        .groupBy(floor_to(floor("ingest_ts"), window_seconds).alias("window_start_s"))
        .agg(
            count("*").alias("messages"),
            F.max("dataset_row_index").alias("last_row_index"),
        )
    )
    return with_running_aggregates(
        windows,
        ["window_start_s"],
        sent_so_far=RunningAggregate("sum", "messages"),
        first_start=RunningAggregate("min", "window_start_s", "all"),
    ).selectExpr(
        "window_start_s",
        "messages",
        f"messages / {window_seconds} AS messages_per_second",
        "last_row_index",
        "sent_so_far",
        f"sent_so_far / (window_start_s + {window_seconds} - first_start) AS average_rate",
    )


def delay_percentiles(messages: DataFrame) -> DataFrame:
    """Compute producer-to-broker latency percentiles in seconds, per partition and hour."""
    latency = epoch_seconds("broker_ts") - col("ingest_ts")
    return (
        decode(messages, [INGEST_TS])
        .filter(has_sent_time())
        .groupBy("partition_no", utc_hour("broker_ts").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            percentile_approx(latency, [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50_seconds",
            "delays[1] AS p95_seconds",
            "delays[2] AS p99_seconds",
        )
    )


def reconcile_row_counts(
    flows: DataFrame, messages: DataFrame, strict: bool = False
) -> DataFrame:
    """Compare expected and received rows per source file. If ``strict``, fail when totals differ."""
    expected = flows.selectExpr("source_file", "true AS expected")
    received = decode(messages, [SOURCE_FILE]).selectExpr(
        "source_file", "false AS expected"
    )
    file_counts = (
        expected.unionByName(received)
        .groupBy("source_file")
        .agg(
            expr("count_if(expected) AS expected_rows"),
            expr("count_if(NOT expected) AS arrived_rows"),
        )
    )
    report = with_grand_totals(
        file_counts, all_expected="expected_rows", all_arrived="arrived_rows"
    ).selectExpr(
        "source_file",
        "expected_rows",
        "arrived_rows",
        "arrived_rows - expected_rows AS difference",
        "arrived_rows = expected_rows AS file_passed",
        "all_arrived = all_expected AS gate_passed",
    )
    if strict:
        assert_row_count_check_passed(report)
    return report


def assert_row_count_check_passed(report: DataFrame) -> None:
    """Raise an error with both totals if they differ in a :func:`reconcile_row_counts` report."""
    received, expected = report.agg(
        F.sum("arrived_rows"), F.sum("expected_rows")
    ).first()
    validate_row_count("The topic", received or 0, expected or 0)


def reconcile_delivery(flows: DataFrame, messages: DataFrame) -> DataFrame:
    """Report whether the flow at each row index was delivered exactly once and unchanged.

    Uses a union and two aggregations instead of a join to handle skew: even if a faulty producer
    puts the same index on a third of all messages, they are aggregated across many tasks.
    """
    fields = infer_flow_fields(flows.schema)
    content_hash = fingerprint(fields)
    sent = index_flows(flows.select("flow_id", content_hash)).withColumn(
        "copies", lit(0)
    )
    received = (
        decode(messages, (*fields, ROW_INDEX))
        .filter("dataset_row_index IS NOT NULL")
        .select("dataset_row_index", content_hash, lit(1).alias("copies"))
    )
    versions = (
        sent.unionByName(received, allowMissingColumns=True)
        .groupBy("dataset_row_index", "fingerprint")
        .agg(F.max("flow_id").alias("flow_id"), F.sum("copies").alias("copies"))
    )
    delivery_counts = versions.groupBy("dataset_row_index").agg(
        F.max("flow_id").alias("flow_id"),
        F.sum("copies").alias("deliveries"),
        expr("if(count(flow_id) = 0, 0, sum(if(flow_id IS NULL, copies, 0)))").alias(
            "altered_deliveries"
        ),
    )
    status = (
        when(col("flow_id").isNull(), "unknown")
        .when(col("deliveries") == 0, "missing")
        .when(col("altered_deliveries") > 0, "altered")
        .when(col("deliveries") > 1, "repeated")
        .otherwise("ok")
    )
    return delivery_counts.withColumn("status", status)


def find_missing_ranges(messages: DataFrame, row_count: int) -> DataFrame:
    """Return the ranges of undelivered row indexes below ``row_count``, as skip and limit values.

    Gaps are detected within each block of indexes. Only the gap before a block's first index
    depends on other blocks, and a sentinel index at ``row_count`` closes the trailing gap.
    """
    received_ids = (
        decode(messages, [ROW_INDEX])
        .selectExpr("dataset_row_index AS id")
        .filter(col("id").between(0, row_count - 1))
        .union(messages.sparkSession.range(row_count, row_count + 1, numPartitions=1))
    )
    blocks = (
        received_ids.groupBy(get_block_id("id"))
        .agg(sort_array(collect_set("id")).alias("ids"))
        .selectExpr(
            "_block",
            "array_max(ids) AS last_id",
            """filter(transform(ids, (id, at) -> struct(get(ids, at - 1) AS below, id AS above)),
                      step -> NOT step.below <=> step.above - 1) AS holes""",
        )
    )
    return (
        with_running_aggregates(
            blocks, ["_block"], earlier_id=RunningAggregate("max", "last_id", "before")
        )
        .selectExpr("earlier_id", "inline(holes)")
        .selectExpr("coalesce(below, earlier_id, -1) + 1 AS skip_rows", "above")
        .filter("skip_rows < above")
        .selectExpr(
            "skip_rows",
            "above - 1 AS last_index",
            "above - skip_rows AS limit_rows",
            f"above = {row_count} AS is_tail",
        )
    )
