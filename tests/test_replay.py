import json
import os
import signal
import time
from types import SimpleNamespace
from unittest.mock import Mock, call

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from flowwarden import cli
from flowwarden.jobs.replay import backfill_missing_flows, replay, resume_replay
from flowwarden.operators import delivery
from flowwarden.operators.gates import RowCountError
from flowwarden.operators.messages import encode
from flowwarden.plans import inputs
from flowwarden.plans.delivery import (
    delivery_delay_percentiles,
    replay_flows_to_topic,
    replay_interrupt_handover,
)
from flowwarden.schema import FLOW_FIELDS, MESSAGE_FIELDS, get_column_names
from flowwarden.sources.tables import create_dataframe, read_table
from flowwarden.sources.topics import (
    KAFKA_CONNECTOR,
    LOG_SCHEMA,
    FolderTopic,
    KafkaTopic,
    to_log_schema,
    create_folder_topic,
)
from flowwarden.streaming.paced_replay import replay_paced
from tests import brute_force, tables
from tests.compare import assert_rows_equal, collect_rows

FLOW_COUNT = len(tables.unified_rows())


@pytest.fixture
def topic(spark, tmp_path):
    return create_folder_topic(spark, f"{tmp_path}/topic")


def read_sent_indexes(spark, topic):
    sent = collect_rows(
        topic.read_sent(spark).select("dataset_row_index", "partition_no", "offset_no")
    )
    assert len({row[1:] for row in sent}) == len(sent), "two messages share an offset"
    return sorted(row[0] for row in sent)


def test_flows_round_trip_through_messages(spark, awkward_dir):
    start_time, received = time.time(), []
    for index, flow_id, name, payload in collect_rows(
        replay_flows_to_topic(spark, awkward_dir)
    ):
        values, mistyped_keys = brute_force.parse_payload(payload.encode())
        assert (name, values["dataset_row_index"], mistyped_keys) == (
            "network-flows",
            index,
            [],
        )
        assert start_time <= values["ingest_ts"] <= time.time()
        assert set(json.loads(payload)) <= {
            field.source_name for field in MESSAGE_FIELDS
        }
        received.append(
            (index, flow_id, *(values[name] for name in get_column_names(FLOW_FIELDS)))
        )
    expected = [(i, *flow.values()) for i, flow in enumerate(tables.unified_rows())]
    assert_rows_equal(received, expected, 0)


def test_chunked_and_resumed_replay_sends_each_flow_exactly_once(spark, awkward, topic):
    flows = awkward("unified_flows")
    reports = [
        replay(flows, topic, limit=0),
        replay(flows, topic, limit=50, send_id="first"),
        replay(flows, topic, limit=50, send_id="first"),
        resume_replay(flows, topic),
        resume_replay(flows, topic),
    ]
    assert [report.sent_rows for report in reports] == [0, 50, 0, FLOW_COUNT - 50, 0]
    assert [report.next_skip for report in reports] == [
        0,
        50,
        50,
        FLOW_COUNT,
        FLOW_COUNT,
    ]
    assert read_sent_indexes(spark, topic) == list(range(FLOW_COUNT))


def test_backfill_sends_only_missing_flows(spark, awkward, topic):
    flows = awkward("unified_flows")
    replay(flows, topic, skip=20, limit=30)
    assert [
        backfill_missing_flows(flows, topic),
        backfill_missing_flows(flows, topic),
    ] == [FLOW_COUNT - 30, 0]
    assert read_sent_indexes(spark, topic) == list(range(FLOW_COUNT))


def test_paced_replay_resumes_after_failure(spark, awkward, topic, tmp_path):
    def publish_then_fail(messages, first_index, send_id):
        sent = topic.publish(messages, first_index, send_id)
        if first_index > 10:
            raise InterruptedError
        return sent

    flows = awkward("unified_flows")
    options = {"rate": 0, "skip": 10, "limit": 90}
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replay_paced(
            flows, SimpleNamespace(publish=publish_then_fail), str(tmp_path), **options
        )
    assert read_sent_indexes(spark, topic) == list(range(10, 70))
    assert replay_paced(flows, topic, str(tmp_path), **options) == (30, 100)
    assert read_sent_indexes(spark, topic) == list(range(10, 100))


def test_interrupted_replay_respects_rate_limit_and_resumes_at_next_row(
    spark, sample_dir
):
    rows = sorted(replay_interrupt_handover(spark, sample_dir).collect())
    flows = read_table(spark, sample_dir, "unified_flows").select(
        "flow_id", "label", "source_file"
    )
    skip = rows[0].reported_skip
    assert 0 < skip < len(rows)
    assert [row[:5] for row in rows] == [
        (i, *flow[1:], 1 if i < skip else 2, skip)
        for i, flow in enumerate(sorted(collect_rows(flows)))
    ]
    timestamps = np.array([row.ingest_ts for row in rows])
    assert timestamps[skip:].min() >= timestamps[:skip].max()
    excess_messages = np.arange(skip) - 500 * (timestamps[:skip] - timestamps[0])
    assert (excess_messages - np.minimum.accumulate(excess_messages)).max() <= 30


def test_workspace_resumes_after_sigint_and_rejects_different_table(
    spark, awkward, awkward_dir, topic, tmp_path, monkeypatch, capsys
):
    original_publish = FolderTopic.publish
    workspace = tmp_path / "workspace"

    def publish_with_sigint(*args):
        os.kill(os.getpid(), signal.SIGINT)
        return original_publish(*args)

    command = f"replay --flows {awkward_dir}/unified_flows.parquet --topic-folder {topic.location}"
    command += f" --workspace {workspace} --rate 10 --batch-seconds 0.5 --limit 10"
    with monkeypatch.context() as patch:
        patch.setattr(FolderTopic, "publish", publish_with_sigint)
        cli.main(f"{command} --resume".split())
    assert "The next chunk starts with --skip 5." in capsys.readouterr().out
    cli.main(command.split())
    assert "Sent 5 messages" in capsys.readouterr().out
    assert read_sent_indexes(spark, topic) == list(range(10))

    timestamps = sorted(
        json.loads(row.payload)["_ingest_ts"] for row in topic.read(spark).collect()
    )
    assert all(
        later - earlier >= 0.099
        for earlier, later in zip(timestamps, timestamps[2:], strict=False)
    )
    assert {file.parent.name for file in workspace.rglob("*.parquet")} == {"index"}
    with pytest.raises(ValueError, match="made for another table"):
        replay_paced(
            awkward("unified_flows").filter("flow_id > 0"), topic, str(workspace)
        )


def test_ingest_timestamp_increases_within_one_job(spark):
    sleep_expr = "java_method('java.lang.Thread', 'sleep', 20L)"
    flows = spark.range(3, numPartitions=1).selectExpr(
        "id AS flow_id",
        "id AS dataset_row_index",
        f"{sleep_expr} AS label",
        "'a' AS source_file",
    )
    timestamps = [
        json.loads(row.payload)["_ingest_ts"] for row in encode(flows).collect()
    ]
    assert timestamps == sorted(set(timestamps))


def test_probe_scans_topic_once(spark, tmp_path):
    offsets = [4095, 4096, 20_000, 20_001, 90_000]
    rows = [("network-flows", 0, offset, tables.START, b"{}") for offset in offsets]
    topic = FolderTopic(
        tables.write_rows(tmp_path / "log.parquet", "flow_messages", rows)
    )
    spy = Mock(wraps=topic)
    result = delivery.probe_topic(spark, spy).select("offset_no", "topic_messages")
    assert_rows_equal(result, [(offset, 5) for offset in offsets[:3]])
    assert spy.mock_calls == [
        call.read(spark),
        call.read_offsets(spark, {0: (4095, 20_001)}),
    ]
    assert (
        delivery.probe_topic(spark, FolderTopic(topic.location, "silent")).collect()
        == []
    )


def test_strict_reconciliation_error_reports_both_row_counts(
    spark, awkward, awkward_dir
):
    messages = inputs.topic(awkward_dir).read(spark)
    with pytest.raises(
        RowCountError, match=f"{messages.count()} rows where {FLOW_COUNT}"
    ):
        delivery.reconcile_row_counts(awkward("unified_flows"), messages, strict=True)


def test_reconciliation_is_unaffected_by_narrower_column_type(
    spark, awkward, awkward_dir
):
    flows = awkward("unified_flows")
    messages = inputs.topic(awkward_dir).read(spark)
    downcast = flows.withColumn("destination_port", flows.destination_port.cast("int"))
    assert_rows_equal(
        delivery.reconcile_delivery(downcast, messages),
        delivery.reconcile_delivery(flows, messages),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_missing_ranges_can_span_blocks(spark):
    received = [0, 4095, 4096, 4096, 20_000, 30_000, 10**12]
    payloads = [
        (json.dumps({"_dataset_row_index": index}).encode(),) for index in received
    ]
    gaps = delivery.find_missing_ranges(
        create_dataframe(spark, payloads, "payload binary"), 30_000
    )
    assert_rows_equal(
        gaps,
        [
            (1, 4094, 4094, False),
            (4097, 19_999, 15_903, False),
            (20_001, 29_999, 9999, True),
        ],
    )


def test_delay_percentiles_are_within_rank_error_bound(spark, awkward_dir):
    delays = {}
    for flow in brute_force.topic_flows():
        if flow["ingest_ts"] is not None and 0 <= flow["ingest_ts"] < 1e10:
            hour = flow["broker_ts"].replace(minute=0, second=0, microsecond=0)
            delay = flow["broker_ts"].timestamp() - flow["ingest_ts"]
            delays.setdefault((flow["partition_no"], hour), []).append(delay)

    rows = collect_rows(delivery_delay_percentiles(spark, awkward_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in delays.items()
    }
    for partition, hour, count, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            error = brute_force.rank_error(delays[partition, hour], estimate, quantile)
            assert error <= 0.002 * count + 1


def test_kafka_topic_reads_from_earliest_and_matches_folder_topic_schema(spark):
    topic = KafkaTopic("broker:9092", messages_per_batch=500)
    options = topic.stream_options(cores=4)
    assert (options["subscribe"], options["startingOffsets"]) == (
        "network-flows",
        "earliest",
    )
    assert options["maxOffsetsPerTrigger"] == "500"
    assert "maxOffsetsPerTrigger" not in topic.source_options()
    assert topic.sink_options()["topic"] == "network-flows"

    schema = (
        "topic string, partition int, offset long, timestamp timestamp, value binary"
    )
    assert (
        to_log_schema(create_dataframe(spark, [], schema)).dtypes
        == create_dataframe(spark, [], LOG_SCHEMA).dtypes
    )

    progress = SimpleNamespace(
        latestOffset='{"network-flows": {"0": 10, "1": 7}}',
        endOffset='{"network-flows": {"0": 4}}',
    )
    assert [topic.backlog_gauge(spark)(4, source) for source in (None, progress)] == [
        None,
        13,
    ]
    assert (
        topic.range_options({1: (5, 7)})["endingOffsets"]
        == '{"network-flows": {"1": 8}}'
    )


def test_cli_requests_kafka_connector_package(spark, monkeypatch):
    build_session = Mock(return_value=spark)
    monkeypatch.setattr(cli, "build_session", build_session)
    with pytest.raises(RuntimeError, match="connector is missing: .*spark-sql-kafka"):
        cli.main(["probe", "--kafka", "broker.invalid:9092"])
    assert build_session.call_args.args[1] == {"spark.jars.packages": KAFKA_CONNECTOR}
