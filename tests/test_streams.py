import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from flowwarden.learning.saved_forest import SavedForest
from flowwarden.plans import streams
from flowwarden.plans.equivalents import load_equivalent_sql
from flowwarden.schema import FLOW_FIELDS, get_column_names
from flowwarden.session import setting
from flowwarden.sources.tables import stream_table
from flowwarden.sources.topics import FLOW_TOPIC, FolderTopic, create_folder_topic
from flowwarden.streaming import consumer, live_tables, scoring
from flowwarden.streaming.batch_table import BatchTable
from flowwarden.streaming.monitors import accuracy, attacks, labels, ports, sessions
from flowwarden.streaming.runner import Schedule, run_stream
from tests import brute_force, tables
from tests.compare import assert_rows_equal, collect_rows, run_sql


def run_with_restart(job, table_name, rows, source_dir, checkpoint_dir):
    """Feed the job two random halves of the rows, simulating a crash before the first commit."""
    rows = random.Random(0).sample(rows, len(rows))
    tables.write_rows(f"{source_dir}/early.parquet", table_name, rows[::2])
    job()
    for commit_file in Path(checkpoint_dir, "commits").iterdir():
        commit_file.unlink()
    tables.write_rows(f"{source_dir}/late.parquet", table_name, rows[1::2])
    return job()


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a helper that runs job(stream_df, work_dir) on edge-case messages with a restart."""

    def run(job, topic=FLOW_TOPIC):
        source = FolderTopic(f"{tmp_path}/log", topic)
        return run_with_restart(
            lambda: job(source.read_stream(spark), str(tmp_path)),
            "flow_messages",
            tables.message_rows(),
            source.location,
            tmp_path / "checkpoint",
        )

    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda query: run_sql(awkward_dir, load_equivalent_sql(query))


def flows_to_tuples(flows):
    return [
        tuple(flow[name] for name in get_column_names(FLOW_FIELDS)) for flow in flows
    ]


@pytest.mark.parametrize(
    ("monitor", "query", "topic"),
    [
        (labels, streams.stream_dashboard_counts, FLOW_TOPIC),
        (attacks, streams.stream_attack_windows, FLOW_TOPIC),
        (sessions, streams.stream_delivery_sessions, None),
    ],
)
def test_monitors_recover_after_restart(
    spark, tmp_path, interrupted, expected, monitor, query, topic
):
    interrupted(monitor.track, topic)
    assert_rows_equal(monitor.view(spark, str(tmp_path)), expected(query))
    assert not (tmp_path / "checkpoint/state").exists()


def test_stream_inherits_session_shuffle_partitions(spark, awkward_dir, tmp_path):
    conf_key = "spark.sql.shuffle.partitions"
    partition_counts = []
    writer = stream_table(
        spark, f"{awkward_dir}/flow_scores.parquet"
    ).writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(
            batch_df.sparkSession.conf.get(conf_key)
        )
    )
    with setting(spark, conf_key, "5000"):
        run_stream(writer, str(tmp_path))
    assert partition_counts == ["5000"]


@pytest.mark.parametrize("monitor", [labels, ports, attacks])
def test_view_read_mid_batch_returns_previous_snapshot(
    spark, tmp_path, monkeypatch, monitor
):
    source = FolderTopic(f"{tmp_path}/log", files_per_batch=1)
    messages = tables.message_rows()
    for part in range(2):
        tables.write_rows(
            f"{source.location}/{part}.parquet", "flow_messages", messages[part:60:2]
        )
    original_overwrite = live_tables.overwrite
    snapshots = []

    def overwrite_and_assert_view_unchanged(df, part_path):
        snapshots.append(collect_rows(monitor.view(spark, str(tmp_path))))
        original_overwrite(df, part_path)
        assert_rows_equal(monitor.view(spark, str(tmp_path)), snapshots[-1])

    monkeypatch.setattr(live_tables, "overwrite", overwrite_and_assert_view_unchanged)
    monitor.track(source.read_stream(spark), str(tmp_path))
    assert [bool(snapshot) for snapshot in snapshots] == [False, True]


def test_compaction_limits_file_count_and_preserves_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_tables, "FAN_IN", 2)
    table = live_tables.CompactingTable(
        str(tmp_path), "id long", lambda df: df.coalesce(1)
    )
    for batch_id in range(11):
        previous_df = table.read(spark)
        for _ in range(2):
            table.write(spark.range(batch_id, batch_id + 1), batch_id)
        assert sorted(row.id for row in previous_df.collect()) == list(range(batch_id))
    assert len(table.read(spark).inputFiles()) == 3
    assert len(list(tmp_path.iterdir())) == 6


def test_hourly_accuracy_deduplicates_redeliveries_across_batches(
    spark, tmp_path, expected
):
    source_dir = f"{tmp_path}/log"
    run_with_restart(
        lambda: accuracy.track(stream_table(spark, source_dir), str(tmp_path)),
        "flow_scores",
        tables.score_rows(),
        source_dir,
        tmp_path / "checkpoint",
    )
    assert_rows_equal(
        accuracy.view(spark, str(tmp_path)), expected(streams.stream_hourly_accuracy)
    )


def test_every_message_is_stored_or_quarantined(spark, tmp_path, interrupted, expected):
    store_dir = f"{tmp_path}/store"
    quarantine_dir = f"{tmp_path}/quarantine"
    interrupted(
        lambda stream_df, work_dir: consumer.consume(
            stream_df, store_dir, f"{work_dir}/checkpoint", quarantine_dir
        )
    )

    quarantined_df = BatchTable(quarantine_dir).read(spark).drop("batch_id")
    assert_rows_equal(quarantined_df, expected(streams.stream_message_quarantine))
    flows = brute_force.topic_flows()
    valid_flows = [
        flow for flow in flows if brute_force.parse_payload(flow["payload"])[1] == []
    ]
    assert_rows_equal(
        spark.read.parquet(store_dir).select(get_column_names(FLOW_FIELDS)),
        flows_to_tuples(valid_flows),
        0,
    )

    stream_df = FolderTopic(f"{tmp_path}/log").read_stream(spark)
    with pytest.raises(ValueError, match="was not written with the checkpoint"):
        consumer.consume(stream_df, store_dir, f"{tmp_path}/another", quarantine_dir)


def test_alerts_recover_after_restart(spark, tmp_path, awkward, interrupted, expected):
    forest = SavedForest(awkward("forest_nodes"))
    alerts_df = interrupted(
        lambda stream_df, work_dir: scoring.raise_alerts(stream_df, forest, work_dir)
    )
    assert_rows_equal(alerts_df, expected(streams.stream_score_alerts))
    flows = brute_force.topic_flows()
    unscored_df = spark.read.parquet(f"{tmp_path}/unscored")
    assert unscored_df.count() == len(flows) - len(
        brute_force.filter_complete_flows(flows)
    )


def test_consumer_without_quarantine_recovers_after_restart(
    spark, tmp_path, interrupted
):
    def consume(stream_df, work_dir):
        consumer.consume(
            stream_df,
            f"{work_dir}/store",
            f"{work_dir}/checkpoint",
            keep_replay_columns=True,
        )

    interrupted(consume)
    stored_df = spark.read.parquet(f"{tmp_path}/store")
    sent_rows = [
        (flow["dataset_row_index"], flow["label"]) for flow in brute_force.topic_flows()
    ]
    assert_rows_equal(stored_df.select("dataset_row_index", "label"), sent_rows)
    assert stored_df.select("processing_ts").distinct().count() == 2


def test_message_one_hour_late_merges_two_sessions(spark, tmp_path):
    source = FolderTopic(f"{tmp_path}/log")
    for batch_id, seconds in enumerate([(0, 29, 3600), (15, 3590)]):
        rows = [
            (FLOW_TOPIC, 0, second, tables.timestamp_after(second), b"{}")
            for second in seconds
        ]
        tables.write_rows(
            f"{source.location}/{batch_id}.parquet", "flow_messages", rows
        )
        sessions.track(source.read_stream(spark), str(tmp_path))
    offsets_df = sessions.view(spark, str(tmp_path)).select(
        "first_offset", "last_offset"
    )
    assert_rows_equal(offsets_df, [(0, 29), (3590, 3600)])


def test_store_without_quarantine_accepts_every_message(spark, awkward_dir):
    stored_rows = collect_rows(streams.stream_flows_to_store(spark, awkward_dir))
    assert len({row[0] for row in stored_rows}) == len(stored_rows)
    assert_rows_equal(
        [row[1:] for row in stored_rows], flows_to_tuples(brute_force.topic_flows()), 0
    )


def test_progress_accounts_for_every_message(spark, awkward_dir):
    (batch,) = streams.stream_progress_report(spark, awkward_dir).collect()
    assert (batch.messages, batch.backlog_messages) == (
        len(brute_force.topic_flows()),
        0,
    )
    assert batch.messages_per_second == pytest.approx(
        batch.messages / batch.batch_seconds
    )


def test_every_batch_is_reported_despite_failures_around_commit(
    spark, tmp_path, monkeypatch
):
    source = FolderTopic(f"{tmp_path}/a log", files_per_batch=1)
    messages = tables.message_rows()
    for part in range(3):
        tables.write_rows(
            f"{source.location}/{part}.parquet", "flow_messages", messages[part:30:3]
        )

    def consume():
        report = consumer.ProgressReport(spark, source, f"{tmp_path}/progress")
        stream_df = source.read_stream(spark)
        output_dirs = (f"{tmp_path}/store", f"{tmp_path}/checkpoint")
        consumer.consume(
            stream_df, *output_dirs, fields=FLOW_FIELDS[-2:], progress=report
        )
        return report.read()

    def inject_failure(*args):
        # Wait for the last offset log entry: interrupting Spark while it selects a batch's
        # input files makes it combine two files into one batch on restart.
        last_offset_file = tmp_path / "checkpoint/offsets/2"
        deadline = time.monotonic() + 60
        while method_name == "complete" and not last_offset_file.exists():
            assert time.monotonic() < deadline
            time.sleep(0.01)
        raise InterruptedError

    for method_name, expected_error in (
        ("record", StreamingQueryException),
        ("complete", InterruptedError),
    ):
        with monkeypatch.context() as patch, pytest.raises(expected_error):
            patch.setattr(consumer.ProgressReport, method_name, inject_failure)
            consume()
    progress_df = consume().select("batch_id", "consumed_so_far", "backlog_messages")
    assert_rows_equal(progress_df, [(0, 10, 20), (1, 20, 10), (2, 30, 0)])


def test_preview_prints_the_first_five_flows(spark, awkward_dir, capsys):
    preview_df = streams.stream_console_preview(spark, awkward_dir)
    flows = brute_force.topic_flows()
    flows.sort(
        key=lambda flow: (flow["broker_ts"], flow["partition_no"], flow["offset_no"])
    )
    assert_rows_equal(
        preview_df.select(get_column_names(FLOW_FIELDS)), flows_to_tuples(flows[:5]), 0
    )
    assert f"Batch 0: {len(flows)} messages" in capsys.readouterr().out


def test_preview_of_empty_topic_stops_at_timeout(spark, tmp_path):
    stream_df = create_folder_topic(spark, f"{tmp_path}/log").read_stream(spark)
    start_time = time.monotonic()
    preview_df = consumer.preview(
        stream_df, schedule=Schedule(every_seconds=0.2, timeout_seconds=1.5)
    )
    assert time.monotonic() - start_time >= 1.5
    assert spark.streams.active == []
    assert preview_df.isEmpty()


def test_mid_batch_timeout_stops_stream_without_error(spark, tmp_path):
    def run_slow_batch(batch_df, batch_id):
        batch_df.sparkSession.range(10**15).selectExpr("max(hash(id))").collect()

    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    schedule = Schedule(every_seconds=0, timeout_seconds=4)
    run_stream(
        rate_df.writeStream.foreachBatch(run_slow_batch), str(tmp_path), schedule
    )
    assert spark.streams.active == []


@pytest.mark.parametrize("monitor", [labels, attacks, ports])
def test_view_of_empty_topic_has_no_rows(spark, tmp_path, monitor):
    stream_df = create_folder_topic(spark, f"{tmp_path}/log").read_stream(spark)
    monitor.track(stream_df, str(tmp_path))
    assert monitor.view(spark, str(tmp_path)).isEmpty()


def assert_heavy_ports(report_df, destination_ports):
    counts = Counter(destination_ports)
    total = len(destination_ports)
    rows = collect_rows(report_df)
    assert {row[0] for row in rows} >= {
        port for port in counts if counts[port] >= 0.01 * total
    }
    for port, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[port] >= 0.009 * total
        assert abs(estimate - counts[port]) <= 0.001 * total


def test_detects_heavy_hitter_ports_in_edge_case_messages(spark, awkward_dir):
    destination_ports = [flow["destination_port"] for flow in brute_force.topic_flows()]
    report_df = streams.stream_heavy_ports_approx(spark, awkward_dir)
    assert_heavy_ports(
        report_df, [port for port in destination_ports if port is not None]
    )


def test_detects_heavy_hitters_with_bounded_state_during_port_scan(spark, tmp_path):
    destination_ports = [443] * 3400 + [22] * 100 + [23] * 89 + list(range(1000, 7411))
    payloads = (b'{"Destination Port": %d}' % port for port in destination_ports)
    messages = [
        (FLOW_TOPIC, 0, offset, tables.START, payload)
        for offset, payload in enumerate(payloads)
    ]
    source = FolderTopic(f"{tmp_path}/log")
    run_with_restart(
        lambda: ports.track(source.read_stream(spark), str(tmp_path)),
        "flow_messages",
        messages,
        source.location,
        tmp_path / "checkpoint",
    )
    assert_heavy_ports(ports.view(spark, str(tmp_path)), destination_ports)
    assert ports.summary(str(tmp_path)).read(spark).count() <= ports.MAX_COUNTERS + 1
