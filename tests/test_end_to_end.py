import math

import pytest

from flowwarden import cli
from flowwarden.plans.captures import captures_to_detector
from tests import brute_force, tables
from tests.compare import collect_rows

FLOWS = list(brute_force.cleaned_flows())
BENIGN = sum(flow["label"] == "BENIGN" for flow in FLOWS)
COMPLETE_FLOW_COUNT = len(brute_force.filter_complete_flows(FLOWS))


def assert_accounts_for_every_flow(summary):
    (row,) = summary.collect()
    assert row.records_read == len(FLOWS) + 4
    assert row.unified_rows == row.messages_sent == row.stored_rows == len(FLOWS)
    assert (row.benign_rows, row.attack_rows) == (BENIGN, len(FLOWS) - BENIGN)
    assert row.usable_rows == COMPLETE_FLOW_COUNT
    assert abs(row.test_rows - COMPLETE_FLOW_COUNT / 5) <= 2 * math.sqrt(
        COMPLETE_FLOW_COUNT
    )
    assert min(row.accuracy, row.weighted_f1) >= 0.95


def run_commands(commands, base_dir):
    """Run CLI commands, expanding each ``@name`` to a path under ``base_dir``."""
    for command in commands:
        cli.main([arg.replace("@", f"{base_dir}/") for arg in command.split()])


def test_captures_to_detector_pipeline(spark, awkward_dir):
    assert_accounts_for_every_flow(captures_to_detector(spark, awkward_dir))


def test_cli_pipeline_from_csv_to_dashboard(spark, tmp_path, capsys):
    tables.write_captures(tmp_path / "raw", tables.capture_texts())
    commands = [
        "clean --captures @raw --output @unified",
        "replay --flows @unified --topic-folder @topic --rate 0 --limit 100",
        "replay --flows @unified --topic-folder @topic --resume",
        "probe --topic-folder @topic",
        "gate --flows @unified --topic-folder @topic",
        "consume --topic-folder @topic --like @unified --store @store --checkpoint @at --catch-up",
        f"prepare --store @store --output @training --expected-rows {len(FLOWS)}",
        "train --input @training --model @model --results @results --trees 5 --max-depth 3",
        "export --model @model --forest @forest",
        "score --store @store --forest @forest --output @scores",
        "dashboard --store @store --results @results --output @figures",
    ]
    run_commands(commands, tmp_path)

    assert "The next chunk starts with --skip 100." in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/scores").dropna().count() == COMPLETE_FLOW_COUNT
    )
    metrics = {
        row[:2]: row[2]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/figures"))
    }
    assert metrics["overview", "total_flows"] == len(FLOWS)
    assert metrics["overview", "feature_count"] == 78
    assert metrics["overview", "benign_count"] == BENIGN
    assert metrics["attack_type", "Web Attack - Guess"] == 3
    assert metrics["metric", "accuracy"] >= 0.95
    assert sum(section == "importance" for section, _ in metrics) == 15


def test_cli_supports_custom_feature_schema(spark, tmp_path, capsys):
    # Synthetic flows: every third one is a long-duration attack.
    lines = [f"{i},1.5,BENIGN" if i % 3 else f"{i},900,Flood" for i in range(90)]
    tables.write_captures(
        tmp_path / "raw", {"a.csv": ["Dst. Port, Time (s), Label", *lines]}
    )
    stream_args = "--topic-folder @run/topic --catch-up"
    commands = [
        "validate --captures @raw --own-features --output @records",
        "build --captures @raw --own-features --folder @run --trees 3 --max-depth 2",
        "vectors --input @run/training --output @vectors --strict",
        "archive --store @run/store --output @archive",
        "export --model @run/model --forest @forest",
        f"alert {stream_args} --like @run/unified --forest @forest --folder @alerting",
        f"classify {stream_args} --like @run/unified --model @run/model --folder @classifying",
        f"watch labels {stream_args} --folder @watching",
        "view labels --folder @watching",
    ]
    run_commands(commands, tmp_path)

    outputs = [
        "records/outcome=accepted",
        "vectors",
        "archive",
        "classifying/predictions",
    ]
    assert {spark.read.parquet(f"{tmp_path}/{name}").count() for name in outputs} == {
        90
    }
    alerts = spark.read.parquet(f"{tmp_path}/alerting/alerts")
    assert collect_rows(alerts.select("label")) == [("Flood",)] * 30
    assert "Flood|Attack|30|" in capsys.readouterr().out.replace(" ", "")
