import os
import random
from collections import Counter

import pytest

from flowwarden import cli
from flowwarden.jobs import unify
from flowwarden.plans import inputs
from flowwarden.plans.captures import cleaned_capture_flows
from flowwarden.schema import FEATURES, Field
from flowwarden.session import setting
from flowwarden.sources.capture_files import read_captures
from tests import brute_force, tables
from tests.compare import assert_rows_equal, get_query_plan, collect_rows


def renumber_flows(flows):
    return [
        (i, *row[1:])
        for i, row in enumerate(sorted(collect_rows(flows), key=lambda r: r[0]))
    ]


def test_cleaning_preserves_values_and_avoids_sort_merge_join(
    spark, awkward_dir, tmp_path
):
    flows = cleaned_capture_flows(spark, awkward_dir)
    assert "SortMergeJoin" not in get_query_plan(flows)
    expected = [
        (i, *flow.values()) for i, flow in enumerate(brute_force.cleaned_flows())
    ]
    assert_rows_equal(renumber_flows(flows), expected, 0)

    unify.unify_captures(inputs.captures(spark, awkward_dir), str(tmp_path))
    written_flows = spark.read.parquet(str(tmp_path))
    assert flows.dtypes == written_flows.dtypes
    assert_rows_equal(flows, written_flows, 0)


def test_quoted_field_parsing_matches_spark_csv_reader(spark, tmp_path):
    # Synthetic capture data.
    header = '"Port, outer",Size,"Label"'
    lines = [
        '80,"1.5","BENIGN"',
        '"81",2,"Web, XSS"',
        '"",3,"a \\"b\\", c\\\\"',
        '"1,2",4,mid"dle',
    ]
    raw_dir = tables.write_captures(
        tmp_path / "raw", {"a.csv": [header, *lines, '5,6,""']}
    )
    captures = read_captures(spark, [raw_dir]).with_own_features()
    unify.unify_captures(captures, f"{tmp_path}/unified")

    csv_df = spark.read.csv(raw_dir, header=True)
    assert captures.source_names == csv_df.columns
    expected = csv_df.select(
        csv_df[0].try_cast("double"), csv_df[1].cast("double"), "Label"
    )
    flows = spark.read.parquet(f"{tmp_path}/unified").drop("flow_id", "source_file")
    assert_rows_equal(flows, expected.filter("Label IS NOT NULL"))
    quarantined = unify.quarantine_captures(captures, f"{tmp_path}/records")
    expected = [("not_a_number", lines[3]), ("missing_label", '5,6,""')]
    assert_rows_equal(quarantined.select("reason", "line_text"), expected)


def test_merge_into_cleaned_table_preserves_fractional_values(spark, tmp_path):
    rng = random.Random(0)
    unified = f"{tmp_path}/unified"
    merged = f"{tmp_path}/merged"
    old = tables.make_flow(rng, "BENIGN", flow_duration=1.5, source_file="old.csv")
    new = tables.make_flow(rng, 'Web, "XSS"', idle_max=220.25, source_file="new.csv")
    for name, flow in (("old", old), ("new", new | {"label": '"Web, ""XSS"""'})):
        csv_files = {f"{name}.csv": [tables.meter_header(), tables.make_csv_line(flow)]}
        tables.write_captures(tmp_path / name, csv_files)
    cli.main(f"clean --captures {tmp_path}/old --output {unified}".split())
    cli.main(
        f"merge --captures {tmp_path}/new --adopt {unified} --folder {merged}".split()
    )

    flows = unify.MergedTable(spark, merged).flows()
    assert renumber_flows(flows) == [(0, *old.values()), (1, *new.values())]
    widened = [f.column for f in FEATURES if (f.column, f.sql_type) not in flows.dtypes]
    assert widened == ["flow_duration", "idle_max"]


def test_csv_row_order_is_preserved_across_splits(spark, tmp_path):
    raw_dir = tables.write_captures(tmp_path / "raw", tables.capture_texts())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20k"):
        captures = read_captures(spark, [raw_dir])
        report = unify.unify_captures(captures, f"{tmp_path}/unified")

    expected = [
        (i, *flow.values()) for i, flow in enumerate(brute_force.cleaned_flows())
    ]
    assert_rows_equal(
        renumber_flows(spark.read.parquet(f"{tmp_path}/unified")), expected, 0
    )
    assert report.unified_rows == len(expected)
    assert (report.dropped_records, report.rejected_files) == (4, 2)


def test_custom_features_are_cleaned_and_types_widened(spark, tmp_path):
    # Synthetic capture data. The byte 0x96 is a dash in Windows-1252 and invalid in UTF-8.
    header = (
        b" Destination Port, Fwd Len,Flow Bytes/s, Flow Packets/s, Fwd Len, Label\n"
    )
    (tmp_path / "a.csv").write_bytes(
        header
        + b"80,1,10.5,2,3,BENIGN\n443,2,Infinity,Infinity,4,Web Attack \x96 Brute Force\n"
        b"22,3,NaN,NaN,5,  Bot  x \n21,4,-Infinity,1,6,\n20,5,,,7,BENIGN\n"
    )
    (tmp_path / "b.csv").write_bytes(header + b"80,1.5,10,2,3000000000,BENIGN\n")
    names = [
        "Destination Port",
        "Fwd Len1",
        "Flow Bytes/s",
        "Flow Packets/s",
        "Fwd Len4",
    ]
    features = [
        Field.named(name, "double" if "/" in name else "bigint") for name in names
    ]

    captures = read_captures(spark, [f"{tmp_path}/*.csv"], features)
    assert captures.with_own_features().source_names == [*names, "Label"]
    report = unify.unify_captures(captures, f"{tmp_path}/unified")
    assert_rows_equal(report.files, [("a.csv", True, 5, 4), ("b.csv", True, 1, 1)])
    flows = spark.read.parquet(f"{tmp_path}/unified")
    assert (dict(flows.dtypes)["fwd_len1"], dict(flows.dtypes)["fwd_len4"]) == (
        "double",
        "bigint",
    )
    assert renumber_flows(flows) == [
        (0, 80, 1.0, 10.5, 2.0, 3, "BENIGN", "a.csv"),
        (1, 443, 2.0, 0.0, 0.0, 4, "Web Attack - Brute Force", "a.csv"),
        (2, 22, 3.0, 0.0, 0.0, 5, "Bot x", "a.csv"),
        (3, 20, 5.0, 0.0, 0.0, 7, "BENIGN", "a.csv"),
        (4, 80, 1.5, 10.0, 2.0, 3000000000, "BENIGN", "b.csv"),
    ]


def test_quarantine_preserves_all_records(spark, awkward_dir, tmp_path):
    captures = inputs.captures(spark, awkward_dir)
    cols = ["file_id", "line_no", "line_text"]
    unify.quarantine_captures(captures, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select(*cols),
        captures.records().select(*cols),
    )


def test_merge_replaces_file_exactly_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    table = unify.MergedTable(spark, f"{tmp_path}/merged")
    raw_dir = tmp_path / "raw"

    def write_capture(name, num_flows, mtime):
        lines = [tables.make_csv_line(tables.make_flow(rng)) for _ in range(num_flows)]
        tables.write_captures(raw_dir, {name: [tables.meter_header(), *lines]})
        os.utime(raw_dir / name, (mtime, mtime))

    def interrupt_after(write):
        def wrapper(*args):
            write(*args)
            raise InterruptedError

        return wrapper

    write_capture("first [1].csv", 3, 1000)
    write_capture("second.csv", 4, 1000)
    tables.write_captures(raw_dir, {"narrow.csv": ["Label", "BENIGN"]})
    table.load_files([str(raw_dir)])

    write_capture("second.csv", 2, 2000)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            unify, "replace_partitions", interrupt_after(unify.replace_partitions)
        )
        table.load_files([str(raw_dir)])
    table.load_files([str(raw_dir)])
    table.load_files([str(raw_dir)])

    flows = dict(collect_rows(table.flows().select("flow_id", "source_file")))
    assert Counter(flows.values()) == {"first [1].csv": 3, "second.csv": 2}
    assert table.flows().count() == len(flows)
    assert table.loads().count() == 4
    assert [row.source_file for row in table.rejected_files().collect()] == [
        "narrow.csv"
    ]
