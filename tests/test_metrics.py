import pytest

from flowwarden.functions.numbers import rounded_percent
from flowwarden.jobs.scoring import publish_confusion, publish_metrics
from flowwarden.operators import run_reports
from flowwarden.sources.results import read_results
from flowwarden.sources.tables import create_dataframe
from tests import tables
from tests.compare import assert_rows_equal

MLLIB_METRIC_NAMES = ("accuracy", "weightedPrecision", "weightedRecall", "f1")


def test_result_files_are_partitioned_by_model(spark, tmp_path):
    def read_report(report_name):
        (file,) = (tmp_path / report_name).glob("model_id=*/*.csv")
        return file.parent.name, file.read_text().splitlines()

    schema = "model_id bigint, binary_label double, prediction double"
    publish_confusion(
        create_dataframe(spark, [(1, 0.0, 0.0)], schema), f"{tmp_path}/confusion"
    )
    predictions = create_dataframe(
        spark, [(2, 0.0, 0.0), (2, 0.0, 0.0), (2, 1.0, 0.0)], schema
    )
    publish_confusion(predictions, f"{tmp_path}/confusion")
    publish_metrics(predictions, f"{tmp_path}/metrics")
    assert read_report("confusion") == (
        "model_id=2",
        ["actual,predicted,count", "0,0,2", "1,0,1"],
    )
    assert read_report("metrics")[1][:3] == [
        "metric,value",
        "accuracy,0.6667",
        "weighted_f1,0.5333",
    ]


def test_rounded_percent_rounds_half_to_even(spark):
    counts = create_dataframe(
        spark, [(1, 800), (3, 800), (1, 3), (10**13, 10**13)], "a bigint, b bigint"
    )
    percents = [row[0] for row in counts.select(rounded_percent("a", "b")).collect()]
    assert percents == [0.12, 0.38, 33.33, 100.0]


def test_read_results_matches_report_files_table(spark, awkward, tmp_path):
    for run_id, name, text in tables.report_rows():
        (tmp_path / f"run_id={run_id}").mkdir(exist_ok=True)
        (tmp_path / f"run_id={run_id}" / name).write_bytes(text.encode())
    assert_rows_equal(
        run_reports.build_metric_cards(read_results(spark, str(tmp_path))),
        run_reports.build_metric_cards(awkward("report_files")),
    )
