"""Small cases with hand-computed expected results, which also cross-check the SQL equivalents."""

import math

import pytest

from flowwarden.operators.drift import compute_feature_drift
from flowwarden.operators.thresholds import find_best_thresholds
from flowwarden.plans import verdicts
from flowwarden.sources.tables import create_dataframe
from tests import tables
from tests.compare import assert_rows_equal

# Record ID, model ID, true label, prediction and probability.
SCORES = [
    (1, 1, 1.0, 1.0, 1.0),
    (2, 1, 1.0, 0.0, 0.5),
    (3, 1, 0.0, 0.0, 0.5),
    (4, 1, 0.0, 1.0, 0.75),
    (5, 1, 0.0, 0.0, 0.0),
    (1, 2, 1.0, 1.0, None),
    (2, 2, 1.0, 0.0, None),
    (2, 2, 1.0, 1.0, None),
    (3, 2, 0.0, 1.0, None),
    (5, 2, 0.0, 1.0, None),
    (6, 2, 0.0, 0.0, None),
]


@pytest.fixture
def data_dir(tmp_path):
    rows = [(*score, tables.timestamp_after(i)) for i, score in enumerate(SCORES)]
    return tables.write_tables(tmp_path, flow_scores=rows)


def test_ranking_quality(spark, data_dir):
    # One attack outranks all three benign flows. The other outranks one and ties with another.
    expected = [(1, 2, 3, (3 + 1.5) / 6, (1 / 1 + 2 / 4) / 2)]
    assert_rows_equal(verdicts.score_ranking_quality(spark, data_dir), expected)


def test_threshold_sweep(spark, data_dir):
    sweep = verdicts.threshold_sweep(spark, data_dir)
    expected = [
        (1, 0, 2, 2, 0, 1, 0.5, 1.0),
        (1, 49, 2, 2, 0, 1, 0.5, 1.0),
        (1, 50, 1, 1, 1, 2, 0.5, 0.5),
        (1, 75, 1, 0, 1, 3, 1.0, 0.5),
        (1, 100, 0, 0, 2, 3, None, 0.0),
    ]
    assert_rows_equal(
        sweep.filter("threshold_percent IN (0, 49, 50, 75, 100)"), expected
    )


def test_calibration(spark, data_dir):
    expected = [
        (1, 1, 1, 0.0, 0.0, 0.0),
        (1, 6, 2, 0.5, 0.5, 0.25),
        (1, 8, 1, 0.75, 0.0, 0.5625),
        (1, 10, 1, 1.0, 1.0, 0.0),
    ]
    assert_rows_equal(verdicts.score_calibration(spark, data_dir), expected)


def test_model_disagreement(spark, data_dir):
    # Both models are correct on record 1, only model 1 on 3 and 5, only model 2 on 2 (rescored).
    assert_rows_equal(
        verdicts.model_disagreement(spark, data_dir), [(1, 2, 4, 3, 1, 2, 1, 0)]
    )


def test_best_threshold_per_feature(spark):
    rows = [(1, 9, "BENIGN"), (2, 8, "Flood"), (3, 9, "BENIGN"), (4, math.inf, None)]
    flows = create_dataframe(spark, rows, "tied double, falling double, label string")
    # Thresholds 1 (two attacks, one benign above) and 3 (one attack above) tie. The lower is used.
    expected = [("tied", 1.0, 0.5, 2, 1), ("falling", 8.0, 1.0, 0, 2)]
    assert_rows_equal(find_best_thresholds(flows, ["tied", "falling"]), expected)


def test_feature_drift(spark):
    schema = "moved double, steady double"
    baseline = create_dataframe(spark, [(1, 2), (1, 3), (1, 2), (100, None)], schema)
    live = create_dataframe(spark, [(1, 3), (100, 3), (127, math.nan), (64, 2)], schema)
    # With additive smoothing of 0.5 per bin, the proportions shift from 0.7/0.3 to 0.3/0.7.
    expected = [
        ("moved", 4, 4, 0.8 * math.log(7 / 3), True),
        ("steady", 3, 3, 0.0, False),
    ]
    assert_rows_equal(
        compute_feature_drift(baseline, live, ["moved", "steady"]), expected
    )
