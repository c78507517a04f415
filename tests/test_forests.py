"""Detectors are evaluated on held-out data."""

import csv
import math

import pytest
from pyspark.ml.classification import RandomForestClassifier
from flowwarden.jobs.scoring import explain_alerts, score_store
from flowwarden.learning.anomaly import score_anomalies
from flowwarden.learning.node_table import top_features
from flowwarden.learning.saved_forest import SavedForest
from flowwarden.operators.examples import assemble_features, sample_by_fractions, split
from flowwarden.sources.tables import read_table
from tests import brute_force, tables
from tests.compare import assert_rows_equal, get_query_plan, collect_rows

STORE_ROWS = tables.store_rows()
COMPLETE_FLOWS = brute_force.filter_complete_flows(STORE_ROWS)
COMPLETE_RECORD_IDS = frozenset(flow["record_id"] for flow in COMPLETE_FLOWS)


def fraction_true(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


def read_csv(path):
    return list(csv.reader(path.read_text().splitlines()))


def collect_record_ids(df):
    return frozenset(record_id for (record_id,) in collect_rows(df.select("record_id")))


def converts_arrays_to_vectors(df):
    """Return whether the query plan includes the infinity check of array-to-vector conversion."""
    return "array_max" in get_query_plan(df)


@pytest.fixture
def fit_inputs(monkeypatch):
    """Record the DataFrames passed to ``RandomForestClassifier.fit``."""
    recorded_dfs = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(classifier, df):
        recorded_dfs.append(df)
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    return recorded_dfs


@pytest.fixture
def train_ids(awkward):
    return (
        collect_record_ids(split(awkward("flow_store")).filter("subset = 'train'"))
        & COMPLETE_RECORD_IDS
    )


def test_anomaly_scores_are_null_without_benign_flows(awkward):
    scores = score_anomalies(
        assemble_features(awkward("flow_store").filter("label = 'Flood'"))
    )
    assert {row[2:] for row in collect_rows(scores)} == {(None, None)}


def test_forest_over_broadcast_limit_matches_single_pass_results(awkward):
    nodes = awkward("forest_nodes")
    examples = assemble_features(awkward("flow_store"))
    single_pass = SavedForest(nodes)
    multi_pass = SavedForest(nodes, max_nodes=6)
    assert_rows_equal(multi_pass.score(examples), single_pass.score(examples))
    assert_rows_equal(multi_pass.size_curve(examples), single_pass.size_curve(examples))
    assert_rows_equal(
        *(
            forest.explain(examples).drop("features")
            for forest in (multi_pass, single_pass)
        )
    )


def test_alert_feature_contributions_follow_decision_path(spark, awkward, tmp_path):
    flow = STORE_ROWS[0] | {"idle_mean": 501.0, "flow_duration": 7}
    flows = [
        flow | {"record_id": i, "destination_port": port}
        for i, port in [(1, 443), (2, 80)]
    ]
    store = read_table(
        spark, tables.write_tables(tmp_path, flow_store=flows), "flow_store"
    )
    # The port split raises the attack probability from 0.5 to 0.9, and the idle time split to 1.
    explanations = explain_alerts(
        store, SavedForest(awkward("forest_nodes").filter("tree_no = 3"))
    )
    contributions = [
        ("destination_port", 443.0, 0.4),
        ("idle_mean", 501.0, 0.1),
        ("flow_duration", 7.0, 0.0),
    ]
    assert_rows_equal(
        explanations,
        [(1, rank, *row, 0.5, 1.0) for rank, row in enumerate(contributions, 1)],
    )


def test_score_store_returns_unscored_row_count(awkward, tmp_path):
    forest = SavedForest(awkward("forest_nodes"))
    assert score_store(awkward("flow_store"), forest, str(tmp_path)) == len(
        STORE_ROWS
    ) - len(COMPLETE_FLOWS)
