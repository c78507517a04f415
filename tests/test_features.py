import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from flowwarden.operators import examples, feature_stats
from flowwarden.operators.moments import compute_comoments
from flowwarden.plans import features
from flowwarden.plans.store import distinct_ports_approx
from flowwarden.schema import FEATURE_COLUMNS
from flowwarden.session import setting
from flowwarden.sources.tables import create_dataframe
from tests import brute_force, tables
from tests.compare import assert_rows_equal, collect_rows

STORE_ROWS = tables.store_rows()
INCOMPLETE_FLOW_COUNT = len(STORE_ROWS) - len(
    brute_force.filter_complete_flows(STORE_ROWS)
)
BINARY_LABELS_BY_ID = {
    row["record_id"]: float(row["label"] != "BENIGN") for row in STORE_ROWS
}


def test_strict_assembly_fails_on_missing_feature(spark, awkward_dir):
    with pytest.raises(SparkRuntimeException, match="has a null or NaN feature"):
        features.feature_vectors(spark, awkward_dir, strict=True).collect()


def test_string_columns_are_rejected_as_features(awkward):
    store = awkward("flow_store")
    with pytest.raises(TypeError, match="idle_min"):
        examples.assemble_features(store.withColumn("idle_min", lit("text")))
    with pytest.raises(TypeError, match="comment"):
        examples.build_training_table(store.withColumn("comment", lit("text")))


def test_missing_label_policy_drops_or_raises(awkward):
    store = awkward("flow_store")
    num_labelled = sum(row["label"] is not None for row in STORE_ROWS)
    assert examples.build_training_table(store, "drop").count() == num_labelled
    with pytest.raises(SparkRuntimeException, match="has no label"):
        examples.build_training_table(store, "error").collect()


def test_split_depends_on_seed_but_not_partitioning(spark, awkward, awkward_dir):
    split = collect_rows(features.train_test_split(spark, awkward_dir))
    assert_rows_equal([row[:2] for row in split], list(BINARY_LABELS_BY_ID.items()))
    for binary_label in (0.0, 1.0):
        subsets = [subset for _, label, subset in split if label == binary_label]
        assert (
            abs(subsets.count("test") - len(subsets) / 5)
            <= 2 * math.sqrt(len(subsets)) + 1
        )

    repartitioned = awkward("flow_store").repartition(5)
    assert_rows_equal(examples.split(repartitioned), split)
    assert set(collect_rows(examples.split(repartitioned, seed=7))) != set(split)


def test_samples_are_nested_and_have_expected_sizes(spark, awkward_dir):
    rows = collect_rows(features.fraction_samples(spark, awkward_dir))
    quarter, half, full = (
        {record_id: label for name, record_id, label in rows if name == size}
        for size in ("25%", "50%", "100%")
    )
    assert len(rows) == len(quarter) + len(half) + len(full)
    assert quarter.items() < half.items() < full.items() == BINARY_LABELS_BY_ID.items()
    for sample, fraction in ((quarter, 0.25), (half, 0.5)):
        assert (
            abs(len(sample) - fraction * len(STORE_ROWS))
            <= 2.5 * math.sqrt(len(STORE_ROWS)) + 1
        )


def test_approx_bin_edges_are_within_rank_error_bound(spark, awkward_dir):
    values = {name: [row[name] for row in STORE_ROWS] for name in FEATURE_COLUMNS}
    finite = {
        name: list(filter(brute_force.is_finite, column))
        for name, column in values.items()
    }
    edges = collect_rows(features.feature_bin_edges_approx(spark, awkward_dir))
    assert_rows_equal(
        [row[:2] for row in edges], [(name, i) for name in finite for i in range(1, 32)]
    )
    for name, edge_no, edge, count in edges:
        assert count == len(finite[name])
        assert (
            brute_force.rank_error(finite[name], edge, edge_no / 32)
            <= 0.001 * count + 1
        )


def test_approx_distinct_ports_stays_accurate_at_high_cardinality(spark, tmp_path):
    port_scan = {
        "source_file": "sweep.csv",
        "label": "Sweep",
        "processing_ts": tables.START,
    }
    rows = STORE_ROWS + [
        port_scan | {"record_id": 10**6 + i, "destination_port": i} for i in range(9000)
    ]
    groups = {}
    for row in rows:
        groups.setdefault((row["source_file"], row["label"]), []).append(
            row["destination_port"]
        )

    data_dir = tables.write_tables(tmp_path, flow_store=rows)
    estimates = collect_rows(distinct_ports_approx(spark, data_dir))
    assert len(estimates) == len(groups)
    for source_file, label, num_flows, estimate in estimates:
        ports = groups[source_file, label]
        assert num_flows == len(ports)
        assert estimate == pytest.approx(len(set(ports) - {None}), rel=0.05)


@pytest.mark.parametrize("magnitude", [1.7e308, 1e-200])
def test_correlation_avoids_overflow_and_underflow(spark, magnitude):
    rows = [(magnitude, 1.0, "BENIGN"), (-magnitude, 2.0, "Flood"), (0.0, 2.0, None)]
    flows = create_dataframe(spark, rows, "far double, small double, label string")
    pairs = feature_stats.compute_correlations(flows, ["far", "small"]).select(
        "feature_a", "correlation"
    )
    assert_rows_equal(pairs, [("far", -math.sqrt(0.75))] * 2 + [("small", 1.0)])


def test_covariance_is_numerically_stable_with_large_means(spark):
    values = np.random.default_rng(0).normal(size=(500, 3)) + [1e9, 0, -1e6]
    vectors = create_dataframe(
        spark, [(row,) for row in values.tolist()], "features array<double>"
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        pairs = compute_comoments(vectors.repartition(3)).collect()
    covariance = np.cov(values.T, bias=True)
    assert len(pairs) == 6
    for pair in pairs:
        assert pair.ab / pair.n == pytest.approx(covariance[pair.a, pair.b], abs=1e-6)
