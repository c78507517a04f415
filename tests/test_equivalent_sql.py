"""Every query that has a ``.sql`` file must return what DuckDB computes from that file."""

import pytest

from flowwarden.plans.catalog import QUERIES
from flowwarden.plans.equivalents import load_equivalent_sql
from tests import tables
from tests.compare import assert_rows_equal, run_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]
# These queries report on a fixed set of items, so they must return rows even with no flows.
NEVER_EMPTY_QUERIES = [
    "dashboard_refresh",
    "dataset_overview",
    "feature_correlation",
    "feature_validity_audit",
    "forest_size_curve",
]


def assert_matches_sql(spark, name, data_dir):
    expected = run_sql(data_dir, load_equivalent_sql(QUERIES[name]))
    result = QUERIES[name](spark, data_dir)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", NEVER_EMPTY_QUERIES)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    tables.write_tables(
        tmp_path, flow_store=[], report_files=[], forest_nodes=tables.forest_rows()
    )
    assert_matches_sql(spark, name, str(tmp_path))
