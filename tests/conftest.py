import os

import pytest

from flowwarden.operators import lookups
from flowwarden.session import build_session, setting
from tests import tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "flowwarden-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test with a fractional-hour UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Disable partition coalescing and broadcast joins to simulate very large tables."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.edge_case_tables()
    )


@pytest.fixture
def awkward(spark, awkward_dir):
    """Return a function that reads an edge-case table by name."""
    return lambda name: spark.read.parquet(f"{awkward_dir}/{name}.parquet")
