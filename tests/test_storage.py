from types import SimpleNamespace

import pytest

from flowwarden.jobs.archive import archive_store
from flowwarden.sources import storage
from flowwarden.sources.keyed_flows import read_keyed_flows
from flowwarden.sources.tables import overwrite
from tests import tables
from tests.compare import assert_rows_equal


def make_stub_session(master, conf):
    """Build a minimal SparkSession stub for resolving the shared storage root."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.get_shared_root(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(make_stub_session(master, {}))


def test_overwrite_replaces_tables_and_rejects_other_existing_paths(spark, tmp_path):
    overwrite(spark.range(3), f"{tmp_path}/table")
    overwrite(spark.range(2), f"{tmp_path}/table")
    (tmp_path / "notes.txt").write_text("keep me")
    for location in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            overwrite(spark.range(1), str(location))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2


def test_archive_is_compacted_complete_and_idempotent(spark, awkward, tmp_path):
    store_dir = tmp_path / "store"
    rows = tables.store_rows()
    for part in range(20):
        tables.write_rows(store_dir / f"{part}.parquet", "flow_store", rows[part::20])
    original_contents = {file: file.read_bytes() for file in store_dir.iterdir()}

    archive_store(spark, str(store_dir), f"{tmp_path}/archive")
    archive_df = archive_store(spark, str(store_dir), f"{tmp_path}/archive")
    assert_rows_equal(archive_df.drop("stored_day"), awkward("flow_store"), 0)
    partition_dirs = sorted(
        file.parent.name for file in (tmp_path / "archive").rglob("*.parquet")
    )
    assert partition_dirs == ["stored_day=2025-03-01", "stored_day=2025-03-02"]

    with pytest.raises(ValueError, match="overlaps"):
        archive_store(spark, str(store_dir), f"{store_dir}/archive")
    assert {
        file: file.read_bytes() for file in store_dir.iterdir()
    } == original_contents


def test_archive_write_plan_rebalances_without_sorting(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_overwrite(df, location, partition_col):
        table_ddl = (
            f"({df.schema.toDDL()}) USING parquet PARTITIONED BY ({partition_col})"
        )
        spark.sql(f"CREATE TABLE planned {table_ddl} LOCATION '{tmp_path}/planned'")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO planned TABLE {rows}", rows=df).first().plan
        )
        spark.sql("DROP TABLE planned")
        overwrite(df, location, partition_col)

    monkeypatch.setattr("flowwarden.jobs.archive.overwrite", capture_plan_and_overwrite)
    archive_store(spark, f"{awkward_dir}/flow_store.parquet", f"{tmp_path}/archive")
    (plan,) = plans
    assert "WriteFiles" in plan and "REBALANCE" in plan
    assert "Sort" not in plan


def test_archive_writes_one_file_per_small_daily_partition(spark, tmp_path):
    processing_ts_expr = "timestamp_seconds(id % 30 * 86400) AS processing_ts"
    store_df = spark.range(300).selectExpr("id AS record_id", processing_ts_expr)
    store_df.write.parquet(f"{tmp_path}/store")
    archive_df = archive_store(spark, f"{tmp_path}/store", f"{tmp_path}/archive")
    assert_rows_equal(archive_df.drop("stored_day"), store_df, 0)
    partition_dirs = [
        file.parent.name for file in (tmp_path / "archive").rglob("*.parquet")
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) == 30


def test_flows_without_ids_are_numbered_in_file_order(spark, tmp_path):
    ports_df = spark.range(50, numPartitions=4).selectExpr(
        "7 * id AS `Destination Port`"
    )
    ports_df.write.parquet(f"{tmp_path}/flows")
    flows_df = read_keyed_flows(spark, f"{tmp_path}/flows", "flow_id")
    assert flows_df.columns == ["destination_port", "flow_id"]
    assert_rows_equal(flows_df, [(7 * flow_id, flow_id) for flow_id in range(50)])
