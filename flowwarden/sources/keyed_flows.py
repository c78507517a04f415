"""Read flow tables written by external tools, which may have no id column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowwarden.operators.lookups import join_lookup, broadcast_if_small
from flowwarden.operators.ordering import RunningAggregate, with_running_aggregates
from flowwarden.sources.tables import read_flows

ID_COLUMNS = ("record_id", "flow_id")


def read_keyed_flows(spark: SparkSession, location: str, key: str) -> DataFrame:
    """Read a flow table with ``key``, one of :data:`ID_COLUMNS`, as a unique id.

    If the table has only the other id column, it is renamed to ``key``. If it has neither,
    sequential ids are generated in file order from per-file row counts and row indexes.
    """
    flows_df = read_flows(spark, location)
    for id_column in (key, *ID_COLUMNS):
        if id_column in flows_df.columns:
            return flows_df.withColumnRenamed(id_column, key)
    indexed_df = flows_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    file_counts_df = with_running_aggregates(
        indexed_df.groupBy("_file").count(),
        ["_file"],
        so_far=RunningAggregate("sum", "count"),
    )
    offsets_df = broadcast_if_small(
        file_counts_df.selectExpr("_file", "so_far - count AS _start")
    )
    keyed_df = join_lookup(indexed_df, offsets_df, "_file").withColumn(
        key, col("_start") + col("_row")
    )
    return keyed_df.drop("_file", "_row", "_start")
