"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.schema import column_name
from flowwarden.sources import storage

_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_flows(spark: SparkSession, location: str) -> DataFrame:
    """Read a flow table, normalizing any source column names such as ``Flow Bytes/s``."""
    flows_df = spark.read.parquet(location)
    return flows_df.toDF(*map(column_name, flows_df.columns))


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a folder.

    A large backlog is processed in micro-batches sized to the cluster by default, so a restart
    reprocesses at most one batch.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(location).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    if storage.is_file(spark, location):
        # The file source requires a folder or a glob, so turn the file path into a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.option("recursiveFileLookup", "true").parquet(location)


def read_output(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a job's output table, returning an empty DataFrame if nothing has been written yet."""
    storage.make_folder(spark, location)
    return spark.read.schema(schema).parquet(location)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a table scan may use only half the cores or fewer. Large tables use all."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.select().rdd.getNumPartitions()
    # Spark splits even a file with a single row group, leaving all but one split empty.
    return splits <= cores / 2 or (
        splits <= 2 * cores and 0 < len(df.inputFiles()) <= cores / 2
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the table is large."""
    if not is_underpartitioned(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def overwrite(
    frame: DataFrame,
    location: str,
    *partition_by: str,
    file_format: str = "parquet",
    **options,
) -> None:
    """Overwrite a table. Raises if the location holds something other than a previous output."""
    markers = [
        "_SUCCESS",
        "_temporary",
        f"{partition_by[0]}=*" if partition_by else "part-*",
    ]
    storage.validate_safe_to_overwrite(frame.sparkSession, location, *markers)
    writer = frame.write.options(partitionOverwriteMode="static", **options)
    writer.save(location, file_format, "overwrite", list(partition_by))


def write_table(frame: DataFrame, location: str, **metrics: Column) -> dict[str, int]:
    """Overwrite a table and return the ``rows`` count and any metrics observed during the write."""
    observation = Observation()
    metrics = {"rows": count(lit(1)), **metrics}
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    overwrite(observed_df, location)
    return observation.get


def replace_partitions(rows: DataFrame, location: str, *keys: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    The rebalance hint avoids small files while still splitting skewed partitions across tasks.
    """
    writer = rows.hint("rebalance", *keys).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*keys).mode("overwrite").parquet(location)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_range_df(spark: SparkSession, end: int, name: str) -> DataFrame:
    """Return the integers in ``[0, end)``, for report rows that must exist even without data."""
    return spark.range(end, numPartitions=1).selectExpr(f"int(id) AS {name}")
