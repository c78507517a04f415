"""Compact the stream store into an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.functions.times import utc_date
from flowwarden.operators.gates import validate_row_count
from flowwarden.session import setting
from flowwarden.sources import storage
from flowwarden.sources.tables import overwrite, read_flows

# Target shuffle bytes per output file. The resulting Parquet file is about half this size.
FILE_SIZE = "512m"
# Maximum day partitions a task writes concurrently. Each open file buffers at most one row group.
_MAX_OPEN_FILES = 8


def archive_store(
    spark: SparkSession, store_path: str, archive_path: str, file_size: str = FILE_SIZE
) -> DataFrame:
    """Overwrite the archive with the store's rows, partitioned by day, then validate and return it.

    Rebalancing compacts each day's small batches into files of about ``file_size`` and splits
    skewed days across tasks. Each task streams rows directly to its output files, and falls back to
    sorting by day only if it receives more day partitions than the open file limit.
    """
    storage.validate_no_path_overlap(spark, store_path, archive_path)
    store_df = read_flows(spark, store_path).withColumn(
        "stored_day", utc_date("processing_ts")
    )
    with (
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", file_size),
        setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
        ),
    ):
        overwrite(store_df.hint("rebalance", "stored_day"), archive_path, "stored_day")

    expected_count = store_df.count()
    # An empty archive has no files to infer the schema from.
    archive_df = (
        spark.read if expected_count else spark.read.schema(store_df.schema)
    ).parquet(archive_path)
    validate_row_count("The archive", archive_df.count(), expected_count)
    if archive_df.dtypes != store_df.dtypes:
        raise RuntimeError(
            f"The archive has the columns {archive_df.dtypes}, not {store_df.dtypes}"
        )
    return archive_df
