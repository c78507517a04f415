"""Read and write the CSV result files of a training run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    col,
    regexp_extract,
    struct,
    to_csv,
    zeroifnull,
)

from flowwarden.sources import storage
from flowwarden.sources.tables import overwrite


@dataclass(frozen=True)
class ResultFile:
    """A result file's name, schema and the number of decimal places in its last column."""

    name: str
    columns: Mapping[str, str]
    decimals: int | None = None

    def formatted(self, df: DataFrame, *keys: str) -> DataFrame:
        """Apply the file's column names and number format to the columns after ``keys``."""
        df = df.toDF(*keys, *self.columns)
        if self.decimals is None:
            return df
        value_col = df.columns[-1]
        return df.withColumn(
            value_col, bround(value_col, self.decimals).cast(self._figure_type)
        )

    @property
    def _figure_type(self) -> str:
        return f"decimal(18, {self.decimals})"


METRICS_FILE = ResultFile(
    "metrics.csv", {"metric": "string", "value": "double"}, decimals=4
)
CONFUSION_FILE = ResultFile(
    "confusion_matrix.csv",
    {"actual": "bigint", "predicted": "bigint", "count": "bigint"},
)
IMPORTANCE_FILE = ResultFile(
    "feature_importance.csv", {"feature": "string", "importance": "double"}, decimals=6
)
SCALABILITY_FILE = ResultFile(
    "scalability_results.csv",
    {"dataset_size": "string", "rows": "bigint", "training_time_seconds": "double"},
)


def write_result(df: DataFrame, spec: ResultFile, folder: str) -> None:
    """Write one run's result as a single CSV file, overwriting any existing one.

    Collecting to the driver is safe: a result has one row per metric, class pair, feature or
    sample size, never one per flow.
    """
    rows = spec.formatted(df).select(to_csv(struct("*"))).collect()
    text = "".join(
        f"{line}\n" for line in [",".join(spec.columns), *(row[0] for row in rows)]
    )
    storage.write_text(df.sparkSession, f"{folder}/{spec.name}", text)


def write_result_per_key(
    df: DataFrame, spec: ResultFile, key: str, folder: str
) -> None:
    """Overwrite ``folder`` with one CSV file for each value of the leading column ``key``."""
    output_df = (
        spec.formatted(df, key)
        .repartition(key)
        .sortWithinPartitions(key, *spec.columns)
    )
    overwrite(output_df, folder, key, file_format="csv", header=True)


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's result files as ``run_id``, ``file_name`` and ``file_text``.

    The run id comes from the ``run_id=N`` partition folder and defaults to 0 for other files.
    """
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    run_id = regexp_extract("_metadata.file_path", r"/run_id=(\d+)/[^/]+$", 1)
    return files_df.select(
        zeroifnull(run_id.try_cast("bigint")).alias("run_id"),
        "_metadata.file_name",
        col("value").alias("file_text"),
    )
