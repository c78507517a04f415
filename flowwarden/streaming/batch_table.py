"""A Parquet table written by a stream, one micro-batch at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowwarden.sources import storage
from flowwarden.sources.tables import overwrite, read_output


@dataclass(frozen=True)
class BatchTable:
    """An idempotent sink that writes each micro-batch to its own ``batch_id=N`` partition.

    On restart, Spark replays the uncommitted batch with the same id and rows. The replay overwrites
    that batch's partition, so no rows are lost or duplicated.
    """

    location: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        overwrite(df, self._partition(batch_id))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read all rows with their ``batch_id``. Pass ``schema`` if the table may be empty."""
        if schema is None:
            return spark.read.parquet(self.location)
        return read_output(
            spark, self.location, StructType([*schema]).add("batch_id", "long")
        )

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self._partition(batch_id))

    def has_batches(self, spark: SparkSession) -> bool:
        return storage.find_last_name(spark, self.location, "batch_id=*") is not None

    def require_checkpoint(self, spark: SparkSession, checkpoint: str) -> None:
        """Reject a new checkpoint for a non-empty table, as it would overwrite existing batches."""
        if self.has_batches(spark) and not storage.exists(
            spark, f"{checkpoint}/offsets"
        ):
            raise ValueError(
                f"{self.location} was not written with the checkpoint {checkpoint}"
            )

    def _partition(self, batch_id: int) -> str:
        return f"{self.location}/batch_id={batch_id}"
