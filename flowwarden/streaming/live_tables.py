"""Tables that are updated by each micro-batch and can be read while the stream is running.

Each batch writes one new part and commits it with a marker file. Readers see only committed parts.
Parts rotate through a ring buffer of directories, which keeps their number small and ensures that
a part being read is not overwritten during the next eight batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowwarden.sources import storage
from flowwarden.sources.tables import create_dataframe, overwrite
from flowwarden.streaming.runner import Schedule, run_stream

FAN_IN = 8


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose contents are fully replaced by each batch."""

    location: str
    schema: str

    def batches(self, spark: SparkSession) -> int:
        """Return the number of committed batches."""
        marker = storage.find_last_name(spark, self.location, "*/_batches-*")
        return int(marker.rpartition("-")[2]) if marker else 0

    def read(self, spark: SparkSession, batches: int | None = None) -> DataFrame:
        """Read the latest snapshot, or a recent one as of ``batches`` committed batches."""
        return self._rows(
            spark, self._parts(self.batches(spark) if batches is None else batches)
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping it if it was committed before a restart."""
        spark, batches = rows.sparkSession, batch_id + 1
        if self.batches(spark) < batches:
            part_path = self._parts(batches)[-1]
            overwrite(self._new_part(rows, batch_id), part_path)
            storage.write_text(spark, f"{part_path}/_batches-{batches:019d}", "")

    def follow(
        self,
        stream: DataFrame,
        checkpoint: str,
        schedule: Schedule,
        batch_handler: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        """Write each micro-batch to the table, delegating to ``batch_handler`` if provided."""
        spark = stream.sparkSession
        if self.batches(spark) and not storage.exists(spark, f"{checkpoint}/offsets"):
            raise ValueError(
                f"{self.location} was not written with the checkpoint {checkpoint}"
            )
        writer = stream.writeStream.foreachBatch(batch_handler or self.write)
        run_stream(writer, checkpoint, schedule)

    def _parts(self, batches: int) -> list[str]:
        return [self._slot(0, batches)] if batches else []

    def _new_part(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows

    def _slot(self, level: int, part_number: int) -> str:
        return f"{self.location}/level{level}-{part_number % (2 * FAN_IN)}"

    def _rows(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        if not parts:
            return create_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*parts)


@dataclass(frozen=True)
class CompactingTable(SnapshotTable):
    """A table that appends each batch's rows, such as partial aggregates merged by ``compact``.

    Tiered compaction merges eight parts of one level into one part of the next. After n batches, a
    read opens O(log n) parts and each row has been rewritten O(log n) times. The stream itself is
    stateless.
    """

    compact: Callable[[DataFrame], DataFrame]

    def _parts(self, batches: int) -> list[str]:
        parts, level = [], 0
        while batches:
            part_numbers = range(batches - batches % FAN_IN, batches)
            parts = [
                self._slot(level, part_number) for part_number in part_numbers
            ] + parts
            batches, level = batches // FAN_IN, level + 1
        return parts

    def _new_part(self, rows: DataFrame, batch_id: int) -> DataFrame:
        parts_to_merge = [
            part
            for part in self._parts(batch_id)
            if part not in self._parts(batch_id + 1)
        ]
        return self.compact(
            self._rows(rows.sparkSession, parts_to_merge).unionByName(rows)
        )
