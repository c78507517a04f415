"""Load raw captures into the unified flows table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    sha2,
    when,
    zeroifnull,
)

from flowwarden.operators.captures import Captures
from flowwarden.operators.cleaning import clean_captures, validate_records
from flowwarden.schema import (
    FLOW_FIELDS,
    get_feature_columns,
    infer_flow_fields,
    quoted,
)
from flowwarden.sources import storage
from flowwarden.sources.capture_files import list_capture_files, read_captures
from flowwarden.sources.tables import (
    create_dataframe,
    overwrite,
    read_output,
    replace_partitions,
    write_table,
)

logger = logging.getLogger(__name__)

FILES_PER_LOAD = 10_000

_LOADS_SCHEMA = "source_file string, arrived_at timestamp, outcome string, flows long, next_flow_id long"
_FEATURE_SCHEMA = "feature string"


@dataclass(frozen=True)
class LoadReport:
    """Totals for a load, with per-file ``records`` and ``flows`` counts in ``files``."""

    files: DataFrame
    records_read: int
    unified_rows: int
    rejected_files: int

    @property
    def dropped_records(self) -> int:
        return self.records_read - self.unified_rows


def unify_captures(captures: Captures, location: str) -> LoadReport:
    """Overwrite a table with the cleaned flows of all captures whose header matches the schema."""
    cleaned = clean_captures(captures)
    write_metrics = write_table(cleaned.flows, location)
    files = captures.layouts.join(cleaned.files, "file_id", "left")
    files = files.select("source_file", "regular_file", "records", "flows").fillna(0)
    records_read, rejected_files = files.selectExpr(
        "sum(records)", "count_if(NOT regular_file)"
    ).first()
    report = LoadReport(files, records_read or 0, write_metrics["rows"], rejected_files)
    logger.info("Unified %d of %d records", report.unified_rows, report.records_read)
    if rejected_files:
        logger.warning(
            "Rejected %d files whose header does not fit the schema", rejected_files
        )
    return report


def quarantine_captures(captures: Captures, location: str) -> DataFrame:
    """Write every record to ``outcome=accepted`` or ``outcome=quarantined``; return the latter.

    One job writes both partitions, so each record ends up in exactly one of them.
    """
    outcome = when(isnull("reason"), "accepted").otherwise("quarantined")
    records = validate_records(captures).withColumn("outcome", outcome)
    overwrite(records, location, "outcome")
    output_df = read_output(records.sparkSession, location, records.schema)
    return output_df.filter("outcome = 'quarantined'").drop("outcome")


@dataclass(frozen=True)
class MergedTable:
    """A unified table that loads captures incrementally and overwrites redelivered files.

    ``flows`` is partitioned by source file, and ``loads`` logs the processed deliveries. A delivery
    is logged only after its partition is overwritten. If a run stops in between, the next run
    overwrites the partition again, so no file is left partially loaded or duplicated.

    A later file may contain fractional values in any column, so all features are stored as doubles,
    which represent integers exactly up to 2^53.
    """

    spark: SparkSession
    folder: str

    def flows(self) -> DataFrame:
        """Read the merged flows. Integer features stay bigint until a delivery widens them."""
        location = f"{self.folder}/flows"
        if not storage.find_last_name(self.spark, location, "file_key=*"):
            columns = ", ".join(
                f"{field.column} {field.sql_type}" for field in FLOW_FIELDS
            )
            return read_output(self.spark, location, f"flow_id bigint, {columns}")
        stored_df = self.spark.read.parquet(location).drop("file_key")
        double_columns = {row.feature for row in self._doubles().collect()}
        bigint_columns = {
            field.column for field in FLOW_FIELDS if field.sql_type == "bigint"
        } - double_columns
        return _cast_columns(
            stored_df,
            [name for name in stored_df.columns if name in bigint_columns],
            "bigint",
        )

    def is_started(self) -> bool:
        return storage.is_committed(self.spark, f"{self.folder}/loads")

    def loads(self) -> DataFrame:
        """Read the log of deliveries and their ``outcome``: adopted, loaded, empty or rejected."""
        return read_output(self.spark, f"{self.folder}/loads", _LOADS_SCHEMA)

    def adopt(self, unified_df: DataFrame) -> None:
        """Initialize the table with a copy of existing flows. No-op if already initialized."""
        if self.is_started():
            return
        files = unified_df.groupBy("source_file").agg(
            lit(None).cast("timestamp").alias("arrived_at"),
            lit("adopted").alias("outcome"),
            count("*").alias("flows"),
            (F.max("flow_id") + 1).alias("next_flow_id"),
        )
        self._commit(unified_df, files)

    def load(self, captures: Captures) -> None:
        """Merge the deliveries that have not been processed yet."""
        pending = replace(captures, files=self._pending(captures.files))
        if pending.layouts.isEmpty():
            return
        next_flow_id = self.loads().agg(F.max("next_flow_id")).first()[0] or 0
        cleaned = clean_captures(pending, next_flow_id)
        outcome = (
            when(~col("regular_file"), "rejected")
            .when(col("flows") > 0, "loaded")
            .otherwise("empty")
        )
        files = pending.layouts.join(cleaned.files, "file_id", "left").select(
            "source_file",
            "arrived_at",
            outcome.alias("outcome"),
            zeroifnull("flows").alias("flows"),
            "next_flow_id",
        )
        self._commit(cleaned.flows, files)

    def load_files(
        self, paths: Sequence[str], files_per_load: int = FILES_PER_LOAD
    ) -> None:
        """Merge the new CSV files in ``paths``, oldest first. Other files are not opened."""
        new_files = self._pending(list_capture_files(self.spark, paths)).orderBy(
            "arrived_at"
        )
        pending_patterns = (
            file.pattern for file in storage.materialize(new_files).toLocalIterator()
        )
        while patterns := list(islice(pending_patterns, files_per_load)):
            self.load(read_captures(self.spark, patterns))

    def rejected_files(self) -> DataFrame:
        """Return the deliveries whose header does not match the schema."""
        return (
            self.loads()
            .filter("outcome = 'rejected'")
            .select("source_file", "arrived_at")
        )

    def summary(self) -> DataFrame:
        """Count flows per file and label, with each file's ``origin``: kept, replaced or added."""
        origin = (
            when(count("*") > 1, "replaced")
            .when(bool_or(col("outcome") == "loaded"), "added")
            .otherwise("kept")
        )
        origins = (
            self.loads()
            .filter("flows > 0")
            .groupBy("source_file")
            .agg(origin.alias("origin"))
        )
        return (
            self.flows()
            .groupBy("source_file", "label")
            .agg(
                count("*").alias("flows"),
                expr("count_if(flow_bytes_s = 0) AS zero_rate_flows"),
            )
            .join(origins, "source_file")
            .select("source_file", "label", "origin", "flows", "zero_rate_flows")
        )

    def _pending(self, files: DataFrame) -> DataFrame:
        processed_files = self.loads().selectExpr(
            "source_file AS file_name", "arrived_at"
        )
        return files.join(processed_files, ["file_name", "arrived_at"], "left_anti")

    def _doubles(self) -> DataFrame:
        return read_output(
            self.spark, f"{self.folder}/doubles", _FEATURE_SCHEMA
        ).distinct()

    def _commit(self, flows: DataFrame, deliveries: DataFrame) -> None:
        # Record the double columns first, so readers never cast fractional values to bigint.
        fields = infer_flow_fields(flows.schema)
        double_columns = [
            [field.column] for field in fields if field.sql_type == "double"
        ]
        double_columns_df = create_dataframe(
            self.spark, double_columns, _FEATURE_SCHEMA
        ).coalesce(1)
        double_columns_df.write.mode("append").parquet(f"{self.folder}/doubles")

        flows = _cast_columns(flows, get_feature_columns(flows.schema), "double")
        # Partition by a hash because a file name may be empty, be long or contain slashes.
        keyed_df = flows.withColumn(
            "file_key", concat(lit("f"), sha2("source_file", 256))
        )
        replace_partitions(keyed_df, f"{self.folder}/flows", "file_key")
        deliveries.write.mode("append").parquet(f"{self.folder}/loads")


def _cast_columns(flows: DataFrame, columns: Sequence[str], sql_type: str) -> DataFrame:
    return flows.withColumns(
        {name: expr(f"{sql_type}({quoted(name)})") for name in columns}
    )
