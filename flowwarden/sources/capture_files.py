"""Read raw CSV captures into a table of files and a table of lines.

Files are identified by name, and their modification time is used as the arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
    xxhash64,
)

from flowwarden.operators.captures import Captures
from flowwarden.schema import FEATURES, Field
from flowwarden.sources.storage import materialize

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
# Line numbers reserved per byte of a split, giving it far more ids than its task has rows.
_IDS_PER_BYTE = 1024


def list_capture_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the latest file per ``file_name``, with ``arrived_at`` and an escaped glob ``pattern``.

    Only file metadata is read.
    """
    pattern = regexp_replace("path", r"[\\{}\[\]*?]", r"\\$0")
    return (
        spark.read.load(list(paths), format="binaryFile")
        .select(_file_name(), pattern.alias("pattern"), "modificationTime")
        .groupBy("file_name")
        .agg(
            F.max("modificationTime").alias("arrived_at"),
            max_by("pattern", "modificationTime").alias("pattern"),
        )
    )


def read_captures(
    spark: SparkSession, paths: Sequence[str], features: Sequence[Field] = FEATURES
) -> Captures:
    """Read CSV files, folders or glob patterns. Fields may be quoted, but cannot span lines.

    Files are read as text, in splits, because Spark's CSV reader would apply one file's column
    order to all of them. The header stays in the lines table and is later skipped like any
    repeated header.
    """
    raw_df = spark.read.text(list(paths)).select(
        xxhash64("_metadata.file_name").alias("file_id"),
        _file_name(),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_block_start").alias("split_start"),
        make_valid_utf8("value").alias("line_text"),
    )
    row_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    line_no = (col("split_start") * _IDS_PER_BYTE + row_in_partition).alias("line_no")

    duplicate_error = raise_error(
        format_string("Two capture files are named %s", "file_name")
    )
    header = when(F.min("path") == F.max("path"), min_by("line_text", "line_no"))
    files_df = (
        raw_df.filter("split_start = 0 AND trim(line_text) != ''")
        .select("*", line_no)
        .groupBy("file_id", "file_name")
        .agg(
            header.otherwise(duplicate_error).alias("header_text"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )
    lines_df = raw_df.select("file_id", line_no, "line_text")
    return Captures(materialize(files_df), lines_df, features, quoting=True)


def _file_name() -> Column:
    # Spark URL-encodes the name but leaves "+" literal, so escape it before decoding.
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name")
