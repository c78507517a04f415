"""Hadoop file system utilities and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _create_temp_folder(spark, tempfile.gettempdir(), "flowwarden")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared root, deleted when the application exits."""
    return _create_temp_folder(spark, get_shared_root(spark), purpose)


@contextmanager
def scratch_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage a DataFrame as a temporary Parquet table, deleted when the context exits."""
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, purpose)
    try:
        frame.write.parquet(f"{folder}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{folder}/rows")
    finally:
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def is_committed(spark: SparkSession, location: str) -> bool:
    """Return whether the table has the ``_SUCCESS`` marker of a committed Spark job."""
    return exists(spark, f"{location}/_SUCCESS")


def find_last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in a folder that matches a glob pattern, if any."""
    file_system, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    matches = file_system.globStatus(path)
    if matches and "/" in pattern:
        # Hadoop sorts by full path, which matches name order only within a single folder.
        return max(match.getPath().getName() for match in matches)
    return matches[-1].getPath().getName() if matches else None


def validate_no_path_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if overwriting the target would modify the source."""
    source_uri, target_uri = (
        _qualify_path(spark, location) + "/" for location in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"{target} overlaps its own input {source}")


def validate_safe_to_overwrite(
    spark: SparkSession, location: str, *markers: str
) -> None:
    """Raise unless the location is missing, empty or a previous output.

    A previous output is a folder with an entry matching one of the ``markers`` glob patterns.
    """
    if not exists(spark, location) or any(
        find_last_name(spark, location, marker) for marker in markers
    ):
        return
    if is_file(spark, location) or find_last_name(spark, location, "*"):
        raise FileExistsError(
            f"{location} holds something other than an earlier output"
        )


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _create_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
