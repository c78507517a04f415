"""Build dashboard reports from the result files of training runs.

Each input row is an entire CSV file: ``run_id``, ``file_name`` and ``file_text``. File names are
unique per run, so a run's entries are sorted and compared within one row, without a shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    format_string,
    get,
    lit,
    max_by,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from flowwarden.functions import numbers
from flowwarden.functions.labels import class_name, is_attack
from flowwarden.functions.rows import string_array
from flowwarden.operators import traffic
from flowwarden.operators.lookups import join_lookup, broadcast_if_small
from flowwarden.operators.metrics import METRICS
from flowwarden.schema import get_feature_columns
from flowwarden.sources.results import (
    CONFUSION_FILE,
    IMPORTANCE_FILE,
    METRICS_FILE,
    SCALABILITY_FILE,
    ResultFile,
)
from flowwarden.sources.storage import materialize

_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def parse_entries(files: DataFrame, file_spec: ResultFile) -> DataFrame:
    """Parse each run's file matching ``file_spec`` into its valid ``entries``, in file order.

    Each entry contains the typed fields plus ``written``, the raw text of the last field.
    """

    def is_valid_entry(fields: Column, line_no: Column) -> Column:
        is_valid = (line_no > 0) & (size(fields) == len(file_spec.columns))
        for i, sql_type in enumerate(file_spec.columns.values()):
            if sql_type == "bigint":
                is_valid &= numbers.parse_integer(get(fields, i)).isNotNull()
            elif sql_type == "double":
                is_valid &= numbers.is_finite(numbers.parse_number(get(fields, i)))
        return is_valid

    def cast_fields(fields: Column) -> Column:
        values = (
            fields[i].try_cast(sql_type).alias(name)
            for i, (name, sql_type) in enumerate(file_spec.columns.items())
        )
        return struct(*values, element_at(fields, -1).alias("written"))

    lines = transform(split("file_text", r"\r?\n"), lambda line: split(line, ","))
    entries = transform(F.filter(lines, is_valid_entry), cast_fields)
    return files.filter(col("file_name") == file_spec.name).select(
        "run_id", entries.alias("entries")
    )


def build_metric_cards(files: DataFrame) -> DataFrame:
    """Return each run's four metrics as numeric values and as formatted card text."""
    cards = (
        parse_entries(files, METRICS_FILE)
        .withColumn("metric", explode(string_array(METRICS)))
        .withColumn("entry", _find_last_entry("e.metric = metric"))
    )
    value = col("entry.value")
    percent = bround(numbers.as_written(col("entry.written")), 4) * 100
    overflow_text = when(value.isNotNull(), format_string("%.0f00.00", value))
    text = concat(
        coalesce(percent.cast("decimal(22, 2)").cast("string"), overflow_text), lit("%")
    )
    return cards.select(
        "run_id", "metric", value.alias("metric_value"), text.alias("card_text")
    )


def pivot_confusion_matrix(files: DataFrame) -> DataFrame:
    """Return each run's 2x2 confusion matrix: actual classes as rows, predicted as columns."""
    rows = parse_entries(files, CONFUSION_FILE).selectExpr(
        "*", "explode(array(0, 1)) AS actual"
    )
    return rows.select(
        "run_id",
        class_name("actual").alias("actual_class"),
        _get_confusion_count("actual", 0).alias("predicted_benign"),
        _get_confusion_count("actual", 1).alias("predicted_attack"),
    )


def build_importance_chart(files: DataFrame) -> DataFrame:
    """Return each run's feature importance bars, with the number of runs listing each feature."""
    runs = materialize(_parse_sorted_entries(files, IMPORTANCE_FILE, "importance"))
    run_counts = (
        runs.selectExpr("explode(array_distinct(entries.feature)) AS feature")
        .groupBy("feature")
        .agg(count("*").alias("runs_listing"))
    )
    bars = _explode_entries(runs).selectExpr(
        "run_id", "entry_no + 1 AS bar_no", "feature", "importance"
    )
    return join_lookup(bars, broadcast_if_small(materialize(run_counts)), "feature")


def build_scalability_report(files: DataFrame) -> DataFrame:
    """Return each run's training time by dataset size, with the increase over the previous size."""
    duration = col("written")
    previous_duration = expr("get(entries, entry_no - 1).written")

    def compute_rounded(func: Callable[..., Column], *raw_values: Column) -> Column:
        exact = func(*map(numbers.as_written, raw_values))
        approximate = func(*(raw_value.try_cast("double") for raw_value in raw_values))
        return coalesce(bround(exact, 2).cast("double"), bround(approximate, 2))

    return _explode_entries(
        _parse_sorted_entries(files, SCALABILITY_FILE, "rows")
    ).select(
        "run_id",
        expr("entry_no + 1 AS step_no"),
        "dataset_size",
        col("rows").alias("sample_rows"),
        compute_rounded(lambda seconds: seconds, duration).alias("training_seconds"),
        compute_rounded(lambda seconds: seconds / 60, duration).alias(
            "training_minutes"
        ),
        compute_rounded(operator.sub, duration, previous_duration).alias(
            "increase_seconds"
        ),
    )


def build_dashboard(store: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each dashboard ``figure`` by ``section`` and ``item``, scanning the store once."""
    label_counts = materialize(traffic.count_by_label(store))
    overview = traffic.build_overview_from_counts(
        label_counts, len(get_feature_columns(store.schema))
    )
    latest_run_files = files.filter(
        col("run_id") == files.agg(F.max("run_id")).scalar()
    )
    confusion_counts = parse_entries(latest_run_files, CONFUSION_FILE).agg(
        *(
            zeroifnull(F.max(_get_confusion_count(*cell))).alias(name)
            for name, cell in _CONFUSION_CELLS.items()
        )
    )
    sections = {
        "overview": overview.unpivot([], None, "item", "figure"),
        "attack_type": label_counts.filter(is_attack()),
        "metric": _get_last_values(latest_run_files, METRICS_FILE),
        "confusion": confusion_counts.unpivot([], None, "item", "figure"),
        "importance": _get_last_values(latest_run_files, IMPORTANCE_FILE),
        "training_seconds": _get_last_values(latest_run_files, SCALABILITY_FILE),
    }
    return reduce(
        DataFrame.unionByName,
        (
            df.toDF("item", "figure").selectExpr(
                f"'{section}' AS section", "item", "double(figure) AS figure"
            )
            for section, df in sections.items()
        ),
    )


def _parse_sorted_entries(
    files: DataFrame, file_spec: ResultFile, sort_key: str
) -> DataFrame:
    """Apply :func:`parse_entries` and sort entries by ``sort_key``, breaking ties by file order."""
    keyed = f"transform(entries, (entry, at) -> struct(entry.`{sort_key}` AS key, at, entry AS entry))"
    return parse_entries(files, file_spec).selectExpr(
        "run_id", f"sort_array({keyed}).entry AS entries"
    )


def _explode_entries(runs: DataFrame) -> DataFrame:
    # posexplode_outer prevents Spark from parsing each file again to filter out empty arrays.
    return (
        runs.selectExpr("*", "posexplode_outer(entries) AS (entry_no, entry)")
        .filter("entry_no IS NOT NULL")
        .select("run_id", "entries", "entry_no", "entry.*")
    )


def _get_last_values(run_files: DataFrame, file_spec: ResultFile) -> DataFrame:
    key, *_, value = file_spec.columns
    return (
        _explode_entries(parse_entries(run_files, file_spec))
        .groupBy(key)
        .agg(max_by(value, "entry_no"))
    )


def _find_last_entry(condition: str) -> Column:
    return expr(f"try_element_at(filter(entries, e -> {condition}), -1)")


def _get_confusion_count(actual: int | str, predicted: int) -> Column:
    return zeroifnull(
        _find_last_entry(f"e.actual = {actual} AND e.predicted = {predicted}")["count"]
    )
