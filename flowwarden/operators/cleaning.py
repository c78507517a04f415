"""Convert raw capture records into typed, cleaned flows."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    struct,
    transform,
    when,
    zeroifnull,
)

from flowwarden.functions import numbers
from flowwarden.functions.binding import evaluate_once
from flowwarden.functions.labels import normalize_label
from flowwarden.functions.rows import name_at
from flowwarden.operators.captures import Captures
from flowwarden.operators.lookups import join_lookup, broadcast_if_small
from flowwarden.operators.ordering import RunningAggregate, with_running_aggregates
from flowwarden.schema import RATE_COLUMNS, get_column_names, quoted
from flowwarden.sources.storage import materialize


class CleaningResult(NamedTuple):
    """Typed ``flows``, plus per-file ``records``, ``flows`` and ``next_flow_id`` in ``files``."""

    flows: DataFrame
    files: DataFrame


def clean_captures(captures: Captures, first_flow_id: int = 0) -> CleaningResult:
    """Convert labelled records into typed flows, assigning IDs in file and line order.

    Non-numeric fields become null, rates that are not finite numbers become 0, and labels are
    normalized. The lines are scanned twice. The first pass counts them and finds the integer
    features that must be widened to double to avoid data loss.
    """
    record_counts = materialize(_count_records(captures))
    files = materialize(_allocate_id_ranges(record_counts, first_flow_id))
    return CleaningResult(
        _parse_flows(_widen_feature_types(captures, record_counts), files),
        files.drop("id_shift"),
    )


def _parse_flows(captures: Captures, id_ranges: DataFrame) -> DataFrame:
    def repair_rate(column: str) -> Column | str:
        if column not in RATE_COLUMNS:
            return quoted(column)
        return when(numbers.is_finite(column), col(column)).otherwise(0.0).alias(column)

    id_offsets = broadcast_if_small(id_ranges.select("file_id", "id_shift"))
    typed_records = join_lookup(
        captures.labelled_records(), id_offsets, "file_id"
    ).select(
        "line_no",
        "id_shift",
        "raw_label",
        "source_file",
        inline(array(captures.values())),
    )
    return typed_records.select(
        expr("line_no + id_shift AS flow_id"),
        *map(repair_rate, get_column_names(captures.features)),
        normalize_label("raw_label").alias("label"),
        "source_file",
    )


def _count_records(captures: Captures) -> DataFrame:
    """Count each file's ``records`` and labelled ``flows``, and find its first and last line.

    Returns one row per file and distinct ``misfits`` value. ``misfits`` lists the indexes of a
    flow's integer features whose values are numeric but do not fit in a bigint.
    """

    def get_mismatch_index(text: Column, idx: Column) -> Column:
        is_invalid_bigint = (captures.type_at(idx) == "bigint") & numbers.parse_count(
            text
        ).isNull()
        return when(is_invalid_bigint & numbers.is_number(text), idx)

    needs_type_check = col("labelled") & captures.plain_values().isNull()
    mismatches = when(
        needs_type_check,
        array_compact(transform(captures.field_texts(), get_mismatch_index)),
    )
    records = captures.records().withColumn("labelled", captures.field("label") != "")
    return records.groupBy("file_id", "source_file", mismatches.alias("misfits")).agg(
        count("*").alias("records"),
        count_if("labelled").alias("flows"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def _widen_feature_types(captures: Captures, record_counts: DataFrame) -> Captures:
    """Widen every feature listed in the ``misfits`` column of ``record_counts`` to double."""
    mismatches = (
        record_counts.select(explode("misfits").alias("at"))
        .agg(collect_set("at"))
        .first()[0]
    )
    features = tuple(
        replace(feature, sql_type="double") if idx in mismatches else feature
        for idx, feature in enumerate(captures.features)
    )
    return replace(captures, features=features) if mismatches else captures


def _allocate_id_ranges(record_counts: DataFrame, first_flow_id: int) -> DataFrame:
    """Reserve a range of flow IDs for each file, ordered by file name.

    A record's ID is its ``line_no`` plus its file's ``id_shift``. IDs follow line order and may
    have gaps, and assigning them does not require sorting or shuffling the lines.
    """
    files = record_counts.groupBy("file_id", "source_file").agg(
        F.sum("records").alias("records"),
        F.sum("flows").alias("flows"),
        F.max("last_line").alias("last_line"),
        (F.max("last_line") - F.min("first_line") + 1).alias("span"),
    )
    return with_running_aggregates(
        files, ["source_file"], reserved=RunningAggregate("sum", "span")
    ).selectExpr(
        "file_id",
        "records",
        "flows",
        f"{first_flow_id} + reserved AS next_flow_id",
        f"{first_flow_id} + reserved - 1 - last_line AS id_shift",
    )


def validate_records(captures: Captures) -> DataFrame:
    """Validate each record against the schema, adding a failure ``reason`` (null if valid)."""

    def locate_invalid_field(text: Column, idx: Column) -> Column:
        is_invalid = (
            (idx < len(captures.features)) & (text != "") & ~numbers.is_number(text)
        )
        return when(
            is_invalid, struct(col("slots")[idx].alias("slot"), idx.alias("at"))
        )

    invalid_fields = array_compact(
        transform(captures.field_texts(), locate_invalid_field)
    )
    invalid_count = zeroifnull(array_size("_bad"))
    expected_count = len(captures.fields)
    field_count = expr("octet_length(cells) - octet_length(replace(cells, ',')) + 1")
    reason = (
        when(col("field_count") < expected_count, "too_few_fields")
        .when(col("field_count") > expected_count, "too_many_fields")
        .when(invalid_count > 0, "not_a_number")
        .when(captures.field("label") == "", "missing_label")
    )
    return (
        captures.records()
        .withColumn("field_count", field_count)
        .withColumn(
            "_bad",
            evaluate_once(when(captures.plain_values().isNull(), invalid_fields)),
        )
        .select(
            "file_id",
            "line_no",
            reason.alias("reason"),
            "field_count",
            invalid_count.alias("bad_fields"),
            name_at(captures.source_names, array_min("_bad")["at"]).alias(
                "first_bad_column"
            ),
            "line_text",
        )
    )
