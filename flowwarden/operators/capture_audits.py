"""Data quality reports on raw captures and the effects of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnan,
    posexplode,
    split,
    when,
    zeroifnull,
)

from flowwarden.functions import numbers
from flowwarden.functions.headers import occurrences
from flowwarden.functions.labels import normalize_label
from flowwarden.functions.rows import is_complete, name_at, string_array
from flowwarden.operators.captures import Captures, is_record
from flowwarden.operators.examples import with_features
from flowwarden.operators.lookups import with_group_total
from flowwarden.schema import RATE_COLUMNS, get_feature_columns
from flowwarden.sources.storage import materialize

_REPAIR_CAUSES = (
    "empty_values",
    "nan_values",
    "positive_infinite",
    "negative_infinite",
    "junk_values",
)


def header_names(captures: Captures) -> DataFrame:
    """Map each raw header field to its normalized column name."""
    column_name = col("column_name")
    fields = captures.layouts.select(
        "*", posexplode("names").alias("field_no", "column_name")
    )
    return fields.select(
        "file_id",
        "field_no",
        expr("split_part(header_text, ',', field_no + 1) AS raw_name"),
        "column_name",
        (occurrences(col("names"), column_name) > 1).alias("still_repeated"),
        array_contains(string_array(captures.source_names), column_name).alias(
            "expected"
        ),
        "regular_file",
    )


def infer_types(captures: Captures) -> DataFrame:
    """Infer each column's narrowest type, per file and across all files with a valid header."""
    fields = captures.records().select(
        "file_id", posexplode(split("cells", ",")).alias("field_no", "text")
    )
    field_stats = (
        fields.filter((col("field_no") < len(captures.fields)) & (col("text") != ""))
        .groupBy("file_id", "field_no")
        .agg(
            count("*").alias("filled"),
            F.max(numbers.type_rank(col("text"))).alias("rank"),
        )
    )
    valid_layouts = captures.layouts.filter("regular_file")
    columns = valid_layouts.select(
        "file_id", posexplode("names").alias("field_no", "column_name")
    )
    widest_rank = F.max("rank").over(Window.partitionBy("column_name"))
    return columns.join(field_stats, ["file_id", "field_no"], "left").select(
        "file_id",
        "column_name",
        zeroifnull("filled").alias("filled_fields"),
        name_at(numbers.TYPE_WIDENING_ORDER, "rank").alias("inferred_type"),
        name_at(numbers.TYPE_WIDENING_ORDER, widest_rank).alias("unified_type"),
    )


def count_line_outcomes(captures: Captures) -> DataFrame:
    """Count the skipped, rejected, dropped and kept lines in each file."""
    outcome = (
        when(~is_record(), "skipped_lines")
        .when(~col("regular_file"), "rejected_records")
        .when(captures.field("label") == "", "dropped_records")
        .otherwise("kept_records")
    )
    outcomes = ("skipped_lines", "rejected_records", "dropped_records", "kept_records")
    counts = (
        captures.lines_with_layout.select("file_id", outcome.alias("fate"))
        .groupBy("file_id")
        .agg(
            count("*").alias("lines_read"),
            *(count_if(col("fate") == name).alias(name) for name in outcomes),
        )
    )
    files = captures.layouts.select("file_id", "source_file", "regular_file")
    return files.join(counts, "file_id", "left").fillna(0, ["lines_read", *outcomes])


def label_spellings(captures: Captures) -> DataFrame:
    """List each raw label variant with its normalized label."""
    variants = materialize(
        captures.labelled_records()
        .groupBy("raw_label")
        .agg(
            normalize_label("raw_label").alias("label"),
            count("*").alias("records"),
            count_distinct("file_id").alias("files"),
        )
    )
    return with_group_total(variants, variants, "label", count("*").alias("spellings"))


def cleaned_label_counts(captures: Captures) -> DataFrame:
    """Count ``flows`` per normalized ``label``, normalizing each distinct raw label only once."""
    raw_label_counts = captures.labelled_records().groupBy("raw_label").count()
    label = normalize_label("raw_label").alias("label")
    return raw_label_counts.groupBy(label).agg(F.sum("count").alias("flows"))


def summarize_loaded_flows(flows: DataFrame) -> DataFrame:
    """Report total flows, usable flows and the maximum port per file and label of a unified table."""
    port = col("destination_port").cast("double")
    examples = with_features(
        flows, get_feature_columns(flows.schema), keep=["destination_port"]
    )
    return examples.groupBy("source_file", "label").agg(
        count("*").alias("flows"),
        count_if(is_complete()).alias("usable_flows"),
        F.max(when(numbers.is_finite(port), port)).alias("max_port"),
    )


def count_rate_repairs(captures: Captures) -> DataFrame:
    """Count the values that cleaning replaces with zero, by file, rate column and cause."""
    rates = array(*(captures.field(column) for column in RATE_COLUMNS))
    text = col("text")
    value = numbers.parse_number(text)
    category = (
        when(numbers.is_finite(value), "finite_values")
        .when(text == "", "empty_values")
        .when(value.isNull(), "junk_values")
        .when(isnan(value), "nan_values")
        .when(value > 0, "positive_infinite")
        .otherwise("negative_infinite")
    )
    is_repaired = col("state") != "finite_values"
    is_zero_duration = numbers.parse_number(captures.field("flow_duration")) == 0
    return (
        captures.labelled_records()
        .select("*", posexplode(rates).alias("rate_no", "text"))
        .withColumn("state", category)
        .groupBy("source_file", name_at(RATE_COLUMNS, "rate_no").alias("rate_column"))
        .agg(
            count_if(~is_repaired).alias("finite_values"),
            *(count_if(col("state") == cause).alias(cause) for cause in _REPAIR_CAUSES),
            count_if(is_repaired).alias("repaired"),
            count_if(is_repaired & is_zero_duration).alias("repaired_zero_duration"),
        )
    )
