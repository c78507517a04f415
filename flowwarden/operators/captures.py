"""Parse the lines of raw capture files into fields.

All files are processed in a single scan regardless of column order. Each header is parsed into a
layout that maps expected fields to positions and is joined to the file's lines. Lines are not
shuffled as long as the layouts are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    expr,
    from_csv,
    split,
    transform,
    try_element_at,
    when,
)

from flowwarden.functions import numbers
from flowwarden.functions.binding import let, evaluate_once
from flowwarden.functions.headers import column_names
from flowwarden.functions.quoting import unquote, restore_commas
from flowwarden.functions.rows import name_at, string_array
from flowwarden.operators.lookups import join_lookup, broadcast_if_small
from flowwarden.schema import (
    FEATURES,
    LABEL,
    Field,
    get_column_names,
    feature_named,
    quoted,
)
from flowwarden.sources.storage import materialize

# Matches lines where all fields but the last contain only plain decimal characters. The length
# limit excludes lines with so many commas that the CSV parser would fail.
_PLAIN_LINE_PATTERN = r"^[-.,0-9]{0,9999},[^,]*+\z"
_CORRUPT_RECORD_COLUMN = "_fault"
_UNQUOTED_CSV_OPTIONS = {
    "quote": "",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class Captures:
    """Raw capture files and the features a valid file must contain in addition to its label.

    ``files`` has ``file_id``, ``file_name``, ``header_text`` and ``arrived_at``; ``lines`` has
    ``file_id``, ``line_no`` and ``line_text``. Quotes are literal unless ``quoting`` is enabled.
    """

    files: DataFrame
    lines: DataFrame
    features: Sequence[Field] = FEATURES
    quoting: bool = False

    @property
    def fields(self) -> tuple[Field, ...]:
        return (*self.features, LABEL)

    @property
    def source_names(self) -> list[str]:
        return [field.source_name for field in self.fields]

    @cached_property
    def layouts(self) -> DataFrame:
        """One row per file, with its column ``names``, ``slots`` and ``regular_file`` flag.

        ``regular_file`` marks a header that matches the schema. ``slots`` holds the 1-based position
        of each expected field, and ``in_order`` is true if the fields are already in schema order.
        """
        names = col("names")
        num_fields = len(self.fields)
        positions = transform(
            string_array(self.source_names),
            lambda name: array_position(names, name).cast("int"),
        )
        header_names = let(self._cuttable(col("header_text")), column_names)
        headers = self.files.select(
            "file_id",
            col("file_name").alias("source_file"),
            "header_text",
            "arrived_at",
            evaluate_once(transform(header_names, self._restored)).alias("names"),
        )
        return materialize(
            headers.withColumn("slots", positions).selectExpr(
                "*",
                f"(size(names) = {num_fields} AND array_min(slots) > 0) IS TRUE AS regular_file",
                f"slots = sequence(1, {num_fields}) AS in_order",
            )
        )

    @cached_property
    def lines_with_layout(self) -> DataFrame:
        """Lines from known files, joined to their file's layout.

        Every comma in the ``cells`` column is a field delimiter.
        """
        lines = join_lookup(
            self.lines, broadcast_if_small(self.layouts.drop("names")), "file_id"
        )
        cells = self._cuttable(col("line_text"))
        return lines.withColumn(
            "cells", evaluate_once(cells) if self.quoting else cells
        )

    def with_own_features(self) -> Captures:
        """Infer features from the first header with a label column, to support other flow meters."""
        labelled_layouts = self.layouts.filter(
            array_contains("names", LABEL.source_name)
        )
        first_layout = labelled_layouts.orderBy("source_file").first()
        if first_layout is None:
            raise ValueError(f"No capture has a column {LABEL.source_name}")
        feature_names = (
            name for name in first_layout.names if name != LABEL.source_name
        )
        return replace(self, features=tuple(map(feature_named, feature_names)))

    def records(self) -> DataFrame:
        """Return data lines from files with valid headers, for use with the column methods below."""
        records = self.lines_with_layout.filter(col("regular_file") & is_record())
        return records.drop("header_text", "arrived_at", "regular_file")

    def labelled_records(self) -> DataFrame:
        """Return the records that cleaning retains: those with a non-empty ``raw_label``."""
        records = self.records().withColumn(
            "raw_label", evaluate_once(self.field("label"))
        )
        return records.filter("raw_label != ''")

    def field(self, column: str) -> Column:
        """Extract a field's raw text, or an empty string if the line is too short."""
        padded = f"concat(cells, '{',' * len(self.fields)}')"
        position = f"slots[{get_column_names(self.fields).index(column)}]"
        cell = expr(
            f"substring_index(substring_index({padded}, ',', {position}), ',', -1)"
        )
        return self._restored(cell)

    def field_texts(self) -> Column:
        """Extract the raw text of all :attr:`fields` in schema order, with null for missing ones."""
        return let(
            split("cells", ","),
            lambda texts: transform(
                "slots", lambda position: try_element_at(texts, position)
            ),
        )

    def type_at(self, position: Column) -> Column:
        return name_at([field.sql_type for field in self.fields], position)

    def plain_values(self) -> Column:
        """Parse the features if each is empty or a plain decimal that fits its type; else null.

        This fast path covers nearly all records, and Spark's CSV parser is several times faster
        than per-field validation. The parser is unreliable for other records: it accepts ``1d`` as
        a number and rejects ``1.2E+3`` as an integer.
        """
        reordered = array_join(self.field_texts(), ",", "")
        line = when(col("in_order"), col("cells")).otherwise(reordered)
        parsed = let(
            line, lambda text: when(text.rlike(_PLAIN_LINE_PATTERN), self._parse(text))
        )
        return let(
            parsed, lambda values: when(values[_CORRUPT_RECORD_COLUMN].isNull(), values)
        )

    def values(self) -> Column:
        """Parse any record's features into a struct, with null where a value does not fit its type."""

        def sanitize_field(text: Column, idx: Column) -> Column:
            integer_text = numbers.parse_count(text).cast("string")
            return when(self.type_at(idx) == "bigint", integer_text).when(
                numbers.is_number(text), text
            )

        sanitized_line = array_join(
            transform(self.field_texts(), sanitize_field), ",", ""
        )
        return coalesce(self.plain_values(), self._parse(sanitized_line))

    def _cuttable(self, line: Column) -> Column:
        return unquote(line) if self.quoting else line

    def _restored(self, cell: Column) -> Column:
        return restore_commas(cell) if self.quoting else cell

    def _parse(self, line: Column) -> Column:
        column_defs = [
            f"{quoted(feature.column)} {feature.sql_type}" for feature in self.features
        ]
        schema = ", ".join(
            [*column_defs, "_label string", f"{_CORRUPT_RECORD_COLUMN} string"]
        )
        return from_csv(line, schema, _UNQUOTED_CSV_OPTIONS)


def is_record() -> Column:
    """Return whether a line is a data record rather than a blank line or repeated header."""
    return expr("trim(line_text) != '' AND NOT line_text <=> header_text")
