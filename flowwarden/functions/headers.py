"""Parse a raw CSV header into trimmed, unique column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat_ws,
    lit,
    lower,
    size,
    split,
    transform,
    when,
)

from flowwarden.functions.binding import let

_WHITESPACE = " \t\n\x0b\f\r"


def occurrences(names: Column, name: Column) -> Column:
    return size(names) - size(array_remove(names, name))


def column_names(header: Column) -> Column:
    """Return the column names in a header line, preserving their order.

    Duplicate names (case-insensitive) are suffixed with their index, matching Spark's CSV reader.
    Names are then trimmed, and any duplicates introduced by trimming get ``_2``, ``_3``, ...
    """
    raw_names = split(header, ",")
    trimmed_names = let(
        split(lower(header), ","),
        lambda lower_names: _suffix_duplicates_by_position(raw_names, lower_names),
    )
    return let(trimmed_names, _suffix_duplicates_by_occurrence)


def _suffix_duplicates_by_position(raw_names: Column, lower_names: Column) -> Column:
    def disambiguate(name: Column, index: Column) -> Column:
        suffix = when(
            occurrences(lower_names, lower_names[index]) > 1, index.cast("string")
        )
        return btrim(concat_ws("", name, suffix), lit(_WHITESPACE))

    return transform(raw_names, disambiguate)


def _suffix_duplicates_by_occurrence(names: Column) -> Column:
    def disambiguate(name: Column, index: Column) -> Column:
        occurrence = occurrences(F.slice(names, 1, index + 1), name)
        return concat_ws("_", name, when(occurrence > 1, occurrence.cast("string")))

    return transform(names, disambiguate)
