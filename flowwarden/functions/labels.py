"""Normalize traffic labels and derive classes from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, trim, when

from flowwarden.schema import BENIGN, BINARY_CLASSES


def normalize_label(label: Column | str) -> Column:
    """Replace mis-encoded dashes (any non-ASCII run) with `` - `` and normalize whitespace."""
    ascii_label = regexp_replace(label, r"[^\x00-\x7F]+", " - ")
    return trim(regexp_replace(ascii_label, r"\s+", " "))


def is_benign(label: str = "label") -> Column:
    return col(label) == BENIGN


def is_attack(label: str = "label") -> Column:
    """Check whether the label is an attack. Null labels return null, so they are never counted."""
    return col(label) != BENIGN


def binary_label(label: str = "label") -> Column:
    """Return the training target: 0.0 for benign flows, otherwise 1.0 (including null labels)."""
    return when(is_benign(label), 0.0).otherwise(1.0).alias("binary_label")


def class_name(class_index_col: str) -> Column:
    return when(col(class_index_col) == 0, BINARY_CLASSES[0]).otherwise(
        BINARY_CLASSES[1]
    )
