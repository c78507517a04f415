"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters and projections cannot inline it.

    The optimizer inlines a regular column's expression into every filter that references it, but a
    generator acts as an optimization barrier. This also keeps the generated code for wide rows
    small enough for the JVM to compile.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambda functions, so an array referenced
    by a lambda would otherwise be recomputed for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
