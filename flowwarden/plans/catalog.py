"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowwarden.plans import (
    captures,
    delivery,
    features,
    forests,
    reports,
    store,
    streams,
    verdicts,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        captures,
        delivery,
        store,
        features,
        forests,
        verdicts,
        reports,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
