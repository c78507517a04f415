"""Detect benchmark contamination in training data using approximate substring matching."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    floor,
    length,
    make_valid_utf8,
    sort_array,
)

from flowwarden.llm.arrays import text_slices
from flowwarden.llm.edit_search import EditSearch, ItemIndex
from flowwarden.llm.exchange import checkpoint_and_cleanup, total
from flowwarden.operators.ordering import RunningAggregate, with_running_aggregates

_LEAKS_TYPE = "array<struct<item_id: long, distance: int>>"
_SLICE_BYTES = 8 << 20
# Fixed hash table overhead per item, in character equivalents, regardless of the item's length.
_ITEM_OVERHEAD = 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: EditSearch = EditSearch(),
    index_chars: int = 2_000_000,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and edit ``distance`` of each benchmark item found in ``text``.

    An item leaks if any substring of the text is within the edit distance allowed by ``search``,
    after normalizing case and whitespace. Every reported leak is verified exactly. Documents are
    never shuffled. Each task gets an index of at most ``index_chars`` characters of items, plus one
    item. Larger benchmarks are split into shards of that size, with one pass per shard.

    All rows and columns are preserved, except that an existing ``leaks`` column is overwritten.
    Leaks are sorted by item id. Null or blank texts and items never match. Benchmark rows are
    deduplicated, but identical items with different ids (including null) are all reported. An empty
    benchmark gives no leaks, and empty input gives empty output.
    """
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).filter("text != ''")
    item_size = length("text") + _ITEM_OVERHEAD
    items = with_running_aggregates(
        items.distinct(), ["item_id", "text"], so_far=RunningAggregate("sum", item_size)
    )
    items = checkpoint_and_cleanup(
        items.withColumn("share", floor((col("so_far") - item_size) / index_chars))
    )

    docs = docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    for shard_id in range(-(-total(items, item_size) // index_chars)):
        shard_items = items.filter(col("share") == shard_id).collect()
        if shard_items := [
            (row.item_id, text)
            for row in shard_items
            if (text := _normalize_text(row.text))
        ]:
            leaks = sort_array(
                concat("leaks", _scan_for_leaks(col("text"), shard_items, search))
            )
            # Checkpoint between passes so that a task never holds more than one shard's index.
            docs = (checkpoint_and_cleanup(docs) if shard_id else docs).withColumn(
                "leaks", leaks
            )
    return docs


def _scan_for_leaks(
    text: Column, items: list[tuple[int | None, str]], search: EditSearch
) -> Column:
    item_ids, item_texts = zip(*sorted(items, key=lambda item: item[1]), strict=True)
    index = ItemIndex(item_texts, search)
    arrow_type = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))

    @arrow_udf(_LEAKS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        leaks = [[] for _ in range(len(texts))]
        for chunk in text_slices(texts, _SLICE_BYTES):
            normalized = [
                _normalize_text(text or "") for text in texts[chunk].to_pylist()
            ]
            for text_idx, item_idx, distance in index.matches(normalized):
                leaks[chunk.start + text_idx].append((item_ids[item_idx], distance))
        return pa.array(leaks, arrow_type)

    return scan(make_valid_utf8(text))


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())
