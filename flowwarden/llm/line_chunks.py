"""Corpus-wide deduplication of multi-line chunks, such as menus, licences and copied sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowwarden.functions.binding import let
from flowwarden.llm.exchange import lookup_join, checkpoint_and_cleanup

_DOCUMENT_KEYS = ["doc_id", "digest"]


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Split texts into content-defined chunks of lines and keep the first occurrence of each.

    A chunk ends where the rolling hash of the last ``window`` lines is a strict local minimum
    within ``radius`` lines on either side. Boundaries depend only on nearby lines, so a passage is
    chunked the same way wherever it appears. Chunks average about ``2 * radius + 1`` lines. A chunk
    is removed only if it has at least two non-blank lines and is byte-identical to a chunk earlier
    in the same document or in one with a smaller ``doc_id``.

    Returns all input rows and columns, with the deduplicated ``text`` and ``n_removed_lines``
    (overwritten if already present). Lines are split on LF. Null texts stay null, single-line texts
    are unchanged regardless of length, and a text with all its lines removed becomes empty.
    Duplicate rows count as one document. Null IDs sort first, and different texts with the same ID
    are ordered by hash. Empty input produces empty output.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be positive")
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("digest"), struct("*").alias("row")
    )
    lines = split("row.text", "\n")

    chunks = let(lines, lambda lines: _chunk_lines(lines, window, radius))
    chunks = checkpoint_and_cleanup(
        keyed_docs.select(*_DOCUMENT_KEYS, inline_outer(chunks)).filter(
            "hash IS NOT NULL"
        )
    )
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = _spans_by_document(lookup_join(chunks, duplicate_hashes, ["hash"]))

    texts = keyed_docs.withColumn("row", struct("row.text"))
    contents = let(
        lines, lambda lines: transform("spans", lambda span: _span_content(lines, span))
    )
    candidates = checkpoint_and_cleanup(
        lookup_join(texts, candidates, _DOCUMENT_KEYS).select(
            *_DOCUMENT_KEYS, inline(contents)
        )
    )
    chunk_keys = [*_DOCUMENT_KEYS, "span"]
    first_occurrences = (
        candidates.groupBy("content")
        .agg(F.min(struct(*chunk_keys)).alias("at"))
        .select("at.*")
    )
    duplicate_spans = checkpoint_and_cleanup(
        _spans_by_document(
            lookup_join(
                candidates.select(chunk_keys), first_occurrences, chunk_keys, "anti"
            )
        )
    )

    deduplicated_text = let(
        lines, lambda lines: _remove_line_spans(lines, col("spans"))
    )
    text = when(col("spans").isNull(), col("row.text")).otherwise(deduplicated_text)
    n_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    row = col("row").withField("text", text)
    row = row.withField("n_removed_lines", coalesce(n_removed, lit(0)).cast("long"))
    return (
        lookup_join(keyed_docs, duplicate_spans, _DOCUMENT_KEYS, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _chunk_lines(lines: Column, window: int, radius: int) -> Column:
    """Return each chunk's line ``span`` and ``hash`` (null with fewer than two non-blank lines)."""

    def build_chunk(start: Column, end: Column) -> Column:
        span_lines = F.slice(lines, start + 1, end - start)
        is_multiline = size(F.filter(span_lines, lambda line: line.rlike(r"\S"))) > 1
        span = struct(start.alias("start"), end.alias("end"))
        return struct(
            span.alias("span"), when(is_multiline, xxhash64(span_lines)).alias("hash")
        )

    def split_at_boundaries(boundaries: Column) -> Column:
        return zip_with(
            array_prepend(boundaries, 0),
            array_append(boundaries, size(lines)),
            build_chunk,
        )

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(_: Column, index: Column) -> Column:
            return xxhash64(*(get(line_hashes, index - lag) for lag in range(window)))

        return transform(line_hashes, hash_window)

    def find_boundaries(hashes: Column) -> Column:
        def get_boundary(current_hash: Column, index: Column) -> Column:
            neighbours = [
                get(hashes, index + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ]
            # Enforce the same minimum length on the first and last chunks as on the others.
            in_bounds = index.between(radius, size(hashes) - radius - 2)
            return when(in_bounds & (current_hash < least(*neighbours)), index + 1)

        return array_compact(transform(hashes, get_boundary))

    rolling_hashes = let(
        transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes
    )
    return let(let(rolling_hashes, find_boundaries), split_at_boundaries)


def _spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(_DOCUMENT_KEYS).agg(
        sort_array(collect_set("span")).alias("spans")
    )


def _span_content(lines: Column, span: Column) -> Column:
    content = array_join(F.slice(lines, span.start + 1, span.end - span.start), "\n")
    return struct(span.alias("span"), content.cast("binary").alias("content"))


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    retained_slices = zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return array_join(flatten(retained_slices), "\n")
