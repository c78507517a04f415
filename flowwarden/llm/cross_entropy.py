"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

Both models stay distributed. The corpus is stored as blocks of token ids. Each block sends its
distinct n-grams and their counts to hash buckets and receives the corpus-wide totals. This
pre-aggregation means even the most frequent word shuffles only one record per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from flowwarden.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    groups,
    mix64,
    lengths_to_offsets,
    pack,
    slice_by_size,
    text_slices,
    unpack,
    unpack_all,
    word_hashes,
)
from flowwarden.llm.exchange import (
    bucket_count,
    assign_buckets,
    flat_map,
    lookup_join,
    scatter_gather,
    checkpoint_and_cleanup,
    total,
)

_START, _END, _UNKNOWN = mix64(np.arange(1, 4, dtype=np.uint64))
_SLICE_BYTES = 1 << 19
_SLICE_TOKENS = 1 << 16
# Counts are stored as (target, background) pairs.
_KEY_COUNTS_DTYPE = np.dtype([("key", "u8"), ("counts", "u4", (2,))])
_TOTAL_COUNTS_DTYPE = np.dtype([("counts", "i8", (2,))])
_MEMBERSHIP_DTYPE = np.dtype([("known", "?"), ("first_asked", "?")])


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 100.0,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Score each document by its target model cross-entropy minus its background model cross-entropy.

    The target model is trained on rows whose ``doc_id`` is in ``target``, and the background model
    on all rows. They share a vocabulary: words occurring at least ``min_count`` times in the target,
    an unknown token and an end token. Both back off to shorter n-grams with a Dirichlet prior of
    ``prior_weight``. Background counts are scaled to the target's size so that smoothing affects
    both models equally. Scoring is leave-one-out: a document's own counts are excluded.

    Returns one row per input row: ``doc_id``, ``in_target``, ``n_tokens`` (words plus the end
    token), ``target_loss`` and ``background_loss`` in bits per token, and their difference
    ``score``. Lower scores are closer to the target.

    Null or blank texts have no tokens and null losses. Long texts are not truncated. If the target
    is empty, all scores are 0. Null ids never match the target. Duplicate rows are counted
    separately and get the same score, other columns are ignored, and empty input gives empty output.
    """
    if order < 1 or min_count < 1 or prior_weight <= 0:
        raise ValueError("order, min_count and prior_weight must be positive")
    blocks = _blocks(docs.select(col("doc_id").cast("long"), "text"), block_bytes)
    flags = _target_flags(blocks, target)
    token_counts, doc_counts = _corpus_sizes(flags)
    blocks = blocks.drop("lengths").join(flags, "block")

    def aggregate_counts(
        source_blocks: DataFrame, length: int, reply: Callable
    ) -> DataFrame:
        build_requests = partial(
            _build_count_requests,
            length=length,
            buckets=bucket_count(int(token_counts[1])),
        )
        replies = scatter_gather(
            source_blocks, build_requests, partial(_handle_count_requests, reply=reply)
        )
        return replies.withColumnRenamed("replies", f"replies_{length}")

    vocabulary = aggregate_counts(
        blocks, 0, partial(_build_membership_response, min_count=min_count)
    )
    blocks_with_counts = blocks_with_vocab = blocks.join(vocabulary, "block", "left")
    for length in range(1, order + 1):
        blocks_with_counts = blocks_with_counts.join(
            aggregate_counts(blocks_with_vocab, length, _build_counts_response),
            "block",
            "left",
        )

    num_words = total(flat_map(vocabulary, _first_seen_words, "words long"), "words")
    model_params = _ModelParams(
        order, prior_weight, num_words + 2, token_counts, doc_counts
    )
    schema = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"
    losses = flat_map(blocks_with_counts, model_params.score, schema)
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of the target and background models, excluding their n-gram counts."""

    order: int
    prior_weight: float
    vocabulary_size: int
    tokens: np.ndarray
    documents: np.ndarray

    def score(self, block: dict) -> Iterator[tuple]:
        lengths = np.array(block["lengths"])
        in_target = np.array(block["in_target"])
        offsets = lengths_to_offsets(lengths)
        _, *levels = (
            (ngram_ids, block[f"replies_{length}"] or [])
            for length, (_, ngram_ids) in enumerate(_iter_ngrams(block, self.order))
        )
        levels = [
            (ngram_ids, unpack_all(replies, _TOTAL_COUNTS_DTYPE)["counts"])
            for ngram_ids, replies in levels
        ]
        for doc_slice in slice_by_size(lengths + 1, _SLICE_TOKENS):
            token_slice = slice(offsets[doc_slice.start], offsets[doc_slice.stop])
            sliced_levels = [
                (ngram_ids[token_slice], sums) for ngram_ids, sums in levels
            ]
            bits = self._bits(sliced_levels, lengths[doc_slice], in_target[doc_slice])
            for i, doc_bits in enumerate(bits, doc_slice.start):
                losses = doc_bits / lengths[i] if lengths[i] else (None, None)
                yield block["doc_ids"][i], block["in_target"][i], lengths[i], *losses

    def _bits(
        self, levels: list[tuple], lengths: np.ndarray, in_target: np.ndarray
    ) -> np.ndarray:
        """Return each document's negative log-likelihood in bits under each model."""
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        doc_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        is_counted = np.column_stack(
            [in_target[doc_indices], np.ones(len(doc_indices))]
        )
        scale = np.array([1, self.tokens[0] / max(self.tokens[1], 1)])
        probs, weight = 1 / self.vocabulary_size, self.vocabulary_size
        context_counts = (self.tokens - is_counted * lengths[doc_indices, None]) * scale
        for ngram_ids, sums in levels:
            doc_ngram_ids = pd.factorize(doc_indices * len(sums) + ngram_ids)[0]
            in_doc_counts = np.bincount(doc_ngram_ids)[doc_ngram_ids, None]
            counts = (sums.take(ngram_ids, axis=0) - is_counted * in_doc_counts) * scale
            probs, weight = (counts + weight * probs) / (
                context_counts + weight
            ), self.prior_weight
            context_counts = np.roll(counts, 1, axis=0)
            context_counts[doc_starts] = (
                self.documents - is_counted[doc_starts]
            ) * scale
        doc_bits = (
            np.bincount(doc_indices, -np.log2(model_probs), len(lengths))
            for model_probs in probs.T
        )
        return np.column_stack(list(doc_bits))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents into blocks, encoding tokens as indices into each block's sorted word hashes."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in text_slices(batch["text"], block_bytes):
                texts = batch["text"][block_slice]
                hashed = (
                    word_hashes(texts[chunk])
                    for chunk in text_slices(texts, _SLICE_BYTES)
                )
                hashes, counts = map(np.concatenate, zip(*hashed, strict=True))
                words, token_ids = _factorize_hashes(
                    np.insert(hashes, np.cumsum(counts)[counts > 0], _END)
                )
                doc_arrays = [batch["doc_id"][block_slice], counts + (counts > 0)]
                columns = [
                    pa.ListArray.from_arrays([0, len(texts)], values)
                    for values in doc_arrays
                ]
                yield pa.record_batch(
                    [*columns, [pack(words)], [pack(token_ids)]], list(column_types)
                )

    column_types = {
        "doc_ids": "array<long>",
        "lengths": "array<long>",
        "words": "binary",
        "tokens": "binary",
    }
    blocks = docs.mapInArrow(tokenize, ", ".join(map(" ".join, column_types.items())))
    return checkpoint_and_cleanup(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def _target_flags(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Compute ``in_target`` for each block's documents. Only ids are joined, never texts."""
    target_ids = target.select(
        col("doc_id").cast("long"), lit(True).alias("in_target")
    ).dropna()
    block_docs = blocks.selectExpr("*", "posexplode(doc_ids) AS (at, doc_id)")
    block_docs = block_docs.selectExpr(
        "block", "at", "doc_id", "lengths[at] AS lengths"
    )
    flagged = lookup_join(block_docs, target_ids.distinct(), ["doc_id"], "left").fillna(
        False, "in_target"
    )
    sorted_docs = sort_array(collect_list(struct("at", "in_target", "lengths"))).alias(
        "own"
    )
    return checkpoint_and_cleanup(
        flagged.groupBy("block")
        .agg(sorted_docs)
        .select("block", "own.in_target", "own.lengths")
    )


def _corpus_sizes(blocks: DataFrame) -> np.ndarray:
    """Count tokens and non-empty documents in the target and background corpora."""
    documents = blocks.select(inline(arrays_zip("in_target", "lengths"))).where(
        "lengths > 0"
    )
    sizes = documents.selectExpr(
        "sum(if(in_target, lengths, 0))",
        "sum(lengths)",
        "count_if(in_target)",
        "count(*)",
    )
    return np.array([size or 0 for size in sizes.first()]).reshape(2, 2)


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    order = np.argsort(hashes).astype(np.int32)
    is_new = changes(hashes[order])
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return hashes[order[is_new]], codes


def _iter_ngrams(
    block: dict, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, ids) for a block's words (length 0), then its n-grams over the shared vocabulary."""
    words = unpack(block["words"], np.uint64)
    ids = unpack(block["tokens"], np.int32)
    yield words, ids
    if max_order:
        in_vocab = unpack_all(block["replies_0"] or [], _MEMBERSHIP_DTYPE)["known"] | (
            words == _END
        )
        token_hashes, token_ids = _factorize_hashes(np.where(in_vocab, words, _UNKNOWN))
        keys, ids = token_hashes, (token_ids := token_ids[ids])
        yield keys, ids
        lengths = np.array(block["lengths"])
        for _ in range(1, max_order):
            hashes = np.roll(mix64(keys + GOLDEN_GAMMA)[ids], 1)
            hashes[lengths_to_offsets(lengths)[:-1][lengths > 0]] = _START
            hashes += token_hashes[token_ids]
            keys, ids = _factorize_hashes(hashes)
            yield keys, ids


def _build_count_requests(block: dict, length: int, buckets: int) -> Iterator[tuple]:
    *_, (keys, ngram_ids) = _iter_ngrams(block, length)
    in_target = np.repeat(block["in_target"], block["lengths"])
    key_counts = np.empty(len(keys), _KEY_COUNTS_DTYPE)
    key_counts["key"] = keys
    key_counts["counts"][:, 0] = np.bincount(ngram_ids[in_target], minlength=len(keys))
    key_counts["counts"][:, 1] = np.bincount(ngram_ids, minlength=len(keys))
    for bucket, indices in groups(assign_buckets(keys, buckets)):
        yield bucket, False, pack(key_counts.take(indices))


def _handle_count_requests(
    _: int, questions: list[bytes], reply: Callable
) -> Iterator[bytes]:
    requests = [unpack(payload, _KEY_COUNTS_DTYPE) for payload in questions]
    key_counts = np.concatenate(requests)
    key_ids = pd.factorize(key_counts["key"])[0]
    sums = np.column_stack(
        [
            np.bincount(key_ids, model_counts)[key_ids]
            for model_counts in key_counts["counts"].T
        ]
    )
    offsets = lengths_to_offsets([len(request) for request in requests])
    return map(pack, np.split(reply(key_counts["key"], sums), offsets[1:-1]))


def _build_counts_response(_: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return sums.astype(np.int64).view(_TOTAL_COUNTS_DTYPE).ravel()


def _build_membership_response(
    keys: np.ndarray, sums: np.ndarray, min_count: int
) -> np.ndarray:
    membership = np.empty(len(keys), _MEMBERSHIP_DTYPE)
    membership["known"] = (sums[:, 0] >= min_count) & (keys != _END)
    membership["first_asked"] = ~pd.Index(keys).duplicated()
    return membership


def _first_seen_words(block: dict) -> Iterator[tuple]:
    """Yield the number of vocabulary words first requested by this block."""
    membership = unpack_all(block["replies_0"], _MEMBERSHIP_DTYPE)
    yield (np.count_nonzero(membership["known"] & membership["first_asked"]),)
