import math
import random
from collections import Counter
from itertools import compress

import pytest

from flowwarden.llm import exchange, queries
from flowwarden.llm.cross_entropy import cross_entropy_difference
from flowwarden.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents


def brute_force(rows, order, target_ids):
    """Score each document with leave-one-out target and background n-gram models."""
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    target_mask = [doc_id in target_ids for doc_id, _ in rows]
    word_counts = Counter(
        word
        for words, in_target in zip(doc_words, target_mask, strict=True)
        if in_target
        for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    doc_ngrams = []
    for words in doc_words:
        tokens = ["<s>"] * order + [
            word if word in vocabulary else "<unk>" for word in words
        ]
        tokens += ["</s>"] * bool(words)
        doc_ngrams.append(
            [tuple(tokens[i + 1 : i + 1 + order]) for i in range(len(tokens) - order)]
        )
    target_share = sum(map(len, compress(doc_ngrams, target_mask))) / sum(
        map(len, doc_ngrams)
    )

    def get_suffixes(ngram):
        return (ngram[-length:] for length in range(1, order + 1))

    def compute_loss(ngrams, train_docs, scale):
        ngram_counts = Counter(
            suffix
            for doc in train_docs
            for ngram in doc
            for suffix in get_suffixes(ngram)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        bits = 0
        for ngram in ngrams:
            probability = 1 / (len(vocabulary) + 2)
            weight = len(vocabulary) + 2
            for suffix in get_suffixes(ngram):
                ngram_count = scale * ngram_counts[suffix]
                context_count = scale * context_counts[suffix[:-1]]
                probability = (ngram_count + weight * probability) / (
                    context_count + weight
                )
                weight = 100
            bits -= math.log2(probability)
        return bits / len(ngrams) if ngrams else None

    for i, ngrams in enumerate(doc_ngrams):
        other_docs = [
            (doc, target_mask[j]) for j, doc in enumerate(doc_ngrams) if j != i
        ]
        target_loss = compute_loss(
            ngrams, [doc for doc, in_target in other_docs if in_target], 1
        )
        background_loss = compute_loss(
            ngrams, [doc for doc, _ in other_docs], target_share
        )
        score = target_loss - background_loss if ngrams else None
        yield rows[i][0], target_mask[i], len(
            ngrams
        ), target_loss, background_loss, score


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 20), (3, 1)])
def test_losses_match_brute_force(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(exchange, "BUCKET_RECORDS", 1000)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["The", "the"] * 20
    texts = [" ".join(rng.choices(words, k=count)) for count in [*range(1, 25), 4000]]
    rows = list(enumerate([None, *texts, "", " \n", "a" * 5000]))
    rows += [rows[7], rows[20], (None, "the w1")]
    docs = documents(spark, rows)
    target = documents(spark, rows[:15] * 2 + rows[-1:])
    actual = cross_entropy_difference(docs, target, order, block_bytes=block_bytes)
    assert_rows_equal(actual, list(brute_force(rows, order, range(15))))


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, "a b c")]])
def test_empty_target_gives_zero_scores(spark, rows):
    scored = cross_entropy_difference(documents(spark, rows), documents(spark, []))
    assert_rows_equal(
        scored.select("doc_id", "score"), [(doc_id, 0.0) for doc_id, _ in rows]
    )


def test_high_quality_documents_have_lower_mean_score(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir)
    labelled = scored.join(read_table(spark, sample_dir, "labels"), "doc_id")
    mean_scores = dict(collect_rows(labelled.groupBy("quality").avg("score")))
    assert mean_scores[1] < mean_scores[0]
