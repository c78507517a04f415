"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. A word's likelihood is summed over all
segmentations, so no single tokenization biases the prediction. Probabilities are fitted with
expectation-maximisation (EM); the vocabulary itself stays fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, make_valid_utf8

from flowwarden.llm.arrays import groups, text_slices
from flowwarden.llm.exchange import checkpoint_and_cleanup
from flowwarden.llm.lattice import Lattice, PieceTrie
from flowwarden.llm.vocabularies import MULTILINGUAL_VOCABULARY, read_ranks

UNDETERMINED = "und"
# Limits model size, since every task receives one probability per language and piece.
MAX_LANGUAGES = 256

_SLICE_BYTES = 8 << 20
# Size limit per lattice: bytes of distinct words multiplied by the number of languages.
_LATTICE_CELLS = 1 << 18
# Fraction of each language's probability mass spread uniformly to cover unseen pieces.
_SMOOTHING = 0.01
# Uniform probability mass for the unknown-language class. It is well below 1, so this class only
# wins when most pieces in a text are unseen, not when a known language has a few rare words.
_UNKNOWN_LANGUAGE_SHARE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and a matrix of log probabilities by piece (row) and language (column).

    An extra final column represents any language not seen in training.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    trie: PieceTrie

    def predict(self, text: Column | str) -> Column:
        """Predict ``lang`` from the full text, of any length, with its posterior as ``score``.

        The score is normalised over the trained languages only. ``familiarity``, from 0 to 1,
        compares them collectively against an unknown language, such as one in another script.

        Prediction is case-insensitive and ignores words without letters. Returns ``und`` with both
        scores set to 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically.
        """

        @arrow_udf("lang string, score double, familiarity double")
        def classify(texts: pa.Array) -> pa.Array:
            lang_ids = np.full(len(texts), len(self.languages))
            scores, familiarity = np.zeros((2, len(texts)))
            if self.languages:
                chunk_results = map(self.log_likelihoods, _iter_text_slices(texts))
                log_probs, has_letter = map(
                    np.concatenate, zip(*chunk_results, strict=True)
                )
                log_joint = log_probs[has_letter, :-1] + self.log_priors
                log_unknown = log_probs[has_letter, -1]
                lang_ids[has_letter] = log_joint.argmax(axis=1)
                scores[has_letter] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1)[:, None]
                ).sum(axis=1)
                log_known = np.logaddexp.reduce(log_joint, axis=1)
                familiarity[has_letter] = np.exp(
                    log_known - np.logaddexp(log_known, log_unknown)
                )
            labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
            columns = [labels, pa.array(scores), pa.array(familiarity)]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "familiarity"])

        return classify(make_valid_utf8(text))

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text log likelihoods (unknown language last) and a mask of texts with letters."""
        words, word_ids, text_ids = _extract_words(texts)
        word_scores = np.empty((self.log_pieces.shape[1], len(words)))
        for chunk in text_slices(words, _LATTICE_CELLS // len(word_scores)):
            lattice = Lattice(self.trie, words[chunk])
            weights = self.log_pieces.take(lattice.pieces, axis=0)
            word_scores[:, chunk] = lattice.log_likelihoods(weights).T
        text_scores = [
            np.bincount(text_ids, scores[word_ids], len(texts))
            for scores in word_scores
        ]
        return (
            np.column_stack(text_scores),
            np.bincount(text_ids, minlength=len(texts)) > 0,
        )


def fit_language_model(
    docs_df: DataFrame, vocabulary: str = MULTILINGUAL_VOCABULARY, iterations: int = 3
) -> LanguageModel:
    """Fit a language identification model on all words in rows with non-null ``text`` and ``lang``.

    Rows are not deduplicated, and other columns are ignored. If there are no labelled rows, the
    model has no languages. Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES``
    distinct values.
    """
    trie = PieceTrie(read_ranks(vocabulary))
    labelled_df = docs_df.select("lang", "text").filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    lang_counts = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = [row[0] for row in lang_counts]
    doc_counts = np.array([row[1] for row in lang_counts])

    log_probs = _smoothed_log_probs(np.zeros((trie.size, len(languages))))
    if languages:
        word_counts_df = checkpoint_and_cleanup(_word_counts(labelled_df, languages))
        for _ in range(iterations):
            log_probs = _smoothed_log_probs(
                _expected_piece_counts(word_counts_df, trie, log_probs)
            )
    log_unknown = np.full(
        trie.size, np.log(_UNKNOWN_LANGUAGE_SHARE / trie.size), log_probs.dtype
    )
    log_probs = np.column_stack([log_probs, log_unknown])
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probs, trie
    )


def _iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield size-limited slices of ``texts``, then release unused Arrow memory.

    Extracted words use several times the memory of their texts, which an idle worker would retain.
    """
    yield from (texts[chunk] for chunk in text_slices(texts, _SLICE_BYTES))
    pa.default_memory_pool().release_unused()


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct words containing a letter, plus the word and text index of each occurrence.

    Words are lowercased and prefixed with a space to match the vocabulary's word-initial pieces.
    """
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    has_letter = np.array(pc.match_substring_regex(encoded.dictionary, r"\p{L}"), bool)
    words = pc.binary_join_element_wise(
        "", pc.utf8_lower(encoded.dictionary.filter(has_letter)), " "
    )
    token_ids = encoded.indices.to_numpy()
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(tokens.offsets))
    is_word = has_letter[token_ids]
    return (
        words,
        (np.cumsum(has_letter, dtype=np.int32) - 1)[token_ids[is_word]],
        text_ids[is_word],
    )


def _word_counts(labelled_df: DataFrame, languages: list[str]) -> DataFrame:
    """Count word occurrences per language index."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_id, rows in groups(batch["language"].to_numpy()):
                for words, word_ids, _ in map(
                    _extract_words, _iter_text_slices(batch["text"].take(rows))
                ):
                    columns = [
                        np.full(len(words), lang_id),
                        words,
                        np.bincount(word_ids),
                    ]
                    yield pa.record_batch(columns, ["language", "word", "uses"])

    lang_id_col = array_position(lit(languages), col("lang")) - 1
    return (
        labelled_df.select(
            lang_id_col.alias("language"), make_valid_utf8("text").alias("text")
        )
        .mapInArrow(count_words, "language long, word string, uses long")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses"))
    )


def _expected_piece_counts(
    word_counts_df: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all word segmentations (the E-step)."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(log_probs.size)
        for batch in batches:
            for chunk in text_slices(batch["word"], _LATTICE_CELLS):
                lang_ids, counts = (
                    batch[name][chunk].to_numpy() for name in ("language", "uses")
                )
                lattice = Lattice(trie, batch["word"][chunk])
                word_ids = lattice.words()
                flat_idx = lattice.pieces * log_probs.shape[1] + lang_ids[word_ids]
                np.add.at(
                    expected,
                    flat_idx,
                    lattice.posteriors(log_probs.take(flat_idx)) * counts[word_ids],
                )
        nonzero_idx = np.flatnonzero(expected)
        yield pa.record_batch({"cell": nonzero_idx, "uses": expected[nonzero_idx]})

    totals_df = (
        word_counts_df.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_idx, counts = (column.to_numpy() for column in totals_df.toArrow().columns)
    return np.bincount(flat_idx, counts, log_probs.size).reshape(log_probs.shape)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=0)
    uniform_prob = 1 / len(counts)
    probs = np.divide(
        counts, totals, out=np.full(counts.shape, uniform_prob), where=totals > 0
    )
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING * uniform_prob).astype(
        np.float32
    )
