import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm import queries
from flowwarden.llm.language import fit_language_model
from flowwarden.llm.lattice import Lattice, PieceTrie
from flowwarden.sources.tables import create_dataframe, read_table
from tests.compare import collect_rows
from tests.llm.corpus import SYLLABLES, generate_text, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


def test_lattice_likelihoods_and_posteriors_match_brute_force():
    pieces = sorted(
        b"ab ba aba bab abca".split() + [bytes([byte]) for byte in range(256)]
    )
    words = [b"abababa", b"b", b"abcabxab", b"\xff\0", b"abc"]
    piece_probs = np.random.default_rng(1).random((len(pieces), 2))
    lattice = Lattice(PieceTrie(pieces), pa.array(words))

    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word in words:
        paths = list(segmentations(word, pieces))
        likelihoods.append(sum(piece_probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, piece_probs[path, 0].prod() / likelihoods[-1][0]
            )
    weights = np.log(piece_probs)[lattice.pieces]
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    actual_counts = np.bincount(
        lattice.pieces, lattice.posteriors(weights[:, 0]), len(pieces)
    )
    assert actual_counts == pytest.approx(expected_counts)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(2)
    true_langs = {doc_id: rng.choice(list(SYLLABLES)) for doc_id in range(90)}
    rows = [
        (doc_id, generate_text(rng, 12, lang), "wrong" if is_held_out(doc_id) else lang)
        for doc_id, lang in true_langs.items()
    ]
    edge_cases = [
        (None, "und"),
        ("", "und"),
        ("12 !? 😀", "und"),
        (generate_text(rng, 9, "el").upper(), "el"),
    ]
    edge_cases += [
        ("sch" * 30_000, "de"),
        (f"{generate_text(rng, 3000)} {generate_text(rng, 40_000, 'de')}", "de"),
    ]
    for doc_id, (text, lang) in enumerate(edge_cases, 100):
        true_langs[doc_id] = lang
        rows.append((doc_id, text, "en" if lang == "und" else None))
    rows += rows[:3]
    with_conflicting_columns(
        create_dataframe(spark, rows, LABELLED_SCHEMA)
    ).write.parquet(f"{tmp_path}/documents.parquet")

    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    expected = [
        (doc_id, is_held_out(doc_id), true_langs[doc_id]) for doc_id, *_ in rows
    ]
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_trains_on_null_id_rows_and_unseen_script_has_zero_familiarity(spark, tmp_path):
    rng = random.Random(3)
    rows = [(None, generate_text(rng, 200), "en"), (1, generate_text(rng, 20), None)]
    rows += [(2, generate_text(rng, 20, "el"), None), (3, None, None)]
    create_dataframe(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = {
        row.doc_id: row
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
    }
    assert predictions[None].held_out is False
    assert [predictions[doc_id].lang_pred for doc_id in (1, 2, 3)] == [
        "en",
        "en",
        "und",
    ]
    assert [predictions[doc_id].familiarity for doc_id in (1, 2, 3)] == pytest.approx(
        [1, 0, 0]
    )


def test_ties_are_broken_alphabetically(spark):
    docs_df = create_dataframe(
        spark, [(1, "a", "yy"), (None, "a", "xx")], LABELLED_SCHEMA
    )
    prediction = fit_language_model(docs_df, iterations=1).predict("text")
    assert (
        collect_rows(docs_df.select(prediction.lang, prediction.score))
        == [("xx", 0.5)] * 2
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_dataframe(spark, [(1, "some words", None)], LABELLED_SCHEMA)
    prediction = fit_language_model(docs_df).predict("text")
    assert collect_rows(docs_df.select(prediction.lang, prediction.score)) == [
        ("und", 0)
    ]
    assert (
        docs_df.limit(0)
        .select(fit_language_model(docs_df.limit(0)).predict("text"))
        .collect()
        == []
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    evaluation_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert evaluation_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
