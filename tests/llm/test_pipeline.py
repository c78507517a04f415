import random

from pyspark.sql.functions import lit

import corpus_pipeline
from flowwarden.sources.tables import create_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    lines,
    generate_text,
    with_conflicting_columns,
)


def write_corpus(spark, folder, rows, benchmark_rows):
    docs_df = with_conflicting_columns(create_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    docs_df = docs_df.withColumns(
        dict.fromkeys(["leaks", "n_removed_lines"], lit("extra"))
    )
    docs_df.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_dataframe(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return docs_df.dtypes


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 25)
    original_text = generate_text(rng, 200)
    shared_lines = lines(rng, 30)
    texts = {
        **{
            doc_id: generate_text(rng, 40, "de" if doc_id < 5 else "en")
            for doc_id in range(10)
        },
        10: original_text,
        11: "\n".join(shared_lines),
        12: "\n".join(lines(rng, 20) + shared_lines),
        13: generate_text(rng, 30_000),
        20: None,
        21: "",
        22: "404 !!!",
        30: "\n".join(shared_lines),
        40: original_text,
        41: f"{original_text.upper()} the end",
        None: generate_text(rng, 40),
        50: f"{generate_text(rng, 50)} {benchmark_text[:60]}{benchmark_text[63:]}",
    }
    langs = dict.fromkeys(range(5), "de") | {9: None}
    rows = [
        (
            doc_id,
            text,
            langs.get(doc_id, "en"),
            "web" if doc_id else None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    input_dtypes = write_corpus(spark, tmp_path, rows + rows[:2], [(1, benchmark_text)])
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    remaining_ids = set(texts)
    dropped_ids_by_stage = [{20, 21, 22}, {30}, {40, 41, None}, {50}]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        stage_rows, remaining_ids = stage_df.collect(), remaining_ids - dropped_ids
        assert stage_df.dtypes == input_dtypes
        assert {row.doc_id for row in stage_rows} == remaining_ids
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"extra"}
            for row in stage_rows
        )
    assert len(stage_rows) == len(remaining_ids)
    assert [row.doc_id for row in stage_rows if row.text != texts[row.doc_id]] == [12]
    assert {row.doc_id for row in pieces if row.bin_id is not None} == remaining_ids


def test_drops_documents_in_unseen_language(spark, tmp_path):
    rng = random.Random(2)
    labelled_texts = [
        (generate_text(rng, 40, lang), lang) for lang in ["en"] * 9 + ["de"]
    ]
    known_lang_texts = [
        f"{generate_text(rng, 40)} {generate_text(rng, 10, 'el')}",
        generate_text(rng, 2, "de"),
    ]
    unseen_lang_texts = [
        generate_text(rng, 40, "el"),
        f"{generate_text(rng, 60, 'el')} {generate_text(rng, 2)}",
    ]
    texts = labelled_texts + [
        (text, None) for text in known_lang_texts + unseen_lang_texts
    ]
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    docs_df = create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    result_df = corpus_pipeline.identify_language(spark, docs_df, str(tmp_path))
    assert sorted(map(tuple, result_df.collect())) == rows[: -len(unseen_lang_texts)]


def test_downstream_stages_preserve_null_and_empty_texts(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", None, None, 5), (3, "", None, None, 0)]
    write_corpus(spark, tmp_path, rows, [(1, "an item")])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        result_df = stage(
            spark, create_dataframe(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)
        )
        assert sorted(map(tuple, result_df.collect())) == rows


def test_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
