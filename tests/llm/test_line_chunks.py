import random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flowwarden.llm import queries
from flowwarden.llm.line_chunks import remove_repeated_chunks
from flowwarden.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, lines

SEED = 42


def split_into_chunks(text):
    text_lines, rolling_hashes = text.split("\n"), []
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), SEED) for line in text_lines]
    for i in range(len(text_lines)):
        window_hash = SEED
        for line_hash in reversed(line_hashes[max(i - 1, 0) : i + 1]):
            window_hash = xxhash.xxh64_intdigest(
                line_hash.to_bytes(8, "little"), window_hash
            )
        rolling_hashes.append(window_hash ^ 1 << 63)
    candidates = range(1, len(text_lines) - 2)
    boundaries = [
        i + 1
        for i in candidates
        if rolling_hashes[i] < min(rolling_hashes[i - 1], rolling_hashes[i + 1])
    ]
    return [
        tuple(text_lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, None], strict=True)
    ]


def brute_force(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        retained_lines = []
        for chunk in split_into_chunks(text or ""):
            if chunk not in seen or sum(bool(line.strip()) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        results[doc_id] = text and "\n".join(retained_lines), (text or "").count(
            "\n"
        ) + 1 - len(retained_lines)
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def test_edge_case_documents_match_brute_force(spark):
    rng = random.Random(1)
    shared_lines = lines(rng, 30)
    long_doc_lines = lines(rng, 30_000)
    texts = [
        None,
        "",
        "",
        "\n" * 9,
        "\n" * 9,
        "one",
        "one",
        "a\n \n",
        "a\n \n",
        "a\nb",
        "a\nb",
    ]
    texts += [
        "a\r\nb",
        "A\nb",
        "same\n" * 50,
        "\n".join(long_doc_lines + long_doc_lines[100:200]),
    ]
    texts += [
        "\n".join(lines(rng, offset) + shared_lines + lines(rng, 2))
        for offset in range(8)
    ]
    rows = list(enumerate(texts))
    rows += rows[9:11]
    result = remove_repeated_chunks(documents(spark, rows)).collect()
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_removed_lines) for row in result],
        brute_force(rows),
    )
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"extra"}

    # Repeats of the shared lines are removed at any offset, except for a few lines at either end.
    removed_counts = [row.n_removed_lines for row in sorted(result)[-8:]]
    assert removed_counts[0] == 0 and all(
        20 <= count <= 30 for count in removed_counts[1:]
    )


def test_null_ids_sort_first_and_texts_sharing_an_id_are_not_merged(spark):
    rows = [(None, "a\nb"), (1, "a\nb"), (1, "c\nd")]
    result_df = remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(result_df, [(None, "a\nb"), (1, ""), (1, "c\nd")])


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: lit(0))
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    result_df = remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(result_df, [(1, "a\nb"), (2, "c\nd"), (3, "")])


def test_empty_table(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        remove_repeated_chunks(documents(spark, []), radius=0)


def test_sample_documents(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(queries.deduplicated_lines(spark, sample_dir), brute_force(rows))
