import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm import minhash, queries
from flowwarden.llm.components import connected_components, union_components
from flowwarden.llm.minhash import MinHash, find_near_duplicates
from flowwarden.sources.tables import create_dataframe, read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, find_connected_components, generate_text


def brute_force(rows):
    shingles, inverted_index = {}, {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + 5]) for i in starts}
        for shingle in shingles[doc_id]:
            inverted_index.setdefault(shingle, set()).add(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    ]


def edge_case_rows():
    rng = random.Random(1)
    words = generate_text(rng, 400).split()
    base_words = generate_text(rng, 80).split()
    long_text = generate_text(rng, 70_000)
    at_threshold = [f"e{i}" for i in range(104)]
    below_threshold = [f"b{i}" for i in range(104)]

    def replace_words(positions):
        return " ".join(
            generate_text(rng, 1) if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "One two",
            "one\x0b TWO ",
            "one two three",
            "É a",
            "é a",
        ),
        *(
            "a\xa0b",
            "a b",
            "x " * 50,
            "x " * 5,
            "x " * 4,
            "a\0",
            "a",
            long_text,
            long_text + " more",
        ),
        *map(
            " ".join,
            [at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]],
        ),
        *(" ".join(words[i : i + 104]) for i in range(0, 290, 12)),
        *(replace_words(rng.sample(range(80), rng.randint(0, 4))) for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return rows + rows[::9]


def test_edge_case_documents_match_brute_force(spark):
    rows = edge_case_rows()
    assert_rows_equal(
        find_near_duplicates(documents(spark, [*rows, (None, "one two")])),
        brute_force(rows),
    )


def test_small_tiles_find_all_near_duplicates_without_leader_pass(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_LEADERS_TRIED", 0)
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 5000]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), tile_texts=7), brute_force(rows)
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        queries.near_duplicate_documents(spark, sample_dir), brute_force(rows)
    )


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(chunks=8, chunk_length=7, chunk_errors=2)]
)
def test_signatures_within_max_distance_share_key_despite_evenly_spread_mismatches(
    scheme,
):
    rng = np.random.default_rng(0)
    positions = rng.permuted(
        np.arange(scheme.length).reshape(scheme.chunks, -1), axis=1
    ).T.ravel()
    signatures = np.tile(
        rng.integers(1000, size=scheme.length, dtype=np.uint16), (3, 1)
    )
    signatures[1, positions[: scheme.max_distance]] += 1
    signatures[2, positions[: scheme.max_distance + 1]] += 1
    original_keys, in_range_keys, out_of_range_keys = scheme.keys(signatures)
    assert (
        (original_keys == in_range_keys).sum(),
        (original_keys == out_of_range_keys).sum(),
    ) == (1, 0)


def test_signature_distances_follow_binomial_distribution():
    scheme, texts = MinHash(), []
    for pair_id in range(1000):
        words = [f"w{pair_id}.{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[:79])]
    signatures = scheme.sign(pa.array(texts))[1]
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(scheme.length / 4, rel=0.02)
    assert distances.var() == pytest.approx(scheme.length * 3 / 16, rel=0.15)
    assert 1 - scheme.recall(0.75) < 1 / 8000


def test_connected_components_of_shuffled_chain(spark):
    ids = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(ids[:29], ids[1:30], strict=True),
        (ids[30], ids[31]),
        (ids[32], ids[32]),
    ]
    expected = find_connected_components(ids, edges)
    result_df = connected_components(
        create_dataframe(spark, edges * 2, "node long, parent long")
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )
    assert (
        dict(enumerate(union_components(np.arange(40), *np.array(edges).T))) == expected
    )
