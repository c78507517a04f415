import random

import numpy as np
import pytest

from flowwarden.llm import queries
from flowwarden.llm.decontamination import find_leaks
from flowwarden.llm.edit_search import EditSearch, ItemIndex, infix_distance
from flowwarden.sources.tables import create_dataframe, read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_edit_distance(item, text):
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for prefix_length, character in enumerate(item, 1):
        delete_or_replace_costs = np.minimum(
            costs[1:] + 1, costs[:-1] + (code_points != ord(character))
        )
        costs = (
            np.minimum.accumulate(
                np.append(prefix_length, delete_or_replace_costs) - positions
            )
            + positions
        )
    return costs.min()


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", f"#{text[pos]}"]) + text[pos + 1 :]
    return text


def test_bit_parallel_distance_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        item, text = (
            "".join(rng.choices("abé", k=rng.randint(1, max_length)))
            for max_length in (70, 90)
        )
        assert infix_distance(item, text) == brute_force_edit_distance(item, text)


@pytest.mark.parametrize("words", [2, 12, 45, 150])
def test_meets_target_recall_with_max_allowed_edits(words):
    rng, search = random.Random(words), EditSearch()
    items = [generate_text(rng, words) for _ in range(20)]
    expected_pairs = [(text_idx, text_idx % 20) for text_idx in range(400)]
    texts = [
        generate_text(rng, text_idx % 4)
        + apply_random_edits(rng, items[item_idx], len(items[item_idx]) // 10)
        + generate_text(rng, text_idx % 3)
        for text_idx, item_idx in expected_pairs
    ]
    distances = {
        match[:2]: match[2] for match in ItemIndex(items, search).matches(texts)
    }
    assert len(distances.keys() & expected_pairs) >= search.target_recall * len(
        expected_pairs
    )
    for text_idx, item_idx in rng.sample(sorted(distances), 40):
        assert (
            distances[text_idx, item_idx]
            == brute_force_edit_distance(items[item_idx], texts[text_idx])
            <= len(items[item_idx]) // 10
        )


def test_matches_repetitive_and_very_long_items():
    rng = random.Random(3)
    long_item = generate_text(rng, 3000)
    index = ItemIndex(["la " * 60, "a", long_item], EditSearch())
    texts = ["la " * 30_000, long_item[:9000].replace("a", "b") + long_item[9000:]]
    expected = [(0, 0, 0), (0, 1, 0), (1, 1, 0), (1, 2, long_item[:9000].count("a"))]
    assert list(index.matches(texts)) == expected


@pytest.mark.parametrize("index_chars", [2_000_000, 400])
def test_handles_edge_case_documents_and_items(spark, index_chars):
    rng = random.Random(2)
    item = generate_text(rng, 30)[:199] + "x"
    greek_item = generate_text(rng, 20, "el")
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, greek_item),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]

    def corrupt_item(num_edits):
        positions = range(4, 9 * num_edits, 9)
        return "".join("#" if i in positions else char for i, char in enumerate(item))

    cases = [
        *(
            (text, [])
            for text in (
                None,
                "",
                generate_text(rng, 500),
                corrupt_item(21),
                item[:100],
                item[100:],
            )
        ),
        (item, [(None, 0), (1, 0)]),
        (item[15:], [(None, 15), (1, 15)]),
        (
            f"{greek_item.upper().replace(' ', chr(10) * 2)} {corrupt_item(20)}",
            [(None, 20), (1, 20), (2, 0)],
        ),
        (f"{generate_text(rng, 40_000)[:131_000]}{greek_item} end", [(2, 0)]),
    ]
    rows = [(i or None, text) for i, (text, _) in enumerate(cases)] * 2
    benchmark = create_dataframe(spark, items, ITEMS_SCHEMA)
    actual = find_leaks(
        documents(spark, rows), benchmark, index_chars=index_chars
    ).collect()
    expected = [(i or None, leaks) for i, (_, leaks) in enumerate(cases)] * 2
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.leaks))) for row in actual], expected
    )
    assert {row[name] for row in actual for name in CONFLICTING_COLUMNS} == {"extra"}


def test_handles_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), create_dataframe(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [(1, "a")]), create_dataframe(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .leaks
        == []
    )


def test_finds_leaks_in_sample_documents(spark, sample_dir):
    def read_normalised_texts(table_name):
        rows = collect_rows(read_table(spark, sample_dir, table_name))
        return {row[0]: " ".join(row[1].casefold().split()) for row in rows}

    texts = read_normalised_texts("documents")
    items = read_normalised_texts("benchmark")
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(actual) == len(texts) and any(row.contaminated for row in actual)
    for row in actual:
        text = texts[row.doc_id]
        assert {item_id for item_id, item in items.items() if item in text} <= set(
            row.item_ids
        )
        assert row.edit_distances == [
            brute_force_edit_distance(items[item_id], text) for item_id in row.item_ids
        ]
