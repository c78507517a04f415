import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from flowwarden.llm import difference_cover, exchange, queries, repeats
from flowwarden.llm.arrays import pack, unpack_all
from flowwarden.llm.difference_cover import BlockedText, find_repeated_prefixes
from flowwarden.llm.repeats import remove_repeated_substrings
from flowwarden.session import setting
from flowwarden.sources.tables import create_dataframe, read_table
from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.llm.corpus import documents, generate_text


def brute_force(rows, window):
    """Return each document's size, removed spans and retained bytes, using a set of all windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return results


def assert_equals_brute_force(result, rows, window):
    expected = brute_force(rows, window)
    actual = [
        (row[0], row[1], list(map(tuple, row.removed)), row.kept) for row in result
    ]
    assert sorted(actual) == sorted((doc_id, *expected[doc_id]) for doc_id, _ in rows)


def test_edge_case_documents_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    greek_text = generate_text(rng, 40, "el")
    long_text = generate_text(rng, 12_000)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "x" * 99,
            "x" * 99,
            "y" * 100,
            "y" * 100,
            "z" * 101,
        ),
        *(
            "ab" * 40_000,
            "\0" * 300,
            long_text + long_text[29_950:30_060],
            long_text[59_990:60_200],
        ),
        *(
            passage,
            passage,
            f"1{passage[:99]}1",
            f"2{passage[5:105]}2",
            f"{passage}|{passage}",
        ),
        *(f"α{greek_text}", f"ϱ{greek_text}", passage[:50], passage[50:150] + "!"),
        *(
            f"{generate_text(rng, 9)} {passage[100:]} {generate_text(rng, 3)}"
            for _ in range(40)
        ),
    ]
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    rows += rows[13:16]
    result = remove_repeated_substrings(
        documents(spark, [*rows, (None, passage)]), block_bytes=9000
    ).collect()
    assert_equals_brute_force(
        [row for row in result if row.doc_id is not None], rows, 100
    )
    assert [row.kept for row in result if row.doc_id is None] == [passage.encode()]


@pytest.mark.usefixtures("like_a_cluster")
def test_sharding_and_small_blocks_do_not_change_results(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(200)))) for i in range(40)]
    result_df = remove_repeated_substrings(
        documents(spark, rows), 13, block_bytes=300, windows_per_sort=2500
    )
    assert_equals_brute_force(result_df.collect(), rows, 13)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, generate_text(random.Random(3), 50))]]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert_equals_brute_force(
        remove_repeated_substrings(documents(spark, rows)).collect(), rows, 100
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_joins_blocks_with_replies_without_extra_shuffle(spark, monkeypatch):
    plans, original_flat_map = [], exchange.flat_map

    def flat_map_spy(df, *args):
        if "replies" in df.columns:
            plans.append(get_query_plan(df))
        return original_flat_map(df, *args)

    for module in (difference_cover, exchange, repeats):
        monkeypatch.setattr(module, "flat_map", flat_map_spy)
    passage = generate_text(random.Random(5), 40)
    rows = [(0, None), (1, ""), *((i, f"{i}{passage[i:]}") for i in (2, 3, 3, 4))]
    assert_equals_brute_force(
        remove_repeated_substrings(documents(spark, rows)).collect(), rows, 100
    )
    assert plans and not any("Exchange" in plan for plan in plans)


def test_unique_prefixes_and_suffixes_are_pruned_before_sort(spark, monkeypatch):
    sort_inputs, original_blocks = [], repeats._blocks

    def blocks_spy(passages_df, *args):
        sort_inputs.extend(row.data for row in passages_df.collect())
        return original_blocks(passages_df, *args)

    monkeypatch.setattr(repeats, "_blocks", blocks_spy)
    rng = random.Random(6)
    long_passage = generate_text(rng, 40)[:130]
    short_passage = generate_text(rng, 40)[:99]
    rows = [
        (i, f"{generate_text(rng, 20)}{i}{passage}{i}{generate_text(rng, 20)}")
        for i, passage in enumerate([long_passage, short_passage] * 3)
    ]
    assert_equals_brute_force(
        remove_repeated_substrings(documents(spark, rows)).collect(), rows, 100
    )
    assert sort_inputs and all(data in long_passage.encode() for data in sort_inputs)


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_all_repeats_in_edge_case_rows_when_keys_span_batches(spark):
    rng = random.Random(7)
    rows = [(i, generate_text(rng, 12)) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "ab" * 50), *rows[:3]]
    duplicate_id_rows = [(70, "A0123456789B"), (70, "C0123456789D")]
    docs_df = documents(spark, [*rows, *duplicate_id_rows, (None, rows[0][1])])
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        result_df = remove_repeated_substrings(docs_df, 9)
    assert_equals_brute_force(result_df.filter("doc_id < 70").collect(), rows, 9)
    assert [row.kept for row in result_df.filter("doc_id IS NULL").collect()] == [
        rows[0][1].encode()
    ]

    hashed_df = docs_df.filter("doc_id = 70").selectExpr("xxhash64(text)", "text")
    first, second = (text.encode() for _, text in sorted(hashed_df.collect()))
    retained_bytes = {row.kept for row in result_df.filter("doc_id = 70").collect()}
    assert retained_bytes == {first, second[:1] + second[-1:]}


def test_deep_recursion_distinguishes_prefixes_differing_by_one_symbol(spark):
    depth, rng = 120, np.random.default_rng(4)
    blocks = np.tile(rng.integers(250, 256, 7, np.uint8), (4, 100))
    blocks[rng.integers(4, size=14), rng.integers(700, size=14)] = 0
    starts = np.arange(700 - depth + 1, dtype=np.int32)
    rows = [
        (block_id, symbols.tobytes(), pack(starts))
        for block_id, symbols in enumerate(blocks)
    ]
    text = BlockedText(
        create_dataframe(spark, rows, "block long, symbols binary, starts binary"), 1
    )

    positions = [(block_id, start) for block_id in range(4) for start in starts]
    first_occurrences = {
        blocks[b, i : i + depth].tobytes(): (b, i) for b, i in reversed(positions)
    }
    actual = [
        (block_id, start)
        for block_id, replies in find_repeated_prefixes(
            text, depth, range_keys=100
        ).collect()
        for start in unpack_all(replies, np.int32)
    ]
    assert sorted(actual) == sorted(set(positions) - set(first_occurrences.values()))


def test_sample_documents(spark, sample_dir):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force(rows, 100).items()
    ]
    assert_rows_equal(queries.deduplicated_substrings(spark, sample_dir), expected)
