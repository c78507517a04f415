import random
from itertools import groupby

import tiktoken

from flowwarden.llm.packing import best_fit, pack_documents, pack_texts
from flowwarden.llm.vocabularies import ENGLISH_VOCABULARY, SPLIT_PATTERN, read_ranks
from flowwarden.sources.tables import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

DOC_SIZES_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def assert_valid_bins(pieces, capacity):
    packed_pieces = sorted(
        (row for row in pieces if row.n_tokens), key=lambda row: row[-2:]
    )
    for _, bin_pieces in groupby(packed_pieces, lambda row: row.bin_id):
        used_tokens, conflict_keys = 0, []
        for piece in bin_pieces:
            assert piece.bin_offset == used_tokens
            used_tokens += piece.n_tokens
            conflict_keys += [
                key for key in (piece.source, piece.cluster) if key is not None
            ]
        assert used_tokens <= capacity
        assert len(conflict_keys) == len(set(conflict_keys))


def test_best_fit_assigns_each_piece_to_fullest_compatible_bin():
    rng, bins, expected = random.Random(1), [], []
    pieces = [
        (rng.randint(1, 50), rng.randrange(5), rng.randrange(5, 90)) for _ in range(600)
    ]
    for size, *conflict_keys in pieces:
        candidate_bins = [
            (-sum(piece[0] for piece in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if sum(piece[0] for piece in bin_pieces) + size <= 50
            and not any(set(conflict_keys) & set(piece[1:]) for piece in bin_pieces)
        ]
        negated_offset, bin_id = min(candidate_bins, default=(0, len(bins)))
        bins += [[]] if bin_id == len(bins) else []
        bins[bin_id].append((size, *conflict_keys))
        expected.append((bin_id, -negated_offset))
    sizes, *conflict_keys = zip(*pieces, strict=True)
    assert (
        list(
            best_fit(sizes, *([1 << key for key in keys] for keys in conflict_keys), 50)
        )
        == expected
    )


def test_skewed_corpus_is_fully_packed_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (
            i,
            rng.randint(1, 160),
            f"s{rng.choice([0, i % 20, i % 20])}",
            rng.choice([0, i, i]),
        )
        for i in range(1500)
    ]
    rows += [
        (None, 7, None, None),
        (-1, None, "s0", 0),
        (-2, 0, None, 1),
        (-3, 10_000, "s0", 0),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows + rows[:50], DOC_SIZES_SCHEMA)
    )
    pieces = pack_documents(docs_df, 100, shard_pieces=500).collect()

    assert_valid_bins(pieces, 100)
    expected = [
        (doc_id, start, min((n_tokens or 0) - start, 100))
        for doc_id, n_tokens, *_ in rows
        for start in range(0, n_tokens or 1, 100)
    ]
    assert_rows_equal(
        [(row.doc_id, row.token_start, row.n_tokens) for row in pieces], expected
    )
    assert {row.doc_id for row in pieces if row.bin_id is None} == {-1, -2}
    assert sum(row.n_tokens for row in pieces) > 0.93 * 100 * len(
        {row.bin_id for row in pieces}
    )
    assert_rows_equal(
        pack_documents(docs_df.repartition(5), 100, shard_pieces=500), pieces
    )


def test_pack_texts_counts_tokens_and_puts_duplicates_in_separate_bins(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "same",
        "same",
        "<|endoftext|> 😀\n\n",
        generate_text(rng, 9000, "el"),
    ]
    rows = [
        (i, text, None) for i, text in enumerate([*texts, "x" + " " * 1_500_000 + "x"])
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string, source string")
    )
    pieces = pack_texts(docs_df).collect()

    assert_valid_bins(pieces, 2048)
    ranks = read_ranks(ENGLISH_VOCABULARY)
    tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        len(tokenizer.encode_ordinary(text)) + 1 if text else 0 for text in texts
    ]
    token_counts = [
        sum(row.n_tokens for row in pieces if row.doc_id == i) for i in range(len(rows))
    ]
    assert token_counts == [*expected, 1_500_002]


def test_empty_table(spark):
    assert pack_documents(create_dataframe(spark, [], DOC_SIZES_SCHEMA)).collect() == []
