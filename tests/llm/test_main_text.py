"""Tests for main text extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from flowwarden.llm.crf import LinearChainCRF, ChainBatch, fit_crf
from flowwarden.llm.html_blocks import parse_page
from flowwarden.llm.main_text import extract_pages, label_by_markup
from flowwarden.sources.tables import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import lines, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "html string, text string"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a <b>b</b>c\n d<p><b>e<br><p>f", ["a bc d", "e", "f"]),
        ("a<br>b<br> <br>c<hr>d<div>e</div>f", ["a b", "c", "d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&nbsp;&#x1F600; 1 < 2", ["<p> &amp; é 😀 1 < 2"]),
        ('<title>t</title><script>"</p>"</SCRIPT >a<!-- <p>b -->c<style>d', ["ac"]),
        ("<p title='>' x=it's>a</p></div></p>b<a href=", ["a", "b"]),
        (
            'a<span hidden>b</span>c<div style="display: none"><p>d</div><svg/>e',
            ["ac", "e"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<b><p>a</b>b</p><select><option>c</select>", ["ab"]),
        ("&#" + "1" * 5000 + ";", ["�"]),
    ],
    ids=range(9),
)
def test_parses_html_into_text_blocks(html, expected):
    assert [block.text for block in parse_page(html)[1]] == expected


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    chains = ChainBatch(
        rng.integers(2, size=(12, 4)), rng.integers(2, size=12), np.array([5, 0, 1, 6])
    )
    model = LinearChainCRF(rng.normal(size=4), rng.normal(size=(2, 2, 2)))
    labellings = np.array(list(product([0, 1], repeat=12)))
    non_start_indexes = np.setdiff1d(np.arange(12), [0, 5, 6])
    transitions = (
        chains.joined[non_start_indexes],
        labellings[:, non_start_indexes - 1],
        labellings[:, non_start_indexes],
    )
    scores = labellings @ chains.features @ model.emission + model.transition[
        transitions
    ].sum(axis=1)
    probs = np.exp(scores) / np.exp(scores).sum()
    expected_counts = np.zeros((2, 2, 2))
    np.add.at(expected_counts, transitions, probs[:, None])

    assert model.viterbi(chains).tolist() == labellings[scores.argmax()].tolist()
    assert model.marginals(chains)[0] == pytest.approx(probs @ labellings)
    assert model.marginals(chains)[1] == pytest.approx(expected_counts)
    assert model.marginals(chains)[2] == pytest.approx(np.logaddexp.reduce(scores))


def test_transitions_propagate_labels_to_items_without_features():
    features = np.array([[1, 0], [0, 0], [0, 0], [0, 1], [0, 0], [0, 0]] * 10)
    chains = ChainBatch(features, np.ones(60, int), np.full(20, 3))
    labels = [1, 1, 1, 0, 0, 0] * 10
    assert fit_crf(chains, np.array(labels)).viterbi(chains).tolist() == labels


def make_page(rng, num_paragraphs, container_tag="article"):
    title, *body = lines(rng, num_paragraphs + 1)
    html = (
        f"<nav><a href=/>{generate_text(rng, 2)}</a></nav><div class=cookie-bar>{generate_text(rng, 30)}</div>"
        f"<{container_tag}><h1>{title}</h1><p>{body[0]}<div class=ad>{generate_text(rng, 6)}</div>"
        f"{''.join(f'<p>{text}' for text in body[1:])}</{container_tag}>"
        f"<div id=comments><p>{generate_text(rng, 20)}</div><footer>{generate_text(rng, 5)}</footer>"
    )
    return html, "\n".join([title, *body])


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    rng = random.Random(2)
    article_pages = [(i, None, make_page(rng, rng.randint(1, 6))[0]) for i in range(30)]
    hand_labelled_pages = [
        make_page(rng, rng.randint(1, 6), "div") for _ in range(30)
    ] + [(None, "x"), ("x", None)]
    labelled_df = label_by_markup(create_dataframe(spark, article_pages, PAGES_SCHEMA))
    labelled_df = labelled_df.union(
        create_dataframe(spark, hand_labelled_pages, LABELLED_SCHEMA)
    )

    unseen_pages = [
        make_page(rng, size, tag) for size in (1, 4, 5000) for tag in ("article", "div")
    ]
    unseen_pages += [
        (None, ""),
        ("", ""),
        ("<div>" * 5000 + unseen_pages[0][0], unseen_pages[0][1]),
    ]
    rows = [
        (i or None, None, html, text) for i, (html, text) in enumerate(unseen_pages)
    ] * 2
    pages_df = create_dataframe(
        spark, [(*row[:3], "old") for row in rows], f"{PAGES_SCHEMA}, text string"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_rows_equal(
        extract_pages(with_conflicting_columns(pages_df), labelled_df), expected
    )


def test_empty_tables(spark):
    empty_df = create_dataframe(spark, [], PAGES_SCHEMA)
    assert extract_pages(empty_df, label_by_markup(empty_df)).collect() == []
    single_page_df = create_dataframe(spark, [(1, "u", "<p>a<p>b")], PAGES_SCHEMA)
    assert_rows_equal(
        extract_pages(single_page_df, create_dataframe(spark, [], LABELLED_SCHEMA)),
        [(1, "u", "", 0)],
    )
