"""Main text extraction from web pages, classifying blocks with a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from flowwarden.llm.arrays import text_slices
from flowwarden.llm.block_features import (
    FEATURE_BITS,
    FEATURES,
    LANDMARK_MASK,
    extract_block_features,
)
from flowwarden.llm.crf import LinearChainCRF, ChainBatch, fit_crf
from flowwarden.llm.exchange import flat_map, checkpoint_and_cleanup
from flowwarden.llm.html_blocks import parse_page

_FEATURE_BYTES = (len(FEATURES) + 7) // 8
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class MainTextExtractor:
    model: LinearChainCRF

    def main_text(self, html: Column | str) -> Column:
        """Extract article blocks from a full page of any length, one per line in page order.

        Null pages, empty pages and pages without an article produce an empty string. Blocks that
        are equally likely to be boilerplate or content are dropped. Requires no shuffle.
        """

        @arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            batches = (
                pages[batch_slice].to_pylist()
                for batch_slice in text_slices(pages, _SLICE_BYTES)
            )
            return pa.concat_arrays(
                [pa.array(self.extract(batch), pa.string()) for batch in batches]
            )

        return extract(make_valid_utf8(html))

    def extract(self, pages: Sequence[str | None]) -> list[str]:
        texts, features = zip(*map(_blocks, pages), strict=True)
        chains = _build_chain_batch(
            [_pack_features(page_features) for page_features in features]
        )
        labels = np.split(self.model.viterbi(chains), np.cumsum(chains.lengths)[:-1])
        return ["\n".join(compress(*page)) for page in zip(texts, labels, strict=True)]


def extract_pages(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Fit an extractor on labelled pages and apply it to every row of ``pages``.

    Returns ``page_id``, ``url``, ``text`` and its length ``n_chars``. IDs and URLs pass through
    unchanged, including nulls and duplicates. Other columns are ignored. Empty input produces empty
    output.
    """
    text = fit_extractor(labelled_pages).main_text("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_blocks: int = 300
) -> MainTextExtractor:
    """Fit an extractor on pages (``html``) labelled with their main ``text``, one block per line.

    Training uses a sample of at most ``max_pages`` distinct pages, excluding those with more than
    ``max_blocks`` blocks. Rows with a null ``html`` or ``text`` are skipped, and other columns are
    ignored. A model fitted on no pages extracts nothing.
    """

    def align_labels(page: dict) -> Iterator[tuple]:
        texts, features = _blocks(page["html"])
        if len(texts) <= max_blocks:
            labels = np.zeros(len(texts), np.uint8)
            matcher = SequenceMatcher(
                None, texts, page["text"].split("\n"), autojunk=False
            )
            for start, _, size in matcher.get_matching_blocks():
                labels[start : start + size] = 1
            yield _pack_features(features), labels.tobytes()

    sample = _sample(labelled_pages.select("html", "text"), max_pages)
    pages = sorted(
        flat_map(sample, align_labels, "features binary, labels binary").collect()
    )
    labels = np.frombuffer(b"".join(page.labels for page in pages), np.uint8)
    return MainTextExtractor(
        fit_crf(_build_chain_batch([page.features for page in pages]), labels)
    )


def label_by_markup(pages: DataFrame, max_pages: int = 500) -> DataFrame:
    """Build training rows from sampled pages that have ``<article>`` or ``<main>`` markup."""

    def label_page(page: dict) -> Iterator[tuple]:
        content_blocks = [
            text
            for text, bits in zip(*_blocks(page["html"]), strict=True)
            if bits & LANDMARK_MASK
            and bits & FEATURE_BITS["in_story"]
            and not bits & FEATURE_BITS["furniture"]
        ]
        if content_blocks:
            yield page["html"], "\n".join(content_blocks)

    sample = _sample(pages.select("html"), max_pages)
    return checkpoint_and_cleanup(
        flat_map(sample, label_page, "html string, text string")
    )


def _sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` distinct rows without nulls."""
    hash_bucket = pmod(xxhash64("html"), lit(df.count() // (2 * max_rows) + 1))
    candidates = df.dropna().filter(hash_bucket == 0).distinct()
    sample = candidates.orderBy(xxhash64(*df.columns)).limit(max_rows)
    return sample.select(*(make_valid_utf8(name).alias(name) for name in df.columns))


def _blocks(html: str | None) -> tuple[list[str], list[int]]:
    elements, blocks = parse_page(html or "")
    return [block.text for block in blocks], extract_block_features(elements, blocks)


def _pack_features(features: list[int]) -> bytes:
    return b"".join(bits.to_bytes(_FEATURE_BYTES, "little") for bits in features)


def _build_chain_batch(packed_pages: list[bytes]) -> ChainBatch:
    packed = np.frombuffer(b"".join(packed_pages), np.uint8).reshape(-1, _FEATURE_BYTES)
    features = np.unpackbits(packed, axis=1, count=len(FEATURES), bitorder="little")
    lengths = np.array([len(page) // _FEATURE_BYTES for page in packed_pages], int)
    return ChainBatch(features, features[:, FEATURES.index("beside_previous")], lengths)
