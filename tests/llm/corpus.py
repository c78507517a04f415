"""Small test corpora. All words, documents and credentials in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from flowwarden.sources.tables import create_dataframe

SYLLABLES = {
    "en": "the and ing wh sh ly ou ea th er ight ow".split(),
    "de": "sch ein ung ü ß ich keit ge ver ä tz pf".split(),
    "el": "κα ται πο λη ος με ων δι σου νε".split(),
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "digest data start end span spans hash row node parent kept score count block tile length"
    " n_tokens n_shingles component_id vector codes shard cluster in_target first _key"
).split()


def generate_text(rng, num_words, lang="en"):
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def lines(rng, count, lang="en"):
    return [generate_text(rng, rng.randint(3, 9), lang) for _ in range(count)]


def with_conflicting_columns(df):
    extra_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.withColumns({name: lit("extra") for name in extra_columns})


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows in random order, with conflicting columns added."""
    rows = random.Random(0).sample(rows, len(rows))
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def find_connected_components(node_ids, edges):
    """Map each node to the minimum ID in its connected component using label propagation."""
    labels = {node_id: node_id for node_id in node_ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
