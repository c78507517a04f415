"""Predefined corpus queries. Each takes a SparkSession and a directory with these Parquet tables:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``benchmark``: ``item_id``, ``text``
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1) for a subset of the documents
- ``embeddings``: ``vec_id``, ``embedding``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size
from flowwarden.llm.cross_entropy import cross_entropy_difference
from flowwarden.llm.decontamination import find_leaks
from flowwarden.llm.embeddings import near_duplicate_vectors
from flowwarden.llm.language import fit_language_model
from flowwarden.llm.line_chunks import remove_repeated_chunks
from flowwarden.llm.minhash import find_near_duplicates
from flowwarden.llm.packing import pack_texts
from flowwarden.llm.repeats import remove_repeated_substrings
from flowwarden.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's bin and offset."""
    return pack_texts(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more.

    Returns each document's removal statistics and a SHA-256 digest of its remaining text.
    """
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing an edit distance of up to 10%."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "leaks.item_id AS item_ids",
        "leaks.distance AS edit_distances",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training.

    The split is based on a checksum of the ID, so rows with a null ID are never held out.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_language_model(docs.filter(~is_held_out)).predict("text")
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("best")
    )
    return scored_docs.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score", "best.familiarity"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against those labelled good and non-toxic."""
    high_quality_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), high_quality_labels
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster at a cosine similarity of 0.9."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
