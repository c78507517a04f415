"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns, regardless of column names. Texts are never truncated, ties are broken by the smallest id,
and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, sha2, size, struct, when

from flowwarden.llm.decontamination import find_leaks
from flowwarden.llm.language import fit_language_model
from flowwarden.llm.line_chunks import remove_repeated_chunks
from flowwarden.llm.minhash import find_near_duplicates
from flowwarden.llm.packing import pack_texts
from flowwarden.sources.storage import create_scratch_folder
from flowwarden.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.65


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and keep the documents it identifies confidently.

    Drops texts that are null, empty, contain no letters or match no known language. Rows with a
    null ``lang`` are scored like any other, but if every ``lang`` is null the result is empty.
    Duplicate rows are either all kept or all dropped.
    """
    prediction = fit_language_model(docs).predict("text")
    return docs.filter(prediction.score * prediction.familiarity >= MIN_LANGUAGE_SCORE)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` and drop documents that become blank.

    Rows with no removed lines, including null and empty texts, pass through unchanged.
    """
    deduped_df = remove_repeated_chunks(_wrap_rows(docs))
    changed = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", when(changed, length("text")).otherwise(row.n_chars))
    return (
        deduped_df.filter(~changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Texts with no words are never treated as near-duplicates. Rows with a null id are dropped.
    """
    retained_ids_df = find_near_duplicates(docs).filter("kept").select("doc_id")
    first_row = min_by(struct("*"), struct(sha2("text", 256))).alias("row")
    return (
        docs.join(retained_ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an item from the ``benchmark`` table. Null and empty texts are kept."""
    checked_df = find_leaks(_wrap_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return checked_df.filter(size("leaks") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document segment a position in a training sequence, skipping empty texts."""
    return pack_texts(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result as Parquet.

    Each stage writes to ``<output_dir>/<stage name>``, which must not already exist. By default,
    results go to the shared scratch space and are retained until the application exits.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the full input in ``row`` to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
