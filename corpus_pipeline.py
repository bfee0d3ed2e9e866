"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of `docs`, with the same columns;
the last one returns the places of all token pieces. Between stages the result is written and read
again, so a lost executor costs one stage's partition rather than the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collision_analytics.llm import decontamination, language, line_chunks, near_duplicates
from collision_analytics.llm.queries import pack_tokens, table
from collision_analytics.workspace import run_dir

LEAST_CERTAIN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents without letters and those whose language is anybody's guess."""
    found = language.identify(docs, language.fit(docs))
    sure = (F.col("lang_pred") != language.NO_LANGUAGE) & (F.col("score") >= LEAST_CERTAIN)
    return found.where(sure).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; `n_chars` follows the new text.

    Documents of which nothing is left go.
    """
    left = line_chunks.remove_repeated_chunks(docs)
    shorter = left.where((F.col("removed_lines") == 0) | (F.trim("text") != "")).select(docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    others = near_duplicates.near_duplicates(docs).where(~F.col("kept"))
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that hold ten words in a row of a test item."""
    found = decontamination.find_matches(docs, table(spark, tables_dir, "benchmark"))
    return found.where(F.col("n_hit") == 0).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places all token pieces in training sequences."""
    return pack_tokens(docs)


STAGES = [
    ("language", known_language),
    ("repeated passages", without_repeated_passages),
    ("near-duplicates", without_near_duplicates),
    ("test items", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, folder = table(spark, tables_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
