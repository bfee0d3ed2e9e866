"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collision_analytics.llm import (
    decontamination,
    language,
    license_scan,
    line_chunks,
    near_duplicates,
    nearest,
    packing,
    quality,
    sentence_pieces,
    tokens,
    url_rules,
    warc,
)
from collision_analytics.workspace import run_dir, shared_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SITE_RULES = (
    url_rules.Rule("net/"),
    url_rules.Rule("example.net/en/", allow=True),
    url_rules.Rule("example.com/de/"),
    url_rules.Rule("org/fr/", allow=True),
)


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence_piece_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the folder's tables, in a session ready for this package's jobs."""
    shared_dir(spark)
    # Python workers find this package where the driver does, unless told otherwise.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(key: str) -> Column:
    """A fixed quarter of all documents, which no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a document is of good quality, learned from the labelled ones."""
    statistics = quality.text_statistics(table(spark, tables_dir, "documents")).checkpoint()
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    trees = quality.fit(statistics.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return quality.score(statistics, trees).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from those whose language is known."""
    documents = table(spark, tables_dir, "documents")
    model = language.fit(documents.where(~held_out("doc_id")))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def documents_without_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of several lines that an earlier one has."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(documents)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, of which one is kept."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules, or else the patterns of unwanted paths, allow or block each page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, (*SITE_RULES, *url_rules.UNWANTED_PATHS)).drop("url")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    return pack_tokens(table(spark, tables_dir, "documents"))


def pack_tokens(documents: DataFrame) -> DataFrame:
    """Token pieces of all documents with their checksums and their places in training sequences."""
    pieces = tokens.token_pieces(documents, tokenizer_file(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(summed.checkpoint(), SEQUENCE_TOKENS)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and reworded notices in each document."""
    found = license_scan.scan(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("labels", ",").alias("base_labels"),
        F.array_join("all_labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands word for word in test items, and in which."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item"]))))
    found = decontamination.find_matches(documents, table(spark, tables_dir, "benchmark")).withColumn("items", items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to packaged web archives and read back, repeated payloads as references."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    folder = run_dir(spark, "warc")
    packages = warc.write_packages(warc.mark_revisits(pages), folder)
    payload = F.col("payload")
    return warc.read_packages(packages, folder).select(
        "page_id",
        F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    ids = sentence_pieces.encode(table(spark, tables_dir, "documents"), sentence_piece_file())
    return sentence_pieces.decode(ids, sentence_piece_file()).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "agrees",
    )
