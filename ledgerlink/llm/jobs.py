"""The corpus operators applied to whole tables with production settings.

Every job takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import byte_pairs, decontaminate, passages, personal_data, pieces, quality, secrets, simhash, toxicity, url_filter
from ledgerlink.llm.marks import amount, listed

# Verdicts for hosts, their subdomains and paths below; the longest fitting rule counts.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from ``labels``."""
    return quality.document_quality(read(spark, tables, "documents"), read(spark, tables, "labels"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels``."""
    return toxicity.document_toxicity(read(spark, tables, "documents"), read(spark, tables, "labels"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document: shingles of three words, at most three differing bits."""
    return simhash.near_duplicates(read(spark, tables, "documents"), shingle_words=3, max_distance=3)


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document holds too, at least 80% alike."""
    return passages.repeated_passages(read(spark, tables, "documents"))


def _digest(marks: Column) -> Column:
    return F.sha2(listed(marks), 256)


def personal_data_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: how much the rules find per kind, a digest of that, and all marks."""
    found = personal_data.find_personal_data(read(spark, tables, "documents"))
    return found.select("doc_id", *(amount(F.col("known"), k).alias(f"n_{k}") for k in personal_data.KINDS),
                        _digest(F.col("known")).alias("base_sha256"), listed(F.col("marks")).alias("spans"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to allow or block the address of every page."""
    return url_filter.judge_urls(read(spark, tables, "pages"), URL_RULES)


def secret_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: how much the rules find per kind, a digest of that, and all marks."""
    docs = read(spark, tables, "documents")
    found = secrets.find_secrets(docs, secrets.fit_tagger(docs))
    return found.select("doc_id", *(amount(F.col("known"), k).alias(f"n_{k}") for k in secrets.KINDS),
                        _digest(F.col("known")).alias("base_sha256"), listed(F.col("marks")).alias("spans"))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as ids of SentencePiece pieces, and whether decoding gives it back."""
    return pieces.encode(read(spark, tables, "documents"), pieces.load_vocabulary())


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edit distance."""
    return decontaminate.benchmark_matches(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def byte_pair_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document through byte-level BPE and back: how many tokens it has, and digests of their ids and of the decoded text."""
    vocabulary = byte_pairs.load_vocabulary()
    coded = byte_pairs.decode(byte_pairs.encode(read(spark, tables, "documents"), vocabulary), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
