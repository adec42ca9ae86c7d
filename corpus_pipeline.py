"""From raw documents to token ids for training.

Toxic documents, near duplicates and documents with benchmark passages go, secrets
are masked, and what remains is encoded. Every stage but the last returns the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import decontaminate, pieces, secrets, simhash, toxicity
from ledgerlink.llm.jobs import read
from ledgerlink.session import bounded_broadcast, written

TOXIC_FROM = 0.3


ROW = "_row"


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a written row number, and the same rows with that number as their ``doc_id``.

    Ids can be missing or repeat; row numbers tell every row apart.
    """
    rows = written(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")
    return rows, rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose number is not among the ``doc_id`` of ``rejected``; the numbers are broadcast while they are few."""
    numbers = written(rejected.select(F.col("doc_id").alias(ROW)).distinct(), "rejected")
    return rows.join(bounded_broadcast(numbers), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels"))
    rows, by_row = numbered(docs)
    return without(rows, toxicity.score_toxicity(by_row, model).where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group; rows without an id come last."""
    rows, by_row = numbered(docs)
    groups = written(simhash.near_duplicates(by_row, shingle_words=3, max_distance=3).select(F.col("doc_id").alias(ROW), "component_id"), "groups")
    ranked = groups.join(rows.select(ROW, "doc_id"), ROW)
    kept = (ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("least"))
            .select(F.col(f"least.{ROW}").alias(ROW)))
    return without(rows, groups.join(kept, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows, by_row = numbered(docs)
    return without(rows, decontaminate.benchmark_matches(by_row, read(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    return (secrets.mask_secrets(docs, secrets.fit_tagger(docs))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into ids of SentencePiece pieces."""
    return pieces.encode(docs, pieces.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next stage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
