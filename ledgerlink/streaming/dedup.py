"""Continuous de-duplication of a fact feed read as a stream.

A stateful streaming aggregation keeps, per key, the best delivery seen so far
(greatest ``tech_insert_ts``, then ``tech_insert_id``, NULL lowest). In update
mode every micro-batch emits only the keys whose best row changed. The sink
upserts them by key into a log-structured result table: each batch's rows are
written to their own ``batch_id`` partition (overwritten, so a replayed batch
after a restart writes the same files again), and the current table is the row
of the latest batch per key. State and progress live in the checkpoint, so a
restart neither loses nor repeats keys.

Keys may reappear at any time, so state cannot be expired by a watermark; on a
cluster use the RocksDB state store, which keeps it on local disk with
incremental checkpoints.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.sources import tables as T


def best_delivery_stream(stream: DataFrame, key: str, columns: list[str]) -> DataFrame:
    rest = [c for c in columns if c not in (key, "tech_insert_ts", "tech_insert_id")]
    return stream.groupBy(key).agg(F.max(F.struct("tech_insert_ts", "tech_insert_id", *rest)).alias("_best"))


def _upsert_batch(output: str, key: str, columns: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(key, "_best.*").select(*columns).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output))
    return write


def current_rows(spark: SparkSession, output: str, key: str, columns: list[str]) -> DataFrame:
    """The result table: per key, the row written by the latest batch."""
    log = spark.read.parquet(output)
    latest = log.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("_row"))
    return latest.select("_row.*")


def run_dedup_stream(spark: SparkSession, layout: T.TableLayout, logical: str, schema, key: str,
                     output: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the de-duplicating stream; returns the StreamingQuery (AvailableNow trigger)."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    columns = [f.name for f in schema.fields]
    best = best_delivery_stream(layout.read_stream(spark, logical, schema, **options), key, columns)
    return (best.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_batch(output, key, columns))
            .trigger(availableNow=True)
            .start())


def _dedup_job(spark: SparkSession, tables, logical: str, schema, key: str, work_dir: str | None):
    from ledgerlink.session import fresh_subdir
    layout = T.as_layout(tables)
    base = work_dir or fresh_subdir(spark, f"stream-{logical}-dedup")
    output, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    query = run_dedup_stream(spark, layout, logical, schema, key, output, checkpoint)
    query.awaitTermination()
    return current_rows(spark, output, key, [f.name for f in schema.fields])


def stream_posting_dedup_job(spark: SparkSession, tables, work_dir: str | None = None) -> DataFrame:
    """Read the postings feed as a stream and keep one current row per posting key."""
    return _dedup_job(spark, tables, "postings", S.POSTING_SCHEMA, "crnt_acct_trx_key", work_dir)


def stream_card_dedup_job(spark: SparkSession, tables, work_dir: str | None = None) -> DataFrame:
    """Read the card feed as a stream and keep one current row per transaction key."""
    return _dedup_job(spark, tables, "cards", S.CARD_SCHEMA, "trx_key", work_dir)
