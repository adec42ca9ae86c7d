"""Reconciliation as both fact feeds arrive.

Both feeds are read as file streams and unioned into one stream of tagged
rows. Each micro-batch:

1. stages its postings and card rows (partitioned by ``batch_id`` and
   ``due_dt``; a replayed batch overwrites the same partitions);
2. notes which load dates it delivered for which feed;
3. closes every posting load date D that both feeds have moved past (each has
   delivered a row with a later ``due_dt``): the batch reconciliation plan runs over
   D's staged rows and commits its ledger and audit partitions.

A date is written once, unless rows for it arrive after it was closed; then it is
reconciled again with them and its partitions are replaced. When the input ends, the
remaining dates are closed too. A restart that replays a batch gives the same
partitions again; progress lives in the streaming checkpoint and the staging folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from ledgerlink import schemas as S
from ledgerlink.plans.backfill import commit
from ledgerlink.plans.reconcile import DEFAULT_POLICY, Policy, ReconcilePlan
from ledgerlink.sources import ledger as L
from ledgerlink.sources import tables as T


class StreamReconciler:
    """Folders used by one streaming reconciliation, and its batch logic."""

    def __init__(self, spark: SparkSession, tables, work_dir: str, policy: Policy = DEFAULT_POLICY):
        self.spark = spark
        self.layout = T.as_layout(tables)
        self.policy = policy
        self.source_options: dict = {}
        self.staging = os.path.join(work_dir, "staging")
        self.progress = os.path.join(work_dir, "progress")
        self.closed = os.path.join(work_dir, "closed")
        self.checkpoint = os.path.join(work_dir, "checkpoint")
        self.ledger_path = os.path.join(work_dir, "ledger")
        self.audit_path = os.path.join(work_dir, "audit")

    # Sources -----------------------------------------------------------------
    def _source(self, logical: str, schema) -> DataFrame:
        return self.layout.read_stream(self.spark, logical, schema, **self.source_options)

    def tagged_stream(self) -> DataFrame:
        posting_t = T_.StructType(S.POSTING_SCHEMA.fields)
        card_t = T_.StructType(S.CARD_SCHEMA.fields)
        p = self._source("postings", S.POSTING_SCHEMA).select(
            F.lit("postings").alias("feed"), "due_dt", F.struct(*S.POSTING_NAMES).alias("p"),
            F.lit(None).cast(card_t).alias("c"))
        c = self._source("cards", S.CARD_SCHEMA).select(
            F.lit("cards").alias("feed"), "due_dt", F.lit(None).cast(posting_t).alias("p"),
            F.struct(*S.CARD_NAMES).alias("c"))
        return p.unionByName(c)

    # Batch logic ---------------------------------------------------------------
    def _stage(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's rows and the load dates that it delivered.

        The batch is read once per feed and not cached: a cached part holds all that a task read, decoded.
        """
        noted = []
        for feed, col in (("postings", "p"), ("cards", "c")):
            folder = os.path.join(self.staging, feed)
            rows = batch.where(F.col("feed") == feed).select(f"{col}.*").withColumn("batch_id", F.lit(batch_id))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", "due_dt").parquet(folder))
            staged = L.Sink(f"{folder}/batch_id={batch_id}").read(self.spark)
            if staged is not None:
                noted.append(staged.select(F.lit(feed).alias("feed"), F.col("due_dt").cast("date").alias("due_dt")).distinct())
        if noted:
            (reduce(DataFrame.union, noted).withColumn("batch_id", F.lit(batch_id)).coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(self.progress))

    def deliveries(self) -> dict[str, dict]:
        """Per feed, the batches that delivered each load date: a few values per batch and date."""
        noted = L.Sink(self.progress).read(self.spark)
        found: dict[str, dict] = {"postings": {}, "cards": {}}
        for r in [] if noted is None else noted.distinct().collect():
            found[r.feed].setdefault(r.due_dt, []).append(r.batch_id)
        return found

    def _closed_after(self) -> dict:
        """The last batch whose rows the ledger of each closed date holds."""
        noted = L.Sink(self.closed).read(self.spark)
        return {} if noted is None else {r.due_dt: r.batch_id for r in noted.collect()}

    def _staged(self, feed: str, schema, delivered: dict, dates: list) -> DataFrame:
        """The staged rows of ``dates``, read from their own partitions only."""
        folder = os.path.join(self.staging, feed)
        parts = [f"{folder}/batch_id={b}/due_dt={d}" for d in dates for b in delivered.get(d, ())]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.option("basePath", folder).parquet(*parts).select(*schema.names)

    def close(self, input_ended: bool = False) -> list:
        """Reconcile and commit every posting date that can be closed and isn't, or has new rows since."""
        delivered = self.deliveries()
        postings, cards = delivered["postings"], delivered["cards"]
        if not postings or not (cards or input_ended):
            return []
        limit = None if input_ended else min(max(postings), max(cards))
        latest = {d: max(postings[d] + cards.get(d, [])) for d in postings}
        closed = self._closed_after()
        closing = sorted(d for d in postings if (input_ended or d < limit) and latest[d] > closed.get(d, -1))
        if not closing:
            return []
        dates = T.LoadDates(closing[0], closing[-1])
        inputs = {
            "postings": self._staged("postings", S.POSTING_SCHEMA, postings, closing),
            "cards": self._staged("cards", S.CARD_SCHEMA, cards, closing),
            "products": T.load_products_as_of(self.spark, self.layout, dates),
            "trx_types": T.load_trx_types_as_of(self.spark, self.layout, dates),
        }
        commit(ReconcilePlan(inputs, self.policy), closing, self.ledger_path, self.audit_path)
        L.Sink(self.closed).replace(self.spark.createDataFrame([(latest[d], d) for d in closing], "batch_id bigint, due_dt date"))
        return closing

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._stage(batch, batch_id)
        self.close()

    def start(self, available_now: bool = True, max_files_per_trigger: int | None = None):
        if max_files_per_trigger:
            self.source_options["maxFilesPerTrigger"] = str(max_files_per_trigger)
        stream = self.tagged_stream()
        writer = (stream.writeStream.option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self.handle_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_to_end(self) -> None:
        """Process everything available, then close the remaining dates."""
        self.start().awaitTermination()
        self.close(input_ended=True)


def _run(spark: SparkSession, tables, work_dir: str | None) -> StreamReconciler:
    from ledgerlink.session import fresh_subdir
    rec = StreamReconciler(spark, tables, work_dir or fresh_subdir(spark, "stream-reconcile"))
    rec.run_to_end()
    return rec


def stream_reconcile_job(spark: SparkSession, tables, work_dir: str | None = None) -> DataFrame:
    """Reconcile both feeds read as streams; the ledger of every closed load date."""
    rec = _run(spark, tables, work_dir)
    return L.read_ledger(spark, rec.ledger_path)


def stream_outcome_counts_job(spark: SparkSession, tables, work_dir: str | None = None) -> DataFrame:
    """Per closed load date, the row count of each of the nine outcomes."""
    rec = _run(spark, tables, work_dir)
    return L.read_audit(spark, rec.audit_path)
