"""The ledger sink and its audit table.

Both are partitioned by load date and live in a folder or in the catalog. A run
first opens its dates: their audit rows give way to one row without an outcome, so
that a stop in between leaves no date that looks finished. Then the ledger
partitions are replaced, and at last the outcome counts, which close the dates. A
restarted run redoes only dates that aren't closed.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import schemas as S

DYNAMIC = ("spark.sql.sources.partitionOverwriteMode", "dynamic")
AUDIT_SCHEMA = "outcome string, n_rows bigint, due_dt date"


@dataclass(frozen=True)
class Sink:
    """A table partitioned by ``due_dt``: a folder (``path``) or a catalog table (``table``).

    ``fmt`` and ``options`` go to Spark's writer, and for a folder also to its reader,
    unchanged. A catalog table is created by the first write.
    """

    path: str | None = None
    table: str | None = None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The stored rows, or None before the first write. Other read errors are raised."""
        if self.table:
            return spark.table(self.table) if spark.catalog.tableExists(self.table) else None
        try:
            return spark.read.format(self.fmt).options(**self.options).load(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def replace(self, rows: DataFrame) -> None:
        """Replace the ``due_dt`` partitions present in ``rows``; leave all others untouched."""
        spark = rows.sparkSession
        writer = rows.write.format(self.fmt).options(**self.options)
        if not self.table:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("due_dt").save(self.path)
        elif spark.catalog.tableExists(self.table):
            with _setting(spark, *DYNAMIC):
                rows.select(*spark.table(self.table).columns).write.insertInto(self.table, overwrite=True)
        else:
            writer.partitionBy("due_dt").saveAsTable(self.table)

    def empty(self, spark: SparkSession, dates: Iterable) -> None:
        """Leave the partitions of ``dates`` without rows, where they have some."""
        stored = self.read(spark)
        filled = [] if stored is None or not dates else [
            r.due_dt for r in stored.where(F.col("due_dt").isin(*dates)).select("due_dt").distinct().collect()]
        for date in filled:
            nothing = spark.createDataFrame([], stored.drop("due_dt").schema)
            if self.table:
                nothing.createOrReplaceTempView("_no_rows")
                spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (due_dt = DATE '{date}') SELECT * FROM _no_rows")
                spark.catalog.dropTempView("_no_rows")
            else:
                nothing.write.format(self.fmt).options(**self.options).mode("overwrite").save(f"{self.path.rstrip('/')}/due_dt={date}")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def as_sink(target: Sink | str, fmt: str = "parquet") -> Sink:
    return target if isinstance(target, Sink) else Sink(path=target, fmt=fmt)


def read_ledger(spark: SparkSession, ledger: Sink | str) -> DataFrame:
    stored = as_sink(ledger).read(spark)
    return spark.createDataFrame([], S.LEDGER_SCHEMA) if stored is None else stored.select(*S.LEDGER_NAMES)


def read_outcomes(spark: SparkSession, ledger: Sink | str) -> DataFrame:
    """Load date and outcome of every stored ledger row."""
    stored = as_sink(ledger).read(spark)
    return spark.createDataFrame([], "due_dt date, outcome string") if stored is None else stored.select("due_dt", "outcome")


def read_audit(spark: SparkSession, audit: Sink | str) -> DataFrame:
    """Outcome counts of all closed dates."""
    stored = as_sink(audit).read(spark)
    stored = spark.createDataFrame([], AUDIT_SCHEMA) if stored is None else stored
    return stored.where(F.col("outcome").isNotNull()).select("due_dt", "outcome", "n_rows")


def committed_dates(spark: SparkSession, audit: Sink | str) -> set:
    """Load dates whose ledger partition and audit counts were both written.

    One row per date, so reading them on the driver is bounded by the calendar.
    """
    return {r.due_dt for r in read_audit(spark, audit).select("due_dt").distinct().collect()}


def open_dates(spark: SparkSession, audit: Sink | str, dates: Iterable) -> None:
    """Mark ``dates`` as unfinished before their ledger partitions change."""
    as_sink(audit).replace(spark.createDataFrame([(None, 0, d) for d in dates], AUDIT_SCHEMA))


def commit_dates(ledger: DataFrame, dropped: DataFrame, dates: list, ledger_sink: Sink | str, audit_sink: Sink | str) -> None:
    """Replace the ledger partitions of ``dates`` and close them with their outcome counts.

    ``dropped`` holds ``due_dt``, ``outcome`` and ``n_rows`` of rows that are counted
    but not kept. The other counts are taken from the partitions just written, so the
    ledger is computed once. Dates that now have no rows keep none of their old ones, and
    are closed like any other, also where the ledger has never held a row.
    """
    from ledgerlink.operators.reports import complete_counts
    spark = ledger.sparkSession
    ledger_sink, audit_sink = as_sink(ledger_sink), as_sink(audit_sink)
    open_dates(spark, audit_sink, dates)
    ledger_sink.empty(spark, dates)
    ledger_sink.replace(ledger)
    kept = read_outcomes(spark, ledger_sink).where(F.col("due_dt").isin(*dates)).groupBy("due_dt", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))
    audit_sink.replace(complete_counts(kept.unionByName(dropped)).select("outcome", "n_rows", "due_dt"))
