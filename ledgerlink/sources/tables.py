"""Readers for the four inputs: two fact feeds sliced by load date and two
effective-dated dictionaries read as of a date.

Every reader checks the declared columns and types, keeps only those columns,
and expresses the slice as a plain predicate on the scan so that Spark pushes it
into the Parquet reader (row-group skipping, or partition pruning when the feed
is stored partitioned by ``due_dt``).
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import schemas as S

DEFAULT_TABLE_NAMES = {
    "postings": "acct_postings",
    "cards": "card_trx",
    "products": "product_hierarchy",
    "trx_types": "trx_type_dict",
    "reviews": "reviewed_links",
}


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it with another type."""


@dataclass(frozen=True)
class TableLayout:
    """Where the inputs live.

    ``root`` is a folder holding one dataset per table (``<root>/<name><suffix>``).
    With ``fmt="table"`` the names are catalog tables or views and ``root`` is ignored.
    Without ``root`` a source is addressed by ``fmt`` and options alone.
    ``options`` go to every reader and ``own_options`` to that of one table, unchanged; a ``path``
    among the latter goes before ``root``.
    """

    root: str | None = None
    fmt: str = "parquet"
    suffix: str = ".parquet"
    names: dict = field(default_factory=lambda: dict(DEFAULT_TABLE_NAMES))
    options: dict = field(default_factory=dict)
    own_options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, logical: str) -> DataFrame:
        name = self.names[logical]
        if self.fmt == "table":
            return spark.table(name)
        own = self.own_options.get(logical, {})
        reader = spark.read.format(self.fmt).options(**self.options, **own)
        return reader.load() if self.root is None or "path" in own else reader.load(self.path(logical))

    def path(self, logical: str) -> str:
        return f"{self.root.rstrip('/')}/{self.names[logical]}{self.suffix}"

    def read_stream(self, spark: SparkSession, logical: str, schema, **options) -> DataFrame:
        """The table as a file stream. A table stored as a single file is streamed from
        its folder, restricted to that file by name."""
        path = self.path(logical)
        reader = spark.readStream.schema(schema).format(self.fmt).options(**self.options, **options)
        local = path[len("file:"):] if path.startswith("file:") else path
        if os.path.isfile(local):
            folder, name = os.path.split(local.rstrip("/"))
            return reader.option("pathGlobFilter", name).load(folder)
        return reader.load(path)


def as_layout(tables: TableLayout | str) -> TableLayout:
    return tables if isinstance(tables, TableLayout) else TableLayout(tables)


def to_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class LoadDates:
    """A closed range of load dates; ``first == last`` for a single run date."""

    first: _dt.date
    last: _dt.date

    @staticmethod
    def of(dates) -> "LoadDates":
        if isinstance(dates, LoadDates):
            return dates
        if isinstance(dates, (tuple, list)):
            return LoadDates(to_date(dates[0]), to_date(dates[1]))
        d = to_date(dates)
        return LoadDates(d, d)

    def predicate(self, column: Column) -> Column:
        if self.first == self.last:
            return column == F.lit(self.first)
        return column.between(F.lit(self.first), F.lit(self.last))


def conform(df: DataFrame, columns: list, what: str) -> DataFrame:
    """Check the declared columns and return exactly them, in declared order."""
    present = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for name, dtype in columns:
        found = present.get(name.lower())
        if found is None:
            problems.append(f"{name} is missing")
        elif found.dataType != dtype:
            problems.append(f"{name} is {found.dataType.simpleString()}, "
                            f"declared {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select([F.col(present[n.lower()].name).alias(n) for n, _ in columns])


def load_postings(spark: SparkSession, tables, dates) -> DataFrame:
    """Postings whose load date ``due_dt`` lies in ``dates``, 44 declared columns."""
    df = conform(as_layout(tables).read(spark, "postings"), S.POSTING_COLUMNS, "postings")
    return df.where(LoadDates.of(dates).predicate(F.col("due_dt")))


def load_cards(spark: SparkSession, tables, dates) -> DataFrame:
    """Card transaction legs whose load date lies in ``dates``, 51 declared columns."""
    df = conform(as_layout(tables).read(spark, "cards"), S.CARD_COLUMNS, "cards")
    return df.where(LoadDates.of(dates).predicate(F.col("due_dt")))


def _valid_during(df: DataFrame, dates: LoadDates) -> DataFrame:
    # A version is valid on D when start_dt <= D <= end_dt; a NULL bound makes
    # the comparison NULL, which excludes the row.
    return df.where((F.col("start_dt") <= F.lit(dates.last)) & (F.col("end_dt") >= F.lit(dates.first)))


def load_products_as_of(spark: SparkSession, tables, dates) -> DataFrame:
    """Product hierarchy versions valid on some date of ``dates`` (all of them for one date)."""
    df = conform(as_layout(tables).read(spark, "products"), S.PRODUCT_COLUMNS, "products")
    return _valid_during(df, LoadDates.of(dates))


def load_trx_types_as_of(spark: SparkSession, tables, dates) -> DataFrame:
    """Transaction type versions valid on some date of ``dates``."""
    df = conform(as_layout(tables).read(spark, "trx_types"), S.TRX_TYPE_COLUMNS, "trx_types")
    return _valid_during(df, LoadDates.of(dates))


def load_reviews(spark: SparkSession, tables) -> DataFrame:
    """Links between postings and card transactions checked by hand; ``trx_key`` is NULL where none was found."""
    return conform(as_layout(tables).read(spark, "reviews"), S.REVIEW_COLUMNS, "reviews")


def load_inputs(spark: SparkSession, tables, dates) -> dict[str, DataFrame]:
    """All four inputs for the load dates ``dates``."""
    return {
        "postings": load_postings(spark, tables, dates),
        "cards": load_cards(spark, tables, dates),
        "products": load_products_as_of(spark, tables, dates),
        "trx_types": load_trx_types_as_of(spark, tables, dates),
    }


def load_date_bounds(spark: SparkSession, tables) -> LoadDates:
    """Least and greatest ``due_dt`` of the postings feed (a footer-level aggregate)."""
    row = (as_layout(tables).read(spark, "postings")
           .agg(F.min("due_dt").alias("lo"), F.max("due_dt").alias("hi")).first())
    return LoadDates(row["lo"], row["hi"])
