"""Input checks and clean-up of the raw feeds.

The feeds arrive with repeated deliveries, re-sent keys and dictionary versions
that overlap; these operators count such rows before a run and reduce the feeds
to their latest delivery per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import bounded_broadcast


def key_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows, with row and distinct-version counts and insert-time range.

    Only the key column of the whole feed is shuffled; the rows of repeated keys, found
    by a broadcast of those keys, are then compared in full. NULLs compare equal.
    """
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2).select(key)
    versions = (rows.join(bounded_broadcast(repeated), key, "left_semi")
                .groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min("tech_insert_ts").alias("min_insert_ts"),
                 F.max("tech_insert_ts").alias("max_insert_ts")))


def latest_delivery(rows: DataFrame, key: str) -> DataFrame:
    """One row per key: greatest ``tech_insert_ts``, then greatest ``tech_insert_id``, NULL lowest.

    A struct maximum ranks the delivery columns first and the remaining columns
    after them, so ties between differing rows resolve deterministically. The
    maximum aggregates partially on the map side.
    """
    rest = [c for c in rows.columns if c not in (key, "tech_insert_ts", "tech_insert_id")]
    best = F.max(F.struct("tech_insert_ts", "tech_insert_id", *rest)).alias("_best")
    return rows.groupBy(key).agg(best).select(key, "_best.*").select(*rows.columns)


def version_overlaps(products: DataFrame, trx_types: DataFrame) -> DataFrame:
    """Dictionary keys with two or more versions (already restricted to one date)."""
    def overlaps(df, code_col, value_col, dim):
        return (df.groupBy(code_col, "sys_cd")
                .agg(F.count(F.lit(1)).alias("n_versions"),
                     (F.countDistinct(value_col)
                      + F.max(F.when(F.col(value_col).isNull(), 1).otherwise(0))).alias("n_values"))
                .where(F.col("n_versions") >= 2)
                .select(F.lit(dim).alias("dim"), F.col(code_col).cast("string").alias("code"),
                        "sys_cd", "n_versions", F.col("n_values").cast("bigint")))
    return (overlaps(products, "prd_key", "prd_lvl4_cd", "product_hierarchy")
            .unionByName(overlaps(trx_types, "trx_cd", "cat_data_prep_cd", "trx_type_dict")))


def unknown_codes(postings: DataFrame, products: DataFrame, trx_types: DataFrame) -> DataFrame:
    """Posting counts per code with no dictionary version valid on the posting's load date."""
    t = bounded_broadcast(trx_types.select(F.col("trx_cd").alias("_c"), F.col("sys_cd").alias("_s"),
                                           "start_dt", "end_dt"))
    p = bounded_broadcast(products.select(F.col("prd_key").alias("_c"), F.col("sys_cd").alias("_s"),
                                          "start_dt", "end_dt"))

    def missing(code_col, dim, dic):
        cond = ((F.col(code_col) == F.col("_c")) & (F.col("sys_cd") == F.col("_s"))
                & F.col("due_dt").between(F.col("start_dt"), F.col("end_dt")))
        return (postings.join(dic, cond, "left_anti")
                .groupBy(F.col(code_col).cast("string").alias("code"), "sys_cd")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(dim).alias("dim"), "code", "sys_cd", "n_rows"))
    return missing("trx_cd", "trx_type_dict", t).unionByName(missing("prd_key", "product_hierarchy", p))


QUALITY_CHECKS = ["posting_repeated_key", "posting_null_acct_key", "posting_null_value_dt",
                  "posting_null_amount", "posting_null_title", "posting_no_type",
                  "posting_no_product", "card_repeated_key", "card_null_dbc_key", "card_no_amount",
                  "dimension_overlap"]


def _named_violations(rows: DataFrame, checks: dict) -> DataFrame:
    """One row (check_name, n) per offending input row and check; counted map-side."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return (rows.select(F.explode(names).alias("check_name"))
            .where(F.col("check_name").isNotNull())
            .groupBy("check_name").agg(F.count(F.lit(1)).alias("n")))


def _repeated_key_rows(rows: DataFrame, key: str, name: str) -> DataFrame:
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).select(
        F.lit(name).alias("check_name"), "n")


def input_quality(postings: DataFrame, cards: DataFrame, products: DataFrame,
                  trx_types: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows; all eleven checks always present.

    ``postings`` and ``cards`` are one load date; the dictionaries hold the
    versions valid on it.
    """
    posting_checks = _named_violations(postings, {
        "posting_null_acct_key": F.col("acct_key").isNull(),
        "posting_null_value_dt": F.col("value_dt").isNull(),
        "posting_null_amount": F.col("trx_amt_pln").isNull(),
        "posting_null_title": F.col("title").isNull(),
    })
    card_checks = _named_violations(cards, {
        "card_null_dbc_key": F.col("dbc_key").isNull(),
        "card_no_amount": F.col("trx_stlmt_amt_pln").isNull() & F.col("trx_src_amt_pln").isNull(),
    })
    unknown = (unknown_codes(postings, products, trx_types)
               .select(F.when(F.col("dim") == "trx_type_dict", "posting_no_type")
                       .otherwise("posting_no_product").alias("check_name"), F.col("n_rows").alias("n")))
    overlaps = version_overlaps(products, trx_types).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("dimension_overlap").alias("check_name"), "n")
    found = (posting_checks.unionByName(card_checks).unionByName(unknown).unionByName(overlaps)
             .unionByName(_repeated_key_rows(postings, "crnt_acct_trx_key", "posting_repeated_key"))
             .unionByName(_repeated_key_rows(cards, "trx_key", "card_repeated_key"))
             .groupBy("check_name").agg(F.sum("n").alias("n")))
    every = postings.sparkSession.createDataFrame([(c,) for c in QUALITY_CHECKS], "check_name string")
    return (every.join(found, "check_name", "left")
            .select("check_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_bad")))


class QualityGateFailed(RuntimeError):
    """A chosen input check exceeded its threshold."""


def enforce_quality(report: DataFrame, thresholds: dict[str, int]) -> DataFrame:
    """Fail when a chosen check has more offending rows than its threshold.

    The report has eleven rows, so reading it on the driver is bounded.
    """
    if thresholds:
        counts = {r["check_name"]: r["n_bad"] for r in report.collect()}
        over = {k: counts.get(k, 0) for k, limit in thresholds.items() if counts.get(k, 0) > limit}
        if over:
            raise QualityGateFailed(f"input checks over threshold: {over}")
    return report
