"""Audit and monitoring reports over the ledger.

All reports aggregate with partial (map-side) aggregation; none sorts or
collects the ledger. Every output is small: a row per outcome, date, account,
merchant category or, for the top-k report, k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X


def _every_outcome(df: DataFrame, by: list[str]) -> DataFrame:
    """Each distinct ``by`` combination of ``df`` with all nine outcomes, generated per row."""
    return (df.select(*by).distinct()
            .select(*by, F.explode(F.array(*[F.lit(o) for o in S.OUTCOMES])).alias("outcome")))


def outcome_audit(outcomes: DataFrame) -> DataFrame:
    """Rows and distinct keys per outcome, all nine outcomes present."""
    counted = (outcomes.groupBy("outcome")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("crnt_acct_trx_key").alias("n_keys")))
    every = outcomes.sparkSession.createDataFrame([(o,) for o in S.OUTCOMES], "outcome string")
    return (every.join(counted, "outcome", "left")
            .select("outcome", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_keys", F.lit(0)).alias("n_keys")))


def complete_counts(counted: DataFrame) -> DataFrame:
    """Counts per load date and outcome (``n_rows``) with zeros for the outcomes a date lacks."""
    every = _every_outcome(counted, ["due_dt"])
    return (every.join(counted, ["due_dt", "outcome"], "left")
            .select("due_dt", "outcome", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))


def outcome_counts_by_date(outcomes: DataFrame) -> DataFrame:
    """Rows per load date and outcome, zero counts included, for dates with any routed row."""
    return complete_counts(outcomes.groupBy("due_dt", "outcome").agg(F.count(F.lit(1)).alias("n_rows")))


def dropped_counts(classified: DataFrame) -> DataFrame:
    """Rows per load date that routing drops, by reason."""
    return (classified.where(F.col("route").isin("technical", "unclassified"))
            .groupBy("due_dt", F.col("route").alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows")))


def account_outcome_summary(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("acct_key", "outcome")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("crnt_acct_trx_key").alias("n_keys"),
                 F.sum(F.abs("trx_amt_pln")).alias("abs_amount")))


def mcc_spend_by_account(ledger: DataFrame) -> DataFrame:
    matched = ledger.where(F.col("outcome").isin(*S.MATCHED_OUTCOMES))
    return (matched.groupBy("acct_key", "mcc_cd")
            .agg(F.count(F.lit(1)).alias("n_postings"), F.sum(-F.col("trx_amt_pln")).alias("spend"),
                 F.min("value_dt").alias("first_value_dt"), F.max("value_dt").alias("last_value_dt")))


def mcc_enrichment_by_day(ledger: DataFrame) -> DataFrame:
    card = ledger.where(F.col("outcome").isin(*S.CARD_OUTCOMES))

    def n(o):
        return F.count(F.when(F.col("outcome") == o, 1)).alias("n_" + o)
    per_day = card.groupBy("due_dt").agg(F.count(F.lit(1)).alias("n_card"), n("pass1"), n("pass2"), n("pass3"))
    rate = (F.col("n_pass1") + F.col("n_pass2") + F.col("n_pass3")).cast("double") / F.col("n_card")
    return per_day.withColumn("match_rate", rate)


def unmatched_amount_exposure(ledger: DataFrame) -> DataFrame:
    open_rows = ledger.where(F.col("outcome").isin(*S.UNRESOLVED_OUTCOMES))
    return (open_rows.groupBy("due_dt", "outcome")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.abs("trx_amt_pln")).alias("abs_amount"),
                 F.max(F.abs("trx_amt_pln")).alias("max_abs_amount")))


def top_unmatched_titles(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The k normalised titles most often left unresolved, ties by title.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition, so no task ever holds more than that.
    """
    grouped = (ledger.where(F.col("outcome").isin(*S.UNRESOLVED_OUTCOMES) & F.col("title").isNotNull())
               .groupBy(X.normalize_title("title").alias("norm_title"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    top = grouped.orderBy(F.col("n_rows").desc(), F.col("norm_title").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("norm_title").asc()))
    return top.select(rank.alias("rank"), "norm_title", "n_rows")


def mcc_mix_by_pass(ledger: DataFrame) -> DataFrame:
    """Merchant-category mix per matching pass; the window runs over the small aggregate."""
    mix = (ledger.where(F.col("outcome").isin(*S.MATCHED_OUTCOMES))
           .groupBy("outcome", "mcc_cd").agg(F.count(F.lit(1)).alias("n_rows")))
    total = F.sum("n_rows").over(Window.partitionBy("outcome"))
    return mix.withColumn("share", F.col("n_rows").cast("double") / total)


def feed_volume_by_load_date(postings: DataFrame, cards: DataFrame) -> DataFrame:
    p = postings.groupBy("due_dt").agg(
        F.count(F.lit(1)).alias("n_posting_rows"), F.countDistinct("crnt_acct_trx_key").alias("n_posting_keys"),
        F.sum(F.abs("trx_amt_pln")).alias("posting_abs_amount"))
    c = cards.groupBy("due_dt").agg(
        F.count(F.lit(1)).alias("n_card_rows"), F.countDistinct("trx_key").alias("n_card_keys"),
        F.sum(F.abs("trx_stlmt_amt_pln")).alias("card_abs_amount"))
    return (p.join(c, "due_dt", "full")
            .select("due_dt", F.coalesce("n_posting_rows", F.lit(0)).alias("n_posting_rows"),
                    F.coalesce("n_posting_keys", F.lit(0)).alias("n_posting_keys"), "posting_abs_amount",
                    F.coalesce("n_card_rows", F.lit(0)).alias("n_card_rows"),
                    F.coalesce("n_card_keys", F.lit(0)).alias("n_card_keys"), "card_abs_amount"))


def approx_distinct_cards_per_mcc(cards: DataFrame, precision: int = 14) -> DataFrame:
    """Rows and an estimate of distinct cards per merchant category.

    A HyperLogLog sketch of ``2 ** precision`` registers errs by under 1% on large
    groups and counts small ones exactly; a category without any card key gives 0.
    """
    return (cards.groupBy("mcc_cd")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("dbc_key", precision)), F.lit(0)).cast("double").alias("approx_cards")))


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of |amount| per outcome (rank error 1/accuracy)."""
    q = F.percentile_approx(F.abs("trx_amt_pln"), [0.5, 0.9], accuracy)
    return (ledger.groupBy("outcome")
            .agg(F.count("trx_amt_pln").alias("n_rows"), q.alias("_q"))
            .select("outcome", "n_rows", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def ledger_coverage(postings: DataFrame, classified: DataFrame, ledger: DataFrame,
                    dropped: DataFrame) -> DataFrame:
    """Per posting key: input rows, routed rows, ledger rows, dropped rows and whether they add up.

    One tagged union and one aggregation: a single shuffle of four narrow key streams.
    """
    def tagged(df, which):
        cols = [F.lit(1 if which == w else 0).alias(w) for w in ("i", "r", "l", "d")]
        return df.where(F.col("crnt_acct_trx_key").isNotNull()).select("crnt_acct_trx_key", *cols)
    per_key = (tagged(postings, "i").unionByName(tagged(classified, "r"))
               .unionByName(tagged(ledger, "l")).unionByName(tagged(dropped, "d"))
               .groupBy("crnt_acct_trx_key")
               .agg(*[F.sum(w).cast("bigint").alias(n) for w, n in
                      (("i", "n_input"), ("r", "n_routed"), ("l", "n_ledger"), ("d", "n_dropped"))]))
    ok = ((F.col("n_ledger") + F.col("n_dropped")) == F.col("n_routed")) & (F.col("n_routed") >= F.col("n_input"))
    return per_key.where(F.col("n_input") > 0).withColumn("ok", ok)


def feed_lag_profile(postings: DataFrame, cards: DataFrame) -> DataFrame:
    """Rows per feed and number of days between the purchase and the load date.

    Postings are loaded some days after their value date and card rows some days
    after their transaction date; when the two lags differ, a purchase's posting and
    card rows land on different load dates and cannot meet in one run.
    """
    p = (postings.where(F.col("value_dt").isNotNull())
         .groupBy(F.datediff("due_dt", "value_dt").cast("bigint").alias("lag_days"))
         .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("postings").alias("feed"), "lag_days", "n_rows"))
    c = (cards.where(F.col("trx_dt").isNotNull())
         .groupBy(F.datediff("due_dt", "trx_dt").cast("bigint").alias("lag_days"))
         .agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("cards").alias("feed"), "lag_days", "n_rows"))
    return p.unionByName(c)
