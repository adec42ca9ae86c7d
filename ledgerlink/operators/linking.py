"""Links between card-payment postings and card transactions, learned from links that clerks checked by hand.

The passes of the reconciliation see one load date and groups of cards. Here single
transactions of all load dates are compared: pairs of one account and second (or, where a
timestamp is missing, of one day and amount) get a score from a logistic regression, and every
transaction goes to its best posting. A purchase that was split keeps all its parts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.operators.scoring import _words

FEATURES = ["same_second", "time_missing", "same_amount", "amount_gap", "larger", "parts_fit", "word_overlap", "text_missing",
            "same_day", "days_apart", "refund"]


def posting_sides(postings: DataFrame) -> DataFrame:
    """What linking compares of each posting, prefixed ``p_``."""
    return postings.where("acct_key is not null").select(
        "crnt_acct_trx_key", "acct_key", F.unix_seconds(F.col("trx_ts").cast("timestamp")).alias("p_second"), F.col("value_dt").alias("p_day"),
        F.abs("trx_amt_pln").alias("p_amount"), F.col("title").alias("p_text"))


def card_sides(cards: DataFrame) -> DataFrame:
    """What linking compares of each card transaction, prefixed ``c_``."""
    amount = F.coalesce("trx_stlmt_amt_pln", "trx_src_amt_pln")
    return cards.where("acct_key is not null").select(
        "trx_key", "acct_key", "mcc_cd", "dbc_key", F.unix_seconds(F.col("trx_ts").cast("timestamp")).alias("c_second"), F.col("trx_dt").alias("c_day"),
        F.abs(amount).alias("c_amount"), (amount < 0).alias("c_refund"), F.col("trx_address_nm").alias("c_text"))


def possible_pairs(postings: DataFrame, cards: DataFrame, seconds: int = 1) -> DataFrame:
    """Pairs of one account that could be the same purchase: at most ``seconds`` apart or, without a time on either side, of equal day and amount.

    Both sides are joined on equal keys only, so a busy account is spread over its seconds.
    """
    def keys(second: Column, near: int, day: str, amount: str, timeless: str, others: str) -> Column:
        times = F.when(second.isNotNull(), F.transform(F.sequence(F.lit(-near), F.lit(near)), lambda d: F.xxhash64(F.lit("time"), second + d)))
        by_amount = lambda side: F.xxhash64(F.lit(side), day, F.col(amount).cast("decimal(18,2)"))
        known = F.col(day).isNotNull() & F.col(amount).isNotNull()
        return F.explode(F.array_compact(F.concat(F.coalesce(times, F.array().cast("array<bigint>")), F.array(
            F.when(known & second.isNull(), by_amount(timeless)), F.when(known, by_amount(others))))))

    p = postings.withColumn("key", keys(F.col("p_second"), 0, "p_day", "p_amount", "posting", "card"))
    c = cards.withColumn("key", keys(F.col("c_second"), seconds, "c_day", "c_amount", "card", "posting"))
    return p.join(c, ["acct_key", "key"]).drop("key").dropDuplicates(["crnt_acct_trx_key", "trx_key"])


def pair_features(pairs: DataFrame) -> DataFrame:
    """Add ``FEATURES``. ``parts_fit`` tells whether the pair's card paid the posting's amount in parts, this one among them."""
    one_card = Window.partitionBy("crnt_acct_trx_key", "dbc_key")
    title, address = _words(F.col("p_text")), _words(F.col("c_text"))
    overlap = F.size(F.array_intersect(title, address)) / F.greatest(F.lit(1), F.least(F.size(title), F.size(address)))
    number = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    gap = F.abs(F.col("p_amount") - F.col("c_amount")) / F.greatest("p_amount", "c_amount", F.lit(0.01))
    days = F.abs(F.datediff("p_day", "c_day"))
    return (pairs
            .withColumn("same_second", number(F.col("p_second") == F.col("c_second")))
            .withColumn("time_missing", (F.col("p_second").isNull() | F.col("c_second").isNull()).cast("double"))
            .withColumn("same_amount", number(F.col("p_amount") == F.col("c_amount")))
            .withColumn("amount_gap", F.coalesce(gap.cast("double"), F.lit(0.5)))
            .withColumn("larger", number(F.col("c_amount") > F.col("p_amount")))
            .withColumn("parts_fit", number(F.abs(F.sum("c_amount").over(one_card) - F.col("p_amount")) < 0.02))
            .withColumn("word_overlap", F.coalesce(overlap, F.lit(0.0)))
            .withColumn("text_missing", (F.col("p_text").isNull() | F.col("c_text").isNull()).cast("double"))
            .withColumn("same_day", number(days == 0))
            .withColumn("days_apart", F.least(F.lit(7), F.coalesce(days, F.lit(1))).cast("double"))
            .withColumn("refund", number(F.col("c_refund"))))


def fit_links(pairs: DataFrame, reviewed: DataFrame) -> PipelineModel | float:
    """Learn which pairs belong together from those of reviewed postings.

    If all of these are right, or all wrong, the answer is one probability for every pair, by the rule of succession;
    without any it is 0.
    """
    right = reviewed.where("trx_key is not null").select("crnt_acct_trx_key", "trx_key", F.lit(1.0).alias("label")).distinct()
    known = (pairs.join(reviewed.select("crnt_acct_trx_key").distinct(), "crnt_acct_trx_key", "left_semi")
             .join(right, ["crnt_acct_trx_key", "trx_key"], "left").fillna(0.0, ["label"]).select("label", *FEATURES))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return (counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2) if counts else 0.0
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.001)]).fit(known)


def link(pairs: DataFrame, model: PipelineModel | float, threshold: float = 0.5) -> DataFrame:
    """Give every card transaction to its best-scored posting, if the score reaches ``threshold``.

    Of equal scores the closest amount wins, then the smallest key.
    """
    scored = pairs.withColumn("score", F.lit(model)) if isinstance(model, float) else model.transform(pairs).withColumn("score", vector_to_array("probability")[1])
    best = F.max(F.struct("score", (-F.col("amount_gap")).alias("near"), (-F.col("crnt_acct_trx_key")).alias("key"), "mcc_cd")).alias("best")
    return (scored.where(F.col("score") >= threshold).groupBy("trx_key").agg(best)
            .select((-F.col("best.key")).alias("crnt_acct_trx_key"), "trx_key", "best.mcc_cd", "best.score"))


def link_quality(links: DataFrame, reviewed: DataFrame) -> DataFrame:
    """One row: ``n_links`` of reviewed postings, ``n_reviewed`` pairs, ``n_right`` in both, ``precision`` and ``recall`` (null if divided by 0)."""
    checked = reviewed.select("crnt_acct_trx_key").distinct()
    given = links.join(checked, "crnt_acct_trx_key", "left_semi").select("crnt_acct_trx_key", "trx_key", F.lit(1).alias("linked"))
    right = reviewed.where("trx_key is not null").select("crnt_acct_trx_key", "trx_key", F.lit(1).alias("reviewed")).distinct()
    counts = given.join(right, ["crnt_acct_trx_key", "trx_key"], "full").agg(
        F.count("linked").alias("n_links"), F.count("reviewed").alias("n_reviewed"),
        F.count(F.when(F.col("linked").isNotNull() & F.col("reviewed").isNotNull(), 1)).alias("n_right"))
    return counts.select("*", F.try_divide("n_right", "n_links").alias("precision"), F.try_divide("n_right", "n_reviewed").alias("recall"))
