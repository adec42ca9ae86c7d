"""What more slack in days and amounts would gain and cost, judged by hand-checked links."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SLACKS = (0, 1, 2, 3)
AMOUNT_TOLERANCES = ("0", "0.01", "0.02", "0.05")


def candidate_counts(postings: DataFrame, cards: DataFrame, rules: list[tuple[int, Decimal]], names: list[str]) -> DataFrame:
    """For each ``acct_key``, ``value_dt`` and ``amount`` of the postings, how many card rows fit each rule of days and tolerance.

    The bounds of a posting's amounts are sorted in among the transactions' amounts; the number
    of transactions up to the upper bound, less those below the lower one, lie between.
    """
    amount, most_days, shares = "decimal(24,6)", max(d for d, _ in rules), sorted({t for _, t in rules})
    places = postings.select("acct_key", "value_dt", "amount").where("acct_key is not null and amount is not null").distinct()
    ends = F.array(*[F.struct(F.lit(i).alias("share"), F.lit(sign).alias("sign"), (F.col("amount") * F.lit(1 + sign * t).cast("decimal(5,4)")).cast(amount).alias("at"))
                     for i, t in enumerate(shares) for sign in (-1, 1)])
    bounds = (places.withColumn("trx_dt", F.explode(F.transform(F.sequence(F.lit(-most_days), F.lit(most_days)), lambda d: F.date_add("value_dt", d))))
              .withColumn("end", F.explode(ends)).select("acct_key", "trx_dt", "value_dt", "amount", "end.*", F.lit(0).cast("long").alias("n")))
    stock = (cards.where("acct_key is not null and c_amount is not null").groupBy("acct_key", "trx_dt", F.col("c_amount").cast(amount).alias("at"))
             .agg(F.count(F.lit(1)).alias("n")).withColumn("sign", F.lit(0)))
    # At equal amounts lower bounds come first, then transactions, then upper bounds.
    order = Window.partitionBy("acct_key", "trx_dt").orderBy("at", "sign").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = bounds.unionByName(stock, allowMissingColumns=True).withColumn("below", F.sum("n").over(order)).where("sign != 0")
    days = F.abs(F.datediff("value_dt", "trx_dt"))
    return below.groupBy("acct_key", "value_dt", "amount").agg(*[
        F.sum(F.when((days <= d) & (F.col("share") == shares.index(t)), F.col("sign") * F.col("below")).otherwise(0)).alias(x) for x, (d, t) in zip(names, rules)])


def tolerance_sweep(postings: DataFrame, cards: DataFrame, reviewed: DataFrame, day_slacks=DAY_SLACKS, amount_tolerances=AMOUNT_TOLERANCES) -> DataFrame:
    """One row per day slack and amount tolerance: checked postings with no, one or several candidates, and how many are right.

    Tolerances are shares of the posting's amount below 1. Candidates are counted along the sorted amounts
    of each account and day, without listing them. Only postings and transactions delivered with differing accounts,
    days or amounts are compared pair by pair, as such a pair counts once however many of its rows agree.
    """
    rules = [(int(d), Decimal(str(t))) for d in day_slacks for t in amount_tolerances]
    most_days, widest = max(d for d, _ in rules), float(max(t for _, t in rules))
    step = math.log1p(max(widest, 0.01))

    def place(amount: Column) -> Column:
        return F.log(amount.cast("double")) / step

    links = reviewed.select("crnt_acct_trx_key", "trx_key").distinct()
    keys = links.select("crnt_acct_trx_key").distinct()
    known = postings.select("crnt_acct_trx_key", "acct_key", "value_dt", F.abs("trx_amt_pln").alias("amount")).join(keys, "crnt_acct_trx_key", "left_semi").distinct()
    money = F.abs(F.coalesce("trx_stlmt_amt_pln", "trx_src_amt_pln", F.lit(0).cast("decimal(18,2)")))
    known = known.withColumn("single", F.count(F.lit(1)).over(Window.partitionBy("crnt_acct_trx_key")) == 1)
    c = cards.select("trx_key", "acct_key", "trx_dt", money.alias("c_amount")).distinct().withColumn(
        "c_single", F.count(F.lit(1)).over(Window.partitionBy("trx_key")) == 1).withColumn(
        "_step", F.when(F.col("c_amount") > 0, F.floor(place(F.col("c_amount")))))
    # Only a posting of 0 agrees with a transaction of 0; both have no step.
    near = F.when(F.col("amount") > 0, F.sequence(F.floor(place(F.col("amount")) + math.log1p(-widest) / step - 1e-6),
                                                  F.floor(place(F.col("amount")) + math.log1p(widest) / step + 1e-6))).when(F.col("amount") == 0, F.array(F.lit(None).cast("bigint")))
    p = (known.withColumn("_step", F.explode(near))
         .withColumn("trx_dt", F.explode(F.transform(F.sequence(F.lit(-most_days), F.lit(most_days)), lambda d: F.date_add("value_dt", d)))))
    none = F.lit(-2**62)
    p, stock = p.withColumn("_step", F.coalesce("_step", none)), c.withColumn("_step", F.coalesce("_step", none))
    meet = ["acct_key", "trx_dt", "_step"]
    pairs = p.where(~F.col("single")).join(stock, meet).unionByName(p.where("single").join(stock.where(~F.col("c_single")), meet))
    n, right = [f"n{i}" for i in range(len(rules))], [f"right{i}" for i in range(len(rules))]

    def agreeing(pairs: DataFrame, names: list[str]) -> DataFrame:
        """Per posting how many transactions fit each rule."""
        days, gap = F.abs(F.datediff("value_dt", "trx_dt")), F.abs(F.col("amount") - F.col("c_amount"))
        fits = [F.max((days <= d) & (gap <= F.col("amount") * F.lit(t).cast("decimal(5,4)"))).alias(x) for x, (d, t) in zip(names, rules)]
        return pairs.groupBy("crnt_acct_trx_key", "trx_key").agg(*fits).groupBy("crnt_acct_trx_key").agg(*[F.count_if(x).alias(x) for x in names])

    counted = known.where("single").join(candidate_counts(known.where("single"), c.where("c_single"), rules, n), ["acct_key", "value_dt", "amount"])
    found = (counted.select("crnt_acct_trx_key", *n).unionByName(agreeing(pairs, n))
             .groupBy("crnt_acct_trx_key").agg(*[F.sum(x).alias(x) for x in n]))
    linked = agreeing(links.join(known, "crnt_acct_trx_key").join(c, ["trx_key", "acct_key"]), right)
    findable = links.where("trx_key is not null").select("crnt_acct_trx_key", F.lit(1).alias("findable")).distinct()
    judged = known.select("crnt_acct_trx_key").distinct().join(findable, "crnt_acct_trx_key", "left").join(found, "crnt_acct_trx_key", "left").join(linked, "crnt_acct_trx_key", "left")
    totals = judged.agg(F.count("findable").alias("n_findable"), *[F.struct(
        F.count_if(F.coalesce(F.col(n[i]), F.lit(0)) == 0).alias("n_missed"), F.count_if(F.col(n[i]) == 1).alias("n_single"),
        F.count_if(F.col(n[i]) > 1).alias("n_tied"), F.count_if((F.col(n[i]) == 1) & (F.col(right[i]) == 1)).alias("n_right")).alias(f"t{i}")
        for i in range(len(rules))])
    rows = F.array(*[F.struct(F.lit(d).alias("day_slack"), F.lit(t).cast("decimal(5,4)").alias("amount_tolerance"), F.col(f"t{i}").alias("t")) for i, (d, t) in enumerate(rules)])
    return (totals.select("n_findable", F.explode(rows).alias("r")).select("n_findable", "r.day_slack", "r.amount_tolerance", "r.t.*")
            .select("day_slack", "amount_tolerance", "n_missed", "n_single", "n_tied", "n_right",
                    F.try_divide(F.col("n_right").cast("double"), "n_single").alias("precision"), F.try_divide(F.col("n_right").cast("double"), "n_findable").alias("recall")))
