"""Review views of the matching passes: the pairs each pass considers, candidate
counts, ties and the key sets the legacy job builds.

These are for inspecting the cascade. Pair views emit one row per (posting,
candidate); the ledger itself never materialises pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X
from ledgerlink.operators.candidates import AMOUNT
from ledgerlink.operators.matching import location_tests, prefixed
from ledgerlink.session import bounded_broadcast, written

G_DESCRIPTOR = ["g_" + c for c in S.DESCRIPTOR]
# Postings and groups of a busy account meet in blocks of so many.
BLOCK = 2000


def with_match_fields(rows: DataFrame) -> DataFrame:
    return (rows.withColumn(AMOUNT, X.posting_amount("trx_amt_pln"))
            .withColumn("norm_title", X.normalize_title("title"))
            .withColumn("stripped_title", X.strip_punctuation("title")))


def _same_day_amount(g_amount: str) -> Column:
    return ((F.col("due_dt") == F.col("g_due_dt")) & (F.col("acct_key") == F.col("g_acct_key"))
            & (F.col("value_dt") == F.col("g_trx_dt"))
            & (F.col(AMOUNT).cast("decimal(27,0)") == F.col(g_amount).cast("decimal(27,0)")))


def location_test_pairs(card_postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Every (card-payment posting row, amount group) with equal account, day and amount,
    with the three location tests."""
    g = prefixed(groups, "g_")
    joined = with_match_fields(card_postings).join(g, _same_day_amount("g_" + AMOUNT), "inner")
    tests = location_tests(F.col("norm_title"), F.col("stripped_title"), F.col("g_trx_city_nm"),
                           F.col("g_max_stripped_address"))
    return joined.select("crnt_acct_trx_key", *[F.col(c).alias(c[2:]) for c in G_DESCRIPTOR],
                         F.col("g_" + AMOUNT).alias(AMOUNT),
                         tests["city_ok"].alias("city_ok"), tests["address_ok"].alias("address_ok"),
                         tests["like_ok"].alias("like_ok"))


def pass1_pairs(eligible_rows: DataFrame, groups: DataFrame, text_mode: str = "contains") -> DataFrame:
    """Each eligible posting row with every pass-1 candidate, or one NULL-padded row."""
    g = prefixed(groups, "g_")
    tests = location_tests(F.col("norm_title"), F.col("stripped_title"), F.col("g_trx_city_nm"),
                           F.col("g_max_stripped_address"))
    test = tests["city_ok"] & tests["address_ok"] if text_mode == "contains" else tests["like_ok"]
    joined = with_match_fields(eligible_rows).join(g, _same_day_amount("g_" + AMOUNT) & test, "left")
    return joined.select("crnt_acct_trx_key", "n1", "n2", *G_DESCRIPTOR, F.col("g_" + AMOUNT))


def pass2_pairs(eligible_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Each eligible posting row with every total group of its day whose sum equals its amount."""
    g = prefixed(totals, "g_")
    joined = with_match_fields(eligible_rows).join(g, _same_day_amount("g_sum_amount"), "left")
    return joined.select("crnt_acct_trx_key", "n1", "n2", *G_DESCRIPTOR, "g_sum_amount")


def pass3_pairs(eligible_rows: DataFrame, groups: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each eligible posting row left by passes 1 and 2 with every amount group of its account.

    The output grows with postings times groups per account: a review view, not
    part of the ledger plan (which reduces pass 3 to one row per account). Postings and
    groups of a busy account are dealt into blocks of about ``block``, and every two blocks
    meet on their own, so no task lists all pairs of an account.
    """
    where = ["due_dt", "acct_key"]
    left = written(eligible_rows.where((F.col("n1") != 1) & (F.col("n2") != 1)).select("crnt_acct_trx_key", *where), "left")
    g = written(groups.select("due_dt", *[F.col(c).alias("g_" + c) for c in [*S.DESCRIPTOR, AMOUNT]], F.col("acct_key")), "groups")
    n, m = F.col("n"), F.col("m")
    sizes = written(left.groupBy(*where).agg(F.count(F.lit(1)).alias("n"))
                    .join(g.groupBy(*where).agg(F.count(F.lit(1)).alias("m")), where), "sizes")
    total = sizes.agg(F.sum(n * m)).first()[0] or 0
    # Pairs take far more room than what they are made of, so their number decides how many tasks list them.
    tasks = 1 + (total + left.count() + g.count()) // block**2
    busy = bounded_broadcast(sizes.where(n * m > block**2).select(*where, F.ceil(n / block).alias("n"), F.ceil(m / block).alias("m")))

    def dealt(rows, own, other, by):
        """Rows of busy accounts with their block, once for each block of the other side."""
        number = {own: F.pmod(F.xxhash64(*by), F.col(own)), other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))}
        return (rows.join(busy, where).select(*rows.columns, *[number[c].alias(f"{c}_block") for c in ("n", "m")])
                .repartition(tasks, *where, "n_block", "m_block"))

    out = ["crnt_acct_trx_key", *G_DESCRIPTOR, "g_" + AMOUNT]
    ordinary = (left.join(busy, where, "left_anti").repartition(tasks, *where)
                .join(g.join(busy, where, "left_anti").repartition(tasks, *where).hint("merge"), where, "left"))
    met = dealt(left, "n", "m", ["crnt_acct_trx_key"]).join(
        dealt(g, "m", "n", [*G_DESCRIPTOR, "g_" + AMOUNT]).hint("merge"), [*where, "n_block", "m_block"])
    return ordinary.select(*out).union(met.select(*out))


def candidate_counts(eligible_rows: DataFrame) -> DataFrame:
    return eligible_rows.select("crnt_acct_trx_key", "acct_key", "value_dt",
                                F.col("n1").alias("n_pass1"), F.col("n2").alias("n_pass2"),
                                F.col("n3").alias("n_pass3"))


def tied_candidates(p1_pairs: DataFrame, p2_pairs: DataFrame) -> DataFrame:
    """Candidates of postings with two or more candidates in pass 1 or in pass 2."""
    one = p1_pairs.where(F.col("n1") >= 2).select(
        "crnt_acct_trx_key", *G_DESCRIPTOR, F.lit(1).alias("pass"),
        F.col("g_" + AMOUNT).cast("decimal(27,0)").alias("g_amount"))
    two = p2_pairs.where(F.col("n2") >= 2).select(
        "crnt_acct_trx_key", *G_DESCRIPTOR, F.lit(2).alias("pass"),
        F.col("g_sum_amount").cast("decimal(27,0)").alias("g_amount"))
    return one.unionByName(two)


def pass_key_sets(eligible_rows: DataFrame) -> DataFrame:
    """Per posting key and pass: candidate pairs summed over the key's rows, and the set it falls in.

    Pair counts come straight from the candidate counts, so no pair is materialised.
    """
    per_key = (eligible_rows.where(F.col("crnt_acct_trx_key").isNotNull())
               .groupBy("crnt_acct_trx_key")
               .agg(F.sum("n1").alias("p1"), F.sum("n2").alias("p2"), F.sum("n3").alias("p3")))
    long = per_key.select("crnt_acct_trx_key", F.explode(F.array(
        *[F.struct(F.lit(i).alias("pass"), F.col(f"p{i}").alias("n_pairs")) for i in (1, 2, 3)]
    )).alias("x")).select("crnt_acct_trx_key", "x.pass", "x.n_pairs")
    status = (F.when(F.col("n_pairs") == 1, "matched").when(F.col("n_pairs") > 1, "ambiguous")
              .otherwise("missed"))
    return long.withColumn("n_pairs", F.col("n_pairs").cast("bigint")).withColumn("status", status)


def exclusive_account_matches(unresolved: DataFrame, free_groups: DataFrame) -> DataFrame:
    """One-to-one resolution of account-only ties, in rounds.

    ``unresolved`` holds the distinct (due_dt, crnt_acct_trx_key, acct_key, match_amount)
    of keys still open, ``free_groups`` the amount groups no accepted pass-1 or pass-2 match used.
    A key's candidates are the free groups of its account with one of its amounts or,
    if there are none, all free groups of its account. A round accepts each group that is the
    only candidate of exactly one key; both leave before the next round. Groups are
    counted per account and amount before the keys meet them, so no pair is ever listed.
    """
    where = ["due_dt", "acct_key"]
    groups = written(free_groups.select(*dict.fromkeys(["due_dt", *S.DESCRIPTOR, AMOUNT])).withColumn("_id", F.monotonically_increasing_id()), "free")
    keys, left, accepted = written(unresolved, "open"), groups, []
    while True:
        by_amount = left.groupBy(*where, AMOUNT).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_id"))
        by_account = by_amount.groupBy(*where).agg(F.sum("_n").alias("_n_all"), F.min("_id").alias("_id_all"))
        own = (keys.join(by_amount, [*where, AMOUNT], "left").groupBy(*where, "crnt_acct_trx_key")
               .agg(F.sum("_n").alias("_n"), F.min("_id").alias("_id")).join(by_account, where))
        claims = (own.where(F.coalesce("_n", "_n_all") == 1)
                  .groupBy(F.when(F.col("_n").isNull(), F.col("_id_all")).otherwise(F.col("_id")).alias("_id"))
                  .agg(F.count(F.lit(1)).alias("_claims"), F.min("crnt_acct_trx_key").alias("crnt_acct_trx_key")))
        won = written(claims.where("_claims = 1").select("crnt_acct_trx_key", "_id", F.lit(len(accepted) + 1).alias("round")), "round")
        accepted.append(won)
        if won.isEmpty():
            break
        keys = written(keys.join(won, "crnt_acct_trx_key", "left_anti"), "open")
        left = written(left.join(won, "_id", "left_anti"), "free")
    return reduce(DataFrame.union, accepted).join(groups, "_id").select(
        "crnt_acct_trx_key", *[F.col(c).alias("g_" + c) for c in S.DESCRIPTOR], F.col(AMOUNT).alias("g_" + AMOUNT), "round")


def pass_precision(card_rows: DataFrame, card_fields: DataFrame, reviewed: DataFrame) -> DataFrame:
    """How often each outcome is right for the postings that clerks checked by hand.

    A match is right if its card group holds a card row linked to the posting. Per
    outcome: ``n_reviewed`` rows, ``n_linked`` of them with any link, ``n_right`` and ``precision``,
    the last NULL for outcomes without a match.
    """
    links = reviewed.groupBy("crnt_acct_trx_key").agg(F.count("trx_key").alias("_links"))
    rows = written(card_rows.join(links, "crnt_acct_trx_key").select("crnt_acct_trx_key", "due_dt", "acct_key", "outcome", "card", "_links")
                   .withColumn("_row", F.monotonically_increasing_id()), "reviewed")
    linked = reviewed.where("trx_key is not null").select("crnt_acct_trx_key", "trx_key").distinct()
    cards = card_fields.select("due_dt", "trx_key", *[F.col(c).alias("_c_" + c) for c in [*S.DESCRIPTOR, AMOUNT]]).distinct()
    card = {"acct_key": F.col("acct_key"), "trx_dt": F.col("card.g_trx_dt"), "chnl_cd": F.col("card.dbc_chnl_cd")}
    same = reduce(Column.__and__, [F.col("_c_" + c).eqNullSafe(card.get(c, F.col(f"card.{c}"))) for c in S.DESCRIPTOR])
    same = same & ((F.col("outcome") == "pass2") | (F.col("_c_" + AMOUNT) == F.col("card.g_amount")))
    right = (rows.where(F.col("outcome").isin(*S.MATCHED_OUTCOMES)).join(linked, "crnt_acct_trx_key")
             .join(cards, ["due_dt", "trx_key"]).where(same).select("_row").distinct().withColumn("_right", F.lit(1)))
    n, n_right = F.count(F.lit(1)), F.count("_right")
    return (rows.join(right, "_row", "left").groupBy("outcome")
            .agg(n.alias("n_reviewed"), F.count(F.when(F.col("_links") > 0, 1)).alias("n_linked"), n_right.alias("n_right"))
            .withColumn("precision", F.when(F.col("outcome").isin(*S.MATCHED_OUTCOMES), F.col("n_right") / F.col("n_reviewed"))))
