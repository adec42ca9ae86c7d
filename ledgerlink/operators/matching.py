"""The three matching passes.

A posting's candidates depend only on its *match signature*: load date, account,
value date, rounded amount and title. Postings sharing a signature (repeated
deliveries, identical purchases) have identical candidates, so the passes run on
distinct signatures and the result is joined back to the postings once, on the
signature. That join is many-to-one: no pass ever multiplies postings.

* Pass 1: amount groups of the same account, day and amount whose location
  agrees with the title (equi-join on the four keys with the text test as a
  residual), counted per signature.
* Pass 2: total groups of the same account and day whose summed amount equals the
  posting's; pre-aggregated to one row per (day, account, day, sum).
* Pass 3: amount groups of the same account, any day or amount; pre-aggregated to
  one row per (load date, account).

Candidates are never consumed: every pass sees every group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X
from ledgerlink.operators.candidates import AMOUNT, card_attributes

SIGNATURE = ["due_dt", "acct_key", "value_dt", AMOUNT, "title"]
TEXT_MODES = ("contains", "like")


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def location_tests(norm_title: Column, stripped_title: Column, city: Column,
                   stripped_address: Column) -> dict[str, Column]:
    """The three location tests between a posting and a group.

    ``city_ok``: the trimmed city is non-empty and the normalised title contains it.
    ``address_ok``: the stripped title is non-empty and the group's greatest stripped
    address contains it. ``like_ok``: the written pattern test, title LIKE city and
    address LIKE stripped title.
    """
    trimmed = X.trim_city(city)
    return {
        "city_ok": X.contains_nonempty(norm_title, trimmed),
        "address_ok": X.contains_nonempty(stripped_address, stripped_title),
        "like_ok": X.like_matches(norm_title, trimmed) & X.like_matches(stripped_address, stripped_title),
    }


def pass1_test(text_mode: str, norm_title: Column, stripped_title: Column, city: Column,
               stripped_address: Column) -> Column:
    if text_mode not in TEXT_MODES:
        raise ValueError(f"text_mode must be one of {TEXT_MODES}")
    t = location_tests(norm_title, stripped_title, city, stripped_address)
    return t["city_ok"] & t["address_ok"] if text_mode == "contains" else t["like_ok"]


def _group_card(amount: str = AMOUNT) -> Column:
    """The candidate as a struct of the nine ledger attributes, its size, day, amount and stripped address.

    All passes carry the same fields, so they read the same columns of the card groups
    and share one shuffle of them.
    """
    return F.struct(*card_attributes(), "n_card_rows", F.col("trx_dt").alias("g_trx_dt"),
                    F.col(amount).cast("decimal(27,0)").alias("g_amount"), F.col("max_stripped_address").alias("address"))


JOIN_AMOUNT = "_amount27"


def signatures(card_postings: DataFrame) -> DataFrame:
    """Distinct match signatures of card-payment postings, with their normalised text.

    ``_amount27`` is the rounded amount widened to the type of summed amounts, so
    pass 1 and pass 2 join on identical key expressions and share one shuffle.
    """
    return (card_postings
            .select("due_dt", "acct_key", "value_dt", X.posting_amount("trx_amt_pln").alias(AMOUNT),
                    "title")
            .distinct()
            .withColumn(JOIN_AMOUNT, F.col(AMOUNT).cast("decimal(27,0)"))
            .withColumn("norm_title", X.normalize_title("title"))
            .withColumn("stripped_title", X.strip_punctuation("title")))


def pass1_candidate_lists(groups: DataFrame) -> DataFrame:
    """One row per (load date, account, day, amount) with its amount groups as an array.

    The array holds one account's groups of one rounded amount on one day: its
    length is bounded by that account's cards and merchants, not by the data.
    """
    return (groups.groupBy("due_dt", "acct_key", "trx_dt", F.col(AMOUNT).cast("decimal(27,0)").alias(JOIN_AMOUNT))
            .agg(F.collect_list(_group_card()).alias("cands")))


def pass2_by_key(totals: DataFrame) -> DataFrame:
    """Total groups reduced to one row per (load date, account, day, sum): ``n2`` and ``c2``."""
    return (totals.groupBy("due_dt", "acct_key", "trx_dt", F.col("sum_amount").alias(JOIN_AMOUNT))
            .agg(F.count(F.lit(1)).alias("n2"), F.min(_group_card("sum_amount")).alias("c2")))


def pass3_by_account(groups: DataFrame) -> DataFrame:
    """Amount groups reduced to one row per (load date, account): ``n3`` and ``c3``."""
    return (groups.groupBy("due_dt", "acct_key")
            .agg(F.count(F.lit(1)).alias("n3"), F.min(_group_card()).alias("c3")))


def activity_with_pass3(activity_days: DataFrame, groups: DataFrame) -> DataFrame:
    """Account-days with card activity, each carrying its account's pass-3 candidates.

    A posting is eligible exactly when its account-day is here, and only eligible
    postings reach pass 3, so one join supplies both.
    """
    return activity_days.join(pass3_by_account(groups), ["due_dt", "acct_key"], "left")


def outcome_expr(use_pass3: bool = True) -> Column:
    n1, n2, n3 = F.col("n1"), F.col("n2"), F.col("n3")
    o = (F.when(~F.col("eligible"), "no_card_activity")
         .when(n1 == 1, "pass1").when(n2 == 1, "pass2"))
    if use_pass3:
        return o.when(n3 == 1, "pass3").when(n3 >= 2, "ambiguous").otherwise("unmatched")
    return o.when((n1 >= 2) | (n2 >= 2), "ambiguous").otherwise("unmatched")


def _left_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Left join on (left column, right column) pairs; the right key columns are dropped."""
    right_keys = {rc for _, rc in keys}
    r = right.select(*[F.col(c).alias("_k_" + c) if c in right_keys else F.col(c) for c in right.columns])
    cond = [F.col(lc) == F.col("_k_" + rc) for lc, rc in keys]
    return left.join(r, cond, "left").drop(*["_k_" + rc for rc in right_keys])


def resolve_signatures(sigs: DataFrame, activity3: DataFrame, candidate_lists: DataFrame,
                       pass2: DataFrame, text_mode: str = "contains", use_pass3: bool = True) -> DataFrame:
    """Per signature: eligibility, the three candidate counts, outcome and accepted card.

    Three many-to-one left joins and no aggregation afterwards, so adaptive
    execution can split a skewed signature partition across tasks. Counts range
    over all groups whatever earlier passes found and are 0 without a candidate.
    """
    day = [("due_dt", "due_dt"), ("acct_key", "acct_key"), ("value_dt", "trx_dt")]
    r = _left_join(sigs, activity3.withColumn("_active", F.lit(True)), day)
    r = _left_join(r, candidate_lists, day + [(JOIN_AMOUNT, JOIN_AMOUNT)])
    hits = F.filter("cands", lambda g: pass1_test(text_mode, F.col("norm_title"), F.col("stripped_title"),
                                                  g["trx_city_nm"], g["address"]))
    r = (r.withColumn("n1", F.coalesce(F.size(hits), F.lit(0)).cast("bigint"))
         .withColumn("c1", F.try_element_at(hits, F.lit(1))).drop("cands"))
    r = _left_join(r, pass2, day + [(JOIN_AMOUNT, JOIN_AMOUNT)])
    r = (r.withColumn("eligible", F.coalesce(F.col("_active"), F.lit(False)))
         .fillna(0, ["n2", "n3"]).drop("_active"))
    outcome = outcome_expr(use_pass3)
    card = (F.when(outcome == "pass1", F.col("c1")).when(outcome == "pass2", F.col("c2"))
            .when(outcome == "pass3", F.col("c3")))
    return r.select(*SIGNATURE, "eligible", "n1", "n2", "n3", "c1", "c2", "c3",
                    outcome.alias("outcome"), card.dropFields("address").alias("card"))


def attach_resolution(card_postings: DataFrame, resolution: DataFrame,
                      extra: tuple = ()) -> DataFrame:
    """Join each card-payment posting row to the resolution of its signature.

    Signature columns may be NULL, so they are compared NULL-safely. Adds the
    nine card attributes, ``outcome`` and any ``extra`` resolution columns.
    """
    r = resolution.select(*[F.col(c).alias("_r_" + c) for c in SIGNATURE], "outcome", "card",
                          *[c for c in extra if c != "card"])
    own = {c: card_postings[c] for c in SIGNATURE if c != AMOUNT}
    own[AMOUNT] = X.posting_amount(card_postings["trx_amt_pln"])
    cond = [own[c].eqNullSafe(r["_r_" + c]) for c in SIGNATURE]
    joined = card_postings.join(r, cond, "left")
    return joined.select(*card_postings.columns,
                         *[F.col("card." + n).alias(n) for n in S.CARD_ATTRIBUTE_NAMES],
                         "outcome", *extra)
