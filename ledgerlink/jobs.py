"""Jobs a data team runs: each takes a session and the folder (or layout) of the
four input tables, plus its parameters, and returns a lazy DataFrame.

``D`` is the run (load) date; range jobs take ``first``/``last`` load dates and
default to the whole span of the postings feed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X
from ledgerlink.operators import candidates as C
from ledgerlink.operators import quality as Q
from ledgerlink.operators import reports as RP
from ledgerlink.operators import review as RV
from ledgerlink.operators import routing as R
from ledgerlink.plans.reconcile import DEFAULT_POLICY, Policy, ReconcilePlan
from ledgerlink.sources import tables as T

DEFAULT_RUN_DATE = "2021-10-31"


def plan_for(spark: SparkSession, tables, dates=DEFAULT_RUN_DATE,
             policy: Policy = DEFAULT_POLICY) -> ReconcilePlan:
    """The reconciliation plan over the load dates ``dates`` (one date or a (first, last) pair)."""
    return ReconcilePlan(T.load_inputs(spark, tables, dates), policy)


def date_range(spark: SparkSession, tables, first=None, last=None) -> T.LoadDates:
    if first is None or last is None:
        bounds = T.load_date_bounds(spark, tables)
        first = bounds.first if first is None else first
        last = bounds.last if last is None else last
    return T.LoadDates.of((first, last))


# Loading -------------------------------------------------------------------

def load_postings(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings of one load date with the 44 declared columns."""
    return T.load_postings(spark, tables, run_date)


def load_cards(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Card transactions of one load date with the 51 declared columns."""
    return T.load_cards(spark, tables, run_date)


def load_products_as_of(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Product hierarchy versions valid on the run date."""
    return T.load_products_as_of(spark, tables, run_date)


def load_trx_types_as_of(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Transaction type versions valid on the run date."""
    return T.load_trx_types_as_of(spark, tables, run_date)


# Reconciliation ---------------------------------------------------------------

def reconcile(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The ledger of one load date: a row per routed posting with card attributes and outcome."""
    return plan_for(spark, tables, run_date).ledger


def reconcile_like_mode(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The ledger with the written LIKE location test in pass 1."""
    return plan_for(spark, tables, run_date, Policy(text_mode="like")).ledger


def reconcile_without_pass3(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The ledger with the account-only third pass turned off."""
    return plan_for(spark, tables, run_date, Policy(use_pass3=False)).ledger


def reconcile_with_card_lookahead(spark, tables, run_date=DEFAULT_RUN_DATE, last_card_date=None) -> DataFrame:
    """The ledger of one load date, matched with card rows loaded from that day to ``last_card_date``.

    Card rows often arrive after their postings; by default all later ones count.
    """
    inputs = T.load_inputs(spark, tables, run_date)
    date = T.to_date(run_date)
    if last_card_date is None:
        last_card_date = T.as_layout(tables).read(spark, "cards").agg(F.max("due_dt")).first()[0] or date
    cards = T.load_cards(spark, tables, (date, max(date, T.to_date(last_card_date))))
    return ReconcilePlan(inputs | {"cards": cards.withColumn("due_dt", F.lit(date))}).ledger


def _last_card_date(spark, tables):
    return T.as_layout(tables).read(spark, "cards").agg(F.max("due_dt")).first()[0]


def open_items_ledger(spark, tables, first=None, last=None, last_card_date=None) -> DataFrame:
    """The ledger of a range of load dates, each card payment settled on the first day its card rows allow, or left open.

    ``last_card_date`` is the last load date of card rows to wait for, by default the last there is.
    ``plans.open_items.run_day`` keeps the same ledger as a table, day by day.
    """
    from ledgerlink.plans import open_items
    dates = date_range(spark, tables, first, last)
    return open_items.open_items(spark, tables, dates, last_card_date or _last_card_date(spark, tables) or dates.last)


def reconcile_literal(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The legacy job's four appends for one load date, tagged with their write stage."""
    from ledgerlink.plans.literal import reconcile_literal as literal_plan
    return literal_plan(T.load_inputs(spark, tables, run_date))


def reconcile_backfill(spark, tables, first=None, last=None) -> DataFrame:
    """The ledgers of every load date in a range, computed as one plan keyed by ``due_dt``."""
    return plan_for(spark, tables, date_range(spark, tables, first, last)).ledger


def passthrough_ledger(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The first write stage: non-card postings as ledger rows with outcome passthrough."""
    return plan_for(spark, tables, run_date).passthrough_ledger


def unresolved_postings(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Card-payment postings no pass resolved, with the reason, without card attributes."""
    ledger = plan_for(spark, tables, run_date).ledger
    return ledger.where(F.col("outcome").isin(*S.UNRESOLVED_OUTCOMES)).select(*S.POSTING_NAMES, "outcome")


def _matches(spark, tables, run_date, outcome) -> DataFrame:
    ledger = plan_for(spark, tables, run_date).ledger
    return ledger.where(F.col("outcome") == outcome).select(
        "crnt_acct_trx_key", "acct_key", "value_dt", "trx_amt_pln", *S.CARD_ATTRIBUTE_NAMES)


def pass1_matches(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings resolved by exactly one card group of equal amount and location."""
    return _matches(spark, tables, run_date, "pass1")


def pass2_matches(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings resolved by exactly one card group whose summed amount equals theirs."""
    return _matches(spark, tables, run_date, "pass2")


def pass3_matches(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings resolved because their account has exactly one card group."""
    return _matches(spark, tables, run_date, "pass3")


# Routing --------------------------------------------------------------------

def classify_postings(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each posting row with its category, product level and route."""
    return plan_for(spark, tables, run_date).classified.select(
        "crnt_acct_trx_key", "acct_key", "sys_cd", "trx_cd", "prd_key", "cat_data_prep_cd",
        "prd_lvl4_cd", "route")


def lookup_product(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each posting row with the product level of every product version valid on its date."""
    inputs = T.load_inputs(spark, tables, run_date)
    return R.lookup_product(inputs["postings"], inputs["products"]).select(
        "crnt_acct_trx_key", "prd_key", "sys_cd", "prd_lvl4_cd",
        F.col("product_start_dt").alias("start_dt"))


def lookup_type(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each posting row with the category of every transaction type version valid on its date."""
    inputs = T.load_inputs(spark, tables, run_date)
    return R.lookup_type(inputs["postings"], inputs["trx_types"]).select(
        "crnt_acct_trx_key", "trx_cd", "sys_cd", "cat_data_prep_cd",
        F.col("type_start_dt").alias("start_dt"))


def route_card_postings(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings routed to card matching, 44 columns."""
    return plan_for(spark, tables, run_date).card_postings


def route_passthrough(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings routed to the ledger without matching, 44 columns."""
    return plan_for(spark, tables, run_date).passthrough


def dropped_postings(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings that never reach the ledger, technical or unclassified, with the reason."""
    return plan_for(spark, tables, run_date).dropped.select(
        "crnt_acct_trx_key", "trx_cd", "sys_cd", "prd_key", "reason")


# Card preparation -------------------------------------------------------------

def posting_match_fields(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The normalised amount and title text matching compares, per card-payment posting."""
    rows = C.with_posting_match_fields(plan_for(spark, tables, run_date).card_postings)
    return rows.select("crnt_acct_trx_key", "acct_key", "value_dt", C.AMOUNT, "norm_title",
                       "stripped_title")


def card_match_fields(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The normalised amount, city and address matching compares, per card transaction."""
    rows = C.with_card_match_fields(T.load_cards(spark, tables, run_date))
    return rows.select("trx_key", "acct_key", "trx_dt", "dbc_key", C.AMOUNT, "trimmed_city",
                       "stripped_address")


def prune_cards(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Card transactions on an account and day of some card-payment posting, 51 columns."""
    return plan_for(spark, tables, run_date).pruned_cards.select(*S.CARD_NAMES)


def card_eligibility(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Whether any card transaction exists on each card-payment posting's account and value date."""
    plan = plan_for(spark, tables, run_date)
    return C.with_eligibility(plan.card_postings, plan.activity_days).select(
        "crnt_acct_trx_key", "acct_key", "value_dt", "eligible")


def card_eligibility_literal(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Eligibility as the legacy job decides it: own account and transaction date present."""
    return plan_for(spark, tables, run_date).card_postings.select(
        "crnt_acct_trx_key", "acct_key", "trx_dt", "value_dt", C.literal_eligibility().alias("eligible"))


def amount_groups(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Pass-1 and pass-3 candidates: card rows by descriptor and rounded amount."""
    return plan_for(spark, tables, run_date).amount_groups.drop("due_dt")


def total_groups(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Pass-2 candidates: card rows by descriptor with rounded amounts summed."""
    return plan_for(spark, tables, run_date).total_groups.select(
        *S.DESCRIPTOR, "sum_amount", *C.GROUP_MAXIMA, "n_card_rows")


def card_account_days(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Distinct account-days of pruned card transactions with row and card counts."""
    return C.card_account_days(plan_for(spark, tables, run_date).pruned_cards).drop("due_dt")


def account_days(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Card-payment postings and card rows per account and value date: where the work and skew lie."""
    plan = plan_for(spark, tables, run_date)
    posts = plan.card_postings.groupBy("due_dt", "acct_key", "value_dt").agg(
        F.count(F.lit(1)).alias("n_postings"))
    cards = (plan.inputs["cards"].groupBy("due_dt", "acct_key", F.col("trx_dt").alias("value_dt"))
             .agg(F.count(F.lit(1)).alias("n_card_rows")))
    return (posts.join(cards, ["due_dt", "acct_key", "value_dt"], "left")
            .select("acct_key", "value_dt", "n_postings",
                    F.coalesce("n_card_rows", F.lit(0)).alias("n_card_rows")))


def orphan_card_rows(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Card transactions with no card-payment posting on their account and day, 51 columns."""
    plan = plan_for(spark, tables, run_date)
    return (plan.inputs["cards"].join(C.posting_days(plan.card_postings),
                                      ["due_dt", "acct_key", "trx_dt"], "left_anti")
            .select(*S.CARD_NAMES))


# Review of the passes ---------------------------------------------------------

def location_test_pairs(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Location evidence between each card-payment posting and each same-day, same-amount group."""
    plan = plan_for(spark, tables, run_date)
    return RV.location_test_pairs(plan.card_postings, plan.amount_groups)


def _pairs_out(pairs: DataFrame, amount: str) -> DataFrame:
    return pairs.select("crnt_acct_trx_key", *RV.G_DESCRIPTOR, amount)


def pass1_pairs(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Eligible postings with each pass-1 candidate, or one NULL-padded row."""
    plan = plan_for(spark, tables, run_date)
    return _pairs_out(RV.pass1_pairs(plan.eligible_rows, plan.amount_groups), "g_" + C.AMOUNT)


def pass2_pairs(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Eligible postings with each pass-2 candidate, or one NULL-padded row."""
    plan = plan_for(spark, tables, run_date)
    return _pairs_out(RV.pass2_pairs(plan.eligible_rows, plan.total_groups), "g_sum_amount")


def pass3_pairs(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings left by passes 1 and 2 with each amount group of their account."""
    plan = plan_for(spark, tables, run_date)
    return RV.pass3_pairs(plan.eligible_rows, plan.amount_groups)


def candidate_counts(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Candidates of each eligible posting row in each pass."""
    return RV.candidate_counts(plan_for(spark, tables, run_date).eligible_rows)


def tied_candidates(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every candidate of postings tied in pass 1 or pass 2, for review."""
    plan = plan_for(spark, tables, run_date)
    return RV.tied_candidates(RV.pass1_pairs(plan.eligible_rows, plan.amount_groups),
                              RV.pass2_pairs(plan.eligible_rows, plan.total_groups))


def pass_key_sets(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Matched, ambiguous and missed posting keys per pass, counting pairs as the legacy job does."""
    return RV.pass_key_sets(plan_for(spark, tables, run_date).eligible_rows)


def shared_card_matches(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Card groups accepted by two or more postings, since candidates are never consumed."""
    rows = plan_for(spark, tables, run_date).card_rows.where(F.col("outcome").isin(*S.MATCHED_OUTCOMES))
    desc = [F.col("acct_key"), F.col("card.g_trx_dt").alias("trx_dt"), F.col("card.mcc_cd").alias("mcc_cd"),
            F.col("card.dbc_key").alias("dbc_key"), F.col("card.dbc_id").alias("dbc_id"),
            F.col("card.trx_country_cd").alias("trx_country_cd"),
            F.col("card.trx_city_nm").alias("trx_city_nm"), F.col("card.dbc_chnl_cd").alias("chnl_cd")]
    return (rows.select(*desc, "crnt_acct_trx_key", "outcome")
            .groupBy(*S.DESCRIPTOR)
            .agg(F.countDistinct("crnt_acct_trx_key").alias("n_keys"),
                 F.countDistinct(F.when(F.col("outcome") == "pass3", F.col("crnt_acct_trx_key"))).alias("n_pass3"),
                 F.min("crnt_acct_trx_key").alias("min_key"))
            .where(F.col("n_keys") >= 2))


def split_payment_detail(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """For postings resolved by a summed group: the group's day, card and number of card rows."""
    rows = plan_for(spark, tables, run_date).card_rows.where(F.col("outcome") == "pass2")
    return rows.select("crnt_acct_trx_key", "acct_key", F.col("card.g_trx_dt").alias("g_trx_dt"),
                       F.col("card.dbc_key").alias("g_dbc_key"), F.col("card.n_card_rows").alias("n_card_rows"),
                       X.posting_amount("trx_amt_pln").cast("decimal(27,0)").alias("sum_amount"))


def exclusive_account_matching(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Resolve account-only ties one-to-one, consuming the groups earlier passes used."""
    plan = plan_for(spark, tables, run_date)
    rows = plan.card_rows
    open_rows = rows.where(F.col("outcome").isin("pass3", "ambiguous"))
    one_account = (open_rows.groupBy("due_dt", "crnt_acct_trx_key")
                   .agg(F.countDistinct("acct_key").alias("_n_acct")).where(F.col("_n_acct") == 1).drop("_n_acct"))
    open_keys = (open_rows.select("due_dt", "crnt_acct_trx_key", "acct_key", X.posting_amount("trx_amt_pln").alias(C.AMOUNT)).distinct()
                 .join(one_account, ["due_dt", "crnt_acct_trx_key"], "left_semi"))
    used = rows.where(F.col("outcome").isin("pass1", "pass2")).select(
        "due_dt", "outcome", F.col("acct_key").alias("u_acct_key"), F.col("card.g_trx_dt").alias("u_trx_dt"),
        F.col("card.mcc_cd").alias("u_mcc_cd"), F.col("card.dbc_key").alias("u_dbc_key"),
        F.col("card.dbc_id").alias("u_dbc_id"), F.col("card.trx_country_cd").alias("u_trx_country_cd"),
        F.col("card.trx_city_nm").alias("u_trx_city_nm"), F.col("card.dbc_chnl_cd").alias("u_chnl_cd"),
        X.posting_amount("trx_amt_pln").alias("u_match_amount")).distinct()
    groups = plan.amount_groups
    same = [groups["due_dt"] == used["due_dt"]] + [
        groups[c].eqNullSafe(used["u_" + c]) for c in S.DESCRIPTOR]
    same_amount = (used["outcome"] == "pass2") | (groups[C.AMOUNT] == used["u_match_amount"])
    free = groups.join(used, [*same, same_amount], "left_anti")
    return RV.exclusive_account_matches(open_keys, free)


def match_precision_by_pass(spark, tables, first=None, last=None) -> DataFrame:
    """How often each pass picks the right card, judged by the postings that clerks checked by hand."""
    plan = plan_for(spark, tables, date_range(spark, tables, first, last))
    return RV.pass_precision(plan.card_rows, plan.card_fields, T.load_reviews(spark, tables))


# Input checks -------------------------------------------------------------------

def input_quality_report(spark, tables, run_date=DEFAULT_RUN_DATE, thresholds: dict | None = None) -> DataFrame:
    """Rows of one load date breaking each precondition the job relies on; optionally a gate."""
    i = T.load_inputs(spark, tables, run_date)
    report = Q.input_quality(i["postings"], i["cards"], i["products"], i["trx_types"])
    return Q.enforce_quality(report, thresholds or {})


def posting_key_duplicates(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Posting keys delivered more than once on a load date, and whether the copies differ."""
    return Q.key_duplicates(T.load_postings(spark, tables, run_date), "crnt_acct_trx_key")


def card_key_duplicates(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Card transaction keys delivered more than once on a load date."""
    return Q.key_duplicates(T.load_cards(spark, tables, run_date), "trx_key")


def dimension_version_overlaps(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Dictionary keys with several versions valid on the run date."""
    return Q.version_overlaps(T.load_products_as_of(spark, tables, run_date),
                              T.load_trx_types_as_of(spark, tables, run_date))


def unknown_dimension_codes(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings whose transaction code or product has no version valid on the run date."""
    i = T.load_inputs(spark, tables, run_date)
    return Q.unknown_codes(i["postings"], i["products"], i["trx_types"])


def posting_dedup_latest(spark, tables) -> DataFrame:
    """The postings feed reduced to the latest delivery per posting key, all load dates."""
    rows = T.conform(T.as_layout(tables).read(spark, "postings"), S.POSTING_COLUMNS, "postings")
    return Q.latest_delivery(rows, "crnt_acct_trx_key")


def card_dedup_latest(spark, tables) -> DataFrame:
    """The card feed reduced to the latest delivery per transaction key, all load dates."""
    rows = T.conform(T.as_layout(tables).read(spark, "cards"), S.CARD_COLUMNS, "cards")
    return Q.latest_delivery(rows, "trx_key")


def ledger_coverage_check(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per posting key: every routed row ends in the ledger or the dropped list exactly once."""
    plan = plan_for(spark, tables, run_date)
    return RP.ledger_coverage(plan.inputs["postings"], plan.classified, plan.ledger, plan.dropped)


def feed_volume_by_load_date(spark, tables) -> DataFrame:
    """Both fact feeds side by side per load date."""
    layout = T.as_layout(tables)
    return RP.feed_volume_by_load_date(
        T.conform(layout.read(spark, "postings"), S.POSTING_COLUMNS, "postings"),
        T.conform(layout.read(spark, "cards"), S.CARD_COLUMNS, "cards"))


def feed_lag_profile(spark, tables) -> DataFrame:
    """Rows per feed by days between purchase and load date, over all load dates."""
    layout = T.as_layout(tables)
    return RP.feed_lag_profile(
        T.conform(layout.read(spark, "postings"), S.POSTING_COLUMNS, "postings"),
        T.conform(layout.read(spark, "cards"), S.CARD_COLUMNS, "cards"))


def late_card_misses(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings without card activity whose card transaction was loaded on another date.

    The misses' account-days filter the card table first (a semi join, broadcast by
    adaptive execution while the misses are few), so only matching card rows of
    other load dates are aggregated.
    """
    plan = plan_for(spark, tables, run_date)
    misses = plan.card_rows.where((F.col("outcome") == "no_card_activity")
                                  & F.col("acct_key").isNotNull() & F.col("value_dt").isNotNull())
    days = misses.select("acct_key", F.col("value_dt").alias("trx_dt")).distinct()
    cards = T.conform(T.as_layout(tables).read(spark, "cards"), S.CARD_COLUMNS, "cards")
    other = (cards.where(F.col("due_dt") != F.lit(T.to_date(run_date)))
             .join(days, ["acct_key", "trx_dt"], "left_semi")
             .groupBy("acct_key", F.col("trx_dt").alias("value_dt"))
             .agg(F.min("due_dt").alias("first_card_due_dt"), F.max("due_dt").alias("last_card_due_dt"),
                  F.count(F.lit(1)).alias("n_card_rows")))
    return misses.join(other, ["acct_key", "value_dt"], "inner").select(
        "crnt_acct_trx_key", "acct_key", "value_dt", "first_card_due_dt", "last_card_due_dt", "n_card_rows")


# Reports --------------------------------------------------------------------------

def outcome_audit(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows and keys per outcome of one load date, all nine outcomes present."""
    return RP.outcome_audit(plan_for(spark, tables, run_date).outcomes)


def outcome_counts_by_date(spark, tables, first=None, last=None) -> DataFrame:
    """Rows per load date and outcome over a range of dates."""
    return RP.outcome_counts_by_date(plan_for(spark, tables, date_range(spark, tables, first, last)).outcomes)


def account_outcome_summary(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Outcomes per account on the run date."""
    return RP.account_outcome_summary(plan_for(spark, tables, run_date).ledger)


def mcc_spend_by_account(spark, tables, first=None, last=None) -> DataFrame:
    """Card spending per account and merchant category over a range of load dates."""
    return RP.mcc_spend_by_account(reconcile_backfill(spark, tables, first, last))


def mcc_enrichment_by_day(spark, tables, first=None, last=None) -> DataFrame:
    """Share of card-payment postings that received a merchant category, per load date."""
    return RP.mcc_enrichment_by_day(reconcile_backfill(spark, tables, first, last))


def unmatched_amount_exposure(spark, tables, first=None, last=None) -> DataFrame:
    """Money in unresolved card-payment postings per load date and reason."""
    return RP.unmatched_amount_exposure(reconcile_backfill(spark, tables, first, last))


def top_unmatched_titles(spark, tables, run_date=DEFAULT_RUN_DATE, k: int = 20) -> DataFrame:
    """The k titles most often left unresolved on the run date."""
    return RP.top_unmatched_titles(plan_for(spark, tables, run_date).ledger, k)


def mcc_mix_by_pass(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Merchant-category mix assigned by each matching pass."""
    return RP.mcc_mix_by_pass(plan_for(spark, tables, run_date).ledger)


def like_mode_differences(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Postings whose outcome or card changes when pass 1 uses the LIKE test."""
    def triples(ledger):
        return ledger.select("crnt_acct_trx_key", "outcome", "dbc_key").distinct()
    a = triples(reconcile(spark, tables, run_date))
    b = triples(reconcile_like_mode(spark, tables, run_date))
    return (a.subtract(b).select("crnt_acct_trx_key", F.lit("default").alias("side"), "outcome", "dbc_key")
            .unionByName(b.subtract(a).select("crnt_acct_trx_key", F.lit("like").alias("side"),
                                              "outcome", "dbc_key")))


def approx_distinct_cards_per_mcc(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Rows and approximate distinct cards per merchant category on a load date."""
    return RP.approx_distinct_cards_per_mcc(T.load_cards(spark, tables, run_date))


def approx_amount_quantiles_by_outcome(spark, tables, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Approximate median and 90th percentile of posting amounts per outcome."""
    return RP.approx_amount_quantiles(plan_for(spark, tables, run_date).ledger)


# Prediction -------------------------------------------------------------------------

def mcc_prediction_for_unresolved(spark, tables, first=None, last=None) -> DataFrame:
    """Predicted merchant category for every unresolved card-payment posting of the range."""
    from ledgerlink.operators import prediction
    return prediction.predict_unresolved(reconcile_backfill(spark, tables, first, last))


def mcc_prediction_holdout_accuracy(spark, tables, first=None, last=None) -> DataFrame:
    """Accuracy of the category model on held-out matched postings (keys divisible by 10)."""
    from ledgerlink.operators import prediction
    return prediction.holdout_accuracy(reconcile_backfill(spark, tables, first, last))


def _scoring_inputs(spark, tables, first=None, last=None, accepted: bool = False):
    """The plan, and its amount and total groups with the evidence that scoring compares.

    Groups and resolved postings are written once, with the columns that scoring needs (those of the
    accepted card only if ``accepted``), as the passes, the training and the ties all read them.
    """
    from ledgerlink.operators import scoring
    from ledgerlink.session import written
    plan = plan_for(spark, tables, date_range(spark, tables, first, last))
    plan.card_groups = C.card_groups(plan.card_fields.where("dbc_key is not null"), *scoring.evidence())
    plan.amount_groups = written(plan.pruned_groups, "groups")
    plan.total_groups = written(C.total_groups(plan.amount_groups, *scoring.joint_evidence()), "totals")
    plan.card_rows = written(plan.card_rows.where("eligible").select(*scoring.ROW, *(scoring.ACCEPTED if accepted else ())), "rows")
    return plan, scoring.prefixed(plan.amount_groups), scoring.prefixed(plan.total_groups)


def candidate_scoring_model(spark, tables, first=None, last=None) -> DataFrame:
    """Tied candidates of every load date in the range, scored and ranked per posting.

    The model learns from pass-1 resolutions; its training pairs are written once to
    the shared checkpoint folder, since fitting iterates over them many times.
    """
    from ledgerlink.operators import scoring
    from ledgerlink.session import written
    plan, groups_e, totals_e = _scoring_inputs(spark, tables, first, last, accepted=True)
    model = scoring.fit(written(scoring.training_pairs(plan.card_rows, groups_e).select("label", *scoring.FEATURES), "pairs"))
    return scoring.score_ties(model, scoring.tied_pairs(plan.eligible_rows, groups_e, totals_e))


def candidate_scoring_holdout(spark, tables, first=None, last=None) -> DataFrame:
    """How often the top-scored candidate is the accepted card, for held-out pass-1 postings
    (keys divisible by 10) whose account, day and amount hold two or more groups."""
    from ledgerlink.operators import scoring
    from ledgerlink.session import written
    plan, groups_e, _ = _scoring_inputs(spark, tables, first, last, accepted=True)
    pairs = scoring.training_pairs(plan.card_rows, groups_e)
    return scoring.holdout_top1(written(pairs.select("crnt_acct_trx_key", "due_dt", "title", "trx_amt_pln", "label", *scoring.FEATURES), "pairs"))


def tie_resolution_by_score(spark, tables, first=None, last=None, threshold: float = 0.5) -> DataFrame:
    """Settle postings left ambiguous by a tie in pass 1 or 2 with their top-scored candidate.

    The model learns from postings of odd key that clerks checked by hand; even keys are
    left for measuring it. ``resolved`` tells whether the score reaches ``threshold``.
    """
    from ledgerlink.operators import scoring
    from ledgerlink.session import written
    plan, groups_e, totals_e = _scoring_inputs(spark, tables, first, last)
    reviewed = T.load_reviews(spark, tables).where("crnt_acct_trx_key % 2 != 0")
    training = written(scoring.reviewed_pairs(plan.eligible_rows, groups_e, totals_e, plan.card_fields, reviewed)
                       .select("label", *scoring.FEATURES), "pairs")
    model = scoring.fit(training) if training.select("label").distinct().count() == 2 else None
    ties = scoring.tied_pairs(plan.eligible_rows.where("outcome = 'ambiguous'"), groups_e, totals_e)
    return scoring.settle_ties(model, ties, threshold)


def tie_resolution_counts(spark, tables, first=None, last=None, threshold: float = 0.5) -> DataFrame:
    """One row: the ``threshold``, how many postings ties left ambiguous and how many of them ``tie_resolution_by_score`` settles."""
    settled = tie_resolution_by_score(spark, tables, first, last, threshold)
    return settled.agg(F.count("*").alias("n_ambiguous"), F.count_if("resolved").alias("n_resolved")).select(
        F.lit(float(threshold)).alias("threshold"), "n_ambiguous", "n_resolved")


def learned_card_linking(spark, tables, first=None, last=None, threshold: float = 0.5) -> DataFrame:
    """Card-payment postings linked to their card transactions of any load date, each transaction to one posting at most.

    The model learns from hand-checked postings of odd key; even keys are left for ``learned_card_linking_quality``.
    """
    from ledgerlink.operators import linking
    from ledgerlink.session import written
    postings = Q.latest_delivery(plan_for(spark, tables, date_range(spark, tables, first, last)).card_postings, "crnt_acct_trx_key")
    pairs = written(linking.pair_features(linking.possible_pairs(linking.posting_sides(postings), linking.card_sides(card_dedup_latest(spark, tables))))
                    .select("crnt_acct_trx_key", "trx_key", "mcc_cd", *linking.FEATURES), "pairs")
    model = linking.fit_links(pairs, T.load_reviews(spark, tables).where("crnt_acct_trx_key % 2 != 0"))
    return linking.link(pairs, model, threshold)


def learned_card_linking_quality(spark, tables, first=None, last=None, threshold: float = 0.5) -> DataFrame:
    """Precision and recall of the learned links on the hand-checked postings that the model has not seen."""
    from ledgerlink.operators import linking
    held_out = T.load_reviews(spark, tables).where("crnt_acct_trx_key % 2 = 0")
    return linking.link_quality(learned_card_linking(spark, tables, first, last, threshold), held_out)


def _evidence(spark, tables, first, last):
    from ledgerlink.operators import evidence
    cards = T.conform(T.as_layout(tables).read(spark, "cards"), S.CARD_COLUMNS, "cards")
    postings = plan_for(spark, tables, date_range(spark, tables, first, last)).card_postings
    counted = evidence.evidence_counts(evidence.posting_rows(postings), evidence.card_rows(cards)).collect()  # 32 rows at most
    fields = np.array([[r[f] for f in evidence.FIELDS] for r in counted], dtype=bool).reshape(-1, len(evidence.FIELDS))
    n = np.array([r.n_pairs for r in counted], dtype=float)
    return evidence.FIELDS, counted, fields, evidence.fit_evidence(fields, n)


def match_evidence_without_reviews(spark, tables, first=None, last=None) -> DataFrame:
    """How likely each combination of agreeing fields means that posting and card transaction are one purchase.

    Learned from the pairs' counts alone, for banks without hand-checked links.
    """
    names, counted, fields, model = _evidence(spark, tables, first, last)
    rows = [(*(r[f] for f in names), r.n_pairs, float(p)) for r, p in zip(counted, model.probability(fields))]
    return spark.createDataFrame(rows, ", ".join(f"{f} boolean" for f in names) + ", n_pairs bigint, match_probability double")


def match_evidence_frequencies(spark, tables, first=None, last=None) -> DataFrame:
    """The model behind ``match_evidence_without_reviews``: how often each field agrees in matches and in other pairs, and the share of matches."""
    names, _, _, model = _evidence(spark, tables, first, last)
    rows = [(f, float(a), float(b), model.share) for f, a, b in zip(names, model.in_matches, model.in_others)]
    return spark.createDataFrame(rows, "field string, in_matches double, in_others double, share_of_matches double")


def one_to_one_card_assignment(spark, tables, first=None, last=None) -> DataFrame:
    """Card transactions of all load dates assigned to card-payment postings so that none is used twice and the whole fits best."""
    from ledgerlink.operators import assignment, evidence
    cards = T.conform(T.as_layout(tables).read(spark, "cards"), S.CARD_COLUMNS, "cards")
    postings = plan_for(spark, tables, date_range(spark, tables, first, last)).card_postings
    return assignment.assign(evidence.posting_rows(postings), evidence.card_rows(cards), cards.select("trx_key", "mcc_cd"))


def match_tolerance_sweep(spark, tables) -> DataFrame:
    """What more slack in days and amounts gains and costs, judged by hand-checked links."""
    from ledgerlink.operators import tolerance
    layout = T.as_layout(tables)
    return tolerance.tolerance_sweep(T.conform(layout.read(spark, "postings"), S.POSTING_COLUMNS, "postings"),
                                     T.conform(layout.read(spark, "cards"), S.CARD_COLUMNS, "cards"), T.load_reviews(spark, tables))


# Dictionaries -----------------------------------------------------------------------

def repaired_dictionaries(spark, tables) -> DataFrame:
    """Both dictionaries with at most one version of a key a day."""
    from ledgerlink.operators import versions
    layout = T.as_layout(tables)
    return versions.repair_versions(versions.dictionary_versions(
        T.conform(layout.read(spark, "products"), S.PRODUCT_COLUMNS, "products"), T.conform(layout.read(spark, "trx_types"), S.TRX_TYPE_COLUMNS, "trx_types")))


def write_repaired_dictionaries(spark, tables, folder: str) -> dict[str, str]:
    """Write the repaired dictionaries below ``folder`` in the form that reconciliation reads; returns the path of each.

    Columns that reconciliation doesn't use are null, as a repaired version may stem from several given ones.
    Pass them on as ``own_options={"products": {"path": ...}, "trx_types": {"path": ...}}`` of a ``TableLayout``.
    """
    rows = repaired_dictionaries(spark, tables)
    columns = {"products": ("product_hierarchy", S.PRODUCT_COLUMNS, {"prd_key": "code", "prd_lvl4_cd": "value"}),
               "trx_types": ("trx_type_dict", S.TRX_TYPE_COLUMNS, {"trx_cd": "code", "cat_data_prep_cd": "value"})}
    paths = {}
    for name, (dim, wanted, source) in columns.items():
        paths[name] = f"{folder.rstrip('/')}/{dim}.parquet"
        rows.where(F.col("dim") == dim).select(
            *((F.col(source.get(c, c)) if source.get(c, c) in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in wanted)).write.parquet(paths[name])
    return paths
