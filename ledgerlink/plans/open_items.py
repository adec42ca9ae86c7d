"""A ledger whose unmatched card payments stay open until their card rows arrive.

Posting and card row of one purchase are often loaded on different days. Here a posting is
matched with all card rows known so far, on its own load date and on each later one, and
keeps the card of the first day on which one of the two exact passes finds it.

What those passes see depends on one account and day of purchase alone, and changes only
when card rows of that account and day are loaded. So each account-day has one state per
load date that brought it card rows, and all states are matched in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X
from ledgerlink.operators import candidates as C
from ledgerlink.operators import matching as M
from ledgerlink.plans.reconcile import DEFAULT_POLICY, Policy, ReconcilePlan
from ledgerlink.session import written
from ledgerlink.sources import ledger as L
from ledgerlink.sources import tables as T

OPEN = "open"
ACCOUNT_DAY = ["acct_key", "trx_dt"]
COLUMNS = [*S.LEDGER_NAMES, "settled_dt"]


def known_groups(groups: DataFrame) -> DataFrame:
    """Amount groups as they stood on each load date that brought their account-day card rows.

    ``groups`` holds the groups of each load date apart. A group is repeated once per later
    state of its account-day, at most once per load date; rows are never repeated.
    """
    states = groups.groupBy(*ACCOUNT_DAY).agg(F.collect_set("due_dt").alias("_states"))
    later = groups.join(states, ACCOUNT_DAY).withColumn("due_dt", F.explode(F.filter("_states", lambda d: d >= F.col("due_dt"))))
    return (later.groupBy("due_dt", *S.DESCRIPTOR, C.AMOUNT)
            .agg(*[F.max(c).alias(c) for c in C.GROUP_MAXIMA], F.sum("n_card_rows").alias("n_card_rows")))


def settle(card_postings: DataFrame, cards: DataFrame, last_card_date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Card-payment postings with the card of the first day that settles them, or open.

    ``cards`` holds all card rows loaded up to the last date of interest. A posting sees those
    loaded up to ``last_card_date``, or up to its own load date where that is later.
    """
    payments = M.signatures(card_postings).drop("due_dt").distinct()
    days = payments.select("acct_key", F.col("value_dt").alias("trx_dt")).distinct()
    rows = C.with_card_match_fields(cards).where(F.col("dbc_key").isNotNull()).join(days, ACCOUNT_DAY, "left_semi")
    groups = known_groups(C.card_groups(rows))
    states = groups.select("due_dt", *ACCOUNT_DAY).distinct()
    seen = payments.join(states.withColumnRenamed("trx_dt", "value_dt"), ["acct_key", "value_dt"])
    # The account-only pass settles nothing here, so no account has candidates for it.
    activity = states.select("*", F.lit(0).cast("bigint").alias("n3"), F.lit(None).alias("c3"))
    resolved = M.resolve_signatures(seen, activity, M.pass1_candidate_lists(groups), M.pass2_by_key(C.total_groups(groups)),
                                    policy.text_mode, use_pass3=False)
    key = [c for c in M.SIGNATURE if c != "due_dt"]
    history = (resolved.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("due_dt", "outcome", "card"))).alias("_history"))
               .select(*[F.col(c).alias("_h_" + c) for c in key], "_history"))
    own = {c: F.col(c) for c in key} | {C.AMOUNT: X.posting_amount("trx_amt_pln")}
    joined = card_postings.join(history, [own[c].eqNullSafe(F.col("_h_" + c)) for c in key], "left")
    until = F.greatest(F.col("due_dt"), F.lit(T.to_date(last_card_date)))

    def settles(state, i):
        following = F.get("_history", i + 1)["due_dt"]
        return (state["outcome"].isin("pass1", "pass2") & (state["due_dt"] <= until)
                & (following.isNull() | (following > F.col("due_dt"))))

    first = joined.withColumn("_state", F.get(F.filter("_history", settles), F.lit(0)))
    return first.select(*S.POSTING_NAMES, *[F.col("_state.card." + n).alias(n) for n in S.CARD_ATTRIBUTE_NAMES],
                        F.coalesce("_state.outcome", F.lit(OPEN)).alias("outcome"),
                        F.when(F.col("_state").isNotNull(), F.greatest("due_dt", "_state.due_dt")).alias("settled_dt"))


def cards_until(spark: SparkSession, tables, last) -> DataFrame:
    """All card rows loaded up to a date."""
    return T.conform(T.as_layout(tables).read(spark, "cards"), S.CARD_COLUMNS, "cards").where(F.col("due_dt") <= F.lit(T.to_date(last)))


def open_items(spark: SparkSession, tables, dates: T.LoadDates, last_card_date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per ledger row of the load dates, with ``settled_dt``; card payments are settled or open."""
    plan = ReconcilePlan(T.load_inputs(spark, tables, dates), policy)
    cards = cards_until(spark, tables, max(dates.last, T.to_date(last_card_date)))
    return _with_passthrough(plan, settle(plan.card_postings, cards, last_card_date, policy))


def _with_passthrough(plan: ReconcilePlan, card_rows: DataFrame) -> DataFrame:
    return plan.passthrough_ledger.withColumn("settled_dt", F.lit(None).cast("date")).unionByName(card_rows).select(*COLUMNS)


def run_day(spark: SparkSession, tables, today, ledger: L.Sink | str, audit: L.Sink | str, policy: Policy = DEFAULT_POLICY) -> list:
    """Bring the stored ledger to the state of load date ``today``; returns the load dates it wrote.

    Dates not yet in the ledger are computed from the feeds. Of the others only the open
    postings are matched again, and a date is rewritten only if one of them settles. The
    audit table counts rows by outcome and closes a date after its partition is whole, so a
    restart computes a date that a stop left unfinished from the feeds, with the same result.
    """
    from ledgerlink.plans.backfill import load_dates_with_postings
    ledger, audit, today = L.as_sink(ledger), L.as_sink(audit), T.to_date(today)
    counts = L.read_audit(spark, audit)
    closed = L.committed_dates(spark, audit)
    waiting = {r.due_dt for r in counts.where((F.col("outcome") == OPEN) & (F.col("n_rows") > 0)).select("due_dt").distinct().collect()}
    first = T.load_date_bounds(spark, tables).first
    new = [] if first is None or first > today else [d for d in load_dates_with_postings(spark, tables, T.LoadDates(first, today)) if d not in closed]
    parts = []
    if new:
        inputs = T.load_inputs(spark, tables, (new[0], new[-1]))
        plan = ReconcilePlan(inputs | {"postings": inputs["postings"].where(F.col("due_dt").isin(*new))}, policy)
        parts.append(_with_passthrough(plan, settle(plan.card_postings, cards_until(spark, tables, today), today, policy)))
    if waiting:
        stored = ledger.read(spark).where(F.col("due_dt").isin(*waiting)).select(*COLUMNS)
        tried = written(settle(stored.where(F.col("outcome") == OPEN).select(*S.POSTING_NAMES), cards_until(spark, tables, today), today, policy), "open")
        changed = [r.due_dt for r in tried.where(F.col("outcome") != OPEN).select("due_dt").distinct().collect()]
        if changed:
            kept = stored.where(F.col("outcome") != OPEN)
            parts.append(kept.unionByName(tried).where(F.col("due_dt").isin(*changed)))
            new = sorted({*new, *changed})
    if not parts:
        return []
    # Read from the partitions that it replaces, so it is whole in the shared folder before they change.
    rows = written(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), "ledger")
    L.open_dates(spark, audit, new)
    ledger.empty(spark, new)
    ledger.replace(rows)
    every = spark.createDataFrame([(d, OPEN, 0) for d in new], "due_dt date, outcome string, n_rows bigint")
    audit.replace(rows.groupBy("due_dt", "outcome").agg(F.count(F.lit(1)).alias("n_rows")).unionByName(every)
                  .groupBy("due_dt", "outcome").agg(F.sum("n_rows").alias("n_rows")).select("outcome", "n_rows", "due_dt"))
    return new
