"""Restartable reconciliation of a range of load dates into the ledger.

Dates are independent: each uses only its own postings, card rows and the
dictionary versions valid on it. The runner commits dates in batches of
consecutive dates; each batch is one Spark job over one multi-date plan (every
join and grouping is keyed by ``due_dt``), writing its ledger partitions and
then its audit partitions. A restart skips dates with an audit partition; an
explicit rerun of a committed date replaces its partition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import reports as RP
from ledgerlink.plans.reconcile import DEFAULT_POLICY, Policy, ReconcilePlan
from ledgerlink.sources import ledger as L
from ledgerlink.sources import tables as T


def load_dates_with_postings(spark: SparkSession, tables, dates: T.LoadDates) -> list:
    """Distinct posting load dates in the range (one row per calendar date)."""
    postings = T.as_layout(tables).read(spark, "postings")
    rows = postings.where(dates.predicate(F.col("due_dt"))).select("due_dt").distinct().collect()
    return sorted(r["due_dt"] for r in rows)


def consecutive_runs(dates: list, max_len: int) -> list[list]:
    runs: list[list] = []
    for d in dates:
        if runs and len(runs[-1]) < max_len and (d - runs[-1][-1]).days == 1:
            runs[-1].append(d)
        else:
            runs.append([d])
    return runs


def commit(plan: ReconcilePlan, dates: list, ledger: L.Sink | str, audit: L.Sink | str) -> None:
    """Write the ledger of ``dates`` and close them; the plan runs once."""
    L.commit_dates(plan.ledger, RP.dropped_counts(plan.classified), dates, ledger, audit)


def run_backfill(spark: SparkSession, tables, ledger: L.Sink | str, audit: L.Sink | str,
                 first=None, last=None, policy: Policy = DEFAULT_POLICY, dates_per_job: int = 1,
                 rerun: bool = False) -> list:
    """Reconcile every posting load date in [first, last] that is not yet committed.

    Returns the dates committed by this call. A rerun also redoes committed dates, and
    those of the range that have lost all their postings since.
    """
    from ledgerlink.jobs import date_range
    dates = date_range(spark, tables, first, last)
    todo = set(load_dates_with_postings(spark, tables, dates))
    done = L.committed_dates(spark, audit)
    todo = todo | {d for d in done if dates.first <= d <= dates.last} if rerun else todo - done
    committed = []
    for run in consecutive_runs(sorted(todo), dates_per_job):
        commit(ReconcilePlan(T.load_inputs(spark, tables, (run[0], run[-1])), policy), run, ledger, audit)
        committed.extend(run)
    return committed


def run_reconcile(spark: SparkSession, tables, run_date, ledger: L.Sink | str, audit: L.Sink | str,
                  policy: Policy = DEFAULT_POLICY) -> None:
    """Reconcile one load date and replace its ledger partition and audit counts."""
    commit(ReconcilePlan(T.load_inputs(spark, tables, run_date), policy), [T.to_date(run_date)], ledger, audit)


def write_passthrough(spark: SparkSession, tables, run_date, ledger: L.Sink | str, audit: L.Sink | str | None = None) -> None:
    """Write the passthrough rows of one load date as its ledger partition.

    The first write stage on its own: the partition is replaced, so a rerun leaves
    one copy, and a later full run of the date replaces it with the whole ledger. With
    ``audit`` the date counts as unfinished from now on, so that a backfill redoes it.
    """
    date = T.to_date(run_date)
    if audit is not None:
        L.open_dates(spark, audit, [date])
    sink = L.as_sink(ledger)
    sink.empty(spark, [date])
    sink.replace(ReconcilePlan(T.load_inputs(spark, tables, run_date)).passthrough_ledger)
