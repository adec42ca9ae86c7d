"""Card payments that wait for their card rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink import schemas as S
from ledgerlink.plans import open_items
from ledgerlink.plans.reconcile import Policy, ReconcilePlan
from ledgerlink.sources import ledger as L
from ledgerlink.sources import tables as T
from oracle import spark_rows

FIRST, LAST = dt.date(2021, 10, 28), dt.date(2021, 11, 1)


def day_by_day(spark, tables, date, last):
    """The rows of one load date, reconciled anew on every day with all card rows known by then."""
    settled, rows = {}, None
    for n in range((max(date, last) - date).days + 1):
        today = date + dt.timedelta(n)
        cards = open_items.cards_until(spark, tables, today).withColumn("due_dt", F.lit(date))
        rows = ReconcilePlan(T.load_inputs(spark, tables, date) | {"cards": cards}, Policy()).ledger.select(*S.LEDGER_NAMES).collect()
        for r in rows:
            if r.outcome in ("pass1", "pass2"):
                settled.setdefault(tuple(r[:len(S.POSTING_NAMES)]), (*r[len(S.POSTING_NAMES):], today))
    nothing = (None,) * len(S.CARD_ATTRIBUTE_NAMES)
    return [(*r, None) if r.outcome == "passthrough" else
            (*r[:len(S.POSTING_NAMES)], *settled.get(tuple(r[:len(S.POSTING_NAMES)]), (*nothing, "open", None))) for r in rows]


def test_same_as_reconciling_every_day_anew(spark, sf001, odd):
    for tables in (sf001, odd):
        date = dt.date(2021, 10, 29)
        got = jobs.open_items_ledger(spark, tables, date, date, "2021-11-02")
        assert got.columns == open_items.COLUMNS
        rows = [tuple(r) for r in got.collect()]
        assert sorted(map(repr, rows)) == sorted(map(repr, day_by_day(spark, tables, date, dt.date(2021, 11, 2))))
        assert tables == odd or len({r[-1] for r in rows}) > 2


def test_days_in_turn_give_the_rows_of_one_run_and_survive_a_stop(spark, sf001, tmp_path):
    ledger, audit = str(tmp_path / "ledger"), str(tmp_path / "audit")
    open_items.run_day(spark, sf001, FIRST, ledger, audit)
    open_items.run_day(spark, sf001, dt.date(2021, 10, 30), ledger, audit)
    # A stop after a date was opened and emptied.
    L.open_dates(spark, audit, [FIRST])
    L.as_sink(ledger).empty(spark, [FIRST])
    wrote = open_items.run_day(spark, sf001, LAST, ledger, audit)
    assert FIRST in wrote and LAST in wrote
    assert open_items.run_day(spark, sf001, LAST, ledger, audit) == []
    stored = L.as_sink(ledger).read(spark).select(*open_items.COLUMNS)
    assert spark_rows(stored) == spark_rows(jobs.open_items_ledger(spark, sf001, None, LAST, LAST))
    assert L.read_audit(spark, audit).agg(F.sum("n_rows")).first()[0] == stored.count()
