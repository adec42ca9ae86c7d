"""One posting per rule of the cascade, with the outcome and card it must get."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import fixture_cases as FX
from ledgerlink.operators import reports as RP
from ledgerlink.plans.literal import reconcile_literal
from ledgerlink.plans.reconcile import Policy, ReconcilePlan
from ledgerlink.sources import tables as T
from oracle import spark_rows


@pytest.fixture(scope="module")
def plan(spark):
    return ReconcilePlan(FX.inputs(spark))


def test_every_case_gets_its_outcome_and_card(plan):
    got = {r["crnt_acct_trx_key"]: (r["outcome"], r["dbc_key"])
           for r in plan.outcomes.join(plan.ledger.select("crnt_acct_trx_key", "dbc_key"),
                                       "crnt_acct_trx_key", "left").collect()}
    assert got == FX.expected_outcomes()


def test_ledger_leaves_out_dropped_and_other_dates(plan):
    keys = {r[0] for r in plan.ledger.select("crnt_acct_trx_key").collect()}
    assert keys == {k for k, (o, _) in FX.expected_outcomes().items() if o not in ("technical", "unclassified")}


def test_posting_columns_are_copied_unchanged(plan, spark):
    original = FX.inputs(spark)["postings"]
    ledger_side = plan.ledger.select(*original.columns)
    assert ledger_side.exceptAll(original).count() == 0


def test_card_attributes_only_on_accepted_rows(plan):
    rows = plan.ledger.collect()
    for r in rows:
        if r["outcome"] in ("pass1", "pass2", "pass3"):
            assert r["dbc_key"] is not None and r["mcc_cd"] == "5411" and r["dbc_chnl_cd"] == "POS"
        else:
            assert all(r[c] is None for c in ("dbc_key", "mcc_cd", "dbc_id", "dbc_chnl_cd", "trx_city_nm"))


def test_matched_case_carries_group_maxima(plan):
    row = plan.ledger.where("crnt_acct_trx_key = 8").first()
    assert row["trx_address_nm"] == "MARKET 2"  # the greater of the two legs' addresses
    assert row["trx_city_nm"] == "OPOLE"


def test_like_mode_changes_only_containment_cases(spark):
    like = ReconcilePlan(FX.inputs(spark), Policy(text_mode="like")).ledger
    got = {r[0]: r[1] for r in like.select("crnt_acct_trx_key", "outcome").collect()}
    assert got[7] == "pass1"  # title, city and address equal: LIKE holds too
    assert got[6] != "pass1"  # containment only


def test_without_pass3_never_accepts_account_only(spark):
    ledger = ReconcilePlan(FX.inputs(spark), Policy(use_pass3=False)).ledger
    got = {r[0]: r[1] for r in ledger.select("crnt_acct_trx_key", "outcome").collect()}
    assert "pass3" not in got.values()
    assert got[9] == "unmatched" and got[10] == "ambiguous"


def test_audit_counts_every_routed_row(plan):
    audit = {r["outcome"]: r["n_rows"] for r in RP.outcome_audit(plan.outcomes).collect()}
    assert sum(audit.values()) == 22
    assert audit["technical"] == 1 and audit["unclassified"] == 2 and audit["pass3"] == 1


def test_literal_preset_writes_what_the_written_job_writes(spark):
    rows = reconcile_literal(FX.inputs(spark)).select("crnt_acct_trx_key", "write_stage", "dbc_key").collect()
    assert Counter((r[0], r[1]) for r in rows) == Counter(
        {(1, "W1"): 1, (2, "W1"): 1, (10, "W2"): 2, (10, "W4"): 1})
    assert sorted(r[2] for r in rows if r[1] == "W2") == [101, 102]


def test_repeated_posting_rows_repeat_in_the_ledger(spark):
    data = FX.inputs(spark)
    data["postings"] = data["postings"].unionAll(data["postings"].where("crnt_acct_trx_key IN (6, 10)"))
    ledger = ReconcilePlan(data).ledger
    counts = {r[0]: r[1] for r in ledger.groupBy("crnt_acct_trx_key").count().collect()}
    assert counts[6] == 2 and counts[10] == 2 and counts[7] == 1
    assert ledger.where((F.col("crnt_acct_trx_key") == 6) & (F.col("outcome") == "pass1")).count() == 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_result_does_not_depend_on_partitioning_or_order(spark, sf001, partitions):
    base = T.load_inputs(spark, sf001, "2021-10-31")
    shuffled = {name: df.repartition(partitions).orderBy(F.rand(seed=partitions)) for name, df in base.items()}
    assert spark_rows(ReconcilePlan(shuffled).ledger) == spark_rows(ReconcilePlan(base).ledger)


def test_every_routed_row_gets_exactly_one_outcome(spark, sf001):
    plan = ReconcilePlan(T.load_inputs(spark, sf001, "2021-10-31"))
    assert plan.outcomes.count() == plan.classified.count()
    assert plan.outcomes.where(F.col("outcome").isNull()).count() == 0
