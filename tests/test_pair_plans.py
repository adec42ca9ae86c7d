"""Pairs of postings and candidates are made where they are used, not shuffled."""

import re

from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink.operators import review


def test_scoring_groups_cards_once(spark, sf001):
    """Groups come with their evidence, so neither they nor the resolved postings go back to the card rows."""
    plan, groups, totals = jobs._scoring_inputs(spark, sf001)
    for df in (groups, totals, plan.eligible_rows):
        assert df.inputFiles() and not any("card_trx" in f for f in df.inputFiles())


def test_pairs_of_a_busy_account_are_listed_by_several_tasks(spark):
    """Made-up postings and card groups: account 1 is busy, 2 has one pair, 3 has no group."""
    postings = [(k, 1) for k in range(40)] + [(7, 1), (50, 2), (60, 3)]
    groups = [(1, f"m{i}") for i in range(30)] + [(2, "m0"), (4, "m1")]
    rows = spark.createDataFrame(postings, "crnt_acct_trx_key long, acct_key long").selectExpr("*", "date'2021-10-31' due_dt", "0L n1", "2L n2")
    cards = spark.createDataFrame(groups, "acct_key long, mcc_cd string").selectExpr(
        "date'2021-10-31' due_dt", "acct_key", "date'2021-10-30' trx_dt", "mcc_cd", "1L dbc_key", "'x' dbc_id", "'PL' trx_country_cd",
        "cast(null as string) trx_city_nm", "'c' chnl_cd", "cast(5 as decimal(17,0)) match_amount")
    found = review.pass3_pairs(rows, cards, block=5).select("crnt_acct_trx_key", "g_mcc_cd", F.spark_partition_id().alias("task")).collect()
    expected = [(k, m) for k, a in postings for b, m in groups if a == b] + [(60, None)]
    assert sorted(((r[0], r[1]) for r in found), key=str) == sorted(expected, key=str)
    assert len({r.task for r in found if r[0] < 40}) > 5
