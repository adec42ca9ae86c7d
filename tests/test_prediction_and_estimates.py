"""Jobs without an exact statement: checked against exact counterparts or held-out data."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink.operators.reports import approx_distinct_cards_per_mcc
from ledgerlink.sources import tables as T
from oracle import canon_rows


@pytest.fixture(scope="module")
def ledger(spark, sf01):
    return jobs.reconcile_backfill(spark, sf01)


def test_mcc_prediction_holds_out_well(spark, sf01):
    row = jobs.mcc_prediction_holdout_accuracy(spark, sf01).first()
    assert row["n_holdout"] > 50 and row["n_train"] > row["n_holdout"] >= row["n_correct"]
    assert row["accuracy"] == row["n_correct"] / row["n_holdout"] >= 0.7


def test_mcc_prediction_covers_every_unresolved_posting(spark, sf01, ledger):
    predicted = jobs.mcc_prediction_for_unresolved(spark, sf01)
    unresolved = (ledger.where(F.col("outcome").isin("ambiguous", "unmatched", "no_card_activity"))
                  .select("crnt_acct_trx_key", "due_dt").distinct())
    assert predicted.count() == predicted.select("crnt_acct_trx_key", "due_dt").distinct().count()
    assert predicted.select("crnt_acct_trx_key", "due_dt").exceptAll(unresolved).count() == 0
    assert unresolved.exceptAll(predicted.select("crnt_acct_trx_key", "due_dt")).count() == 0
    labels = {r[0] for r in ledger.where(F.col("outcome").isin("pass1", "pass2")).select("mcc_cd").distinct().collect()}
    for r in predicted.collect():
        assert r["predicted_mcc_cd"] in labels
        assert 0.0 <= r["confidence"] <= 1.0


def test_approx_distinct_cards_within_five_percent_on_every_date(spark, sf01):
    cards = jobs.load_cards(spark, sf01, ("2021-10-01", "2021-11-03"))
    one_per_date = cards.withColumn("mcc_cd", F.concat_ws("/", "due_dt", F.coalesce("mcc_cd", F.lit("-"))))
    approx = {r["mcc_cd"]: (r["n_rows"], r["approx_cards"]) for r in approx_distinct_cards_per_mcc(one_per_date).collect()}
    exact = {r["mcc_cd"]: (r["n"], r["k"]) for r in one_per_date.groupBy("mcc_cd").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("dbc_key").alias("k")).collect()}
    assert approx.keys() == exact.keys() and len(exact) > 500
    for mcc, (n, k) in exact.items():
        assert approx[mcc][0] == n
        assert (approx[mcc][1] == 0) if k == 0 else abs(approx[mcc][1] - k) <= 0.05 * k


def test_approx_quantiles_within_one_percent_rank(spark, sf01):
    ledger = jobs.reconcile(spark, sf01)
    got = {r["outcome"]: r for r in jobs.approx_amount_quantiles_by_outcome(spark, sf01).collect()}
    values = {}
    for r in ledger.select("outcome", F.abs("trx_amt_pln").alias("a")).collect():
        values.setdefault(r["outcome"], [])
        if r["a"] is not None:
            values[r["outcome"]].append(r["a"])
    assert got.keys() == values.keys()
    for outcome, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[outcome]["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            if n == 0:
                assert got[outcome][col] is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[outcome][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_candidate_scores_rank_every_tied_candidate(spark, sf01):
    scores = jobs.candidate_scoring_model(spark, sf01)
    ties = jobs.tied_candidates(spark, sf01).select("crnt_acct_trx_key", "pass", "g_dbc_key").distinct()
    got = scores.where("due_dt = DATE '2021-10-31'").select("crnt_acct_trx_key", "pass", "g_dbc_key").distinct()
    assert got.exceptAll(ties).count() == 0 and ties.exceptAll(got).count() == 0
    for r in scores.collect():
        assert 0.0 <= r["score"] <= 1.0 and r["rank"] >= 1
    firsts = scores.where("rank = 1").groupBy("crnt_acct_trx_key", "due_dt", "pass").count()
    assert firsts.where("count > 1").count() == 0


def test_candidate_scores_pick_the_accepted_card_on_held_out_postings(spark, sf1):
    """Better than a draw among two, for postings of every load date with two or more candidates."""
    row = jobs.candidate_scoring_holdout(spark, sf1).first()
    assert row["n_held_out"] >= 100 and row["top1_accuracy"] >= 0.6


def test_ties_are_settled_as_clerks_link_them(spark, sf1):
    ties = jobs.tie_resolution_by_score(spark, sf1).toPandas()
    ambiguous = jobs.reconcile_backfill(spark, sf1).where("outcome = 'ambiguous'").select("crnt_acct_trx_key", "due_dt").distinct().toPandas()
    assert not ties.duplicated(["crnt_acct_trx_key", "due_dt"]).any()
    assert len(ties.merge(ambiguous)) == len(ties) > 100
    assert ties.score.between(0, 1).all() and ties.resolved.mean() >= 0.5 and (ties.n_candidates >= 2).all()
    links = T.load_reviews(spark, sf1).where("crnt_acct_trx_key % 2 = 0").toPandas()[["crnt_acct_trx_key", "trx_key"]].drop_duplicates()
    cards = T.load_cards(spark, sf1, ("2021-10-01", "2021-11-03")).select("trx_key", "due_dt", "dbc_key", "mcc_cd", "trx_dt", "trx_city_nm").distinct().toPandas()
    judged = ties[ties.resolved].merge(links).merge(cards, on=["trx_key", "due_dt"], how="left")
    judged["right"] = ((judged.g_dbc_key == judged.dbc_key) & (judged.g_mcc_cd == judged.mcc_cd) & (judged.g_trx_dt == judged.trx_dt)
                       & (judged.g_trx_city_nm.fillna("") == judged.trx_city_nm.fillna("")))
    # Where clerks found no card at all, any choice is wrong.
    per_posting = judged.groupby(["crnt_acct_trx_key", "due_dt"]).right.any()
    assert len(per_posting) < 50 or per_posting.mean() >= 0.9
    counts = jobs.tie_resolution_counts(spark, sf1).first()
    assert (counts.threshold, counts.n_ambiguous, counts.n_resolved) == (0.5, len(ties), ties.resolved.sum())


def test_pass_precision_of_checked_postings(spark, sf1):
    rows = {r.outcome: r for r in jobs.match_precision_by_pass(spark, sf1).collect()}
    assert rows["pass1"].precision > 0.95 > rows["pass3"].precision
    assert rows["ambiguous"].precision is None and rows["ambiguous"].n_right == 0
    assert all(r.n_right <= r.n_linked <= r.n_reviewed for r in rows.values())


def test_card_lookahead(spark, sf01):
    day = "2021-10-20"
    plain, later = jobs.reconcile(spark, sf01, day), jobs.reconcile_with_card_lookahead(spark, sf01, day)
    assert canon_rows(jobs.reconcile_with_card_lookahead(spark, sf01, day, day).collect()) == canon_rows(plain.collect())
    count = lambda df: {r.outcome: r["count"] for r in df.groupBy("outcome").count().collect()}
    before, after = count(plain), count(later)
    assert sum(before.values()) == sum(after.values()) and before["passthrough"] == after["passthrough"]
    assert after["no_card_activity"] < before["no_card_activity"]
