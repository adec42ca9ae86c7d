"""Learned links between postings and card transactions."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlink import jobs
from ledgerlink.operators import linking

NOON = dt.datetime(2021, 10, 5, 12)
POSTINGS = "crnt_acct_trx_key long, acct_key long, trx_ts timestamp_ntz, value_dt date, trx_amt_pln decimal(18,2), title string"
CARDS = ("trx_key long, acct_key long, mcc_cd string, dbc_key long, trx_ts timestamp_ntz, trx_dt date, trx_stlmt_amt_pln decimal(18,2), "
         "trx_src_amt_pln decimal(18,2), trx_address_nm string")


def sides(spark, postings, cards):
    day = NOON.date()
    p = spark.createDataFrame([(k, a, ts, day, -amount, title) for k, a, ts, amount, title in postings], POSTINGS.replace("decimal(18,2)", "double"))
    c = spark.createDataFrame([(k, a, "5411", 1, ts, day, amount, None, text) for k, a, ts, amount, text in cards], CARDS.replace("decimal(18,2)", "double"))
    money = lambda df: df.select(*(F.col(n).cast("decimal(18,2)").alias(n) if t == "double" else n for n, t in df.dtypes))
    return linking.posting_sides(money(p)), linking.card_sides(money(c))


def found(pairs):
    return {(r.crnt_acct_trx_key, r.trx_key) for r in pairs.collect()}


def test_possible_pairs_share_account_and_time_or_day_and_amount(spark):
    later = lambda s: NOON + dt.timedelta(seconds=s)
    postings = [(1, 7, NOON, 10.0, "SHOP"), (2, 7, None, 20.0, None), (3, None, NOON, 10.0, "SHOP"), (4, 8, later(9), 5.0, ""), (5, 7, later(60), 30.0, "A")]
    cards = [(11, 7, later(1), 4.0, "SHOP"), (12, 7, later(2), 10.0, "SHOP"), (13, 7, None, 10.0, None), (14, 7, later(500), 20.0, "X"),
             (15, 7, None, 20.0, "X"), (16, None, NOON, 10.0, "SHOP"), (17, 8, later(9), None, "Y")]
    pairs = linking.possible_pairs(*sides(spark, postings, cards))
    assert found(pairs) == {(1, 11), (1, 13), (2, 14), (2, 15), (4, 17)}
    assert linking.pair_features(pairs).select(*linking.FEATURES).where(" or ".join(f"{c} is null" for c in linking.FEATURES)).count() == 0


def test_links_are_learned_without_times(spark):
    """Made-up purchases without timestamps: only the shop tells equal amounts apart."""
    shops = ["APTEKA NORD", "BAR ZORZA", "KINO DUO"]
    postings = [(i, i // 3, None, 10.0, f"{shops[i % 3]}, OLBI") for i in range(90)]
    cards = [(1000 + i, i // 3, None, 10.0, f"{shops[i % 3]} OLBI PL") for i in range(90)]
    pairs = linking.pair_features(linking.possible_pairs(*sides(spark, postings, cards)))
    assert pairs.count() == 270
    reviewed = spark.createDataFrame([(i, 1000 + i) for i in range(90)], "crnt_acct_trx_key long, trx_key long")
    links = linking.link(pairs, linking.fit_links(pairs, reviewed.where("crnt_acct_trx_key % 2 = 1")), threshold=0.4)
    assert found(links) == {(i, 1000 + i) for i in range(90)}
    quality = linking.link_quality(links, reviewed.where("crnt_acct_trx_key < 10").union(spark.createDataFrame([(11, None), (12, 999)], reviewed.schema))).first()
    assert (quality.n_links, quality.n_reviewed, quality.n_right) == (12, 11, 10)
    assert quality.precision == 10 / 12 and quality.recall == 10 / 11


def test_reviews_of_one_kind_or_none(spark):
    pairs = linking.pair_features(linking.possible_pairs(*sides(spark, [(1, 7, NOON, 10.0, "A")], [(2, 7, NOON, 10.0, "A")])))
    reviewed = spark.createDataFrame([], "crnt_acct_trx_key long, trx_key long")
    model = linking.fit_links(pairs, reviewed)
    assert model == 0 and linking.link(pairs, model).count() == 0
    assert linking.link_quality(linking.link(pairs, model), reviewed).first().precision is None
    right = spark.createDataFrame([(1, 2)], reviewed.schema)
    assert [(r.trx_key, r.score) for r in linking.link(pairs, linking.fit_links(pairs, right)).collect()] == [(2, 2 / 3)]
    wrong = spark.createDataFrame([(1, None)], reviewed.schema)
    assert linking.link(pairs, linking.fit_links(pairs, wrong)).count() == 0


def test_links_of_the_feeds(spark, sf01):
    links = jobs.learned_card_linking(spark, sf01).persist()
    assert links.count() == links.select("trx_key").distinct().count() > 1000
    postings = jobs.posting_dedup_latest(spark, sf01).select("crnt_acct_trx_key", "acct_key")
    cards = jobs.card_dedup_latest(spark, sf01).select("trx_key", "acct_key", "mcc_cd")
    assert links.join(postings, "crnt_acct_trx_key").join(cards, ["trx_key", "acct_key"]).where(F.equal_null(links.mcc_cd, cards.mcc_cd)).count() == links.count()
    quality = jobs.learned_card_linking_quality(spark, sf01).first()
    assert quality.n_reviewed >= 100 and quality.precision >= 0.95 and quality.recall >= 0.85
    links.unpersist()
