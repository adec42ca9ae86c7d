"""Jobs checked against literal, small-scale Python computations of their definition."""

from decimal import Decimal

import pytest

from ledgerlink import jobs
from ledgerlink import schemas as S
from oracle import canon_rows

DESCRIPTOR = S.DESCRIPTOR


def _rounded(amount):
    return None if amount is None else abs(amount).quantize(Decimal("1"), rounding="ROUND_HALF_UP")


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_exclusive_matching_equals_literal_rounds(spark, request, which):
    tables = request.getfixturevalue(which)
    ledger = jobs.reconcile(spark, tables).collect()
    groups = [r.asDict() for r in jobs.amount_groups(spark, tables).collect()]

    accounts, amounts = {}, {}
    for r in ledger:
        if r["outcome"] in ("pass3", "ambiguous"):
            accounts.setdefault(r["crnt_acct_trx_key"], set()).add(r["acct_key"])
            amounts.setdefault(r["crnt_acct_trx_key"], set()).add(_rounded(r["trx_amt_pln"]))
    open_keys = {k: next(iter(a)) for k, a in accounts.items() if len(a) == 1}

    used_exact, used_any_amount = set(), set()
    for r in ledger:
        desc = (r["acct_key"], r["value_dt"], r["mcc_cd"], r["dbc_key"], r["dbc_id"], r["trx_country_cd"],
                r["trx_city_nm"], r["dbc_chnl_cd"])
        if r["outcome"] == "pass1":
            used_exact.add(desc + (_rounded(r["trx_amt_pln"]),))
        elif r["outcome"] == "pass2":
            used_any_amount.add(desc)
    free = [g for g in groups
            if tuple(g[c] for c in DESCRIPTOR) not in used_any_amount
            and tuple(g[c] for c in DESCRIPTOR) + (g["match_amount"],) not in used_exact]

    accepted, rnd = [], 0
    while True:
        rnd += 1
        cands = {}
        for k, a in open_keys.items():
            every = [i for i, g in enumerate(free) if g["acct_key"] == a]
            cands[k] = [i for i in every if free[i]["match_amount"] in amounts[k]] or every
        claims = {}
        for k, gs in cands.items():
            if len(gs) == 1:
                claims.setdefault(gs[0], []).append(k)
        pairs = [(k, gs[0]) for k, gs in cands.items() if len(gs) == 1 and len(claims[gs[0]]) == 1]
        if not pairs:
            break
        for k, i in pairs:
            g = free[i]
            accepted.append((k, *[g[c] for c in DESCRIPTOR], g["match_amount"], rnd))
        taken = {i for _, i in pairs}
        free = [g for i, g in enumerate(free) if i not in taken]
        for k, _ in pairs:
            del open_keys[k]

    got = jobs.exclusive_account_matching(spark, tables).collect()
    assert canon_rows(got) == canon_rows(accepted)


@pytest.mark.parametrize("feed,key,job", [("acct_postings", "crnt_acct_trx_key", jobs.posting_dedup_latest),
                                          ("card_trx", "trx_key", jobs.card_dedup_latest)])
def test_latest_delivery_per_key(spark, odd, feed, key, job):
    import pandas as pd
    rows = pd.read_parquet(f"{odd}/{feed}.parquet")
    ranked = rows.assign(_ts=rows["tech_insert_ts"].fillna(pd.Timestamp.min),
                         _id=rows["tech_insert_id"].fillna(""))
    best = (ranked.sort_values([key, "_ts", "_id"]).groupby(key, dropna=False).tail(1)
            .set_index(key))
    got = job(spark, odd).toPandas().set_index(key)
    assert sorted(got.index) == sorted(best.index)
    assert got.index.is_unique
    for k in got.index:
        assert got.loc[k, "tech_insert_ts"] == best.loc[k, "tech_insert_ts"] or (
            pd.isna(got.loc[k, "tech_insert_ts"]) and pd.isna(best.loc[k, "tech_insert_ts"]))
        assert got.loc[k, "tech_insert_id"] == best.loc[k, "tech_insert_id"] or (
            pd.isna(got.loc[k, "tech_insert_id"]) and pd.isna(best.loc[k, "tech_insert_id"]))


def test_exclusive_matching_takes_several_rounds(spark):
    """Made-up keys: the first takes its group by amount, which leaves one for the second, and so on."""
    from ledgerlink.operators.review import exclusive_account_matches
    day, empty = __import__("datetime").date(2021, 10, 31), (None,) * 6
    groups = spark.createDataFrame([(day, 1, *empty[:1], *empty, Decimal(a)) for a in (10, 20, 20)] + [(day, 2, *empty[:1], *empty, Decimal(5))],
                                   "due_dt date, acct_key long, trx_dt date, mcc_cd string, dbc_key long, dbc_id string, trx_country_cd string, trx_city_nm string, chnl_cd string, match_amount decimal(17,0)")
    keys = spark.createDataFrame([(day, 100, 1, Decimal(10)), (day, 101, 1, Decimal(99)), (day, 102, 2, Decimal(7)), (day, 103, 2, None)],
                                 "due_dt date, crnt_acct_trx_key long, acct_key long, match_amount decimal(17,0)")
    assert [(r.crnt_acct_trx_key, int(r.g_match_amount), r["round"]) for r in exclusive_account_matches(keys, groups).collect()] == [(100, 10, 1)]
    fewer = groups.where("match_amount = 10").union(groups.where("match_amount = 20").limit(1))
    got = {(r.crnt_acct_trx_key, int(r.g_match_amount), r["round"]) for r in exclusive_account_matches(keys, fewer).collect()}
    assert got == {(100, 10, 1), (101, 20, 2)}
