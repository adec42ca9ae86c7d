"""Candidates counted along sorted amounts against a comparison of all pairs."""

from datetime import date, timedelta
from decimal import Decimal

from ledgerlink.operators.tolerance import candidate_counts


def test_counts_match_all_pairs(spark):
    """Amounts on the very bounds, equal amounts, an amount of zero and missing values."""
    day = date(2021, 10, 10)
    money = [Decimal(x) for x in ("0.00", "0.01", "95.00", "98.00", "99.00", "100.00", "100.00", "101.00", "102.00", "105.00", "105.01")]
    postings = [(a, day, Decimal(m)) for a in (1, 2) for m in ("0.00", "100.00", "99.99")] + [(None, day, Decimal(1)), (1, day, None), (1, None, Decimal(1))]
    cards = [(1, day + timedelta(d), m) for d in range(-3, 4) for m in money] + [(None, day, Decimal(1)), (1, day, None)]
    rules = [(d, Decimal(t)) for d in (0, 2) for t in ("0", "0.01", "0.05")]
    names = [f"n{i}" for i in range(len(rules))]
    found = candidate_counts(spark.createDataFrame(postings, "acct_key long, value_dt date, amount decimal(18,2)"),
                             spark.createDataFrame(cards, "acct_key long, trx_dt date, c_amount decimal(18,2)"), rules, names).collect()
    rows = {(r.acct_key, r.amount): [r[n] for n in names] for r in found if r.value_dt}
    for account, _, amount in postings[:6]:
        assert rows[account, amount] == [sum(a == account and abs((t - day).days) <= d and abs(amount - m) <= amount * share
                                             for a, t, m in cards if m is not None) for d, share in rules]
