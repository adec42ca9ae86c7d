"""The legacy job's writes, one made-up case per rule."""

from collections import Counter

from fixture_cases import DAY, PRODUCTS, RUN, TYPES, _frame, money
from ledgerlink import schemas as S
from ledgerlink.plans.literal import reconcile_literal

# key, type code, account, amount, transaction date
POSTINGS = [
    (1, "TRF", 1, "-5.00", DAY),
    (2, "POS", 2, "-30.00", DAY),
    (3, "POS", 3, "-30.00", DAY), (3, "POS", 3, "-30.00", DAY),
    (4, "POS", 4, "-30.00", DAY),
    (5, "POS", 5, "-30.00", DAY), (5, "POS", 5, "-30.00", None),
    (6, "POS", 6, "-30.00", DAY),
]
# account, card, amount
CARDS = [(2, 21, "10.00"), (2, 21, "20.00"), (2, 22, "30.00"), (3, 31, "30.00"), (4, 41, "30.00"), (4, None, "30.00"),
         (5, 51, "30.00"), (5, 52, "30.00"), (6, 61, "30.00")]


def test_each_write_stage(spark):
    postings = [dict(crnt_acct_trx_key=k, due_dt=RUN, sys_cd="A", prd_key=1, trx_cd=code, acct_key=a, trx_amt_pln=money(m), value_dt=DAY, trx_dt=t, title="SHOP")
                for k, code, a, m, t in POSTINGS]
    cards = [dict(trx_key=i, due_dt=RUN, acct_key=a, dbc_key=c, trx_dt=DAY, trx_stlmt_amt_pln=money(m), mcc_cd="5411") for i, (a, c, m) in enumerate(CARDS)]
    rows = reconcile_literal({"postings": _frame(spark, S.POSTING_SCHEMA, postings), "cards": _frame(spark, S.CARD_SCHEMA, cards),
                              "products": _frame(spark, S.PRODUCT_SCHEMA, PRODUCTS), "trx_types": _frame(spark, S.TRX_TYPE_SCHEMA, TYPES)})
    found = Counter((r.write_stage, r.crnt_acct_trx_key, r.dbc_key) for r in rows.collect())
    assert found == Counter({
        ("W1", 1, None): 1,
        # Two totals equal the amount: a row for each, and one more from the account-only pass.
        ("W2", 2, 21): 1, ("W2", 2, 22): 1, ("W4", 2, None): 1,
        # A key delivered twice counts as a tie, though each row has one candidate.
        ("W2", 3, 31): 2, ("W4", 3, None): 2,
        # A total without a card key makes the tie but isn't written.
        ("W2", 4, 41): 1, ("W4", 4, None): 1,
        # Only the eligible copy is paired; both copies reach the last stage.
        ("W2", 5, 51): 1, ("W2", 5, 52): 1, ("W4", 5, None): 2,
    })
