"""A hand-built run of load date 2021-10-31 covering one rule per posting.

All rows are made up for the tests. Columns not listed are NULL; unless a row
overrides them, postings and cards have load date 2021-10-31, value and
transaction date 2021-10-29 and system 'A'.
"""

import datetime as dt
from decimal import Decimal

from ledgerlink import schemas as S

RUN = dt.date(2021, 10, 31)
DAY = dt.date(2021, 10, 29)


def _frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def d(text):
    return dt.date.fromisoformat(text)


PRODUCTS = [
    dict(prd_key=1, sys_cd="A", prd_lvl4_cd="RETAIL", start_dt=d("2021-10-31"), end_dt=d("9999-12-31")),
    dict(prd_key=1, sys_cd="A", prd_lvl4_cd="TECH", start_dt=d("2000-01-01"), end_dt=d("2021-10-30")),
    dict(prd_key=1, sys_cd="B", prd_lvl4_cd="TECH", start_dt=d("2000-01-01"), end_dt=d("9999-12-31")),
    dict(prd_key=2, sys_cd="A", prd_lvl4_cd="TECH", start_dt=d("2000-01-01"), end_dt=d("2021-10-31")),
]

TYPES = [
    dict(trx_cd="POS", sys_cd="A", cat_data_prep_cd="MCC", start_dt=d("2000-01-01"), end_dt=d("9999-12-31")),
    dict(trx_cd="FEE", sys_cd="A", cat_data_prep_cd="PTH", start_dt=d("2000-01-01"), end_dt=d("9999-12-31")),
    dict(trx_cd="TRF", sys_cd="A", cat_data_prep_cd="OTH", start_dt=d("2000-01-01"), end_dt=d("9999-12-31")),
]

# key, acct_key, trx_cd, prd_key, trx_amt_pln, title, overrides, outcome, accepted card
POSTINGS = [
    (1, 1, "TRF", 1, "-5.00", "RENT", {}, "passthrough", None),
    (2, 2, "FEE", 1, "-5.00", "FEE", {}, "passthrough", None),
    (3, 3, "FEE", 2, "-5.00", "FEE", {}, "technical", None),
    (4, 4, "FEE", 9, "-5.00", "FEE", {}, "unclassified", None),
    (5, 5, "ZZZ", 1, "-5.00", "MISC", {}, "unclassified", None),
    (6, 6, "POS", 1, "-12.49", "CAFE-ONE, OPOLE", {}, "pass1", 60),
    (7, 7, "POS", 1, "-20.00", "OPOLE", {}, "pass1", 70),
    (8, 8, "POS", 1, "-30.00", "SHOP", {}, "pass2", 80),
    (9, 9, "POS", 1, "-20.80", "SHOP", {}, "pass3", 90),
    (10, 10, "POS", 1, "-15.00", "CAFE ONE OPOLE", {}, "ambiguous", None),
    (11, 11, "POS", 1, "-15.00", "CAFE ONE OPOLE", {}, "no_card_activity", None),
    (12, 12, "POS", 1, "-2.50", "CAFE ONE OPOLE", {}, "pass1", 120),
    (13, 13, "POS", 1, "-0.40", "CAFE ONE OPOLE", {}, "pass1", 130),
    (14, 14, "POS", 1, "-9.00", "CAFE ONE OPOLE", {}, "pass1", 140),
    (15, 14, "POS", 1, "9.00", "CAFE ONE OPOLE", {}, "pass1", 140),
    (16, 16, "POS", 1, "-40.00", "SHOP", {}, "pass2", 160),
    (17, 17, "POS", 1, "-8.00", "CAFE ONE OPOLE", {}, "unmatched", None),
    (18, 18, "POS", 1, "-8.00", "CAFE ONE OPOLE", {}, "pass2", 180),
    (19, 19, "POS", 1, "-8.00", None, {}, "pass2", 190),
    (20, None, "POS", 1, "-8.00", "SHOP", {}, "no_card_activity", None),
    (21, 21, "TRF", 1, "-8.00", "RENT", {"due_dt": d("2021-10-30")}, None, None),
    (22, 22, "POS", 1, "-8.00", "CAFE ONE OPOLE", {}, "pass2", 220),
    (23, 23, "POS", 1, "-50.00", "CAFE ONE OPOLE", {}, "pass2", 232),
]

# acct_key, dbc_key, trx_stlmt_amt_pln, trx_src_amt_pln, trx_city_nm, trx_address_nm, overrides
CARDS = [
    (6, 60, "12.30", None, "OPOLE", "CAFE*ONE OPOLE PL", {}),
    (7, 70, "20.00", None, " OPOLE ", "OPOLE", {}),
    (8, 80, "10.00", None, "OPOLE", "MARKET 1", {}),
    (8, 80, "20.00", None, "OPOLE", "MARKET 2", {}),
    (9, 90, "10.40", None, "OPOLE", "MARKET 1", {}),
    (9, 90, "10.40", None, "OPOLE", "MARKET 1", {}),
    (10, 101, "15.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
    (10, 102, "15.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
    (11, 110, "15.00", None, "OPOLE", "CAFE ONE OPOLE", {"trx_dt": d("2021-10-28")}),
    (12, 120, None, "3.00", "OPOLE", "CAFE ONE OPOLE", {}),
    (13, 130, None, None, "OPOLE", "CAFE ONE OPOLE", {}),
    (14, 140, "9.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
    (16, 160, "30.00", None, "OPOLE", "MARKET 1", {}),
    (16, 160, "-10.00", None, "OPOLE", "MARKET 1", {}),
    (17, None, "8.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
    (18, 180, "8.00", None, "Opole", "CAFE ONE OPOLE", {}),
    (19, 190, "8.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
    (None, 200, "8.00", None, "OPOLE", "MARKET 1", {}),
    (22, 220, "8.00", None, "", "CAFE ONE OPOLE", {}),
    (23, 231, "50.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
    (23, 231, "5.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
    (23, 232, "50.00", None, "OPOLE", "CAFE ONE OPOLE", {}),
]


def money(v):
    return None if v is None else Decimal(v)


def inputs(spark):
    postings = []
    for key, acct, code, prd, amount, title, over, _, _ in POSTINGS:
        row = dict(crnt_acct_trx_key=key, due_dt=RUN, sys_cd="A", acct_key=acct, prd_key=prd, trx_cd=code,
                   trx_amt_pln=money(amount), title=title, value_dt=DAY, trx_dt=DAY)
        row.update(over)
        postings.append(row)
    cards = []
    for i, (acct, dbc, settled, source, city, address, over) in enumerate(CARDS):
        row = dict(trx_key=1000 + i, due_dt=RUN, acct_key=acct, dbc_key=dbc, dbc_id="D", trx_dt=DAY,
                   mcc_cd="5411", chnl_cd="POS", trx_country_cd="PL", trx_city_nm=city,
                   trx_address_nm=address, trx_auth_type_cd="PIN", trx_device_cd="T1",
                   trx_stlmt_amt_pln=money(settled), trx_src_amt_pln=money(source))
        row.update(over)
        cards.append(row)
    return {
        "postings": _frame(spark, S.POSTING_SCHEMA, postings).where(f"due_dt = DATE '{RUN}'"),
        "cards": _frame(spark, S.CARD_SCHEMA, cards).where(f"due_dt = DATE '{RUN}'"),
        "products": _frame(spark, S.PRODUCT_SCHEMA, PRODUCTS),
        "trx_types": _frame(spark, S.TRX_TYPE_SCHEMA, TYPES),
    }


def expected_outcomes():
    return {key: (outcome, card) for key, *_, outcome, card in POSTINGS if outcome is not None}
