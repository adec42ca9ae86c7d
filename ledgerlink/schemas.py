"""Declared schemas of the four inputs and of the ledger.

Column names and types are part of the interface: loaders check them and the
ledger is always written with exactly these columns, in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
DATE = T.DateType()
STRING = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
BOOL = T.BooleanType()


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The 44 columns of an account posting, in ledger order.
POSTING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("crnt_acct_trx_key", BIGINT), ("due_dt", DATE), ("sys_cd", STRING), ("acct_key", BIGINT),
    ("bank_id", STRING), ("kir_branch_id", STRING), ("contract_id", STRING), ("acct_id", STRING),
    ("trx_num", BIGINT), ("frst_acct_id", STRING), ("frst_acct_key", BIGINT), ("main_acct_id", STRING),
    ("prd_key", BIGINT), ("prd_type_cd", STRING), ("prd_id", STRING), ("subprd_id", STRING),
    ("trx_ts", TS), ("trx_dt", DATE), ("acc_dt", DATE), ("chnl_cd", STRING), ("trx_cd", STRING),
    ("acc_type_num", BIGINT), ("short_title", STRING), ("title", STRING), ("acct_cur_cd", STRING),
    ("cur_cd", STRING), ("value_dt", DATE), ("trx_cur_rt", RATE), ("trx_amt_pln", MONEY),
    ("trx_amt_cur", MONEY), ("bal_amt_pln", MONEY), ("bal_amt_cur", MONEY),
    ("sender_acct_key", BIGINT), ("sender_acct_id", STRING), ("sender_orig_acct_id", STRING),
    ("sender_nm_address", STRING), ("receiver_acct_key", BIGINT), ("receiver_acct_id", STRING),
    ("receiver_orig_acct_id", STRING), ("receiver_nm_address", STRING), ("tech_etl_pkg_cd", STRING),
    ("tech_insert_id", STRING), ("tech_insert_ts", TS), ("tech_acc_dt", DATE),
]

# The 51 columns of a debit-card transaction leg.
CARD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trx_key", BIGINT), ("due_dt", DATE), ("acct_key", BIGINT), ("dbc_key", BIGINT),
    ("dbc_id", STRING), ("trx_dt", DATE), ("trx_ts", TS), ("acc_ts", TS), ("mcc_cd", STRING),
    ("chnl_cd", STRING), ("trx_country_cd", STRING), ("trx_city_nm", STRING),
    ("trx_address_nm", STRING), ("trx_auth_type_cd", STRING), ("trx_device_cd", STRING),
    ("trx_stlmt_amt_pln", MONEY), ("trx_src_amt_pln", MONEY), ("trx_amt_pln", MONEY),
    ("trx_amt_cur", MONEY), ("trx_src_amt_cur", MONEY), ("trx_stlmt_amt_cur", MONEY),
    ("trx_stlmt_cur_rt", RATE), ("sys_cd", STRING), ("trx_cd", STRING), ("trx_type_cd", STRING),
    ("trx_cat_cd", STRING), ("trx_cur_cd", STRING), ("trx_src_cur_cd", STRING),
    ("trx_stlmt_cur_cd", STRING), ("acc_method_cd", STRING), ("acc_type_cd", STRING),
    ("dbc_type_cd", STRING), ("dbc_prd_type_cd", STRING), ("prd_type_cd", STRING),
    ("institution_cd", STRING), ("tech_etl_pkg_cd", STRING), ("multi_cur_flg", STRING),
    ("trx_id", STRING), ("acct_id", STRING), ("ext_acct_id", STRING), ("bank_id", STRING),
    ("kir_branch_id", STRING), ("contract_id", STRING), ("prd_key", BIGINT), ("prd_id", STRING),
    ("subprd_id", STRING), ("dbc_prd_key", BIGINT), ("dbc_prd_id", STRING),
    ("dbc_subprd_id", STRING), ("tech_insert_id", STRING), ("tech_insert_ts", TS),
]

PRODUCT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("prd_key", BIGINT), ("sys_cd", STRING), ("prd_lvl1_cd", STRING), ("prd_lvl2_cd", STRING),
    ("prd_lvl3_cd", STRING), ("prd_lvl4_cd", STRING), ("prd_nm", STRING), ("start_dt", DATE),
    ("end_dt", DATE),
]

TRX_TYPE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trx_cd", STRING), ("sys_cd", STRING), ("cat_data_prep_cd", STRING), ("start_dt", DATE),
    ("end_dt", DATE), ("trx_type_nm", STRING),
]

# Links between postings and card transactions that clerks checked by hand.
REVIEW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("review_id", BIGINT), ("crnt_acct_trx_key", BIGINT), ("trx_key", BIGINT), ("review_dt", DATE),
]

# The nine card attributes a matched posting gains in the ledger.
CARD_ATTRIBUTE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("dbc_key", BIGINT), ("mcc_cd", STRING), ("dbc_id", STRING), ("dbc_chnl_cd", STRING),
    ("trx_country_cd", STRING), ("trx_city_nm", STRING), ("trx_address_nm", STRING),
    ("trx_auth_type_cd", STRING), ("trx_device_cd", STRING),
]

LEDGER_COLUMNS = POSTING_COLUMNS + CARD_ATTRIBUTE_COLUMNS + [("outcome", STRING)]

POSTING_SCHEMA = _struct(POSTING_COLUMNS)
CARD_SCHEMA = _struct(CARD_COLUMNS)
PRODUCT_SCHEMA = _struct(PRODUCT_COLUMNS)
TRX_TYPE_SCHEMA = _struct(TRX_TYPE_COLUMNS)
LEDGER_SCHEMA = _struct(LEDGER_COLUMNS)

POSTING_NAMES = [n for n, _ in POSTING_COLUMNS]
CARD_NAMES = [n for n, _ in CARD_COLUMNS]
CARD_ATTRIBUTE_NAMES = [n for n, _ in CARD_ATTRIBUTE_COLUMNS]
LEDGER_NAMES = [n for n, _ in LEDGER_COLUMNS]

# Columns that describe one card at one merchant on one day: card rows sharing
# them (and, for amount groups, a rounded amount) form one matching candidate.
DESCRIPTOR = ["acct_key", "trx_dt", "mcc_cd", "dbc_key", "dbc_id", "trx_country_cd",
              "trx_city_nm", "chnl_cd"]

# Reconciliation outcomes. The first three never reach matching; the ledger holds
# every outcome except technical and unclassified.
OUTCOMES = ["passthrough", "technical", "unclassified", "no_card_activity", "pass1", "pass2",
            "pass3", "ambiguous", "unmatched"]
MATCHED_OUTCOMES = ["pass1", "pass2", "pass3"]
UNRESOLVED_OUTCOMES = ["ambiguous", "unmatched", "no_card_activity"]
CARD_OUTCOMES = ["no_card_activity", "pass1", "pass2", "pass3", "ambiguous", "unmatched"]
