"""The legacy job's rules applied exactly, for comparison with the intended cascade.

The legacy job appends four stages to the ledger:

* W1: passthrough postings, without card attributes;
* W2: card postings whose key has two or more pass-2 pair rows, once per pair row
  with a card key, with that total group's attributes;
* W3: the account-only pass, which drops the candidate's card key and then keeps
  only rows with a card key, so it never writes a row;
* W4: card postings whose key has two or more pair rows in the account-only pass,
  without card attributes.

Its other rules: eligibility is the posting's own account and transaction date
being present; groups keep card rows without a card key; pair rows are counted
per posting key, so a key delivered twice counts twice. The pass-1 pairs are
computed by the legacy job but never influence what it writes, so they are not
computed here.

Pair counts per key are derived from per-row candidate counts (a row with no
candidate still yields one NULL-padded pair row); only W2 materialises pairs,
because those pairs are its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X
from ledgerlink.operators import candidates as C
from ledgerlink.plans.reconcile import ReconcilePlan, null_card_attributes

STAGE_COLUMNS = [n for n in S.LEDGER_NAMES if n != "outcome"] + ["write_stage"]
KEY = ["due_dt", "crnt_acct_trx_key"]


def _keys_with_several_pair_rows(rows: DataFrame, counts: DataFrame, on: list[str]) -> DataFrame:
    """(due_dt, key) whose rows yield two or more pair rows in a left join to ``counts``."""
    per_row = rows.join(counts, on, "left").select(
        *KEY, F.greatest(F.coalesce("_n", F.lit(0)), F.lit(1)).alias("_pairs"))
    return (per_row.groupBy(*KEY).agg(F.sum("_pairs").alias("_pairs"))
            .where(F.col("_pairs") > 1).select(*KEY))


def reconcile_literal(inputs: dict[str, DataFrame]) -> DataFrame:
    plan = ReconcilePlan(inputs)
    w1 = plan.passthrough.select(*S.POSTING_NAMES, *null_card_attributes(), F.lit("W1").alias("write_stage"))

    card_postings = plan.card_postings
    groups = C.amount_groups(plan.pruned_cards, keep_null_card_key=True)
    totals = C.total_groups(groups)
    eligible = (card_postings.where(C.literal_eligibility())
                .withColumn("_amount", X.posting_amount("trx_amt_pln").cast("decimal(27,0)")))

    n2 = (totals.groupBy("due_dt", "acct_key", F.col("trx_dt").alias("value_dt"),
                         F.col("sum_amount").alias("_amount"))
          .agg(F.count(F.lit(1)).alias("_n")))
    tied2 = _keys_with_several_pair_rows(eligible, n2, ["due_dt", "acct_key", "value_dt", "_amount"])

    g = totals.where(F.col("dbc_key").isNotNull()).select(
        "due_dt", "acct_key", F.col("trx_dt").alias("value_dt"), F.col("sum_amount").alias("_amount"),
        *[F.col(c).alias("_g_" + c) for c in ("dbc_key", "mcc_cd", "dbc_id", "chnl_cd", "trx_country_cd",
                                               "trx_city_nm", *C.GROUP_MAXIMA)])
    w2 = (eligible.join(tied2, KEY, "left_semi")
          .join(g, ["due_dt", "acct_key", "value_dt", "_amount"], "inner")
          .select(*S.POSTING_NAMES, *C.card_attributes("_g_"), F.lit("W2").alias("write_stage")))

    n3 = groups.groupBy("due_dt", "acct_key").agg(F.count(F.lit(1)).alias("_n"))
    tied3 = _keys_with_several_pair_rows(eligible.join(tied2, KEY, "left_semi"), n3, ["due_dt", "acct_key"])

    ineligible_copies = (card_postings.where(~C.literal_eligibility())
                         .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_copies")))
    w4 = (card_postings.join(tied3, KEY, "left_semi")
          .join(ineligible_copies, KEY, "left")
          .select("*", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)).cast("int")))
                  .alias("_copy"))
          .select(*S.POSTING_NAMES, *null_card_attributes(), F.lit("W4").alias("write_stage")))
    return w1.unionByName(w2).unionByName(w4).select(*STAGE_COLUMNS)
