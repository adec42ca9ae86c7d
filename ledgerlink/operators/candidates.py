"""Card-side preparation: match fields, pruning, eligibility and candidate groups.

Everything is keyed by the load date ``due_dt`` as well, so one plan serves a
single run date or a whole range of dates: postings of load date D only ever meet
card rows of load date D.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.functions import text as X

AMOUNT = "match_amount"
GROUP_MAXIMA = ["max_trx_auth_type_cd", "max_trx_device_cd", "max_trx_address_nm",
                "max_stripped_address"]


def with_posting_match_fields(postings: DataFrame) -> DataFrame:
    """Add ``match_amount``, ``norm_title`` and ``stripped_title`` to postings."""
    return (postings
            .withColumn(AMOUNT, X.posting_amount("trx_amt_pln"))
            .withColumn("norm_title", X.normalize_title("title"))
            .withColumn("stripped_title", X.strip_punctuation("title")))


def with_card_match_fields(cards: DataFrame) -> DataFrame:
    """Add ``match_amount``, ``trimmed_city`` and ``stripped_address`` to card rows."""
    return (cards
            # Never NULL, and declared so: pass 1 joins on it and must not read other groups than the rest.
            .withColumn(AMOUNT, F.coalesce(X.card_amount("trx_stlmt_amt_pln", "trx_src_amt_pln"), F.lit(0).cast("decimal(17,0)")))
            .withColumn("trimmed_city", X.trim_city("trx_city_nm"))
            .withColumn("stripped_address", X.strip_punctuation("trx_address_nm")))


def posting_days(card_postings: DataFrame) -> DataFrame:
    """Distinct (due_dt, acct_key, trx_dt) of card-payment postings, ``trx_dt`` being
    the posting's value date; NULL keys are left out since they match nothing."""
    return (card_postings
            .where(F.col("acct_key").isNotNull() & F.col("value_dt").isNotNull())
            .select("due_dt", "acct_key", F.col("value_dt").alias("trx_dt"))
            .distinct())


def prune_cards(cards: DataFrame, card_postings: DataFrame) -> DataFrame:
    """Card rows on an account and day of some card-payment posting of the same load date.

    A semi join: each card row appears at most once, however many postings share
    its account and day.
    """
    return cards.join(posting_days(card_postings), ["due_dt", "acct_key", "trx_dt"], "left_semi")


def card_account_days(pruned_cards: DataFrame) -> DataFrame:
    """Per (due_dt, acct_key, trx_dt) of pruned card rows: rows, distinct cards, rows without a card key."""
    return (pruned_cards.groupBy("due_dt", "acct_key", "trx_dt")
            .agg(F.count(F.lit(1)).alias("n_card_rows"),
                 F.countDistinct("dbc_key").alias("n_cards"),
                 F.count(F.when(F.col("dbc_key").isNull(), 1)).alias("n_null_dbc")))


def with_eligibility(card_postings: DataFrame, activity_days: DataFrame) -> DataFrame:
    """Add ``eligible``: a card row of the same load date exists on the posting's account
    and value date. False when either key is NULL."""
    days = activity_days.select("due_dt", "acct_key", F.col("trx_dt").alias("value_dt"),
                                F.lit(True).alias("_has_card"))
    return (card_postings.join(days, ["due_dt", "acct_key", "value_dt"], "left")
            .withColumn("eligible", F.coalesce(F.col("_has_card"), F.lit(False)))
            .drop("_has_card"))


def literal_eligibility():
    """Eligibility as the legacy job computes it: own account and own transaction date present."""
    return F.col("acct_key").isNotNull() & F.col("trx_dt").isNotNull()


def card_groups(cards: DataFrame, *more: Column) -> DataFrame:
    """All card rows of the load dates grouped by descriptor and rounded amount, card key or not.

    Aggregating before any join lets map-side partial aggregation collapse a
    hot card, merchant and amount before the shuffle. ``cards`` must carry the
    card match fields. ``more`` are further aggregates of each group's rows.
    """
    return _group_by_amount(cards, *more)


def prune_groups(groups: DataFrame, card_postings: DataFrame) -> DataFrame:
    """Groups on an account and day of some card-payment posting of the same load date.

    Equal to grouping the pruned card rows, since pruning keys are part of the
    group key; pruning the much smaller group table is cheaper.
    """
    return groups.join(posting_days(card_postings), ["due_dt", "acct_key", "trx_dt"], "left_semi")


def _group_by_amount(rows: DataFrame, *more: Column) -> DataFrame:
    return (rows.groupBy("due_dt", *S.DESCRIPTOR, AMOUNT)
            .agg(F.max("trx_auth_type_cd").alias("max_trx_auth_type_cd"),
                 F.max("trx_device_cd").alias("max_trx_device_cd"),
                 F.max("trx_address_nm").alias("max_trx_address_nm"),
                 F.max("stripped_address").alias("max_stripped_address"),
                 F.count(F.lit(1)).alias("n_card_rows"), *more))


def amount_groups(pruned_cards: DataFrame, keep_null_card_key: bool = False) -> DataFrame:
    """Candidates of passes 1 and 3: card rows grouped by load date, descriptor and rounded amount.

    ``pruned_cards`` must carry the card match fields. The four maxima are taken
    independently and may come from different rows. Rows without a card key are
    left out unless ``keep_null_card_key`` (as the legacy job does).
    """
    rows = pruned_cards if keep_null_card_key else pruned_cards.where(F.col("dbc_key").isNotNull())
    return _group_by_amount(rows)


def total_groups(groups_by_amount: DataFrame, *more: Column) -> DataFrame:
    """Candidates of pass 2: card rows grouped by load date and descriptor, rounded amounts summed.

    Built by re-aggregating amount groups, which hold every row's rounded amount
    and count, so the card rows are not shuffled a second time. ``more`` are further
    aggregates of the amount groups.
    """
    return (groups_by_amount.groupBy("due_dt", *S.DESCRIPTOR)
            .agg(F.sum(F.col(AMOUNT) * F.col("n_card_rows")).cast("decimal(27,0)").alias("sum_amount"),
                 *[F.max(c).alias(c) for c in GROUP_MAXIMA],
                 F.sum("n_card_rows").alias("n_card_rows"), *more))


def card_attributes(prefix: str = "") -> list:
    """Expressions giving the nine ledger card attributes from a group row."""
    p = prefix
    return [F.col(f"{p}dbc_key").alias("dbc_key"), F.col(f"{p}mcc_cd").alias("mcc_cd"),
            F.col(f"{p}dbc_id").alias("dbc_id"), F.col(f"{p}chnl_cd").alias("dbc_chnl_cd"),
            F.col(f"{p}trx_country_cd").alias("trx_country_cd"),
            F.col(f"{p}trx_city_nm").alias("trx_city_nm"),
            F.col(f"{p}max_trx_address_nm").alias("trx_address_nm"),
            F.col(f"{p}max_trx_auth_type_cd").alias("trx_auth_type_cd"),
            F.col(f"{p}max_trx_device_cd").alias("trx_device_cd")]
