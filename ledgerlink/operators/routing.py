"""Dictionary lookups and routing of postings.

Each posting is joined to the transaction-type and product versions valid on its
own load date, then routed:

* ``card``: category ``MCC``, continues to card matching;
* ``technical``: category ``PTH`` on a ``TECH`` product, dropped;
* ``passthrough``: any other known category, or ``PTH`` on a known non-``TECH``
  level, goes to the ledger unchanged;
* ``unclassified``: everything else (no type, NULL category, ``PTH`` without a
  level), dropped.

Comparisons are exact (``'PTH '`` and ``'tech'`` are other values). Both
dictionaries are of fixed size, so they are broadcast after a size check and the
lookups never shuffle the postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import bounded_broadcast, bounded_broadcasts

def lookup_type(postings: DataFrame, trx_types: DataFrame, checked: bool = False) -> DataFrame:
    """Left-join each posting to its type versions valid on its ``due_dt``.

    Adds ``cat_data_prep_cd`` and ``type_start_dt`` (both NULL without a match); a
    posting matching k versions appears k times. ``checked``: the caller has already
    decided whether ``trx_types`` is broadcast.
    """
    t = trx_types.select(
        F.col("trx_cd").alias("_t_trx_cd"), F.col("sys_cd").alias("_t_sys_cd"),
        "cat_data_prep_cd", F.col("start_dt").alias("type_start_dt"),
        F.col("end_dt").alias("_t_end_dt"))
    cond = ((F.col("trx_cd") == F.col("_t_trx_cd")) & (F.col("sys_cd") == F.col("_t_sys_cd"))
            & F.col("due_dt").between(F.col("type_start_dt"), F.col("_t_end_dt")))
    return (postings.join(t if checked else bounded_broadcast(t), cond, "left")
            .drop("_t_trx_cd", "_t_sys_cd", "_t_end_dt"))


def lookup_product(postings: DataFrame, products: DataFrame, checked: bool = False) -> DataFrame:
    """Left-join each posting to its product versions valid on its ``due_dt``.

    Adds ``prd_lvl4_cd`` and ``product_start_dt`` (both NULL without a match).
    ``checked``: the caller has already decided whether ``products`` is broadcast.
    """
    p = products.select(
        F.col("prd_key").alias("_p_prd_key"), F.col("sys_cd").alias("_p_sys_cd"),
        "prd_lvl4_cd", F.col("start_dt").alias("product_start_dt"),
        F.col("end_dt").alias("_p_end_dt"))
    cond = ((F.col("prd_key") == F.col("_p_prd_key")) & (F.col("sys_cd") == F.col("_p_sys_cd"))
            & F.col("due_dt").between(F.col("product_start_dt"), F.col("_p_end_dt")))
    return (postings.join(p if checked else bounded_broadcast(p), cond, "left")
            .drop("_p_prd_key", "_p_sys_cd", "_p_end_dt"))


def route_expr(category="cat_data_prep_cd", level="prd_lvl4_cd"):
    cat, lvl = F.col(category), F.col(level)
    return (F.when(cat == "MCC", "card")
            .when((cat == "PTH") & (lvl == "TECH"), "technical")
            .when(cat.isNotNull() & ~cat.isin("MCC", "PTH"), "passthrough")
            .when((cat == "PTH") & lvl.isNotNull(), "passthrough")
            .otherwise("unclassified"))


def classify(postings: DataFrame, products: DataFrame, trx_types: DataFrame) -> DataFrame:
    """Postings with ``cat_data_prep_cd``, ``prd_lvl4_cd``, the two version start
    dates and ``route``; one row per combination of matching versions."""
    products, trx_types = bounded_broadcasts([products, trx_types])
    looked = lookup_type(lookup_product(postings, products, checked=True), trx_types, checked=True)
    return looked.withColumn("route", route_expr())


def drop_reason():
    """Why a technical or unclassified row never reaches the ledger."""
    return (F.when(F.col("route") == "technical", "technical")
            .when(F.col("type_start_dt").isNull(), "no_type")
            .when(F.col("cat_data_prep_cd").isNull(), "null_category")
            .when(F.col("cat_data_prep_cd") == "PTH", "pth_without_level"))


def dropped(classified: DataFrame) -> DataFrame:
    """Rows routed technical or unclassified, with ``reason``."""
    return (classified.where(F.col("route").isin("technical", "unclassified"))
            .withColumn("reason", drop_reason()))
