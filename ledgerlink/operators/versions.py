"""Repair of effective-dated dictionaries: at most one version of a key a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["dim", "code", "sys_cd"]
# The day that stands for "still valid", as a day number.
OPEN_END = 2932896


def dictionary_versions(products: DataFrame, trx_types: DataFrame) -> DataFrame:
    """The versions of both dictionaries in one form: ``dim``, ``code``, ``sys_cd``, ``value``, ``start_dt``, ``end_dt``."""
    def versions(rows, dim, code, value):
        return rows.select(F.lit(dim).alias("dim"), F.col(code).cast("string").alias("code"), "sys_cd", F.col(value).alias("value"), "start_dt", "end_dt")
    return versions(products, "product_hierarchy", "prd_key", "prd_lvl4_cd").unionByName(versions(trx_types, "trx_type_dict", "trx_cd", "cat_data_prep_cd"))


def repair_versions(versions: DataFrame) -> DataFrame:
    """One row per longest run of days on which a key has versions and a single value.

    Where versions overlap, the one that started last counts, then the one that ends first, then the greatest
    value; null is a value, and the lowest. A version without an end stays valid; one that ends before it starts, or has
    no start, is ignored. Days without a version stay uncovered. Keys may be null.
    """
    days = versions.select(*KEY, "value", F.unix_date("start_dt").alias("low"), (F.coalesce(F.unix_date("end_dt"), F.lit(OPEN_END)) + 1).alias("high")).where("low < high").distinct()
    same_key = [F.equal_null(F.col(f"c.{k}"), F.col(f"v.{k}")) for k in KEY]
    # Between two neighbouring starts or ends of a key nothing changes.
    cuts = days.select(*KEY, F.explode(F.array("low", "high")).alias("day")).distinct()
    spans = cuts.withColumn("next", F.lead("day").over(Window.partitionBy(*KEY).orderBy("day"))).where("next is not null")
    held = (spans.alias("c").join(days.alias("v"), [*same_key, F.col("v.low") <= F.col("c.day"), F.col("v.high") > F.col("c.day")])
            .groupBy(*(F.col(f"c.{k}").alias(k) for k in KEY), "day", "next")
            .agg(F.max(F.struct("v.low", (-F.col("v.high")).alias("high"), "v.value")).alias("best"))
            .select(*KEY, "day", "next", "best.value"))
    order = Window.partitionBy(*KEY).orderBy("day")
    goes_on = (F.lag("next").over(order) == F.col("day")) & F.equal_null(F.lag("value").over(order), F.col("value"))
    runs = held.withColumn("fresh", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("fresh").over(order))
    return (runs.groupBy(*KEY, "run").agg(F.first("value").alias("value"), F.min("day").alias("low"), F.max("next").alias("high"))
            .select(*KEY, "value", F.date_from_unix_date("low").alias("start_dt"), F.date_from_unix_date((F.col("high") - 1).cast("int")).alias("end_dt")))
