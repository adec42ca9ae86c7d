"""URL filtering by a given list of rules and by rules mined from what the list decides.

Each URL is a set of tokens: host labels, path words and query keys. FP-growth
finds the token combinations that go with blocked URLs; confident ones decide about
URLs that no given rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import bounded_broadcast, written

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host behind the first ``://``, ASCII letters lower-cased, and the path; both empty for other texts."""
    parts = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules ``(verdict, host/path)`` that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, for paths that begin with the rule's.
    """
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith("/" + start),
                   F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, rule in rules for name, start in [rule.split("/", 1)]]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct sorted tokens of a URL: host labels, words of the path with numbers as one token, and query keys."""
    def marked(mark, items):
        return F.transform(F.filter(items, lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))

    words = F.transform(F.split(F.lower(path), "[/._-]+"), lambda w: F.when(w.rlike("^[0-9]+$"), F.lit("#")).otherwise(w))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(marked("h:", F.split(host, r"\.")), marked("p:", words), marked("q:", keys))))


def mine_block_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9,
                     least_urls: int = 10, max_tokens: int = 3) -> DataFrame:
    """Token combinations that go with blocking: ``tokens``, ``confidence`` and ``support``.

    ``labelled`` holds ``tokens`` and ``verdict``. A combination needs the given share
    of all URLs and ``least_urls`` of them. It is dropped if it is longer than
    ``max_tokens`` or if leaving out one of its tokens is as confident.
    """
    min_support = min(1.0, max(min_support, least_urls / max(1, labelled.count())))
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("= "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = written(model.associationRules.where((F.col("consequent") == F.array(F.lit(f"= {BLOCK}"))) & (F.size("antecedent") <= max_tokens))
                    .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    shorter = rules.select("tokens", "confidence", F.explode("tokens").alias("left_out")).select(
        F.col("tokens").alias("whole"), F.col("confidence").alias("reached"), F.array_except("tokens", F.array("left_out")).alias("tokens"))
    needless = shorter.join(rules, "tokens").where(F.col("confidence") >= F.col("reached")).select(F.col("whole").alias("tokens"))
    return rules.join(needless, "tokens", "left_anti")


def blocked_tokens(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``token_sets`` (column ``tokens``) that hold all tokens of some rule, once each.

    Every rule is filed under its least frequent token, so a set meets only rules of
    tokens it has.
    """
    frequency = token_sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = (rules.select(F.col("tokens").alias("needed"), F.explode("tokens").alias("token")).join(frequency, "token")
             .groupBy("needed").agg(F.min(F.struct("count", "token")).alias("rarest"))
             .select("needed", F.col("rarest.token").alias("token")))
    return (token_sets.select("tokens", F.explode("tokens").alias("token")).join(bounded_broadcast(index), "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0).select("tokens").distinct())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], **mining: float) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the given
    rule that fits, or null) and ``verdict``: that rule's, else ``block`` if a mined rule
    matches, else ``allow``. Null and malformed URLs have no tokens and are allowed.
    Without any URL that a given rule decides nothing is mined.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.select("page_id", "host", "path", url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"),
                         fitting_rule(F.col("host"), F.col("path"), rules).alias("given"))
    parts = written(parts.select("page_id", "host", "path", "tokens", "given.rule", "given.verdict"), "urls")
    labelled = parts.where("verdict is not null")
    if not labelled.where(F.col("verdict") == BLOCK).take(1):
        return parts.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
    open_sets = parts.where("verdict is null").select("tokens").distinct()
    blocked = written(blocked_tokens(open_sets, mine_block_rules(labelled, **mining)).withColumn("mined", F.lit(BLOCK)), "blocked")
    return parts.join(blocked, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"))
