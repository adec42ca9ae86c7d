"""I-Match fingerprints of documents, in built-in functions only.

Terms that are neither rare nor everywhere make up the lexicon, which is dealt at
random into many small ones. A fingerprint holds one hash per small lexicon that the text
has terms of: the hash of these terms. An edit changes only the hashes whose terms it touches,
so the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small lexicons. Most texts have about one term in each, so that one edit changes few hashes.
PARTS = 127
# The last 24 of a hash's 31 bits come from terms, the others tell the small lexicon; PARTS stands for none.
TERM_BITS = 24


@dataclass
class Lexicon:
    """Hashes of the chosen terms, dealt into ``buckets`` of ``width`` by their remainder; zeros fill up the rest."""

    table: list[int]
    buckets: int
    width: int


def _terms(text: Column | str) -> Column:
    """Distinct words of a text, letter case ignored."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def make_lexicon(terms: list[int]) -> Lexicon:
    buckets: list[list[int]] = [[] for _ in range(max(1, 2 * len(terms)))]
    for term in sorted(terms):
        buckets[term % len(buckets)].append(term)
    width = max(1, *map(len, buckets))
    return Lexicon([t for b in buckets for t in b + [0] * (width - len(b))], len(buckets), width)


def choose_lexicon(docs: DataFrame, least_share: float = 0.01, most_share: float = 0.5, least_count: int = 5) -> Lexicon:
    """Choose terms that occur in ``least_share`` to ``most_share`` of all documents, and in ``least_count`` at least.

    These bounds on document frequency are a band of inverse document frequency.
    Every document counts, and every term in the band is kept. Their number is at most
    that of distinct terms in an average document over ``least_share``.
    """
    total = docs.count()
    band = (docs.select(F.explode(_terms("text")).alias("term")).groupBy("term").count()
            .where(F.col("count").between(max(least_count, least_share * total), most_share * total)))
    return make_lexicon([r.term for r in band.select(F.xxhash64("term").alias("term")).distinct().collect()])


def known_terms(terms: Column, lexicon: Lexicon) -> Column:
    """Those of an array of term hashes that the lexicon has, each with its small lexicon; terms of the same one are neighbours."""
    table = F.split(F.lit(",".join(map(str, lexicon.table))), ",").cast("array<bigint>")
    bucket = lambda t: F.slice(table, (F.pmod(t, F.lit(lexicon.buckets)) * lexicon.width + 1).cast("int"), F.lit(lexicon.width))
    known = F.filter(terms, lambda t: F.array_contains(bucket(t), t))
    return F.array_sort(F.transform(known, lambda t: F.struct(F.pmod(F.xxhash64(t), F.lit(PARTS)).cast("int").alias("part"), t.alias("term"))))


def _short(part: Column, of_terms: Column) -> Column:
    return F.shiftleft(part, TERM_BITS).bitwiseOR(of_terms.bitwiseAND((1 << TERM_BITS) - 1))


def fingerprint(known: Column) -> Column:
    """One hash per small lexicon from the result of ``known_terms``.

    Hashes of a small lexicon's first terms up to each term are worked out in turn; the last one counts.
    """
    start = F.struct(F.array().cast("array<int>").alias("hashes"), F.lit(-1).alias("part"), F.lit(0).alias("hash"))

    def step(state: Column, t: Column) -> Column:
        same = state["part"] == t["part"]
        return F.struct(F.when(same | (state["part"] < 0), state["hashes"]).otherwise(F.concat(state["hashes"], F.array(_short(state["part"], state["hash"])))).alias("hashes"),
                        t["part"].alias("part"), F.hash(F.when(same, state["hash"]).otherwise(0), t["term"]).alias("hash"))

    return F.aggregate(known, start, step, lambda state: F.concat(state["hashes"], F.array(_short(state["part"], state["hash"]))))


def add_fingerprints(texts: DataFrame, lexicon: Lexicon, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column: ``columns`` maps its name to that of the new column.

    A fingerprint is a sorted array of 31-bit hashes, one for each small lexicon with terms of the text. A text without
    any lexicon term has a single hash, that of all its terms. Null texts count as empty. Equal texts
    have equal fingerprints.
    """
    hashed = texts.select("*", *(F.transform(_terms(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w)).alias(f"_all_{to}")
                                 for text, to in columns.items()))
    known = hashed.select("*", *(known_terms(F.col(f"_all_{to}"), lexicon).alias(f"_known_{to}") for to in columns.values()))
    return known.select(*(F.col(c) for c in texts.columns), *(
        F.when(F.size(f"_known_{to}") == 0, F.array(_short(F.lit(PARTS), F.hash(F.array_sort(f"_all_{to}"))))).otherwise(fingerprint(F.col(f"_known_{to}"))).alias(to)
        for to in columns.values()))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal hashes among the small lexicons that either text has terms of, from 0 to 1."""
    parts = lambda prints: F.transform(prints, lambda h: F.shiftright(h, TERM_BITS))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(parts(a), parts(b)))


def spelled(fingerprint: Column | str) -> Column:
    """A fingerprint as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), " ")
