"""Groups the spelling variants of a corpus vocabulary.

Words one edit apart are found by running down a sorted word list: the rows of the
edit matrix that belong to a common beginning stay valid for the next word, and once a
beginning needs more than one edit, all words that share it are skipped. One edit leaves
the first or the second half of a word as it is, so that only words with an equal half
need to share a list, and lists are spread over the cluster.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import bounded_broadcast, written

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words counted in a task before it hands them on.
MOST_COUNTED = 300_000
# Longer lists are split by finer keys.
MOST_LISTED = 20_000
LAST = chr(0x10FFFF)


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case; other letters stay."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n``: runs of letters of at least ``least_length`` that occur ``least_count`` times or more in all texts."""
    find = re.compile(f"[{LETTERS}]{{{least_length},}}").findall

    def count(batches):
        seen: Counter = Counter()

        def counts():
            return pa.record_batch({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                seen.update(find(lower_ascii(text.as_py())))
                if len(seen) > MOST_COUNTED:
                    yield counts()
                    seen.clear()
        yield counts()

    return (docs.select("text").where("text is not null").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def near_words(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs in a sorted list of distinct words that one edit turns into each other.

    Row ``d`` of the edit matrix compares the first ``d`` letters of a listed word with the first
    ``d - 1``, ``d`` and ``d + 1`` of the word sought; wider gaps need two edits.
    """
    shared = [0] * len(words)
    for i in range(1, len(words)):
        a, b = words[i - 1], words[i]
        n, most = 0, min(len(a), len(b))
        while n < most and a[n] == b[n]:
            n += 1
        shared[i] = n
    for i, sought in enumerate(words[:-1]):
        length, letters = len(sought), sought + "\0\0"
        rows = [(2, 0, 1)] + [(1, 0, 1)] * shared[i + 1]
        at = i + 1
        while at < len(words):
            word = words[at]
            for d in range(len(rows) - 1, min(len(word), length + 1)):
                letter, (left, middle, right) = word[d], rows[d]
                left = min(left + (letter != letters[d - 1]), middle + 1) if d else 1
                middle, right = min(middle + (letter != letters[d]), right + 1, left + 1), right + (letter != letters[d + 1]) if d + 1 < length else 2
                right = min(right, middle + 1)
                if left > 1 and middle > 1 and right > 1:
                    at = bisect_left(words, word[:d + 1] + LAST, at + 1)
                    break
                rows.append((left, middle, right))
            else:
                if abs(len(word) - length) < 2 and rows[len(word)][length - len(word) + 1] == 1:
                    yield i, at
                at += 1
            if at < len(words):
                del rows[_common(word, words[at], len(rows) - 1) + 1:]


def _common(a: str, b: str, most: int) -> int:
    n, most = 0, min(most, len(a), len(b))
    while n < most and a[n] == b[n]:
        n += 1
    return n


def _listed_pairs(batches):
    """Pairs of near words from rows that come sorted by ``list`` and ``word``."""

    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("list", "word", "n", "reversed")))

    found: list[tuple] = []

    def pairs():
        columns = list(zip(*found)) or [()] * 4
        found.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()) * 2)], names=["a", "n_a", "b", "n_b"])

    for _, listed in groupby(rows(), lambda r: r[0]):
        listed = list(listed)
        if len(listed) == 1:
            continue
        step = -1 if listed[0][3] else 1
        for i, j in near_words([r[1] for r in listed]):
            found.append((listed[i][1][::step], listed[i][2], listed[j][1][::step], listed[j][2]))
        if len(found) > 50_000:
            yield pairs()
    yield pairs()


def _near_in_lists(rows: DataFrame) -> DataFrame:
    return (rows.repartition("list").sortWithinPartitions("list", "word")
            .mapInArrow(_listed_pairs, "a string, n_a long, b string, n_b long"))


def near_pairs(vocabulary: DataFrame, most_listed: int = MOST_LISTED) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct words one edit apart, with their counts ``n_a`` and ``n_b``, once each.

    A pair whose shorter word has m letters meets in a list for m and the half they have in common. Of lists longer
    than ``most_listed``, words meet in lists of those equal but for one given letter, which the alphabet bounds.
    """
    size = F.char_length("word")
    halves = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        halves += [F.struct(shorter.alias("m"), half.alias("kept"), F.lit(False).alias("reversed"), F.col("word").alias("word")),
                   F.struct(shorter.alias("m"), (shorter - half).alias("kept"), F.lit(True).alias("reversed"), F.reverse("word").alias("word"))]
    listed = written(vocabulary.select("n", F.explode(F.array(*halves)).alias("half")).select("half.*", "n").where("m > 0").withColumn(
        "list", F.concat_ws(" ", "m", F.when(F.col("reversed"), "<").otherwise(">"), F.substring("word", F.lit(1), F.col("kept")))), "words")
    long = listed.groupBy("list").count().where(F.col("count") > most_listed).select("list")
    long = bounded_broadcast(written(long, "lists"))
    place = F.sequence(F.col("kept") + 1, F.greatest(F.char_length("word"), F.col("kept") + 1))
    less = lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, size))
    same_length = F.transform(place, lambda i: F.concat_ws(" ", "m", "reversed", i, less(i)))
    one_longer = F.transform(place, lambda i: F.concat_ws(" ", "m", "reversed", less(i)))
    finer = F.when(size == F.col("m"), F.concat(same_length, F.array(F.concat_ws(" ", "m", "reversed", "word")))).otherwise(one_longer)
    split = listed.join(long, "list", "left_semi").withColumn("list", F.explode(F.array_distinct(finer)))
    found = _near_in_lists(listed.join(long, "list", "left_anti")).union(_near_in_lists(split.select(*listed.columns)))
    swap = F.col("a") > F.col("b")
    return found.select(*(F.when(swap, F.col(y)).otherwise(F.col(x)).alias(x) for x, y in (("a", "b"), ("n_a", "n_b"), ("b", "a"), ("n_b", "n_a")))).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` end. Links must not run in circles.

    Every pass doubles the distance covered.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not moved.where("moved").take(1):
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """Every frequent word with the more usual word that it is likely a variant of.

    Words are runs of Latin letters in ``text``, told apart without regard to the case of A to Z, of at least
    ``least_length`` letters and ``least_count`` occurrences (``n``). ``n_near`` counts the words one
    inserted, deleted or replaced letter away. ``form`` is the most frequent of these (the first in
    code-point order of equals) where it is at least ``dominance`` times as frequent as the word, and
    ``form_n`` its count; both are null otherwise. ``root`` follows forms to the last, or is the
    word itself. Null and empty texts have no words; repeated rows count each time.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants")
    vocabulary = written(count_words(docs, least_length, least_count), "vocabulary")
    pairs = written(near_pairs(vocabulary), "pairs")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    best = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n_b"), "b")).alias("best"))
    usual = -F.col("best.col1") >= dominance * F.col("n")
    words = written(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n")), "variants")
    roots = follow(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
