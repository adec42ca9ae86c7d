"""Personal data found by rules, and by contexts that the rules' finds reveal.

E-mail and IP addresses, card and phone numbers of certain form are the seeds.
The words around a find are its lexical patterns: the two before it, the two after it,
and the nearest one on each side. No single word is a pattern.
Patterns and the values found in them form a graph: a pattern is as credible as
the values it brings, a value as the patterns that bring it. Credible patterns then
mark values that no rule accepts, such as a phone number without country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.marks import MARK, MARKS, runs_with_digits
from ledgerlink.llm.text_arrays import map_texts
from ledgerlink.session import written

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start within a run of digits, so long runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_BLANK = re.compile(r"\s")
_GROUP = re.compile(r"[0-9().-]+(?:\s[0-9().-]+)*")
_DIGIT = re.compile(r"[0-9]")
# Longer runs of characters are no words of a context; longer values are compared by their hash.
LONGEST_WORD = 80
_EDGE = "\"'`.,;:!?()[]{}<>*#$%&|"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def rule_finds(text: str) -> list[tuple[str, int, int]]:
    """What the rules accept, by kind and then start; finds of different kinds may overlap."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _word_beside(text: str, at: int, step: int) -> tuple[str, int]:
    """The next word before (``step`` -1) or after (1) a place, and where it ends on the far side. Punctuation alone is no word."""
    limit = 0 if step < 0 else len(text)
    here = lambda i: text[i - 1 if step < 0 else i]
    while at != limit:
        while at != limit and here(at).isspace():
            at += step
        near = at
        while at != limit and abs(at - near) <= LONGEST_WORD and not here(at).isspace():
            at += step
        if abs(at - near) > LONGEST_WORD:
            break
        word = text[min(near, at):max(near, at)].strip(_EDGE + "-").lower()
        if word:
            return word, at
    return "", limit


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The patterns of two words each that surround a value, which ``_`` stands for; fewer at the ends of a text."""
    before, at = _word_beside(text, start, -1)
    second_before, _ = _word_beside(text, at, -1)
    after, at = _word_beside(text, end, 1)
    second_after, _ = _word_beside(text, at, 1)
    return [" ".join(words) for words in ((second_before, before, "_"), (before, "_", after), ("_", after, second_after)) if all(words)]


def _may_be(value: str) -> list[str]:
    """The kinds whose rough form a value has, which a context alone does not show."""
    digits = len(_DIGIT.findall(value))
    fits = {"email": "@" in value, "ip": "." in value or ":" in value, "card": 12 <= digits <= 19, "phone": 6 <= digits <= 15}
    return [k for k in KINDS if fits[k]]


def _context(text: str, start: int, end: int) -> dict:
    value = text[start:end]
    return {"start": start, "end": end, "value": value if len(value) <= LONGEST_WORD else sha256(value.encode("utf-8", "replace")).hexdigest(),
            "patterns": patterns_around(text, start, end)}


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Runs with digits; groups of digits with single blanks between them are one value."""
    low = high = -1
    for start, end in runs_with_digits(text, _BLANK):
        if high >= 0 and start == high + 1 and _GROUP.fullmatch(text, low, high) and _GROUP.fullmatch(text, start, end):
            high = end
            continue
        if high >= 0:
            yield low, high
        low, high = start, end
    if high >= 0:
        yield low, high


def _unexplained(text: str, found: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Values with digits that no rule's find touches."""
    taken = sorted((a, b) for _, a, b in found)
    i = 0
    for start, end in _values(text):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        core = text[start:end].strip(_EDGE)
        if core and not (i < len(taken) and taken[i][0] < end):
            first = text.index(core, start)
            yield _context(text, first, first + len(core)) | {"fits": _may_be(core)}


_CONTEXT = "array<struct<kind:string,start:int,end:int,value:string,patterns:array<string>,fits:array<string>>>"


def read_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the rules' finds (``known``) and, with their contexts, both these and other values (``seen``)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string())),
                              ("fits", pa.list_(pa.string()))]))

    def work(part):
        known, seen = [], []
        for text in part.column("text").to_pylist():
            found = rule_finds(text)
            known.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            seen.append([{"kind": k} | _context(text, a, b) for k, a, b in found] + [{"kind": None} | c for c in _unexplained(text, found)])
        return pa.record_batch({"doc_id": part.column("doc_id"), "known": pa.array(known, pa.list_(MARK)), "seen": pa.array(seen, kind)})

    return map_texts(docs, work, f"doc_id long, known {MARKS}, seen {_CONTEXT}")


def credible_patterns(seen: DataFrame, rounds: int = 3, credible: float = 0.8, least_seeds: int = 5) -> DataFrame:
    """Score patterns and values in turns and return the credible patterns: ``pattern``, ``kind`` and ``score``.

    ``seen`` holds ``kind`` (null where no rule applies), ``value`` and ``pattern``.
    A pattern's score for a kind is the summed score of its distinct values over
    their number plus one half; it needs ``least_seeds`` values found by rules or
    learned in the round before.
    A value of unknown kind scores by the chance that not all its credible patterns
    err. Of two kinds for one pattern or value the higher score counts, then the
    first by name.
    """
    links = written(seen.groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "contexts")
    seeds = links.where("kind is not null").withColumn("score", F.lit(1.0))
    open_links = links.where("kind is null").select("pattern", "value")
    learned = None
    for _ in range(rounds):
        others = (open_links.select("pattern", "value", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("score")) if learned is None
                  else open_links.join(learned, "value", "left").select("pattern", "value", "kind", "score"))
        of_kind = [F.when(F.col("kind") == k, F.col("score")) for k in KINDS]
        scores = F.array(*(F.when(F.count(s) >= least_seeds, F.struct((-F.sum(s) / (F.count("*") + 0.5)).alias("score"), F.lit(k).alias("kind")))
                           for k, s in zip(KINDS, of_kind)))
        patterns = (seeds.union(others.select(*seeds.columns)).groupBy("pattern").agg(F.array_min(scores).alias("best"))
                    .select("pattern", "best.kind", (-F.col("best.score")).alias("score")).where(F.col("score") >= credible))
        patterns = written(patterns, "patterns")
        learned = (open_links.join(patterns, "pattern").groupBy("value", "kind")
                   .agg((1 - F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.999)))))).alias("score"))
                   .groupBy("value").agg(F.min(F.struct(-F.col("score"), "kind")).alias("best"))
                   .select("value", "best.kind", (-F.col("best.col1")).alias("score")))
    return patterns


def find_personal_data(docs: DataFrame, **settings: float) -> DataFrame:
    """Mark personal data in every text.

    Returns one row per input row: ``doc_id``, ``known`` (what the rules find, by
    kind and start) and ``marks`` (these and what credible patterns add, ordered
    alike). A value that patterns of several kinds surround gets the kind of the most credible. Null texts count as empty; repeated rows are returned as often as given.
    """
    rows = written(read_texts(docs).withColumn("row", F.monotonically_increasing_id()), "mentions")
    seen = rows.select("row", F.explode("seen").alias("s")).select("row", "s.*").withColumn("pattern", F.explode("patterns"))
    patterns = credible_patterns(seen, **settings)
    added = (seen.where("kind is null").drop("kind").join(patterns, "pattern").where(F.array_contains("fits", F.col("kind")))
             .groupBy("row", "start", "end").agg(F.min_by("kind", F.struct(-F.col("score"), "kind")).alias("kind"))
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    rank = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    everything = F.concat("known", F.coalesce("added", F.array().cast(MARKS)))
    ordered = F.transform(F.array_sort(F.transform(everything, lambda m: F.struct(rank[m["kind"]], m["start"], m["end"], m["kind"]))),
                          lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return rows.join(added, "row", "left").select("doc_id", "known", ordered.alias("marks"))
