"""Benchmark leaks, repeated passages, URL rules and fingerprints."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlink.llm import decontaminate, i_match, url_filter


def edit_distances(pattern, text):
    """The least edits from ``pattern`` to a passage of ``text`` that ends at each place."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return row


def test_bit_parallel_distance_and_piece_search():
    random.seed(1)
    for _ in range(1500):
        item = bytes(random.choices(b"abcd ", k=random.randint(1, 70)))
        text = bytes(random.choices(b"abcd ", k=random.randint(0, 90)))
        if random.random() < 0.5:
            copy = bytearray(item)
            for _ in range(random.randint(0, 8)):
                copy[random.randrange(len(copy))] = random.choice(b"abcd")
            text = text[:20] + bytes(copy) + text[20:]
        distances = edit_distances(item, text)
        assert decontaminate.closest(item, decontaminate.byte_masks(item), text) == (min(distances), distances.index(min(distances)))
        found = list(decontaminate.ItemSearch([(1, item)], 0.1).find(text))
        assert [f[3] for f in found] == [min(distances)] * (min(distances) <= int(len(item) * 0.1))


def test_benchmark_matches(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix strong potions."
    docs = spark.createDataFrame([(1, "Ünïcode first. " + item + " After."), (2, item.upper().replace(" ", "\n")), (3, item.replace("seven", "eight")),
                                  (4, item[:40]), (5, None), (6, ""), (7, "x" * 100_000 + item), (7, "x" * 100_000 + item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, "  "), (7, None), (None, item)], "item_id int, text string")
    for block in (16_000_000, 20):
        rows = sorted(tuple(r) for r in decontaminate.benchmark_matches(docs, benchmark, block_bytes=block).collect())
        assert [r[:2] + r[4:] for r in rows] == [(1, 9, 0), (2, 9, 0), (3, 9, 5), (7, 9, 0), (7, 9, 0)]
        assert rows[0][2:4] == (15, 15 + len(item))
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def _words(seed, n):
    return [f"{random.Random(f'{seed}-{i}').choice('bdfgklmnprst')}{random.Random(f'{seed}+{i}').randrange(10**6)}" for i in range(n)]


def test_url_verdicts(spark):
    rules = [("allow", "org/"), ("block", "bad.org/x/"), ("allow", "bad.org/x/y"), ("block", "casino.com/")]
    urls = [("HTTP://A.Org/x?q", "allow", "org/"), ("http://sub.bad.org/x/z#f", "block", "bad.org/x/"), ("http://bad.org/x/yes", "allow", "bad.org/x/y"),
            ("http://org", "allow", None), ("mailto:a@b.org", "allow", None), (None, "allow", None), ("", "allow", None), ("http://notbad.org/x/", "allow", "org/")]
    known = [(f"http://w{i}.casino.com/poker/{i}", "block", "casino.com/") for i in range(40)] + [(f"http://w{i}.org/news/{i}", "allow", "org/") for i in range(40)]
    fresh = [("http://new.net/poker/7?a=1", "block", None), ("http://new.net/news/7", "allow", None), ("http://new.net/poker/7?a=1", "block", None)]
    every = urls + known + fresh
    pages = spark.createDataFrame([(i, u, "x") for i, (u, _, _) in enumerate(every)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(rows[i].verdict, rows[i].rule) for i in range(len(every))] == [(v, r) for _, v, r in every]
    assert (rows[0].host, rows[0].path) == ("a.org", "/x") and (rows[4].host, rows[5].path) == ("", "")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_fingerprints(spark):
    rng = random.Random(5)
    common = [f"term{i}" for i in range(300)]
    texts = [" ".join(rng.sample(common, 60)) for _ in range(200)]
    rows = [(i, t, " ".join([*t.split()[1:], "edited"])) for i, t in enumerate(texts)] + [(300, None, ""), (301, "Unseen WORDS only", "only unseen, words"), (302, "", "term1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, changed string")
    lexicon = i_match.choose_lexicon(docs, least_share=0.02)
    assert 200 < sum(t != 0 for t in lexicon.table) <= 300
    prints = i_match.add_fingerprints(docs, lexicon, {"text": "own", "changed": "other"})
    assert not any("Python" in line or "Pandas" in line for line in prints._jdf.queryExecution().toString().splitlines())
    near = {r.doc_id: r.near for r in prints.select("doc_id", i_match.likeness("own", "other").alias("near")).collect()}
    assert all(0.9 < near[i] < 1 for i in range(200)) and near[300] == near[301] == 1 and near[302] == 0
    apart = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") + 1 == F.col("b.doc_id")).where("b.doc_id < 200")
    assert apart.agg(F.max(i_match.likeness("a.own", "b.own"))).first()[0] < 0.5
    assert i_match.add_fingerprints(docs.limit(0), i_match.choose_lexicon(docs.limit(0)), {"text": "own"}).count() == 0


def test_lexicon_holds_every_term_of_the_band(spark):
    docs = spark.createDataFrame([(i, " ".join(f"term{i}x{j}" for j in range(600))) for i in range(10)], "doc_id long, text string")
    assert sum(t != 0 for t in i_match.choose_lexicon(docs, most_share=1, least_count=1).table) == 6000


def test_likeness_counts_small_lexicons_with_equal_terms(spark):
    rng = random.Random(6)
    terms = [f"term{i}" for i in range(500)]
    rows = [(i, " ".join(rng.sample(terms, rng.randint(0, 300))), " ".join(rng.sample(terms, rng.randint(0, 300)))) for i in range(60)]
    rows += [(60 + i, text, " ".join(text.split()[20:] + terms[:5])) for i, text, _ in rows[:60]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    signed = lambda data: (xxhash.xxh64_intdigest(data, 42) + 2**63) % 2**64 - 2**63
    hashes = {t: signed(t.encode()) for t in terms}
    part = {t: signed(h.to_bytes(8, "little", signed=True)) % i_match.PARTS for t, h in hashes.items()}
    known = set(terms[:400])
    prints = i_match.add_fingerprints(docs, i_match.make_lexicon([hashes[t] for t in known]), {"text": "a", "other": "b"})
    near = {r.doc_id: r.near for r in prints.select("doc_id", i_match.likeness("a", "b").alias("near")).collect()}

    def dealt(text):
        parts = {}
        for t in known & set(text.split()):
            parts.setdefault(part[t], set()).add(t)
        return parts

    for i, text, other in rows:
        a, b = dealt(text), dealt(other)
        if a and b:
            assert near[i] == pytest.approx(sum(a[p] == b.get(p) for p in a) / len(a.keys() | b.keys()))
