"""SimHash groups against all pairs, and connected components against a plain search."""

import re

import numpy as np
import pytest
import xxhash

from ledgerlink.llm import simhash
from ledgerlink.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """The smallest reachable node of each, by repeated relaxation."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one  TWO", "É É é A b\x0bc", "a b c d e f g", "x " * 70_000])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint((text or "").encode(), 3) % 2**64 == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words + ["Z"]), "W0 " + " ".join(words[1:]), None, "", "other text of few words",
             "other text of few words", " ".join(reversed(words))]
    ids = list(range(10, 10 + len(texts)))
    docs = spark.createDataFrame(list(zip(ids, texts, ids)) + [(None, None, 0)], "doc_id long, text string, fingerprint long")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = dict(zip(ids, map(plain_fingerprint, texts)))
    expected = groups(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: rows[i].component_id for i in ids} == expected
    assert {i: int(rows[i].fingerprint, 16) for i in ids} == prints
    assert rows[None].component_id == 14
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [0, 8, 10_000])
def test_crowded_halves_lose_no_link(spark, crowded):
    """A dense cloud around one value, copies far from it and chains of steps of three bits."""
    rng = np.random.default_rng(11)
    values = {0, 0b111, 0b111111, 0b111111111 << 30}
    for _ in range(300):
        values.add(int(sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))))
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_links(prints, 3, crowded)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups(sorted(signed), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {v: found.get(v, v) for v in signed} == expected


def test_neighbours_are_not_broadcast(spark):
    """A file of a few MB holds fingerprints whose neighbours take a hundred times the memory."""
    links = simhash.near_links(spark.range(1000).selectExpr("xxhash64(id) fingerprint"))
    joins = re.findall(r"(\w+Join) \[half#\d+, value#\d+L\], \[half#\d+, value#\d+L\], Inner", links._jdf.queryExecution().executedPlan().toString())
    assert "SortMergeJoin" in joins


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (3, 4), (4, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}, 4: 3}
