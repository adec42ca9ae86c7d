"""Spelling variants against plain comparisons of all words."""

import random
from collections import Counter

import pytest

from ledgerlink.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def random_words(rng, letters, most, n):
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, most))) for _ in range(n)})


def test_sorted_lists_give_all_near_words():
    rng = random.Random(2)
    for k in range(2000):
        words = random_words(rng, "ab" if k % 2 else "abcé", rng.randint(1, 7), rng.randint(0, 25))
        expected = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]
        assert sorted(spelling.near_words(words)) == expected


@pytest.mark.parametrize("most_listed", [20_000, 3])
def test_lists_of_halves_lose_no_pair(spark, most_listed):
    words = random_words(random.Random(3), "abé", 7, 300)
    vocabulary = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    found = sorted(map(tuple, spelling.near_pairs(vocabulary, most_listed).collect()))
    assert found == [(a, i + 1, b, j + 1) for i, a in enumerate(words) for j, b in enumerate(words) if a < b and one_edit(a, b)]


def plain_variants(texts, least_length, least_count, dominance):
    counts, run = Counter(), ""
    for text in texts:
        for c in (text or "") + " ":
            if "A" <= c <= "Z" or "a" <= c <= "z" or "\xc0" <= c <= "\xff":
                run += c.lower() if c < "\x80" else c
            else:
                counts[run] += 1
                run = ""
    n = {w: k for w, k in counts.items() if len(w) >= least_length and k >= least_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= dominance * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def test_variants_equal_plain_comparisons(spark):
    rng = random.Random(4)
    words = random_words(rng, "abcÉé", 6, 150)
    weights = [rng.choice([1, 1, 6, 40, 250]) for _ in words]
    texts = [" ".join(rng.choices([w.title() if rng.random() < .2 else w for w in words], weights, k=rng.randint(0, 400))) for _ in range(60)]
    texts += [None, "", "÷×ab-ab_ab1ab", "a" * 10_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i % 7, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, word int, n int").repartition(3)
    rows = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_variants(docs, 3, 2, 3).collect())
    assert rows == plain_variants(texts, 3, 2, 3)
    assert any(r[1] and r[1] != r[2] for r in rows)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_following_links_to_their_end(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(40)], "word string, form string")
    assert {(r.word, r.root) for r in spelling.follow(chain).collect()} == {(f"w{i}", "w40") for i in range(40)}
