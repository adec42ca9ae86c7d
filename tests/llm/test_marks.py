"""Personal data and secrets: the rules against plain patterns, and what learning adds."""

import random
import re

from ledgerlink.llm import personal_data, secrets


def plain_personal_data(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()]
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]


def plain_secrets(text):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(*m.span(), 0) for m in re.finditer(assign, text, re.A) if len(m[1]) >= 12]
    found += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(a, b, secrets.KINDS[k]) for a, b, k in sorted(found, key=lambda f: (f[0], f[2]))]


def test_rules_match_plain_patterns():
    # Random strings of the characters that the patterns look at.
    random.seed(4)
    parts = ["a", "b.", "@", "@", ".c", "1", "12", "+4", " ", "-", "(", "4111 1111 1111 1111", "10.0.0.", "_x", "\n"]
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        assert personal_data.rule_finds(text) == plain_personal_data(text), text
    parts = ["token", "Secret", "api_key", "=", ":", " ", '"', "AKIA", "ABCD1234", "deadbeef", "0123", "x", "é", "."]
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        assert [f[:3] for f in secrets.rule_finds(text)] == plain_secrets(text), text


def test_very_long_runs_stay_fast():
    for text in ("a" * 500_000, "1" * 500_000, "1." * 200_000, "a@" * 200_000, "token " * 80_000, "0" * 5000 + ".1.1.1"):
        personal_data.rule_finds(text)
        secrets.rule_finds(text)
        list(secrets.windows(text))


def test_contexts_reveal_numbers_that_no_rule_accepts(spark):
    # Made-up numbers: most follow "mobile" in full form, some lack the country code.
    rows = [(i, f"Please ring mobile +1 555 010 {1000 + i} today") for i in range(40)]
    rows += [(100, "Please ring mobile +1-555-0109"), (101, "version 555 of it"), (102, None), (103, ""), (103, "")]
    rows += [(200 + i, f"write to mailbox: user{i}@mail.example.com now") for i in range(12)] + [(300, "see mailbox: user7@mail now")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), credible=0.7).collect()}
    assert [m.kind for m in found[5].known] == ["phone"] and found[5].marks == found[5].known
    assert found[101].marks == [] and found[102].marks == [] and found[103].marks == []
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(empty).count() == 0


def test_learned_values_reveal_further_contexts(spark):
    # Made-up numbers: those without country code follow "mobile" and "cell", and no full number follows "cell".
    rows = [(i, f"ring mobile +1 555 010 {1000 + i} today") for i in range(100)]
    rows += [(100 + 20 * k + i, f"ring {word} 555-010-{3000 + i} today") for k, word in enumerate(("mobile", "cell")) for i in range(20)]
    rows += [(200, "ring mobile 555 010 4000 today"), (201, "ring cell 555-010-5000 today"), (202, "ring room 555-010-6000 today"), (203, "ring mobile 7 today")]
    found = {r.doc_id: r.marks for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = dict(rows)
    assert [(m.kind, text[200][m.start:m.end]) for m in found[200]] == [("phone", "555 010 4000")]
    assert [(m.kind, text[201][m.start:m.end]) for m in found[201]] == [("phone", "555-010-5000")]
    assert found[202] == found[203] == []


def test_credible_pattern_marks_unknown_values(spark):
    seen = [("card", f"v{i}", "card 9") for i in range(20)] + [(None, "odd", "card 9"), (None, "far", "odd 9"), (None, "x", "the 9")]
    seen += [("card", f"v{i}", "the 9") for i in range(6)] + [(None, f"y{i}", "the 9") for i in range(20)]
    patterns = personal_data.credible_patterns(spark.createDataFrame(seen, "kind string, value string, pattern string"))
    assert [(r.pattern, r.kind) for r in patterns.collect()] == [("card 9", "card")]


def test_words_on_both_sides_are_the_context(spark):
    # Made-up numbers: full ones stand between "line" and "rings", while "line" alone precedes all kinds of numbers.
    rows = [(i, f"{w} line +1 555 010 {1000 + i} rings {v}") for i, (w, v) in enumerate((f"a{i}", f"b{i}") for i in range(60))]
    rows += [(100 + i, f"c{i} line 555-020-{1000 + i} fails d{i}") for i in range(60)]
    rows += [(300, "e line 555-030-7000 rings f"), (301, "g line 555-030-8000 h i")]
    found = {r.doc_id: r.marks for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(m.kind, m.start, m.end) for m in found[300]] == [("phone", 7, 19)]
    assert found[301] == [] and not any(found[100 + i] for i in range(60))


def test_patterns_around_values():
    text = "(Write) to: \"bob@x.org\" - or   CALL"
    start = text.index("bob")
    assert personal_data.patterns_around(text, start, start + 9) == ["write to _", "to _ or", "_ or call"]
    assert personal_data.patterns_around("7", 0, 1) == personal_data.patterns_around("a 7", 2, 3) == []
    assert personal_data.patterns_around("x " + "y" * 200 + " 7 a b", 203, 204) == ["_ a b"]


def plain_patterns(seen, rounds=3, credible=0.8, least=5):
    links = {}
    for kind, value, pattern in seen:
        links[pattern, value] = min(filter(None, (kind, links.get((pattern, value)))), default=None)
    learned, patterns = {}, {}
    for _ in range(rounds):
        patterns = {}
        for pattern in {p for p, _ in links}:
            values = [(k, 1.0) if k else learned.get(v, (None, 0.0)) for (p, v), k in links.items() if p == pattern]
            scores = [(-sum(s for k, s in values if k == kind) / (len(values) + 0.5), kind) for kind in personal_data.KINDS
                      if sum(k == kind for k, _ in values) >= least]
            if scores and -min(scores)[0] >= credible:
                patterns[pattern] = min(scores)[1], -min(scores)[0]
        wrong = {}
        for (p, v), k in links.items():
            if k is None and p in patterns:
                kind, score = patterns[p]
                wrong[v, kind] = wrong.get((v, kind), 1.0) * (1 - min(score, 0.999))
        learned = {}
        for (v, kind), w in sorted(wrong.items(), key=lambda e: (e[1], e[0][1])):
            learned.setdefault(v, (kind, 1 - w))
    return patterns


def test_pattern_scores_equal_plain_ones(spark):
    rng = random.Random(6)
    seen = [(k, f"v{rng.randrange(60)}", f"p{p}") for p in range(12) for _ in range(40)
            for k in [rng.choice(["card" if p % 3 else "phone"] * 2 + [None]) if rng.random() < 0.97 else "ip"]]
    got = personal_data.credible_patterns(spark.createDataFrame(seen, "kind string, value string, pattern string"), credible=0.7)
    want = plain_patterns(seen, credible=0.7)
    assert want and {r.pattern: (r.kind, round(r.score, 9)) for r in got.collect()} == {p: (k, round(s, 9)) for p, (k, s) in want.items()}


def test_tagger_learns_the_look_of_secrets(spark):
    # Made-up credentials: long mixed strings after "token =", and the same kind of string after another sign.
    random.seed(9)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789"
    value = lambda: "".join(random.choices(letters, k=28)) + "7"
    rows = [(i, f'open the file\ntoken = "{value()}" and then go on with page {i}') for i in range(300)]
    hidden = value()
    rows += [(900, f'open the file\nbearer = "{hidden}" and then go on'), (901, None), (902, "no number here"), (903, "chapter 12 of 300")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, marks string")
    model = secrets.fit_tagger(docs)
    found = {r.doc_id: r for r in secrets.find_secrets(docs, model).collect()}
    text = dict(rows)[900]
    assert [text[m.start:m.end] for m in found[900].marks if m.kind == secrets.LEARNED] == [hidden]
    assert found[901].marks == [] and found[902].marks == [] and found[903].marks == []
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs, model).collect()}
    assert hidden not in masked[900].text and "bearer" in masked[900].text and masked[900].marks == "x"
    assert masked[903].text == "chapter 12 of 300"
    nothing = docs.limit(0)
    assert secrets.find_secrets(nothing, secrets.fit_tagger(nothing)).count() == 0


def test_secret_without_digits_is_found(spark):
    # Made-up credentials of random letters and digits; the hidden one has no digit and none near it.
    rng = random.Random(10)
    value = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789", k=16))
    hidden = "QmXvTrLpKdWzHsNb"
    rows = [(i, f'open the file\ntoken = "{value()}" and then go on') for i in range(400)] + [(900, f'open the file\nbearer = "{hidden}" and then go on')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, secrets.fit_tagger(docs)).collect()}
    assert masked[900] == f'open the file\nbearer = "{secrets.PLACEHOLDER}" and then go on'


def test_mask_joins_overlapping_secrets():
    assert secrets.mask("a 12345 b", [(2, 5, "hex", 2), (4, 7, "hex", 4)]) == f"a {secrets.PLACEHOLDER} b"
