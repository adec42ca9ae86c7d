"""Byte-level BPE against the tokenizers library and against merging as defined."""

import hashlib
import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlink.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE))


def random_texts():
    rng = random.Random(6)
    texts = ["", " ", "a  b ", "a <|endoftext|>  b", "!<|endoftext|>", "x  <|endoftext|>", "<|endoftext", "a" * 3001, "=-" * 400, " " * 700,
             "日本語 🙂 é", "\x00\x1c\x85", "don't I'LL they'll", "½²3 Ⅷ", "word" * 5000]
    texts += ["".join(rng.choices("aabbetthhe  \nénion.,=--0012<>'s", k=rng.randint(0, 40))) for _ in range(4000)]
    return texts + ["".join(chr(rng.choice([rng.randint(1, 0x24F), rng.randint(0x4E00, 0x4E20), rng.randint(0x1F600, 0x1F640)]))
                            for _ in range(20)) for _ in range(1000)]


def test_ids_and_decoded_texts_equal_the_library(spark, vocabulary, library):
    texts = random_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect()}
    for i, coded in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert rows[i].ids == coded.ids, texts[i]
        assert rows[i].text == library.decode(coded.ids, skip_special_tokens=False) == texts[i]


def test_neighbours_stay_apart_as_merging_says(vocabulary):
    encoder = byte_pairs.Encoder(vocabulary)
    encoder.encode(random_texts())
    tokens, asked = vocabulary.tokens, encoder.trie.borders.apart
    assert set(asked.values()) == {True, False}
    for key, answer in asked.items():
        pair = [tokens[key >> 32], tokens[key & 0xFFFFFFFF]]
        assert answer == (vocabulary.merge(b"".join(pair)) == pair)


def test_latin_texts_split_like_others(vocabulary):
    encoder = byte_pairs.Encoder(vocabulary)
    characters = [chr(c) for c in [*range(0x260), *range(0x2000, 0x2030)] if not encoder.not_latin(chr(c))]
    assert len(characters) > 500
    for c in characters:
        text = f"a{c}1{c}-{c}{c} _{c}'s"
        assert encoder.latin_words(text) == encoder.any_words(text)


def test_forgetting_words_changes_nothing(vocabulary, library):
    encoder = byte_pairs.Encoder(vocabulary, most_words=2, most_nodes=2)
    for text in ("some more words than that", "some <|endoftext|>", "more"):
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "Hello there.\nYou", 5), (2, None, 5), (3, "", 5), (None, "x", 5), (1, "Hello there.\nYou", 5)],
                                 "doc_id long, text string, ids int")
    back = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).select("doc_id", "text")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(1, "Hello there.\nYou"), (1, "Hello there.\nYou"), (2, ""), (3, ""), (None, "x")], key=str)
    assert byte_pairs.encode(docs.limit(0), vocabulary).count() == 0
    broken = spark.createDataFrame([(1, None), (2, [vocabulary.ids[b"\xc3"], 10**6])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in byte_pairs.decode(broken, vocabulary).collect()} == {1: "", 2: "�"}


def test_other_tokenizers_are_refused(tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)) as file:
        told = json.load(file)
    told["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "t.json").write_text(json.dumps(told))
    with pytest.raises(ValueError):
        byte_pairs.load_vocabulary(str(tmp_path / "t.json"))


def test_digests_of_documents(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, sf001, "documents").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in jobs.byte_pair_digests(spark, sf001).collect():
        ids = library.encode(texts.pop(row.doc_id), add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))
    assert not texts


def test_texts_decode_in_bounded_parts(spark, vocabulary, monkeypatch):
    """Long columns of ids are decoded part by part, and each text stays whole."""
    monkeypatch.setattr(byte_pairs, "IDS_AT_ONCE", 3)
    a, b = (vocabulary.tokens.index(t) for t in (b"a", b"b"))
    given = [[a], [], [b, a, b, a, b], [a, a], [b], None]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(given)], "doc_id long, ids array<int>").coalesce(1)
    found = byte_pairs.decode(rows, vocabulary)
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["a", "", "babab", "aa", "b", ""]


def test_spelling_takes_all_lists_at_once(vocabulary):
    """Made-up ids: an unknown one, half of a letter at the end of a text, and lists that start within a column."""
    spelled = pa.array([*vocabulary.tokens, b""], pa.binary())
    half = vocabulary.ids["é".encode()[:1]]
    ids = pa.array([[vocabulary.ids[b"a"]], [], [vocabulary.ids[b"b"], -1, len(vocabulary.tokens) + 9], [half], [vocabulary.ids[b"c"]]], pa.list_(pa.int32()))
    assert byte_pairs.spell(ids, spelled).to_pylist() == ["a", "", "b", "\ufffd", "c"]
    assert byte_pairs.spell(ids.slice(1, 2), spelled).to_pylist() == ["", "b"]


def test_nodes_are_shared_by_common_beginnings(vocabulary):
    trie = byte_pairs.Trie(vocabulary)
    assert [trie.insert(w) for w in (b"", b"abc", b"abd", b"ab", b"abc")] == [0, 3, 4, 2, 3]
    assert len(trie.token) == 5
