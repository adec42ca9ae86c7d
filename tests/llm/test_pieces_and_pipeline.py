"""Encoding against the SentencePiece library, and the pipeline from end to end."""

import os
import random

import pytest
import sentencepiece

import corpus_pipeline
from ledgerlink.llm import pieces


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def test_ids_equal_the_library(vocabulary, library):
    random.seed(6)
    texts = ["", " ", "a  b ", "a\nb\t", "\x00", "é é ﬁ", "日本語 🙂", "<s> </s> <0x41>", " " * 700, "a" * 3001, "=-" * 400, "▁a", "\n\n"]
    texts += ["".join(random.choices("aabbetthhe  \nénion.,=--0012<>", k=random.randint(0, 40))) for _ in range(4000)]
    ids, cuts = pieces.Encoder(vocabulary).encode(texts)
    decoder = pieces.Decoder(vocabulary)
    for text, a, b in zip(texts, cuts, cuts[1:]):
        assert ids[a:b].tolist() == library.encode(text), text
        assert decoder.decode(ids[a:b].tolist()) == text.replace("▁", " ")


def test_forgetting_words_changes_nothing(vocabulary):
    encoder = pieces.Encoder(vocabulary, most_words=2)
    for _ in range(3):
        ids, _ = encoder.encode(["some more words than that", "some"])
        assert pieces.Decoder(vocabulary).decode(ids.tolist()) == "some more words than that some"


def test_encode_and_decode_tables(spark, vocabulary):
    docs = spark.createDataFrame([(1, "Hello there.\nYou", 5), (2, None, 5), (3, "", 5), (None, "x", 5), (1, "Hello there.\nYou", 5)], "doc_id long, text string, ids int")
    encoded = pieces.encode(docs, vocabulary)
    back = pieces.decode(encoded, vocabulary)
    assert encoded.where("not exact").count() == 0
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(1, "Hello there.\nYou"), (1, "Hello there.\nYou"), (2, ""), (3, ""), (None, "x")], key=str)
    assert pieces.encode(docs.limit(0), vocabulary).count() == 0


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2
    (tmp_path / "m.model").write_bytes(sentencepiece_model_pb2.ModelProto(trainer_spec={"model_type": 1}).SerializeToString())
    with pytest.raises(ValueError):
        pieces.load_vocabulary(str(tmp_path / "m.model"))


def test_pipeline(spark, tmp_path):
    # Made up: plain texts, texts with an invented insult, copies, a benchmark leak and a credential.
    random.seed(8)
    words = [a + b for a in ("ri", "sto", "gar", "win", "let", "mor", "pa", "li") for b in ("ver", "ne", "den", "dow", "ter", "ning", "per", "ght")]
    text = lambda n=60: " ".join(random.choices(words, k=n))
    rows = [(i, text() + (" zorkhead" if i % 4 == 0 else ""), "en", "s", 0) for i in range(200)]
    item = text(30)
    copied = rows[1][1]
    rows += [(300, copied, "en", "s", 0), (301, copied, None, None, None), (302, text() + " " + item, "en", "s", 0),
             (303, text() + " token = 0123456789abcdef0123 " + text(), "en", "s", 0), (304, None, "en", "s", 0), (305, text(), "en", "s", 0), (305, text(), "en", "s", 0)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    vocabulary = pieces.load_vocabulary()
    result = {r.doc_id: r.text for r in pieces.decode(corpus_pipeline.run(spark, str(tmp_path)), vocabulary).collect()}
    assert set(result) == {i for i in range(200) if i % 4} | {303, 304, 305}
    assert "0123456789abcdef" not in result[303] and "[SECRET]" in result[303]
    assert result[1] == copied


def test_rows_with_missing_or_repeated_ids_are_judged_alone(spark, tmp_path):
    # Made-up texts: one benchmark leak without an id, and one id with a leak and two clean texts, one of them copied.
    words = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnoprs"]
    text = lambda seed: " ".join(random.Random(seed).choices(words, k=60))
    item = " ".join(random.Random("item").choices(words, k=30))
    rows = [(None, text(1) + " " + item), (None, text(2)), (7, text(3)), (7, text(4)), (7, text(5) + " " + item), (None, text(3))]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted(rows[:5], key=str)
    clean = corpus_pipeline.drop_contaminated(spark, distinct, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[1:4], key=str)
