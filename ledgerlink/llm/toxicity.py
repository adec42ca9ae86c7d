"""Toxicity from confirmed toxic examples and unlabelled text.

A linear model over the words of a text is trained with the non-negative
positive-unlabelled risk: the unlabelled texts count as harmless, less the toxic
share they are expected to hold, and that corrected part may not fall below
zero. Documents labelled harmless are never used as such.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.labelled import held_out, sample_ids
from ledgerlink.llm.text_arrays import LETTER, LOWER, map_texts, prefix_hashes, spans, text_bytes, word_hashes

TOXIC_EXAMPLES = 3000
UNLABELLED_EXAMPLES = 12000
BUCKET_BITS = 22
# Word beginnings catch inflected and compound forms that no example holds.
PREFIX_BYTES = (4, 5, 6, 7)


@dataclass
class WordModel:
    """``weights[b]`` is added for each distinct word bucket b of a text."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        out = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
        out[self.buckets] = self.weights
        return out


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash bucket of each word (run of letters, ASCII case ignored) and of its beginnings."""
    data = LOWER[data]
    first, last = spans(LETTER[data], offsets)
    text = np.searchsorted(offsets, first, "right") - 1
    texts, hashes = [text], [word_hashes(data, first, last)]
    for size in PREFIX_BYTES:
        longer = last - first > size
        texts.append(text[longer])
        hashes.append(prefix_hashes(data, first[longer], size))
    return np.concatenate(texts), (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _distinct(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((text << BUCKET_BITS) | bucket)
    return both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1)


def example_words(docs: DataFrame, chosen: DataFrame) -> list[np.ndarray]:
    """The distinct word buckets of each chosen document."""

    def words(part):
        text, bucket = _distinct(*text_words(*text_bytes(part.column("text"))))
        cuts = np.searchsorted(text, np.arange(part.num_rows + 1)) * 4
        raw = bucket.astype(np.int32).tobytes()
        return pa.record_batch({"words": pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    rows = map_texts(docs.select("doc_id", "text").join(chosen, "doc_id"), words, "words binary").toArrow()
    return [np.frombuffer(w, dtype=np.int32) for w in rows.column("words").to_pylist()]


def fit_positive_unlabelled(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 300, rate: float = 0.05, decay: float = 2e-4,
                            least_texts: int = 3, most_words: int = 4096) -> WordModel:
    """Minimise ``prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))`` with the logistic loss.

    Only words of at least ``least_texts`` toxic examples can matter; the
    ``most_words`` of them whose share rises most among toxic examples are kept.
    Without examples the model gives every text the prior.
    """
    bias = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not toxic or not unlabelled:
        return WordModel(np.zeros(0, np.int64), np.zeros(0), bias)
    size = 1 << BUCKET_BITS
    in_toxic, in_all = (np.bincount(np.concatenate(x), minlength=size) for x in (toxic, unlabelled))
    known = np.flatnonzero(in_toxic >= min(least_texts, len(toxic)))
    share, usual = in_toxic[known] / len(toxic), (in_all[known] + 1) / (len(unlabelled) + 1)
    gain = (share - usual) / np.sqrt(usual * (1 - np.minimum(usual, 0.999)) / len(toxic))
    known = np.sort(known[np.argsort(-gain, kind="stable")[:most_words]])
    place = np.full(size, -1)
    place[known] = np.arange(len(known))

    def matrix(texts):
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        column = place[np.concatenate(texts)]
        return row[column >= 0], column[column >= 0], len(texts)

    sides = matrix(toxic), matrix(unlabelled)
    value = np.zeros(len(known) + 1)
    value[-1] = bias
    moment, spread = np.zeros_like(value), np.zeros_like(value)

    def slope(side, by_row):
        row, column, n = side
        return np.append(np.bincount(column, by_row[row], len(known)), by_row.sum()) / n

    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(np.bincount(row, value[column], n) + value[-1], -30, 30)))
                for row, column, n in sides)
        harmless = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        corrected = slope(sides[1], u) - prior * slope(sides[0], p)
        gradient = prior * slope(sides[0], p - 1) + corrected if harmless >= 0 else -corrected
        gradient[:-1] += decay * value[:-1]
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        value -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return WordModel(known, value[:-1], float(value[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = TOXIC_EXAMPLES,
                 max_unlabelled: int = UNLABELLED_EXAMPLES) -> WordModel:
    """Train from at most ``max_toxic`` confirmed toxic and ``max_unlabelled`` other texts outside the held-out quarter.

    The toxic share of labelled documents serves as the class prior.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out())
    prior = known.agg(F.avg("toxic")).first()[0]
    toxic = example_words(docs, sample_ids(known.where("toxic = 1"), max_toxic))
    unlabelled = example_words(docs, sample_ids(known.select("doc_id"), max_unlabelled))
    return fit_positive_unlabelled(toxic, unlabelled, prior or 0.0)


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score every text: ``doc_id`` and ``score`` (0 to 1, higher is likelier toxic).

    Null and empty texts have no words and get the model's base rate. Repeated
    rows are scored alike and all returned.
    """

    def score(part):
        table = model.table()
        text, bucket = text_words(*text_bytes(part.column("text")))
        told = table[bucket] != 0
        text, bucket = _distinct(text[told], bucket[told])
        total = np.bincount(text, table[bucket], part.num_rows) + model.bias
        return pa.record_batch({"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    return map_texts(docs, score, "doc_id long, score double")


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **bounds: int) -> DataFrame:
    """Fit and score all documents: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold``)."""
    return score_toxicity(docs, fit_toxicity(docs, labels, **bounds)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
