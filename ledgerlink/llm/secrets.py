"""Credentials in texts, found by rules and by a conditional random field.

The rules know assignments to telling names, access keys of one vendor and long
hexadecimal strings. The field tags the tokens around every run of characters
that is long or has a digit as beginning, inside or outside of a secret, from their outline,
the words beside them and the kind of file; it learns from what the rules find and
adds what looks and stands alike.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm import chains
from ledgerlink.llm.labelled import hashed_sample, sample_ids
from ledgerlink.llm.marks import MARK, MARKS, runs_with_digits
from ledgerlink.llm.text_arrays import map_texts
from ledgerlink.session import written

KINDS = ("assign", "access", "hex")
LEARNED = "learned"
TRAINING_DOCUMENTS = 20_000
TRAINING_WINDOWS = 6_000
PLACEHOLDER = "[SECRET]"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_NOT_VALUE = re.compile(r"[^A-Za-z0-9+/_.=-]")
# The tagger's finds have as many characters at least.
LEAST_LENGTH = 12
_LONG = re.compile(rf"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{LEAST_LENGTH},}}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")

OUTSIDE, BEGIN, INSIDE = range(3)
_WORDS = 256
_SHAPES = 8 * 16
# Sizes of a token's features: outline, variety, its word, words and outline beside it, kind of file.
_SIZES = np.array([_SHAPES, 8, _WORDS, _WORDS, _WORDS, _WORDS, _SHAPES, 4])
_OFFSETS = np.concatenate(([0], np.cumsum(_SIZES)[:-1]))


def rule_finds(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end, kind and start of the secret value of what the rules accept, by start and then kind."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in _NAMES):
        found += [(*m.span(), 0, m.start(1)) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(*m.span(), 1, m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(*m.span(), 2, m.start()) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k], v) for a, b, k, v in sorted(found, key=lambda f: (f[0], f[2]))]


def windows(text: str, before: int = 80, after: int = 40) -> Iterator[tuple[int, int]]:
    """Surroundings of all runs that are long or have a digit, joined where they overlap and cut at white space where there is some."""
    low = high = -1
    for start, end in heapq.merge(runs_with_digits(text, _NOT_VALUE), (m.span() for m in _LONG.finditer(text))):
        if start - before <= high and high - low < 4000:
            high = end + after
            continue
        if high >= 0:
            yield low, high
        low, high = max(0, start - before, high), end + after
        space = text.find(" ", low, start)
        low = space + 1 if space >= 0 else low
    if high >= 0:
        yield low, min(high, len(text))


def _outline(token: str) -> tuple[int, int]:
    """A token's length and character classes as one number, and how varied its characters are."""
    classes = 8 * (not token.isalnum()) + 4 * any("0" <= c <= "9" for c in token) + 2 * (token.lower() != token) + (token.upper() != token)
    return classes * 8 + min(7, len(token) // 4), min(7, len(set(token)) // 3)


def _word(token: str) -> int:
    return 1 + zlib.crc32(token.lower().encode()) % (_WORDS - 1) if len(token) < 12 and token.isalpha() or len(token) == 1 else 0


def window_features(text: str, low: int, high: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The tokens of a window and a row of feature numbers for each."""
    places = [m.span() for m in _TOKEN.finditer(text, low, high)]
    tokens = [text[a:b] for a, b in places]
    words = np.array([0, 0, *map(_word, tokens), 0])
    outlines = np.array([(0, 0), *map(_outline, tokens)])
    code = min(3, sum(text.count(c, low, high) for c in "{};=<>") // 2)
    rows = np.stack([outlines[1:, 0], outlines[1:, 1], words[2:-1], words[1:-2], words[:-3], words[3:],
                     outlines[:-1, 0], np.full(len(tokens), code)], axis=1)
    return places, rows + _OFFSETS


def _weak_labels(places: list[tuple[int, int]], found: list[tuple[int, int, str, int]]) -> np.ndarray:
    labels = np.zeros(len(places), dtype=np.int64)
    for _, end, _, value in found:
        inside = [i for i, (a, b) in enumerate(places) if a < end and b > value]
        labels[inside[1:]] = INSIDE
        labels[inside[:1]] = np.maximum(labels[inside[:1]], BEGIN)
    return labels


def fit_tagger(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS, max_windows: int = TRAINING_WINDOWS) -> chains.ChainModel:
    """Learn the tags of secrets from the rules' finds in at most ``max_windows`` windows of ``max_documents`` documents."""

    def work(part):
        rows = []
        for text in part.column("text").to_pylist():
            found = rule_finds(text)
            for low, high in windows(text):
                places, features = window_features(text, low, high)
                rows.append(np.column_stack((features, _weak_labels(places, [f for f in found if f[0] < high and f[1] > low]))).astype(np.int32).tobytes())
        return pa.record_batch({"window": pa.array(rows, pa.binary())})

    chosen = sample_ids(docs.select("doc_id"), max_documents)
    seen = written(map_texts(docs.select("doc_id", "text").join(chosen, "doc_id"), work, "window binary", ()), "windows")
    rows = hashed_sample(seen, max_windows, "window").collect()
    items = [np.frombuffer(r.window, dtype=np.int32).reshape(-1, len(_SIZES) + 1) for r in rows]
    if not items:
        return chains.ChainModel(np.zeros((_SIZES.sum(), 3)), np.zeros((3, 3)))
    every = np.concatenate(items).astype(np.int64)
    return chains.fit(every[:, :-1], every[:, -1], np.array([len(i) for i in items]), int(_SIZES.sum()), 3,
                      forbidden=((OUTSIDE, INSIDE),))


def find_in_texts(texts: list[str], model: chains.ChainModel) -> list[tuple[list, list]]:
    """For each text the rules' finds and the tagger's further ones as start, end, kind and start of the value."""
    known = [rule_finds(text) for text in texts]
    spans, rows, owners = [], [], []
    for i, text in enumerate(texts):
        for low, high in windows(text):
            places, features = window_features(text, low, high)
            spans.append(places)
            rows.append(features)
            owners.append(i)
    added: list[list] = [[] for _ in texts]
    if rows:
        lengths = np.array([len(r) for r in rows])
        tags = chains.decode(model.emissions(np.concatenate(rows)), lengths, model.transitions)
        for i, places, own in zip(owners, spans, np.split(tags, np.cumsum(lengths)[:-1])):
            for first in np.flatnonzero((own == BEGIN) | ((own == INSIDE) & (np.concatenate(([0], own[:-1])) == OUTSIDE))).tolist():
                last = first
                while last + 1 < len(own) and own[last + 1] == INSIDE:
                    last += 1
                start, end = places[first][0], places[last][1]
                if end - start >= LEAST_LENGTH and not any(a < end and b > start for a, b, *_ in known[i]):
                    added[i].append((start, end, LEARNED, start))
    return list(zip(known, added))


def _marks(found: list[tuple[int, int, str, int]]) -> list[dict]:
    return [{"kind": kind, "start": a, "end": b} for a, b, kind, _ in found]


def find_secrets(docs: DataFrame, model: chains.ChainModel) -> DataFrame:
    """Mark the secrets of every text.

    Returns one row per input row: ``doc_id``, ``known`` (the rules' finds by start
    and kind) and ``marks`` (these and the tagger's, of kind ``learned``, in the
    same order). Null texts count as empty.
    """

    def work(part):
        found = find_in_texts(part.column("text").to_pylist(), model)
        return pa.record_batch({"doc_id": part.column("doc_id"), "known": pa.array([_marks(k) for k, _ in found], pa.list_(MARK)),
                                "marks": pa.array([_marks(sorted(k + a, key=lambda f: f[0])) for k, a in found], pa.list_(MARK))})

    return map_texts(docs, work, f"doc_id long, known {MARKS}, marks {MARKS}")


def mask(text: str, found: list[tuple[int, int, str, int]]) -> str:
    """Replace the values of secrets, overlapping ones together, by a placeholder."""
    out, done = [], 0
    for value, end in sorted((value, end) for _, end, _, value in found):
        if value >= done:
            out += [text[done:value], PLACEHOLDER]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_secrets(docs: DataFrame, model: chains.ChainModel) -> DataFrame:
    """The same rows with secret values replaced in ``text``; a null text becomes empty. Other columns stay."""
    others = tuple(c for c in docs.columns if c != "text")

    def work(part):
        texts = part.column("text").to_pylist()
        clean = [mask(text, known + added) for text, (known, added) in zip(texts, find_in_texts(texts, model))]
        return pa.record_batch([*(part.column(c) for c in others), pa.array(clean, pa.string())], names=[*others, "text"])

    schema = docs.select(*others, F.lit("").alias("text")).schema
    return map_texts(docs, work, schema, others).select(*docs.columns)
