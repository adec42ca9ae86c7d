"""Document quality from a conditional random field over lines.

Every line is labelled good or bad from its own shape and that of the lines
around it; forward-backward marginals, weighted by line length, add up to the
document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm import chains
from ledgerlink.llm.labelled import held_out, sample_ids
from ledgerlink.llm.text_arrays import LETTER, LOWER, map_texts, spans, text_bytes, word_hashes

TRAINING_DOCUMENTS = 6000
BINS = 8

_BYTE_CLASSES = {
    "upper": np.isin(np.arange(256), np.arange(65, 91)),
    "digit": np.isin(np.arange(256), np.arange(48, 58)),
    "space": np.isin(np.arange(256), [9, 11, 12, 13, 32]),
    "stop": np.isin(np.arange(256), [ord(c) for c in ".,;:?"]),
    "symbol": np.isin(np.arange(256), [ord(c) for c in "!#$%&*+-/<=>@\\^_`|~()[]{}\"'"]),
}
# Letters, words, byte classes, letters per word, new words, repeated neighbours, letters per sentence mark.
MEASURES = 6 + len(_BYTE_CLASSES)


def line_measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each line, the bytes of each line, and the number of lines of each text.

    A text has one line more than it has line feeds, so an empty text has one
    empty line.
    """
    feeds = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, feeds, "right") - 1
    n = len(offsets) - 1
    order = np.argsort(np.concatenate((np.arange(n), owner)), kind="stable")
    starts = np.concatenate((offsets[:-1], feeds + 1))[order]
    counts = np.bincount(owner, minlength=n) + 1
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    ends[np.cumsum(counts) - 1] = offsets[1:]
    size = np.maximum(ends - starts, 0)

    def inside(mask):
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int32)))
        return total[ends] - total[starts]

    letters = LETTER[data]
    first, last = spans(letters, offsets)
    hashes = word_hashes(LOWER[data], first, last)
    line = np.searchsorted(starts, first, "right") - 1
    words = np.bincount(line, minlength=len(starts))
    repeats = np.zeros(len(hashes), dtype=bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    keyed = np.sort((hashes & np.uint64(0xFFFFFFFFFF)) | (line.astype(np.uint64) << np.uint64(40)))
    fresh = np.ones(len(keyed), dtype=bool)
    fresh[1:] = keyed[1:] != keyed[:-1]
    distinct = np.bincount((keyed[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(starts))

    classes = {name: inside(table[data]) for name, table in _BYTE_CLASSES.items()}
    n_letters = inside(letters)
    columns = [np.log1p(size), np.log1p(words), n_letters / np.maximum(words, 1), distinct / np.maximum(words, 1),
               np.bincount(line[repeats], minlength=len(starts)) / np.maximum(words, 1),
               np.log1p(words / (1 + classes["stop"]))]
    columns += [c / np.maximum(size, 1) for c in classes.values()]
    return np.stack(columns, axis=1).astype(np.float32), size, counts


def line_features(measures: np.ndarray, lengths: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Numbers of the active features: the bin of each measure of the line, the line before and the line after."""
    bins = np.stack([np.searchsorted(e, m) for e, m in zip(edges, measures.T)], axis=1) + 1
    first = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(int)
    before, after = np.zeros_like(bins), np.zeros_like(bins)
    before[1:], after[:-1] = bins[:-1], bins[1:]
    before[first] = 0
    after[first + lengths - 1] = 0
    every = np.concatenate((bins, before, after), axis=1)
    return every + (BINS + 1) * np.arange(every.shape[1])


def fit_line_model(docs: DataFrame, labels: DataFrame,
                   max_documents: int = TRAINING_DOCUMENTS) -> tuple[chains.ChainModel, np.ndarray]:
    """Learn line labels from at most ``max_documents`` labelled documents.

    A line inherits the label of its document and counts by its share of the text. Without
    any labelled document the model is neutral: every line scores one half.
    """

    def measure(part):
        values, size, counts = line_measures(*text_bytes(part.column("text")))
        return pa.record_batch({"quality": part.column("quality"), "measures": _per_text(values.tobytes(), counts, 4 * MEASURES),
                                "sizes": _per_text(size.astype(np.int64).tobytes(), counts, 8)})

    chosen = sample_ids(labels.where(F.col("quality").isin(0, 1)), max_documents, "quality")
    rows = map_texts(docs.select("doc_id", "text").join(chosen, "doc_id"), measure,
                     "quality int, measures binary, sizes binary", ("quality",)).toArrow().to_pydict()
    n_features = 3 * MEASURES * (BINS + 1)
    if not rows["quality"]:
        return chains.ChainModel(np.zeros((n_features, 2)), np.zeros((2, 2))), np.zeros((MEASURES, BINS - 1))
    measures = np.frombuffer(b"".join(rows["measures"]), dtype=np.float32).reshape(-1, MEASURES)
    sizes = np.frombuffer(b"".join(rows["sizes"]), dtype=np.int64)
    lengths = np.array([len(s) // 8 for s in rows["sizes"]])
    text = np.repeat(np.arange(len(lengths)), lengths)
    share = (sizes + 1.0) / np.bincount(text, sizes + 1.0)[text]
    edges = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T
    model = chains.fit(line_features(measures, lengths, edges), np.repeat(np.array(rows["quality"]), lengths), lengths,
                       n_features, 2, item_weights=share)
    return model, edges


def _per_text(values: bytes, counts: np.ndarray, width: int) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(counts))) * width
    return pa.array([values[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def score_quality(docs: DataFrame, model: chains.ChainModel, edges: np.ndarray) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1, higher is better) and ``n_lines``.

    Null texts count as empty, and an empty text scores as one empty line.
    Repeated rows are scored alike and all returned.
    """

    def score(part):
        measures, size, counts = line_measures(*text_bytes(part.column("text")))
        good, _ = chains.marginals(model.emissions(line_features(measures, counts, edges)), counts, model.transitions)
        weight = size + 1.0
        text = np.repeat(np.arange(len(counts)), counts)
        total = np.bincount(text, good[:, 1] * weight) / np.bincount(text, weight)
        return pa.record_batch({"doc_id": part.column("doc_id"), "score": np.clip(total, 0.0, 1.0), "n_lines": counts.astype(np.int64)})

    return map_texts(docs, score, "doc_id long, score double, n_lines long")


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                     max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Fit on labelled documents outside the held-out quarter and score all documents.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from ``threshold``) and ``n_lines``.
    """
    model, edges = fit_line_model(docs, labels, max_documents)
    return score_quality(docs, model, edges).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "n_lines")
