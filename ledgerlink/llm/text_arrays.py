"""Numpy views of Arrow text columns.

Operators that look at every character of a corpus work on the bytes of many
documents at once. ``map_texts`` hands a function bounded slices of the text
column, so memory does not depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# ASCII letters and every byte of a multi-byte character.
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into runs of rows of about ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column("text"))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and the offset of each row's text plus the end."""
    if pa.types.is_large_string(column.type):
        column = column.cast(pa.string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true bytes that stays within one text."""
    if not len(mask):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    fresh = np.zeros(len(mask) + 1, dtype=bool)
    fresh[offsets] = True
    before = np.concatenate(([False], mask[:-1])) & ~fresh[:-1]
    after = np.concatenate((mask[1:], [False])) & ~fresh[1:]
    return np.flatnonzero(mask & ~before), np.flatnonzero(mask & ~after) + 1


def _eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Item i holds the eight bytes before byte i of ``data`` as one integer, item i + 8 those from it."""
    padded = np.concatenate((np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), shape=(len(padded) - 7,), strides=(1,))


def prefix_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the first ``size`` bytes (at most seven) of each word."""
    head = _eight_byte_view(data)[starts + 8] << np.uint64(8 * (8 - size))
    out = (head ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word from its length and its first and last eight bytes (exact up to 16 bytes)."""
    eight = _eight_byte_view(data)
    lengths = (ends - starts).astype(np.uint64)
    cut = (np.uint64(8) * (np.uint64(8) - np.minimum(lengths, np.uint64(8)))) % np.uint64(64)
    head = (eight[starts + 8] << cut) >> cut
    tail = (eight[ends] >> cut) << cut
    out = (head ^ (lengths << np.uint64(56))) * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out = (out + tail) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
              keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Apply ``work`` to slices of the key columns and ``text`` (null texts read as empty)."""

    def run(batches):
        for part in text_slices(batches):
            yield work(part)

    return docs.select(*keys, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
