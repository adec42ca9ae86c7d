"""Benchmark passages in documents, found despite small edits.

A test item may differ from its copy by an error budget. Split into one piece
more than the budget, at least one piece must survive unchanged, so an exact
multi-pattern search for pieces finds every possible place; Myers' bit-parallel
edit distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text_arrays import LOWER, map_texts

ERROR_SHARE = 0.08
# Test items are searched in blocks of about this many bytes, which bounds what a task holds.
BLOCK_BYTES = 16_000_000

_FOLD = bytearray(LOWER.tobytes())
_FOLD[9:14] = b"     "
_FOLD = bytes(_FOLD)


def fold(text: bytes) -> bytes:
    """Lower-case ASCII letters and turn ASCII white space into blanks, byte for byte."""
    return text.translate(_FOLD)


def closest(item: bytes, masks: dict[int, int], text: bytes) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any passage of ``text``, and the first end that reaches it."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best, end = size, 0
    for i, byte in enumerate(text, 1):
        match = masks.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if distance < best:
            best, end = distance, i
    return best, end


def byte_masks(item: bytes) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    return masks


class ItemSearch:
    """Finds the passages of texts that lie within the error budget of a block of items."""

    def __init__(self, items: list[tuple[int, bytes]], error_share: float):
        self.items = [(key, item, int(len(item) * error_share)) for key, item in items]
        self.masks = [(byte_masks(item), byte_masks(item[::-1])) for _, item in items]
        self.pieces = ahocorasick.Automaton()
        for n, (_, item, budget) in enumerate(self.items):
            cuts = np.linspace(0, len(item), budget + 2).astype(int).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                piece = item[a:b].decode("latin-1")
                self.pieces.add_word(piece, self.pieces.get(piece, ()) + ((n, b),))
        self.pieces.make_automaton()

    def find(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield item key, start, end and distance, once per item at its closest passage (the first of equals)."""
        folded = fold(text)
        places: dict[int, list[int]] = {}
        for end, owners in self.pieces.iter(folded.decode("latin-1")):
            for n, offset in owners:
                places.setdefault(n, []).append(end + 1 - offset)
        for n, starts in places.items():
            key, item, budget = self.items[n]
            best = None
            for low, high in _windows(sorted(set(starts)), len(item), budget, len(folded)):
                distance, end = closest(item, self.masks[n][0], folded[low:high])
                if distance <= budget and (best is None or distance < best[2]):
                    end += low
                    _, back = closest(item[::-1], self.masks[n][1], folded[max(0, end - len(item) - budget):end][::-1])
                    best = end - back, end, distance
                    if not distance:
                        break
            if best:
                yield key, *best


def _windows(starts: list[int], size: int, budget: int, end: int) -> list[tuple[int, int]]:
    """Join the surroundings of supposed starts that overlap."""
    out: list[tuple[int, int]] = []
    for start in starts:
        low, high = max(0, start - budget), min(end, start + size + budget)
        if out and low <= out[-1][1] and high - out[-1][0] <= 4 * size:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every benchmark item in every document.

    Returns one row per document row and item found: ``doc_id``, ``item_id``,
    ``start`` and ``end`` of the closest passage in code points, and ``distance``,
    the edits in bytes, at most ``error_share`` of the item's length. Letter case
    of ASCII and the kind of white space do not count. Items without text match
    nothing; equal items are each reported; null texts count as empty.
    """
    items = benchmark.where("item_id is not null and trim(text) != ''").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    schema = "doc_id long, item_id long, start int, end int, distance int"

    def search(block):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        known = [(key, fold(text.strip().encode())) for key, text in own.orderBy("item_id", "text").collect()]
        made: list[ItemSearch] = []

        def work(part):
            if not made:
                made.append(ItemSearch(known, error_share))
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                for key, start, end, distance in made[0].find(text) if known else ():
                    first = len(text[:start].decode(errors="ignore"))
                    rows.append((doc_id, key, first, first + len(text[start:end].decode(errors="ignore")), distance))
            columns = list(zip(*rows)) or [()] * 5
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                                   names=["doc_id", "item_id", "start", "end", "distance"])

        return map_texts(docs, work, schema)

    return reduce(DataFrame.union, map(search, range(blocks)))
