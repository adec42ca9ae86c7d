"""The prefix trie of all conversations: who shares which first turns, and what sharing saves.

Conversations are sorted by their turns and cut into blocks. In a block the numbers of turns that neighbours
have in common go into a sparse table, which answers how many any range of conversations shares. Each
candidate prefix then finds the first and the last conversation that start with it by two
binary searches. Blocks only add up: prefixes that reach over a block's end are summed by a digest of their turns.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import written

DIGEST = 16
BLANKS = r"\x20\x09-\x0D"
# Distinct conversations and turns looked at together, at most; a longer conversation stands alone.
BLOCK_ROWS = 50_000
BLOCK_TURNS = 500_000
PARTS = ("node string, parent string, depth long, n_convs long, conv_id long, n_leaves long, saved_tokens long, "
         "first binary, words array<int>, last binary")
NODE, SUMS = ["node", "parent", "depth"], ["n_convs", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id``: ``path``, the digests of its turns in order, and ``words``, how many words each has.

    A digest covers role and text. ``conversations`` may name further ids, which have no turns unless ``turns`` has some.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    seen = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(f"[^{BLANKS}]+")).alias("words")).alias("turn"))
    if conversations is not None:
        seen = seen.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = seen.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


class RangeMinimum:
    """A sparse table: the least value of any range of ``values`` from two overlapping ranges of a power of two."""

    def __init__(self, values: np.ndarray):
        self.table, width = [values], 1
        while 2 * width <= len(values):
            last = self.table[-1]
            self.table.append(np.concatenate((np.minimum(last[:-width], last[width:]), last[-width:])))
            width *= 2
        self.table = np.stack(self.table)

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The minimum from each ``low`` up to, not including, ``high``, which must be greater."""
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.table[level, low], self.table[level, high - (1 << level)])


def extents(shared: RangeMinimum, size: int, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last of ``size`` sorted conversations that have ``depth`` turns in common with the one ``at``.

    ``shared`` holds how many turns each has in common with the one before.
    """
    low, high = np.zeros(len(at), dtype=np.int64), at.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        fits = open_ & (shared(np.where(open_, middle + 1, 0), np.where(open_, at + 1, 1)) >= depth)
        low, high = np.where(open_ & ~fits, middle + 1, low), np.where(fits, middle, high)
    first = low
    low, high = at.copy(), np.full(len(at), size - 1)
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        fits = open_ & (shared(np.where(open_, at + 1, 0), np.where(open_, middle + 1, 1)) >= depth)
        low, high = np.where(fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
    return first, low


def _prefix_digests(path: bytes, least: int, most: int) -> list[str]:
    """Hexadecimal digests of the first ``least`` to ``most`` turns."""
    state = hashlib.md5(path[:DIGEST * least])
    digests = [state.hexdigest()]
    for turn in range(least, most):
        state.update(path[DIGEST * turn:DIGEST * (turn + 1)])
        digests.append(state.hexdigest())
    return digests


def common_turns(a: bytes, b: bytes) -> int:
    n, most = 0, min(len(a), len(b))
    while n < most and a[n:n + DIGEST] == b[n:n + DIGEST]:
        n += DIGEST
    return n // DIGEST


def block_nodes(paths: list[bytes], words: list[list[int]], counts: list[int], ids: list[int]) -> dict[str, list]:
    """Every prefix of a block of sorted distinct conversations, with sums over those that start with it."""
    size = len(paths)
    length = np.array([len(p) // DIGEST for p in paths])
    # Nothing is shared over the block's ends, not even the empty prefix.
    shared = np.array([-1, *map(common_turns, paths, paths[1:]), -1])
    minimum, least_id = RangeMinimum(shared[:size]), RangeMinimum(np.array(ids))
    many = np.array(counts)
    spoken = [[0, *accumulate(w)] for w in words]
    total = np.array([s[-1] for s in spoken])
    fresh = total - np.array([s[max(0, k)] for s, k in zip(spoken, shared)])
    leaf = length > shared[1:]
    summed = lambda values: np.concatenate(([0], np.cumsum(values)))
    all_many, all_total, all_fresh, all_leaves = summed(many), summed(many * total), summed(fresh), summed(leaf)

    # What neighbours share and what a conversation has for itself are the deepest prefixes of their members.
    at = np.concatenate((np.arange(1, size), np.flatnonzero(leaf)))
    depth = np.concatenate((shared[1:size], length[leaf]))
    first, last = extents(minimum, size, at, depth)
    ranges = np.unique(np.stack((first, last, depth)), axis=1).T.tolist()
    columns: dict[str, list] = {c: [] for c in (*NODE, *SUMS, "conv_id")}
    for (a, b, deepest), least in zip(ranges, least_id(*(np.array(ranges).T[:2] + [[0], [1]])).tolist()):
        above = int(max(shared[a], shared[b + 1]))
        digests = [None, *_prefix_digests(paths[a], 0, deepest)] if above < 0 else _prefix_digests(paths[a], above, deepest)
        n, leaves = int(all_many[b + 1] - all_many[a]), int(all_leaves[b + 1] - all_leaves[a])
        said, once = int(all_total[b + 1] - all_total[a]), int(all_fresh[b + 1] - all_fresh[a + 1] + total[a])
        for d in range(above + 1, deepest + 1):
            before = spoken[a][max(0, d - 1)]
            row = (digests[d - above], digests[d - above - 1], d, n, leaves, said - n * before - (once - before), least)
            for column, value in zip(columns.values(), row):
                column.append(value)
    return columns


def _blocks(batches, most_rows: int):
    """Rows in runs of at most ``most_rows`` rows and about ``BLOCK_TURNS`` turns."""
    block, turns = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n", "conv_id"))):
            if block and (len(block) == most_rows or turns + len(row[1]) > BLOCK_TURNS):
                yield block
                block, turns = [], 0
            block.append(row)
            turns += len(row[1])
    if block:
        yield block


def _rows(columns: dict[str, list]) -> pa.RecordBatch:
    kinds = {"node": pa.string(), "parent": pa.string(), "first": pa.binary(), "words": pa.list_(pa.int32()), "last": pa.binary()}
    size = len(next(iter(columns.values())))
    names = [c.split()[0] for c in PARTS.split(", ")]
    return pa.record_batch([pa.array(columns.get(c, [None] * size), kinds.get(c, pa.int64())) for c in names], names=names)


def _nodes_of_blocks(batches, most_rows: int):
    for block in _blocks(batches, most_rows):
        paths, words, counts, ids = map(list, zip(*block))
        yield _rows(block_nodes(paths, words, counts, ids))
        yield _rows({"first": paths[:1], "words": words[:1], "last": paths[-1:]})


def _corrections(batches):
    """What two neighbouring blocks count twice: the words of prefixes in both, and a leaf that goes on in the second."""
    for batch in batches:
        columns: dict[str, list] = {c: [] for c in (*NODE, *SUMS)}
        for before, path, words in zip(*(batch.column(c).to_pylist() for c in ("before", "first", "words"))):
            common = common_turns(before, path)
            digests, spoken = [None, *_prefix_digests(path, 0, common)], [0, *accumulate(words)]
            for d in range(common + 1):
                row = (digests[d + 1], digests[d], d, 0, -int(len(before) == DIGEST * common), spoken[common] - spoken[max(0, d - 1)])
                for column, value in zip(columns.values(), row):
                    column.append(value)
        yield _rows(columns)


def prefix_trie(paths: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All nodes of the trie of conversations given as ``conversation_paths`` returns them.

    A node stands for the first ``depth`` turns of one or more conversations, its members; the root, of depth 0, for all
    conversations. ``node`` and ``parent`` are digests of these turns and of those of the node above (null for the root).
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above, ``n_convs`` the number of members,
    ``n_children`` that of nodes right below and ``n_leaves`` that of childless nodes from here down.
    ``saved_tokens`` says how many words need no second reading where each node from here down is read once: per
    node, its last turn's words times its members less one. Without conversations there are no nodes.
    """
    distinct = paths.groupBy("path").agg(F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    in_order = written(distinct, "paths").repartitionByRange("path").sortWithinPartitions("path")
    parts = written(in_order.mapInArrow(lambda batches: _nodes_of_blocks(batches, block_rows), PARTS), "blocks")
    # One row per block.
    borders = parts.where("last is not null").select(F.lag("last").over(Window.orderBy("first")).alias("before"), "first", "words")
    doubled = borders.where("before is not null").mapInArrow(_corrections, PARTS)
    nodes = written(parts.where("node is not null").union(doubled).groupBy(*NODE)
                    .agg(*(F.sum(c).alias(c) for c in SUMS), F.min("conv_id").alias("conv_id")), "nodes")
    above = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    parents = nodes.join(above, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(above, "node", "left").join(parents, "parent", "left")
            .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens"))


def end_nodes(paths: DataFrame) -> DataFrame:
    """``conv_id`` and the ``node`` that holds all its turns."""
    return paths.select("conv_id", F.md5("path").alias("node"))
