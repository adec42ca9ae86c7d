"""The conversation trie against one built from dictionaries."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerlink.llm import conversation_trie as trie
from ledgerlink.llm import digests


def plain_trie(conversations):
    """Every prefix of turns with what the trie says about it; ``conversations`` maps ids to (role, text) pairs."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {}
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)

    def subtree(node):
        return [node] + [x for b in below.get(node, ()) for x in subtree(b)]

    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below.get(node, ())),
                   sum(x not in below for x in subtree(node)), sum((len(members[x]) - 1) * words(x) for x in subtree(node)))
                  for node, m in members.items())


def found(spark, conversations, block_rows=trie.BLOCK_ROWS):
    turns = [(c, i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = trie.conversation_paths(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int"), ids)
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return sorted(tuple(r[c] for c in columns) for r in trie.prefix_trie(paths, block_rows).collect())


def random_conversations(seed, n):
    # Made-up turns, few enough to be shared often.
    rng = random.Random(seed)
    turns = [("user", "a b"), ("user", "a"), ("", "user a"), ("bot", ""), ("bot", "one two\tthree\n")]
    return {rng.randint(0, 10**6): [rng.choice(turns) for _ in range(rng.randint(0, 6))] for _ in range(n)}


@pytest.mark.parametrize("block", [50_000, 7, 1])
def test_trie_equals_one_of_dictionaries(spark, block):
    conversations = random_conversations(block, 250)
    assert found(spark, conversations, block) == plain_trie(conversations)


def test_small_tries(spark):
    assert found(spark, {}) == []
    assert found(spark, {3: []}) == [(3, 0, None, 1, 0, 1, 0)]
    same = [("user", "x y")]
    assert found(spark, {3: same, 2: same}) == [(2, 0, None, 2, 1, 1, 2), (2, 1, 2, 2, 0, 1, 2)]
    long = [("user", str(i)) for i in range(3000)]
    assert len(found(spark, {1: long, 2: long[:2000] + [("user", "end")]})) == 3002


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 5, None, "x"), (1, 7, "bot", None), (None, 1, "user", "lost"),
            (2, 0, "user", "first"), (2, 1, "", "x"), (2, 2, "bot", ""), (2, 2, "bot", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = {(r.conv_id, r.depth): r.n_convs for r in trie.prefix_trie(trie.conversation_paths(turns)).collect()}
    assert nodes == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 2, (2, 4): 1}


def test_range_minimum():
    values = np.random.default_rng(1).integers(0, 50, 77)
    minimum = trie.RangeMinimum(values)
    low, high = np.array([(a, b) for a in range(77) for b in range(a + 1, 78)]).T
    assert minimum(low, high).tolist() == [values[a:b].min() for a, b in zip(low, high)]


def test_digests_of_lists_in_pieces(spark, monkeypatch):
    lists = {"a": range(5000), "b": [7], "c": [-3, 12, 100]}
    rows = [(k, v) for k, items in lists.items() for v in items] + [(None, 1), ("d", None)]
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(digests, "PIECE", 50)
    table = spark.createDataFrame(rows, "name string, v long").repartition(5)
    expected = {k: hashlib.sha256(",".join(map(str, items)).encode()).hexdigest() for k, items in lists.items()}
    assert {r.name: r.sha256 for r in digests.list_digests(table, "name", "v").collect()} == expected
