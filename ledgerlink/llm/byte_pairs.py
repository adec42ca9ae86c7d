"""Byte-level BPE encoding and decoding through a trie of words.

A byte-pair encoding has two useful properties: the encoding of a word's beginning
is known by its last token and the shorter beginning before that token, and of all
tokens that could end it, exactly one stays apart from the token before. Distinct
words are put into a trie, depth first, and each new node gets its last token from the
nodes above. Words with a common beginning thus share its encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text_arrays import map_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
# What the byte-level rule takes as one word: endings after an apostrophe, letters, digits or other signs
# with a blank before them, and white space.
WORDS = r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts of Latin characters alone, in terms that the faster standard library knows.
LATIN_WORDS = r" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
# Other scripts, separators, and small digits and fractions, which the two patterns see differently.
NOT_LATIN = r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]"
# Remembered answers to "do these neighbours stay apart?", at most.
MOST_PAIRS = 170_000
# Token ids that are decoded at once; a longer text stands alone.
IDS_AT_ONCE = 500_000
UNSUPPORTED = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "fuse_unk", "byte_fallback", "ignore_merges")


def byte_signs() -> list[str]:
    """The character that stands for each byte in tokenizer files.

    Printable characters of Latin-1 stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """The tokens of a byte-level BPE tokenizer by id, the ranks of its merges and its special tokens.

    ``key`` tells vocabularies apart. ``ids`` holds the tokens that can occur in an encoding.
    """

    tokens: list[bytes]
    ranks: dict[tuple[bytes, bytes], int]
    special: dict[str, int]
    key: str
    ids: dict[bytes, int] = field(default_factory=dict)

    def merge(self, word: bytes) -> list[bytes]:
        """Byte-pair merging as defined: join the neighbours of least rank, the leftmost of equals, until none can."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while True:
            options = [(self.ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
            if not options:
                return parts
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file; by default the one in the folder that TOKENIZER_DIR names.

    Only byte-level BPE without normalization can be used; other tokenizers are refused.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        raw = file.read()
    told = json.loads(raw)
    model, split = told["model"], told["pre_tokenizer"] or {}
    added = told["added_tokens"]
    if (model["type"] != "BPE" or any(model.get(k) for k in UNSUPPORTED) or told["normalizer"] or split.get("type") != "ByteLevel"
            or split["add_prefix_space"] or not split.get("use_regex", True)
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        raise ValueError("only byte-level BPE tokenizers without normalization are supported")
    byte = {sign: b for b, sign in enumerate(byte_signs())}
    spelled = lambda token: bytes(map(byte.__getitem__, token))
    special = {t["content"]: t["id"] for t in added}
    known = {t: i for t, i in model["vocab"].items() if t not in special}
    tokens = [b""] * (1 + max([*known.values(), *special.values()]))
    for token, i in known.items():
        tokens[i] = spelled(token)
    for token, i in special.items():
        tokens[i] = token.encode()
    merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    vocabulary = Vocabulary(tokens, {(spelled(a), spelled(b)): rank for rank, (a, b) in enumerate(merges)}, special,
                            hashlib.sha256(raw).hexdigest())
    # A token that merging never forms can't be part of an encoding.
    vocabulary.ids.update((tokens[i], i) for i in known.values() if vocabulary.merge(tokens[i]) == [tokens[i]])
    return vocabulary


class Borders:
    """Tells which tokens can be neighbours in an encoding.

    While a token is being merged, ever longer parts of it stand at its edges, each until
    the merge that takes it in. Two neighbours are joined, and so aren't left apart,
    if parts at their common border merge before either is taken in.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.tokens = vocabulary.tokens
        self.made = {a + b: (a, b) for a, b in self.ranks}
        self.edges: tuple[dict, dict] = {}, {}
        self.apart: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one side of a token (0: left, 1: right), with the rank of the merge that ends each."""
        parts = self.edges[side].get(token)
        if parts is None:
            part, parts = self.tokens[token], [(self.tokens[token], float("inf"))]
            while len(part) > 1:
                halves = self.made[part]
                part = halves[side]
                parts.append((part, self.ranks[halves]))
            self.edges[side][token] = parts
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are."""
        key = left << 32 | right
        answer = self.apart.get(key)
        if answer is None:
            if len(self.apart) > MOST_PAIRS:
                self.apart.clear()
            ranks, starts = self.ranks, self.edge(right, 0)
            answer = True
            for a, a_ends in self.edge(left, 1):
                for b, b_ends in starts:
                    rank = ranks.get((a, b))
                    # Of equal merges the leftmost comes first.
                    if rank is not None and rank < a_ends and rank <= b_ends:
                        answer = False
            self.apart[key] = answer
        return answer


class Trie:
    """Word beginnings with the last token of their encoding and the node where that token starts.

    Node 0 is the empty beginning.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.borders = vocabulary.ids, Borders(vocabulary)
        self.longest = max(map(len, vocabulary.ids))
        self.clear()

    def clear(self) -> None:
        self.next: dict[int, int] = {}
        self.token, self.before = array("i", [-1]), array("i", [0])

    def insert(self, word: bytes) -> int:
        """The node of ``word``. Beginnings that are new get their state from those above them."""
        following, token, before, ids = self.next, self.token, self.before, self.ids
        apart, stay_apart = self.borders.apart, self.borders.stay_apart
        node, path = 0, [0]
        for byte in word:
            known = following.get(node << 8 | byte)
            if known is None:
                break
            node = known
            path.append(node)
        start = path.index(before[node])
        # What continues a new beginning is new too.
        for end in range(len(path), len(word) + 1):
            # Only one token fits. It mostly starts where the last one did, or a little later.
            at = start
            while True:
                last = ids.get(word[at:end])
                if last is not None:
                    if not at:
                        break
                    left = token[path[at]]
                    fits = apart.get(left << 32 | last)
                    if fits or fits is None and stay_apart(left, last):
                        break
                at += 1
                if at == end:
                    at = min(start, max(0, end - self.longest))
                if at == start:
                    raise ValueError("the vocabulary lacks a byte")
            start = at
            following[node << 8 | word[end - 1]] = node = len(token)
            token.append(last)
            before.append(path[start])
            path.append(node)
        return node

    def encodings(self, nodes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words at ``nodes`` one after the other, and where each word's begin and the last ends."""
        token, before = np.array(self.token), np.array(self.before)
        at, owner, steps = np.array(nodes, dtype=np.int64), np.arange(len(nodes)), []
        while len(at):
            steps.append((owner, token[at]))
            at = before[at]
            at, owner = at[at > 0], owner[at > 0]
        if not steps:
            return np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        owner, ids = (np.concatenate(x[::-1]) for x in zip(*steps))
        return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(nodes)))))


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts batch by batch.

    Up to about ``most_words`` encodings are remembered; the trie, which only new words need, starts anew beyond ``most_nodes``.
    """

    def __init__(self, vocabulary: Vocabulary, most_words: int = 150_000, most_nodes: int = 100_000):
        self.trie, self.most_words, self.most_nodes = Trie(vocabulary), most_words, most_nodes
        self.any_words, self.latin_words = regex.compile(WORDS).findall, re.compile(LATIN_WORDS).findall
        self.not_latin = re.compile(NOT_LATIN).search
        self.special = vocabulary.special
        self.find_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers({text: i for i, text in enumerate(self.special)})
        self.ids, self.at = np.array(list(self.special.values()), dtype=np.int32), np.arange(len(self.special) + 1)

    def find_words(self, text: str) -> list[str]:
        return self.any_words(text) if self.not_latin(text) else self.latin_words(text)

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens stand alone and end what is before them."""
        if not self.find_special or not self.find_special.search(text):
            return self.find_words(text)
        words, end = [], 0
        for found in self.find_special.finditer(text):
            words += [*self.find_words(text[end:found.start()]), found.group()]
            end = found.end()
        return words + self.find_words(text[end:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and where each text's begin and the last ends."""
        if len(self.numbers) > self.most_words:
            self._forget()
        if len(self.trie.token) > self.most_nodes:
            self.trie.clear()
        numbers, known = self.numbers, len(self.numbers)
        found, counts = [], []
        for text in texts:
            words = self.words(text)
            counts.append(len(words))
            found += map(numbers.__getitem__, words)
        fresh = list(islice(numbers, known, None))
        if fresh:
            # Sorted words visit the trie depth first.
            spelled = [w.encode() for w in fresh]
            nodes = [0] * len(fresh)
            for i in sorted(range(len(fresh)), key=spelled.__getitem__):
                nodes[i] = self.trie.insert(spelled[i])
            ids, ends = self.trie.encodings(nodes)
            self.at = np.concatenate((self.at, ends[1:] + len(self.ids)))
            self.ids = np.concatenate((self.ids, ids))
        word = np.array(found, dtype=np.int64)
        length = np.diff(self.at)[word]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.at[word] - total[:-1], length)]
        return ids, total[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]


_ENCODERS: dict[str, Encoder] = {}


def process_encoder(vocabulary: Vocabulary) -> Encoder:
    """This process's encoder, so that a later task knows the words of earlier ones."""
    if vocabulary.key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[vocabulary.key] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.key]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every text: ``doc_id`` and ``ids``.

    Ids equal those of the tokenizers library without added start and end tokens; special
    tokens written in a text become their own ids. Letters that Unicode has only lately
    assigned may be split otherwise. Null and empty texts have no ids. Every row is
    returned, repeated ones too; other columns are not.
    """

    def work(part):
        ids, offsets = process_encoder(vocabulary).encode(part.column("text").to_pylist())
        return pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids)})

    return map_texts(docs, work, "doc_id long, ids array<int>")


def spell(ids: pa.ListArray, spelled: pa.BinaryArray) -> pa.Array:
    """The text of every list of token ids; ``spelled`` holds each token's bytes and, for unknown ids, no bytes at its end."""
    flat, unknown = ids.flatten().to_numpy(), len(spelled) - 1
    taken = spelled.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
    _, offsets, data = taken.buffers()
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy(), dtype=np.int64)))
    cuts = pa.py_buffer(np.frombuffer(offsets, dtype=np.int32)[ends] if len(flat) else np.zeros(len(ends), dtype=np.int32))
    texts = pa.StringArray.from_buffers(len(ids), cuts, data or pa.py_buffer(b""))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:  # bytes that are no UTF-8
        return pa.array([t.decode(errors="replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
    return texts


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text``, spelled by the token ids in ``ids``, to ``doc_id`` and ``ids``.

    Null ids give an empty text, unknown ids nothing, and bytes that are no UTF-8 become replacement characters.
    """

    tokens = vocabulary.tokens

    def work(batches):
        spelled = pa.array([*tokens, b""], pa.binary())
        for batch in batches:
            ends, row = np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy(), dtype=np.int64), 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + IDS_AT_ONCE, "right")))
                part = batch.slice(row, end - row)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": spell(part.column("ids"), spelled)})
                row = end

    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return encoded.select("doc_id", ids.alias("ids")).mapInArrow(work, "doc_id long, ids array<int>, text string")
