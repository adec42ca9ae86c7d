"""SentencePiece encoding and decoding by matching a whole vocabulary against a suffix array.

The distinct words of a batch of texts are joined and their suffixes sorted once.
A binary search per vocabulary piece then gives all its occurrences, each an edge
from its start to its end. Taken by position, the edges relax into the one path
per word whose neighbouring pieces byte-pair merging would leave apart, which is
the path that merging itself produces.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgerlink.llm.text_arrays import map_texts, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Remembered answers to "do these neighbours stay apart?", at most.
MOST_PAIRS = 1_000_000
# Words are matched in groups of about this many bytes, as every byte begins several pieces.
GROUP_BYTES = 250_000


@dataclass
class Vocabulary:
    """The pieces of a byte-pair model.

    ``ids`` holds those that can occur in an encoding, ``bytes`` the id of each fallback byte.
    ``key`` tells vocabularies apart.
    """

    pieces: list[str]
    scores: dict[str, float]
    ids: dict[str, int]
    bytes: np.ndarray
    key: str

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging as defined: join the best-scored neighbours, the leftmost of equals, until none can."""
        parts = list(text)
        while True:
            options = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not options:
                return parts
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names.

    Byte-pair models with byte fallback that leave characters as they are can be
    used; others are refused.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        raw = file.read()
    model.ParseFromString(raw)
    rules, kinds = model.normalizer_spec, model.SentencePiece
    if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or model.trainer_spec.treat_whitespace_as_suffix):
        raise ValueError("only byte-pair models with byte fallback and unchanged characters are supported")
    pieces = [p.piece for p in model.pieces]
    scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
    if any(SPACE in p.lstrip(SPACE) or "\n" in p or not set(p) <= scores.keys() for p in scores):
        raise ValueError("pieces may not span words or hold characters that are not pieces")
    fallback = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    vocabulary = Vocabulary(pieces, scores, {}, np.array([fallback[f"<0x{b:02X}>"] for b in range(256)]), hashlib.sha256(raw).hexdigest())
    # A piece that merging never forms can't be part of an encoding.
    vocabulary.ids.update((p, i) for i, p in enumerate(pieces) if p in scores and vocabulary.merge(p) == [p])
    return vocabulary


def _blocks(data: np.ndarray, at: np.ndarray, block: int) -> np.ndarray:
    """Eight bytes from each position as a number that sorts like them."""
    view = np.lib.stride_tricks.as_strided(data[:8].view(">u8"), shape=(len(data) - 7,), strides=(1,))
    return view[np.minimum(at + 8 * block, len(data) - 8)].astype(np.uint64)


def suffix_array(data: np.ndarray, size: int, depth: int) -> np.ndarray:
    """The first ``size`` positions of ``data`` sorted by at least ``depth`` bytes from there.

    Ranks by eight bytes are doubled in reach until they suffice. ``data`` must go on
    for eight bytes behind ``size``.
    """
    order = np.argsort(_blocks(data, np.arange(size), 0))
    keys, reach = _blocks(data, order, 0), 8
    while True:
        rank = np.empty(size + 1, dtype=np.int64)
        rank[order] = np.concatenate(([1], 1 + np.cumsum(keys[1:] != keys[:-1])))[:size]
        rank[size] = 0
        if reach >= depth:
            return order
        both = rank[:size] << 32 | rank[np.minimum(np.arange(size) + reach, size)]
        order = np.argsort(both)
        keys, reach = both[order], 2 * reach


class Matcher:
    """What matching needs to know of a vocabulary, worked out once.

    Pieces are numbered as in ``Vocabulary.ids``; ``apart`` keeps answers about neighbours, sorted by ``asked``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        spelled = [p.encode() for p in vocabulary.ids]
        self.id = np.array(list(vocabulary.ids.values()), dtype=np.int32)
        self.length = np.array(list(map(len, spelled)), dtype=np.int32)
        self.single = np.array([len(p) == 1 for p in vocabulary.ids])
        self.blocks = -(-int(self.length.max()) // 8)
        self.padded = np.frombuffer(b"".join(p.ljust(8 * self.blocks, b"\0") for p in spelled), dtype=">u8").reshape(-1, self.blocks).astype(np.uint64)
        own_bytes = np.clip(self.length[:, None] - 8 * np.arange(self.blocks), 0, 8)
        self.masks = np.array([0, *((1 << 64) - (1 << 8 * (8 - n)) for n in range(1, 9))], dtype=np.uint64)[own_bytes]
        self.asked, self.apart = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)

    def occurrences(self, data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of each piece in a suffix array, by a binary search of all pieces at once."""

        def bound(past_equals: bool) -> np.ndarray:
            low, high = np.zeros(len(self.id), dtype=np.int64), np.full(len(self.id), len(order))
            while (low < high).any():
                middle = (low + high) // 2
                at = order[np.minimum(middle, len(order) - 1)]
                block = _blocks(data, at, 0) & self.masks[:, 0]
                before, same = block < self.padded[:, 0], np.flatnonzero(block == self.padded[:, 0])
                for k in range(1, self.blocks):
                    block = _blocks(data, at[same], k) & self.masks[same, k]
                    before[same] = block < self.padded[same, k]
                    same = same[block == self.padded[same, k]]
                before[same] = past_equals
                before &= low < high
                low, high = np.where(before, middle + 1, low), np.where(before | (low >= high), high, middle)
            return low

        return bound(False), bound(True)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbouring pieces, given by id, as it is."""
        keys, where = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
        at = np.searchsorted(self.asked, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.asked)
        known[inside] = self.asked[at[inside]] == keys[inside]
        answers = np.zeros(len(keys), dtype=bool)
        answers[known] = self.apart[at[known]]
        pieces, merge = self.vocabulary.pieces, self.vocabulary.merge
        pairs = [[pieces[key >> 32], pieces[key & 0xFFFFFFFF]] for key in keys[~known].tolist()]
        answers[~known] = [merge(a + b) == [a, b] for a, b in pairs]
        if pairs:
            if len(self.asked) > MOST_PAIRS:
                self.asked, self.apart = keys, answers
            else:
                self.asked, self.apart = np.insert(self.asked, at[~known], keys[~known]), np.insert(self.apart, at[~known], answers[~known])
        return answers[where]


def encode_words(words: list[bytes], matcher: Matcher) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words' pieces one after the other, and where each word's begin and the last ends."""
    # A byte that no text holds ends each word, and eight more end the text.
    data = np.frombuffer(b"\xff".join(words) + b"\xff" * 65, dtype=np.uint8)
    size = len(data) - 64
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    order = suffix_array(data, size, int(matcher.length.max())).astype(np.int32)
    low, high = matcher.occurrences(data, order)
    count = high - low
    piece = np.repeat(np.arange(len(count), dtype=np.int32), count)
    start = order[np.arange(count.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count)]
    end = start + matcher.length[piece]

    # Characters that are no piece become single edges without an id.
    heads = np.flatnonzero((data[:size] & 0xC0 != 0x80) & (data[:size] != 0xFF))
    width = np.select([data[heads] < 0x80, data[heads] < 0xE0, data[heads] < 0xF0], [1, 2, 3], 4)
    single = np.zeros(size + 1, dtype=bool)
    single[start[matcher.single[piece]]] = True
    odd = ~single[heads]
    start = np.concatenate((start, heads[odd].astype(np.int32)))
    end = np.concatenate((end, (heads[odd] + width[odd]).astype(np.int32)))
    piece = np.concatenate((matcher.id[piece], np.full(odd.sum(), -1, dtype=np.int32)))

    begin = np.repeat(starts, np.diff(starts, append=size)).astype(np.int32)[start]
    depth = end - begin
    by_position = np.argsort(depth)
    start, end, piece, begins = start[by_position], end[by_position], piece[by_position], (start == begin)[by_position]
    cuts = np.searchsorted(depth[by_position], np.arange(1, int(depth.max(initial=0)) + 2))
    last, came = np.full(size + 1, -2), np.zeros(size + 1, dtype=np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a == b:
            continue
        before, own = last[start[a:b]], piece[a:b]
        fits = begins[a:b] | ((before == -1) | (own == -1)) & (before != -2)
        ask = np.flatnonzero(~fits & (before != -2))
        fits[ask] = matcher.stay_apart(before[ask], own[ask])
        last[end[a:b][fits]], came[end[a:b][fits]] = own[fits], start[a:b][fits]

    steps, at, owner = [], ends.copy(), np.arange(len(words))
    while len(at):
        steps.append((owner, came[at], at))
        at = came[at]
        going = at > starts[owner]
        at, owner = at[going], owner[going]
    owner, start, end = (np.concatenate(x) for x in zip(*steps)) if steps else (np.zeros(0, dtype=np.int64),) * 3
    path = np.argsort(start)
    owner, start, end = owner[path], start[path], end[path]
    ids = last[end]
    spread = np.where(ids == -1, end - start, 1)
    place = np.arange(spread.sum()) - np.repeat(np.concatenate(([0], np.cumsum(spread)[:-1])), spread)
    ids = np.where(np.repeat(ids == -1, spread), matcher.vocabulary.bytes[data[np.repeat(start, spread) + place]], np.repeat(ids, spread))
    return ids.astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(owner, spread, len(words)).astype(np.int64))))


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of each text begin, and how many it has.

    A word takes the blanks before it along; line feeds stand alone. No piece
    reaches over these borders.
    """
    blank, feed = data == 32, data == 10
    border = feed.copy()
    border[1:] |= (blank[1:] & ~blank[:-1]) | feed[:-1]
    border[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(border)
    return starts, np.diff(np.searchsorted(starts, offsets))


class Encoder:
    """Encodes texts batch by batch; words met before are remembered, up to about ``most_words``."""

    def __init__(self, vocabulary: Vocabulary, most_words: int = 400_000):
        self.matcher, self.most_words = Matcher(vocabulary), most_words
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.at = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        group = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(words)]
        ids, at, size = [self.ids], [self.at], len(self.ids)
        for a, b in zip(cuts, cuts[1:]):
            more, ends = encode_words(words[a:b], self.matcher)
            ids.append(more)
            at.append(ends[1:] + size)
            size += len(more)
        self.ids, self.at = np.concatenate(ids), np.concatenate(at)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after the other, and where each text's begin and the last ends."""
        data, offsets = text_bytes(pa.array([" " + t.replace(SPACE, " ") if t else "" for t in texts], pa.string()))
        if len(self.numbers) > self.most_words:
            self._forget()
        starts, counts = split_words(data, offsets)
        raw, numbers, known = data.tobytes(), self.numbers, len(self.numbers)
        cuts = [*starts.tolist(), len(raw)]
        word = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(cuts, cuts[1:])], dtype=np.int64)
        if len(numbers) > known:
            self._learn([w.replace(b" ", SPACE.encode()) for w in islice(numbers, known, None)])
        length = np.diff(self.at)[word]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.at[word] - total[:-1], length)]
        return ids, total[np.concatenate(([0], np.cumsum(counts)))]


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.spelled = [p.replace(SPACE, " ").encode() if p in vocabulary.scores else b"" for p in vocabulary.pieces]
        for byte, i in enumerate(vocabulary.bytes.tolist()):
            self.spelled[i] = bytes([byte])

    def decode(self, ids: list[int]) -> str:
        """Bytes that are no UTF-8 become replacement characters; the blank that encoding puts first is dropped."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


_CODERS: dict[str, tuple[Encoder, Decoder]] = {}


def process_coders(vocabulary: Vocabulary) -> tuple[Encoder, Decoder]:
    """This process's encoder and decoder, so that a later task knows the words of earlier ones."""
    if vocabulary.key not in _CODERS:
        _CODERS.clear()
        _CODERS[vocabulary.key] = Encoder(vocabulary), Decoder(vocabulary)
    return _CODERS[vocabulary.key]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every text: ``doc_id``, ``ids`` and ``exact``, whether decoding gives the text back.

    Only texts that hold the vocabulary's own blank sign (U+2581) are not exact, as it
    decodes to a blank. Null and empty texts have no ids. Every row is returned.
    """

    def work(part):
        encoder, decoder = process_coders(vocabulary)
        texts = part.column("text").to_pylist()
        ids, offsets = encoder.encode(texts)
        flat, cuts = ids.tolist(), offsets.tolist()
        exact = [decoder.decode(flat[a:b]) == t for a, b, t in zip(cuts, cuts[1:], texts)]
        return pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids), "exact": exact})

    return map_texts(docs, work, "doc_id long, ids array<int>, exact boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Turn ``doc_id`` and ``ids`` back into ``doc_id`` and ``text``; null ids give an empty text."""

    def work(batches):
        decoder = Decoder(vocabulary)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": [decoder.decode(i) for i in batch.column("ids").to_pylist()]})

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(work, "doc_id long, text string")
