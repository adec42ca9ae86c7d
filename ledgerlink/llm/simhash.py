"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints are indexed by each half of their bits. Two of them that differ in
at most three bits differ in at most one bit of one half, so looking up a
half and its neighbours one flipped bit away finds every pair; the full distance
decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.components import connected_components
from ledgerlink.llm.text_arrays import LOWER, map_texts
from ledgerlink.session import bounded_broadcast, written

HASH_SEED = 42
HALF_BITS = 32
# Halves shared by more fingerprints than this are searched by finer keys.
CROWDED = 48
# Finer keys blank some of these equal blocks of the other half.
BLOCKS = 8
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; zero without words.

    ASCII letters are lower-cased and words split at ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    words = text.translate(LOWER.tobytes()).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    ones, hashed = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), _SHINGLES_AT_ONCE):
        block = slice(i, i + _SHINGLES_AT_ONCE)
        hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(starts[block], ends[block])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit integer) of every row; null texts count as empty."""

    def work(part):
        values = [fingerprint(text, shingle_words) for text in part.column("text").cast(pa.binary()).to_pylist()]
        return pa.record_batch({"doc_id": part.column("doc_id"), "fingerprint": pa.array(values, pa.int64())})

    return map_texts(docs, work, "doc_id long, fingerprint long")


def _halves() -> list[tuple[Column, Column]]:
    """Each half of a fingerprint with the bits that remain."""
    low, high = F.col("fingerprint").bitwiseAND((1 << HALF_BITS) - 1), F.shiftrightunsigned("fingerprint", HALF_BITS)
    return [(low, high), (high, low)]


def near_links(prints: DataFrame, max_distance: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) of at most ``max_distance`` differing bits.

    Returns enough pairs ``a``, ``b`` to connect whatever the full set of such
    pairs connects. Ordinary halves are joined pair by pair. A crowded half is
    split by keys that also fix most of the other half's bits: whichever blocks
    hold the differences, one key leaves just those free, so no pair is missed, a
    key holds a bounded number of fingerprints, and each group yields one spanning
    forest instead of all its pairs.
    """
    radius = max_distance // 2
    flips = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(HALF_BITS), n)]
    index = prints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("half"), own.alias("value"), rest.alias("rest"))
        for i, (own, rest) in enumerate(_halves())))).alias("at")).select("fingerprint", "at.*")
    # Of two neighbours only the one with the highest flipped bit set looks for the other.
    probes = (index.select("fingerprint", "half", "value", "rest", F.explode(F.array(*map(F.lit, map(int, flips)))).alias("flip"))
              .where("flip = 0 or value & shiftleft(1L, cast(floor(log2(flip)) as int)) != 0")
              .select("fingerprint", "half", F.col("value").bitwiseXOR(F.col("flip").cast("long")).alias("value"), "rest"))
    full = bounded_broadcast(written(index.groupBy("half", "value").count().where(F.col("count") > crowded)
                                     .select("half", "value"), "crowded"))
    where = ["half", "value"]
    table = index.join(full, where, "left_anti").select(*where, F.col("fingerprint").alias("b"))
    # Both sides hold many rows per fingerprint, which their size on disk doesn't show: neither may be broadcast.
    pairs = (probes.join(full, where, "left_anti").join(table.hint("merge"), where)
             .where((F.col("fingerprint") != F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= max_distance))
             .select(F.col("fingerprint").alias("a"), "b"))

    width = HALF_BITS // BLOCKS
    kept = [sum(((1 << width) - 1) << (width * i) for i in range(BLOCKS) if i not in free)
            for free in combinations(range(BLOCKS), min(max_distance, BLOCKS))]
    groups = (probes.join(full, where)
              .select("fingerprint", *where, F.posexplode(F.transform(F.array(*map(F.lit, kept)), lambda k: k.cast("long").bitwiseAND(F.col("rest")))))
              .groupBy(*where, "pos", "col").agg(F.collect_set("fingerprint").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def forests(batches):
        for batch in batches:
            found = [spanning_links(np.array(m, dtype=np.int64), max_distance) for m in batch.column("members").to_pylist()]
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.record_batch({"a": a, "b": b})

    return pairs.union(groups.mapInArrow(forests, "a long, b long")).distinct()


def spanning_links(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Links that connect members within ``max_distance`` bits of each other, one fewer than each cluster has members."""
    left, links = np.sort(members), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_distance
            links.append(np.stack((np.full(near.sum(), at), left[near])))
            queue.extend(left[near])
            left = left[~near]
    return np.concatenate(links, axis=1) if links else np.zeros((2, 0), dtype=np.int64)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of its group. Texts without
    words share fingerprint zero and group like any other. Rows with a null id
    are returned and never name a group that has another id.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    groups = connected_components(near_links(prints.select("fingerprint").distinct(), max_distance))
    classes = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
               .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    named = classes.join(classes.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return (prints.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
