"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def hashed_sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """At most ``most`` rows, those whose ``key`` has the smallest hashes.

    A threshold first drops nearly all others where they are, so that little more than the sample is sorted,
    however many partitions there are. ``rows`` are read twice.
    """
    hashed = F.xxhash64(*key)
    share = min(1.0, (1.2 * most + 100) / max(1, rows.count()))
    return rows.where(hashed <= int(share * 2**64) - 2**63 - 1).orderBy(hashed, *key).limit(most)


def sample_ids(rows: DataFrame, max_rows: int, *keep: str) -> DataFrame:
    """At most ``max_rows`` rows outside the held-out quarter, in an order that hashing makes random but repeatable.

    The bound makes the result safe to broadcast.
    """
    kept = rows.where(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", *keep)
    return F.broadcast(hashed_sample(kept, max_rows, "doc_id", *keep))
