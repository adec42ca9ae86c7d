"""Digests of long lists that are spread over many rows."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

# Characters of a list that travel in one row.
PIECE = 100_000


def list_digests(members: DataFrame, key: str, item: str) -> DataFrame:
    """``key`` and ``sha256``: the hexadecimal SHA-256 of its integer items in rising order, joined by commas.

    Lists may be of any length: tasks write ranges of a list as text, and only that text, in order and piece by piece,
    passes through the task that adds up a list's digest. Rows with a null key or item are left out.
    """

    def rows(batches, *columns):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in columns))

    def table(found, last):
        return pa.record_batch([pa.array(c) for c in zip(*found)], names=["key", *last])

    def spell(batches):
        for name, group in groupby(rows(batches, "key", "item"), lambda r: r[0]):
            items, size = [], 0
            for _, value in group:
                items.append(value)
                size += len(str(value)) + 1
                if size > PIECE:
                    yield table([(name, items[0], ",".join(map(str, items)))], ["item", "text"])
                    items, size = [], 0
            if items:
                yield table([(name, items[0], ",".join(map(str, items)))], ["item", "text"])

    def add_up(batches):
        done = []
        for name, group in groupby(rows(batches, "key", "text"), lambda r: r[0]):
            digest = hashlib.sha256()
            for i, (_, text) in enumerate(group):
                digest.update((b"," if i else b"") + text.encode())
            done.append((name, digest.hexdigest()))
            if len(done) == 10_000:
                yield table(done, ["sha256"])
                done = []
        if done:
            yield table(done, ["sha256"])

    plain = members.selectExpr(f"cast({key} as string) key", f"cast({item} as long) item").where("key is not null and item is not null")
    pieces = plain.repartitionByRange("key", "item").sortWithinPartitions("key", "item").mapInArrow(spell, "key string, item long, text string")
    return (pieces.repartition("key").sortWithinPartitions("key", "item").mapInArrow(add_up, "key string, sha256 string")
            .withColumnRenamed("key", key))
