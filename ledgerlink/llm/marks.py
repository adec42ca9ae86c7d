"""Marked passages of texts: kind, start and end in code points, end exclusive."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
MARKS = "array<struct<kind:string,start:int,end:int>>"

_DIGITS = re.compile(r"[0-9]")


def runs_with_digits(text: str, stop: re.Pattern) -> Iterator[tuple[int, int]]:
    """Start and end of each run of characters that ``stop`` doesn't match and that holds a digit."""
    breaks = end = 0
    for digit in iter(lambda: _DIGITS.search(text, end), None):
        start = digit.start()
        while start > breaks and not stop.match(text, start - 1):
            start -= 1
        after = stop.search(text, digit.end())
        breaks = end = after.start() if after else len(text)
        yield start, end


def listed(marks: Column) -> Column:
    """Marks as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(marks, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def amount(marks: Column, kind: str) -> Column:
    return F.size(F.filter(marks, lambda m: m["kind"] == kind)).cast("long")
