"""Word positions and word hashes of whole Arrow string columns, with NumPy.

A text is treated as UTF-8 bytes, and a table of 256 flags says which bytes belong to words, so
one pass over a column's buffer finds every word of every text.  A word's hash is a difference of
running polynomial sums over the buffer; no Python object is made per word.  Columns are cut into
slices of bounded bytes first, so memory doesn't grow with the batch (a single longer text is a
slice of its own).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def byte_flags(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags that are set for the bytes within ``ranges`` (ends included)."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


# Letters and digits of ASCII, and every byte of a character beyond ASCII.
ALNUM = byte_flags((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Everything but ASCII white space.
SOLID = ~byte_flags((0x20, 0x20), (0x09, 0x0D))
# A-Z to a-z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2^64, kept between slices."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(int(BASE), n), _powers(pow(int(BASE), -1, 1 << 64), n)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # lower-cased bytes of all texts
    bounds: np.ndarray  # text i holds bytes bounds[i] to bounds[i + 1]
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of so many of its first bytes."""
        end = self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes)
        up, down = _Powers.upto(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        return mixed((total[end] - total[self.start]) * down[self.start])

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts: first row, lower-cased bytes, bounds.  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        to = min(to, len(column))
        yield at, LOWER[data[offsets[at] : offsets[to]]], offsets[at : to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, bounds: np.ndarray, flags: np.ndarray) -> Words:
    """Find the maximal runs of flagged bytes; no word crosses from one text to the next."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = flags[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def windows(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words within one text, and each window's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(count, np.uint64)
    for k in range(n):
        value = value * BASE + hashes[k : k + count]
    owner = words.texts()
    at = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return mixed(value[at]), at


def mapped(df: DataFrame, keep: list[str], fields: list[T.StructField], inputs: list[str],
           score: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add the columns that ``score`` makes from ``inputs``; of the others only ``keep`` come back."""
    used = df.select(*dict.fromkeys([*keep, *inputs]))
    schema = T.StructType([*(df.schema[c] for c in keep), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in keep] + score(batch)
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return used.mapInArrow(run, schema)
