"""Find and remove passages of benchmark items in training documents.

Every 13 consecutive words of an item form a window; an item of fewer words is one window of its
own length.  The windows' hashes are broadcast, in blocks of bounded size, to tasks that hash the
windows of whole documents; a window whose hash is known is then compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.llm import tokens
from coolcrew.session import checkpointed

WINDOW = 13
BLOCK_WINDOWS = 200_000  # about 20 MB of hashes and words
SIEVE_BITS = 20


def _plain(words: tokens.Words, at: int, n: int) -> bytes:
    return b" ".join(words.data[words.start[k] : words.end[k]].tobytes() for k in range(at, at + n))


def benchmark_windows(items: DataFrame, n: int = WINDOW) -> DataFrame:
    """All windows of the items' texts: item_id, n_words, hash, words.  Texts without words have none."""
    schema = "item_id long, n_words int, hash long, words binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id").to_pylist()
            for row, data, bounds in tokens.text_slices(batch.column("text")):
                words = tokens.find_words(data, bounds, tokens.ALNUM)
                hashes, owner, count = words.hashes(), words.texts(), np.diff(words.first)
                out = []
                for size in range(1, n + 1):
                    value, at = tokens.windows(words, hashes, size)
                    fits = (count[owner[at]] == size) | (size == n)
                    out += [(ids[row + owner[k]], size, v, _plain(words, k, size))
                            for v, k in zip(value[fits].view(np.int64).tolist(), at[fits].tolist(), strict=True)]
                names = ["item_id", "n_words", "hash", "words"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names=names)

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, schema).distinct()


def _index(rows: list) -> tuple[dict, dict]:
    """Items by (number of words, words), and by number of words the sorted hashes and their sieve."""
    known: dict[tuple[int, bytes], set] = {}
    by_size: dict[int, set[int]] = {}
    for r in rows:
        known.setdefault((r.n_words, bytes(r.words)), set()).add(r.item_id)
        by_size.setdefault(r.n_words, set()).add(r.hash)
    hashes = {}
    for size, values in by_size.items():
        keys = np.sort(np.fromiter(values, np.int64, len(values)).view(np.uint64))
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[keys >> np.uint64(64 - SIEVE_BITS)] = True
        hashes[size] = keys, sieve
    return known, hashes


def _hits(index: tuple[dict, dict], words: tokens.Words) -> Iterator[tuple[int, int, set]]:
    """First word, number of words and items of every benchmark window that occurs."""
    known, by_size = index
    hashes = words.hashes()
    for size, (keys, sieve) in by_size.items():
        value, at = tokens.windows(words, hashes, size)
        maybe = np.flatnonzero(sieve[value >> np.uint64(64 - SIEVE_BITS)])
        maybe = maybe[np.isin(value[maybe], keys)]
        for k in at[maybe].tolist():
            items = known.get((size, _plain(words, k, size)))
            if items is not None:
                yield k, size, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of (first, end) spans as sorted spans that don't touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


SPAN = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.LongType())), T.StructField("spans", T.ArrayType(SPAN)),
])


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], n: int = WINDOW) -> DataFrame:
    """Columns ``keep`` of every document and ``found``: n_words, n_hit, items, spans.

    ``spans`` are runs of word numbers (end excluded) inside occurring windows, ``n_hit`` their words
    and ``items`` the items with an occurring window; an item without an id still hits words.  Null
    text has no words.  Rows are judged one by one, so repeated rows and ids don't matter.  A block of
    the benchmark is broadcast at a time; for each further block the documents are read once more.
    """
    spark = docs.sparkSession
    known = checkpointed(benchmark_windows(items, n))
    blocks = max(1, math.ceil(known.count() / BLOCK_WINDOWS))
    rows = docs.select(*keep, F.col("text").alias("_text"), F.lit(None).cast(FOUND).alias("_before"))
    for block in range(blocks):
        part = known.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(_index(part.collect()))
        last = block == blocks - 1

        def score(batch: pa.RecordBatch, index=index) -> list[pa.Array]:
            before, found = batch.column("_before").to_pylist(), []
            for row, data, bounds in tokens.text_slices(batch.column("_text")):
                words = tokens.find_words(data, bounds, tokens.ALNUM)
                spans: dict[int, list] = {}
                items: dict[int, set] = {}
                owner = words.texts()
                for at, size, ids in _hits(index.value, words):
                    doc = int(owner[at])
                    first = at - int(words.first[doc])
                    spans.setdefault(doc, []).append((first, first + size))
                    items.setdefault(doc, set()).update(ids)
                for doc, count in enumerate(np.diff(words.first).tolist()):
                    old = before[row + doc] or {"spans": [], "items": []}
                    runs = _merged(spans.get(doc, []) + [(s["first"], s["end"]) for s in old["spans"]])
                    found.append({
                        "n_words": count, "n_hit": sum(end - first for first, end in runs),
                        "items": sorted({*old["items"], *items.get(doc, set())} - {None}),
                        "spans": [{"first": first, "end": end} for first, end in runs],
                    })
            return [pa.array(found, tokens.to_arrow_schema(T.StructType([T.StructField("f", FOUND)])).field(0).type)]

        rows = _pass(rows, keep if last else [*keep, "_text"], score)
        if not last:
            rows = checkpointed(rows.withColumnRenamed("found", "_before"))
    return rows


def _pass(rows: DataFrame, keep: list[str], score) -> DataFrame:
    return tokens.mapped(rows, keep, [T.StructField("found", FOUND)], ["_text", "_before"], score)


def is_contaminated(n_words: str = "found.n_words", n_hit: str = "found.n_hit"):
    """At least a twentieth of the words stand in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated for every document.

    ``items_sha256`` is the digest of the item ids, sorted as strings and joined by commas.
    """
    ids = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return find_passages(docs, items, ["doc_id"]).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    rows = docs.select(F.struct("*").alias("_doc"), "text")
    clean = find_passages(rows, items, ["_doc"]).filter(~is_contaminated())
    return clean.select("_doc.*")
