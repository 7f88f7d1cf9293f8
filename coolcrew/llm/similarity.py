"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

The join is a product of the sparse document by n-gram matrix with itself, kept to blocks that can
hold a result:

1. Documents with equal n-gram sets are one row of the matrix.
2. Two sets of similarity t share at least one of the first ``size - ceil(t * size) + 1`` n-grams in
   any common order.  The order used puts n-grams last that stand out as common in counters of fixed
   size.  Counters only order n-grams, so what they miss costs time, never a result.
3. Among the rows that share such an n-gram, those with none near in size are left out.  For the others,
   a product of short parity vectors bounds the number of n-grams in which two sets differ.  Pairs beyond
   the bound that follows from their sizes are dropped; the rest links sets to clusters.
4. Within a cluster, a product of the n-gram incidence itself counts the overlaps exactly.

Both products run in blocks of bounded rows, one pair of blocks at a time, and emit a spanning
forest of their links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.llm import tokens
from coolcrew.llm.components import connected_components
from coolcrew.session import checkpointed, new_output_path

COUNTER_BITS = 20
BLOCK_ROWS = 512
COLUMNS = 4_096  # n-grams multiplied at a time
LEAST_BITS = 256
NONE = np.zeros(0, np.int64)


def ngram_values(words: tokens.Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every n-gram.  A text of fewer words, but not none, is one n-gram."""
    value, at = tokens.windows(words, hashes, n)
    owner = words.texts()
    owners, values, count = [owner[at]], [value], np.diff(words.first)
    for size in range(1, n):
        if (count == size).any():
            value, at = tokens.windows(words, hashes, size)
            short = count[owner[at]] == size
            owners.append(owner[at[short]])
            values.append(value[short])
    return np.concatenate(owners), np.concatenate(values)


def _sets(column: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: the distinct n-grams, sorted by text, with their texts and bounds."""
    for _, data, bounds in tokens.text_slices(column):
        words = tokens.find_words(data, bounds, tokens.SOLID)
        owner, value = ngram_values(words, words.hashes(), n)
        order = np.argsort(value)
        order = order[np.argsort(owner[order], kind="stable")]
        owner, value = owner[order], value[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        owner, value = owner[new], value[new]
        yield owner, value, np.searchsorted(owner, np.arange(len(bounds)))


def _set_ids(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each n-gram set, from the sum of its mixed hashes and its size."""
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(tokens.mixed(value + np.uint64(1)), out=total[1:])
    size = np.diff(bounds).astype(np.uint64)
    return tokens.mixed((total[bounds[1:]] - total[bounds[:-1]]) * tokens.BASE + size).view(np.int64)


def _common(docs: DataFrame, n: int) -> np.ndarray:
    """By hash bucket, how far its n-grams stand out as common; most buckets have 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, value, _ in _sets(batch.column("text"), n):
                np.add.at(total, (value >> np.uint64(64 - COUNTER_BITS)).view(np.int64), 1)
        mean = total.mean()
        high = np.flatnonzero(total > mean + 4 * np.sqrt(mean + 1))
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(total[high])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << COUNTER_BITS, np.float32)
    out[found.column("bucket").to_numpy()] = np.log2(found.column("n").to_numpy())
    return out


def _parities(value: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set, bits that say of each hash bucket whether it holds an odd number of n-grams.

    Larger sets have more buckets, in powers of two, so vectors fold to each other's lengths.
    """
    size = np.diff(bounds)
    bits = np.maximum(LEAST_BITS, 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    start = np.concatenate([[0], np.cumsum(bits)])
    owner = np.repeat(np.arange(len(size)), size)
    bucket = tokens.mixed(value).view(np.int64) & (bits[owner] - 1)
    odd = np.bincount(start[owner] + bucket, minlength=start[-1]) & 1
    packed = np.packbits(odd.astype(bool))
    return [packed[low // 8 : high // 8].tobytes() for low, high in zip(start[:-1], start[1:], strict=True)]


def _apart(parities: list[bytes]) -> np.ndarray:
    """A lower bound of the number of n-grams in which each two sets differ."""
    length = np.array([8 * len(p) for p in parities])
    out = np.zeros((len(parities), len(parities)), np.float32)
    for bits in np.unique(length):  # from the shortest; longer vectors then replace what they know better
        rows = np.flatnonzero(length >= bits)
        folded = [np.bitwise_xor.reduce(np.frombuffer(parities[r], np.uint8).reshape(-1, bits // 8), axis=0) for r in rows]
        signs = 1 - 2 * np.unpackbits(np.stack(folded), axis=1).astype(np.float32)
        out[np.ix_(rows, rows)] = (bits - signs @ signs.T) / 2
    return out


def ngram_index(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per document: doc_id, row, n_ngrams, set_id, parity bits and the n-grams to look for (``probes``).

    Null texts and texts without words have an empty set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_common(docs, n))  # 4 MB

    def index(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, ids, parities, probes, counts = [NONE], [NONE], [], [NONE.view(np.uint64)], [NONE]
        for owner, value, bounds in _sets(batch.column("text"), n):
            size = np.diff(bounds)
            wanted = np.where(size > 0, size + (-percent * size // 100) + 1, 0)
            common = shared.value[(value >> np.uint64(64 - COUNTER_BITS)).view(np.int64)]
            order = np.lexsort((value, common, owner))
            place = np.arange(len(value)) - bounds[owner]
            probes.append(value[order][place < wanted[owner]])
            counts.append(wanted)
            sizes.append(size)
            ids.append(_set_ids(value, bounds))
            parities += _parities(value, bounds)
        return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids)), pa.array(parities, pa.binary()), _lists(counts, probes)]

    fields = [T.StructField("n_ngrams", T.LongType()), T.StructField("set_id", T.LongType()),
              T.StructField("parity", T.BinaryType()), T.StructField("probes", T.ArrayType(T.LongType()))]
    return tokens.mapped(docs, ["doc_id", "row"], fields, ["text"], index)


def _lists(counts: list[np.ndarray], values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int64)))


def _clusters(index: DataFrame, percent: int) -> DataFrame:
    """Sets that may be similar, directly or through others: set_id, cluster."""
    filled = index.filter("n_ngrams > 0")
    probes = filled.select("set_id", "n_ngrams", F.explode("probes").alias("probe")).repartition("probe").distinct()
    # Similar sets are near in size, so a set too far from both of its neighbours by size, or without any, has no partner here.
    by_size = Window.partitionBy("probe").orderBy("n_ngrams")
    probes = probes.withColumn("smaller", F.lag("n_ngrams").over(by_size)).withColumn("larger", F.lead("n_ngrams").over(by_size))
    partner = (100 * F.col("smaller") >= percent * F.col("n_ngrams")) | (100 * F.col("n_ngrams") >= percent * F.col("larger"))
    shared = checkpointed(probes.filter(partner).select("probe", "set_id"))
    groups = shared.groupBy("probe").agg(
        F.min("set_id").alias("first"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members"))
    # Of the n-grams that the same sets share, one is enough.
    groups = groups.groupBy("first", "n", "members").agg(F.min("probe").alias("probe")).select("probe", "n")
    vectors = filled.groupBy("set_id").agg(F.any_value("n_ngrams").alias("n_ngrams"), F.any_value("parity").alias("row"))
    rows = shared.join(groups, "probe").join(vectors, "set_id").withColumnRenamed("probe", "part")

    def near(sizes: np.ndarray, parities: list[bytes]) -> np.ndarray:
        apart = np.maximum(_apart(parities), np.abs(sizes[:, None] - sizes))
        return (100 + percent) * apart <= (100 - percent) * (sizes[:, None] + sizes)

    edges = _linked(rows, near)
    return connected_components(edges).toDF("set_id", "cluster")


def _forest(linked: np.ndarray) -> np.ndarray:
    """The first node that each node of a symmetric boolean matrix reaches."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            front = np.zeros(len(linked), bool)
            front[start] = True
            while front.any():
                root[front] = start
                front = linked[front].any(0) & (root < 0)
    return root


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections: the 0/1 incidence matrix times its transpose, by column blocks."""
    size = np.array([len(s) for s in sets])
    row, gram = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    _, column, count = np.unique(gram, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        block[row[low:high], column[low:high] - first] = 1
        total += block @ block.T
    return total


def _linked(rows: DataFrame, test: Callable[[np.ndarray, list], np.ndarray]) -> DataFrame:
    """Links within each part, as a spanning forest for each pair of its blocks: a, b.

    ``rows``: part, n (about the part's rows), set_id, n_ngrams and row, the vector that ``test``
    multiplies.  ``test`` returns the symmetric matrix of links.
    """
    keys = ["part", "low", "high"]
    n_blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    block = F.pmod(F.xxhash64("set_id"), n_blocks).cast("int")
    rows = rows.select("part", "set_id", "n_ngrams", "row", block.alias("block"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"))
    rows = rows.select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "n_ngrams", "row")
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sizes, vectors = None, [], [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                root, names = _forest(test(np.array(sizes, np.float64), vectors)), np.array(ids)
                mine = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(names[root[mine]]), pa.array(names[mine])], schema=arrow)

        for batch in batches:
            for *now, name, size, vector in zip(*(_values(c) for c in batch.columns), strict=True):
                if now != key:
                    yield from links()
                    key, ids, sizes, vectors = now, [], [], []
                ids.append(name)
                sizes.append(size)
                vectors.append(vector)
        yield from links()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(multiply, "a long, b long")


def _values(column: pa.Array) -> list:
    """Python values, but NumPy arrays for lists of numbers."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    return np.split(column.flatten().to_numpy(), column.offsets.to_numpy()[1:-1] - column.offsets[0].as_py()) if len(column) else []


def _in_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``docs`` whose ``row`` is in ``wanted``.

    Row numbers are dense, so a bit for each row goes to all tasks, and the texts stay where they are.
    """
    bits = wanted.groupBy(F.expr("bitmap_bucket_number(row)").alias("_bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(row))").alias("_bits"))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(bitmap_bit_position(row) div 8 as int) + 1, 1)), 16, 10) as int)")
    found = docs.join(F.broadcast(bits), F.expr("bitmap_bucket_number(row)") == F.col("_bucket"))
    return found.filter(byte.bitwiseAND(F.expr("shiftleft(1, cast(bitmap_bit_position(row) % 8 as int))")) != 0).drop("_bucket", "_bits")


def _links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between the sets of each cluster.  ``members``: text, set_id, part, n."""
    def sets(batch: pa.RecordBatch) -> list[pa.Array]:
        grams, counts = [NONE.view(np.uint64)], [NONE]
        for _, value, bounds in _sets(batch.column("text"), n):
            grams.append(value)
            counts.append(np.diff(bounds))
        return [pa.array(np.concatenate(counts)), _lists(counts, grams)]

    def similar(sizes: np.ndarray, grams: list[np.ndarray]) -> np.ndarray:
        both = _overlaps(grams)
        return 100 * both >= percent * (sizes[:, None] + sizes - both)

    fields = [T.StructField("n_ngrams", T.LongType()), T.StructField("row", T.ArrayType(T.LongType()))]
    return _linked(tokens.mapped(members, ["set_id", "part", "n"], fields, ["text"], sets), similar)


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Two documents link when 100 * intersection >= percent * union of their word n-gram sets, and
    ``component_id`` is the smallest doc_id that links reach.  A text of fewer than ``n`` words is one
    n-gram; texts without words link with nothing.  Rows may repeat, and doc_ids be missing: rows are told
    apart by their places, so ``docs`` should be a stored table.  Set names have 64 bits, so two different
    sets share one by chance only about once in 10^19 pairs.
    """
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    index = checkpointed(ngram_index(docs, n, percent))
    clusters = checkpointed(_clusters(index, percent))
    clusters = clusters.join(clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")), "cluster")
    filled = index.filter("n_ngrams > 0")
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("first_row"))
    wanted = first.join(clusters, "set_id").select(F.col("first_row").alias("row"), "set_id", F.col("cluster").alias("part"), "n")
    members = _in_rows(docs.select("row", "text"), wanted).join(wanted, "row")
    groups = connected_components(_links(members, n, percent)).toDF("_set", "component")
    named = first.join(groups, F.col("set_id") == F.col("_set"), "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.join(least, "component").select(F.col("set_id").alias("_set"), "component_id")
    return index.join(classes, (F.col("set_id") == F.col("_set")) & (F.col("n_ngrams") > 0), "left").select(
        "doc_id", F.col("n_ngrams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, unchanged: the first row of the smallest doc_id.

    Rows without a doc_id come last.  Rows are told apart by numbers of their own, stored with them once,
    so doc_ids may repeat or be missing.
    """
    path = new_output_path(docs.sparkSession, "numbered_documents")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = docs.sparkSession.read.schema(T.StructType([T.StructField("doc", docs.schema), T.StructField("row", T.LongType())])).parquet(path)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    found = similar_documents(rows.select(place.alias("doc_id"), "doc.text"), n, percent)
    kept = found.filter("doc_id = component_id").select("doc_id.row")
    return _in_rows(rows, kept).select("doc.*")
