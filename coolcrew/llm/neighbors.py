"""Approximate nearest neighbours along shifted Hilbert curves.

Nearness is the inner product, which also grows with a vector's length.  One more coordinate gives all
candidates the same length, and queries have 0 there, so that the nearest by angle are those of the
largest inner product.  These vectors are projected to a few random directions, and a Hilbert curve through that space orders them.
Several curves, each with directions and a shift of its own, order them in different ways.  Every curve
is range-partitioned into parts of bounded rows.  A query is compared, in its own dimension, with the
vectors in a window around its place on each curve, and the results of all windows merge.

The window is a share of the curve.  Vectors without structure need a large one for a given recall;
clustered vectors do with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.functions.ranking import with_position
from coolcrew.llm import tokens
from coolcrew.session import checkpointed

CURVES = 8
DIRECTIONS = 4
BITS = 8
REACH = 0.12  # share of a curve to look at on either side of a query
PART_ROWS = 8_192
SEED = 23


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows) with ``bits`` bits per coordinate.

    The coordinates are first turned into the curve's own frame, one bit plane after the other: where a
    coordinate's bit is set, the lower bits of the first one are inverted, else exchanged with its own.
    A Gray-code pass then makes the transposed bits of the place.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = (place << 1) | ((row >> bit) & 1)
    return place


def curve_cells(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Grid points of unit vectors for one of the curves, of ``BITS + 1`` bits per coordinate.

    The shift is up to half the grid, so borders between large cells lie elsewhere for every curve.
    """
    random = np.random.default_rng([SEED, curve])
    n = vectors.shape[1]
    directions = np.linalg.qr(random.normal(size=(n, n)))[0][:, : min(DIRECTIONS, n)]
    shift = random.uniform(0, 1 << (BITS - 1), directions.shape[1])
    # Most coordinates of a unit vector lie within two deviations of 0.
    cells = ((vectors @ directions) * np.sqrt(n) / 4 + 0.5) * ((1 << BITS) - 1)
    return (np.clip(cells, 0, (1 << BITS) - 1) + shift).astype(np.int64)


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Places of unit vectors on one of the curves."""
    return hilbert_keys(curve_cells(vectors, curve), BITS + 1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """row_id, vec_id and vector of the rows that take part in a search.

    Rows without an id, and vectors that are null, zero or hold a null or non-finite component, take no
    part, nor do vectors whose length isn't the most common one.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).filter("vec_id IS NOT NULL AND vector IS NOT NULL")
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0)).withColumn("n", F.size("vector"))
    usual = rows.groupBy("n").count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.col("n") == (usual.n if usual else 0)).drop("n")
    return checkpointed(rows.withColumn("row_id", F.monotonically_increasing_id()))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _places(rows: DataFrame, longest: float) -> DataFrame:
    """The place (from 1) on each curve of each vector, as a query if it ``asks``, else as a candidate."""
    def keys(batch: pa.RecordBatch) -> list[pa.Array]:
        x = _matrix(batch.column("vector")) if len(batch) else np.zeros((0, 1))
        length = np.sqrt((x * x).sum(1, keepdims=True))
        asks = batch.column("asks").to_numpy(zero_copy_only=False).astype(bool)[:, None]
        whole = np.where(asks, length, np.maximum(length, longest)) if len(batch) else length
        x = np.hstack([x / whole, np.sqrt(np.maximum(1 - (length / whole) ** 2, 0))])
        places = np.stack([curve_keys(x, c) for c in range(CURVES)], 1)
        return [pa.ListArray.from_arrays(pa.array(np.arange(0, places.size + 1, CURVES, dtype=np.int32)), pa.array(places.ravel()))]

    found = tokens.mapped(rows, ["row_id", "asks"], [T.StructField("keys", T.ArrayType(T.LongType()))], ["vector"], keys)
    found = found.select("row_id", "asks", F.posexplode("keys").alias("curve", "key"))
    return with_position(found, [F.asc("key"), F.asc("row_id"), F.asc("asks")], "place", groups=["curve"]).select("row_id", "asks", "curve", "place")


def _nearest(query: np.ndarray, own: int, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple:
    """The k candidates of largest score, ties to smaller ids, without the query's own row."""
    scores = np.where(rows == own, -np.inf, scores)
    least = np.partition(scores, max(len(scores) - k, 0))[max(len(scores) - k, 0)] if len(scores) else 0.0
    near = np.flatnonzero((scores >= least - 1e-12) & (scores > -np.inf))
    # Summed pair by pair, a score doesn't depend on the part in which it is found.
    exact = (vectors[near] * query).sum(1)
    best = np.lexsort((ids[near], -exact))[:k]
    return rows[near[best]], ids[near[best]], exact[best]


def nearest_neighbors(vectors: DataFrame, queries: str, k: int = 20, reach: float = REACH) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors``: vec_id, embedding.  ``queries`` is a condition on vec_id; every other row is a
    candidate.  Nearness is the inner product of the original vectors in double precision, ties go to
    the smaller vec_id.  ``reach`` trades time for recall.  Rows that repeat a vec_id count as rows.
    """
    rows = usable_vectors(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = rows.agg(F.sqrt(F.max(square)).alias("length")).first()["length"] or 0.0
    both = rows.withColumn("asks", F.lit(False)).union(rows.filter(queries).withColumn("asks", F.lit(True)))
    window = max(int(reach * both.count()), 2 * k)
    placed = checkpointed(_places(both, longest)).join(rows, "row_id")
    part = F.floor(F.col("place") / PART_ROWS)
    parts = placed.filter("NOT asks").select("curve", part.alias("part"), "asks", "row_id", "vec_id", "vector")
    first, last = F.floor((F.col("place") - window) / PART_ROWS), F.floor((F.col("place") + window) / PART_ROWS)
    asked = placed.filter("asks").select(
        "curve", F.explode(F.sequence(F.greatest(first, F.lit(0)), last)).alias("part"), "asks", "row_id", "vec_id", "vector")
    keys = ["curve", "part"]
    names = ["query_row", "query_id", "row", "vec_id", "score"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (*keys, "asks")], 1)
            cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(marks)], strict=True):
                if high == low:
                    continue
                some = batch.slice(low, high - low)
                data = _matrix(some.column("vector")), some.column("row_id").to_numpy(), some.column("vec_id").to_numpy()
                if tuple(marks[low, :2]) != key:
                    key, held = tuple(marks[low, :2]), []
                if not marks[low, 2]:
                    held.append(data)
                elif held:
                    held = [tuple(np.concatenate(c) for c in zip(*held, strict=True))]
                    yield from answers(*data, *held[0])

    def answers(asked: np.ndarray, own: np.ndarray, ask_ids: np.ndarray, known: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(asked), 256):
            scores = asked[at : at + 256] @ known.T
            out = []
            for q, found in enumerate(scores, at):
                near = _nearest(asked[q], own[q], known, rows, ids, found, k)
                out.append((np.full(len(near[0]), own[q]), np.full(len(near[0]), ask_ids[q]), *near))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=names)

    dealt = parts.union(asked).repartition(*keys).sortWithinPartitions(*keys, "asks")
    found = dealt.mapInArrow(compare, "query_row long, query_id long, row long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
