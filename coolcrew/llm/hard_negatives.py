"""Hard negatives by angular triangle filtering.

A hard negative of an anchor has another label but scores nearly as high as a positive, a near row of
the anchor's own label.  Scores are inner products of whole numbers, so they are exact.

Every row stores its angles to a few reference directions.  If an anchor and a row stand at angles a
and b to the same reference, the angle between them lies from |a - b| to a + b.  With the lengths, this
bounds their score.  Rows lie in parts of bounded size, near ones together, so an anchor skips a whole
part if the bounds miss the scores it looks for.  In the parts that are left, its window of angles
is found by binary search, and only rows in the window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.functions.ranking import with_position
from coolcrew.llm import tokens
from coolcrew.llm.vectors import finite_vectors, matrix
from coolcrew.session import checkpointed

REFERENCES = 16
PART_ROWS = 8_192
ASKED_AT_ONCE = 128
SLACK = 1e-5  # radians; the rounding of angles near 0 is below a tenth of this
LONGEST = 2.0**31  # two vectors up to this length have a score below 2^62
ANY = 1 << 62


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """row_id, vec_id, label and vector, each component x as floor(scale * x), of all rows that take part."""
    rows = finite_vectors(vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL"), ["vec_id", "label"])
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("length", length).filter(F.col("length") <= LONGEST)
    return checkpointed(rows.withColumn("row_id", F.monotonically_increasing_id()))


def reference_directions(rows: DataFrame) -> np.ndarray:
    """Unit vectors along ``REFERENCES`` different rows, those of the smallest hashes."""
    mark = F.xxhash64("vector")
    least = [r.mark for r in rows.select(mark.alias("mark")).distinct().orderBy("mark").limit(REFERENCES).collect()]
    picked = rows.filter(mark.isin(least)).groupBy(mark.alias("mark")).agg(F.first("vector").alias("vector")).orderBy("mark").collect()
    found = np.array([r.vector for r in picked]) if picked else np.zeros((0, 1))
    return found / np.maximum(np.sqrt((found * found).sum(1, keepdims=True)), 1)


def in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with their angles to all references and a part number; rows near the same reference lie together."""
    shared = rows.sparkSession.sparkContext.broadcast(reference_directions(rows))

    def angles(batch: pa.RecordBatch) -> list[pa.Array]:
        x = matrix(batch.column("vector"))
        cosines = x @ shared.value.T / np.maximum(batch.column("length").to_numpy()[:, None], 1) if len(batch) else np.zeros((0, 1))
        found = np.arccos(np.clip(cosines, -1, 1))
        ends = np.arange(0, found.size + 1, max(found.shape[1], 1), dtype=np.int32)
        nearest = found.argmin(1)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())), pa.array(nearest), pa.array(found.min(1))]

    fields = [T.StructField("angles", T.ArrayType(T.DoubleType())), T.StructField("nearest", T.LongType()), T.StructField("angle", T.DoubleType())]
    found = tokens.mapped(rows, ["row_id", "vec_id", "label", "vector", "length"], fields, [], angles)
    placed = with_position(found, [F.asc("nearest"), F.asc("angle"), F.asc("row_id")])
    return placed.withColumn("part", F.floor((F.col("position") - 1) / PART_ROWS)).drop("position", "nearest", "angle")


def part_bounds(parts: DataFrame) -> DataFrame:
    """For each part the smallest and largest angle to every reference, and the smallest and largest length."""
    def each(of) -> Column:
        return F.array(*[of(F.get("angles", F.lit(r))) for r in range(REFERENCES)])

    return parts.groupBy("part").agg(
        each(F.min).alias("least_angles"), each(F.max).alias("most_angles"), F.min("length").alias("shortest"), F.max("length").alias("longest"))


def _angle_of(score: Column, shorter: Column, longer: Column, unknown: float) -> Column:
    """The angle at which an anchor meets ``score`` with a row of length ``longer``, or ``shorter`` if it is negative."""
    product = F.col("length") * F.when(score > 0, longer).otherwise(shorter)
    return F.when(product > 0, F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), score / product)))).otherwise(F.lit(unknown))


def sent_to_parts(asks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each anchor once for every part that may hold a score in one of its windows.

    Adds ``part``, and ``within`` and ``beyond``, the largest and the smallest angle to the anchor that such a
    score allows.
    """
    parts = bounds.count()
    low, high = F.array_min("lows"), F.array_max("highs")
    within = _angle_of(low, F.col("shortest"), F.col("longest"), np.pi) + SLACK
    beyond = _angle_of(high, F.col("longest"), F.col("shortest"), 0.0) - SLACK
    met = asks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts - 1, 0))))).join(bounds, "part")
    met = met.withColumn("within", within).withColumn("beyond", beyond)
    by_reference = F.arrays_zip("angles", "least_angles", "most_angles")

    def possible(r: Column) -> Column:
        a, least, most = r["angles"], r["least_angles"], r["most_angles"]
        near = (a + F.col("within") >= least) & (a - F.col("within") <= most)
        return a.isNull() | (near & (a + most >= F.col("beyond")) & (2 * np.pi - a - least >= F.col("beyond")))

    return met.filter(F.forall(by_reference, possible)).drop(*[c for c in bounds.columns if c != "part"])


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers, exact in 64 bits."""
    longest = [np.sqrt((m * m).sum(1).max(initial=0)) for m in (a, b)]
    if longest[0] * longest[1] < 1 << 52:  # no partial sum is rounded
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _largest(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest fitting scores of each row, ties to smaller ids, then rows."""
    held = np.where(fits, scores, -ANY - 1)
    if held.shape[1] > k:
        fits = fits & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    q, x = np.nonzero(fits)
    order = np.lexsort((rows[x], ids[x], -scores[q, x], q))
    q, x = q[order], x[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], x[first]


class _Part:
    """The rows of one part by their angle to the reference that is nearest to the first of them."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(batches).combine_chunks()
        angles = matrix(rows["angles"].combine_chunks())
        self.reference = int(angles[0].argmin())
        order = np.argsort(angles[:, self.reference], kind="stable")
        self.angles = angles[order, self.reference]
        self.vectors = matrix(rows["vector"].combine_chunks())[order]
        self.row_ids, self.ids, self.labels = (rows[c].to_numpy()[order] for c in ("row_id", "vec_id", "label"))

    def answers(self, asks: pa.RecordBatch, same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
        angle = matrix(asks.column("angles"))[:, self.reference]
        within, beyond = (asks.column(c).to_numpy() for c in ("within", "beyond"))
        left = np.searchsorted(self.angles, np.maximum(angle - within, beyond - angle), "left")
        right = np.searchsorted(self.angles, np.minimum(angle + within, 2 * np.pi - beyond - angle), "right")
        vectors, lows, highs = (matrix(asks.column(c)) for c in ("vector", "lows", "highs"))
        row_ids, labels = (asks.column(c).to_numpy() for c in ("row_id", "label"))
        order = np.argsort(left, kind="stable")
        order = order[left[order] < right[order]]
        for at in range(0, len(order), ASKED_AT_ONCE):
            asked = order[at : at + ASKED_AT_ONCE]
            some = slice(left[asked].min(), right[asked].max())
            scores = integer_products(vectors[asked], self.vectors[some])
            usable = (self.labels[some] == labels[asked, None]) == same_label
            usable &= self.row_ids[some] != row_ids[asked, None]
            for window in range(lows.shape[1]):
                fits = usable & (scores >= lows[asked, window, None]) & (scores <= highs[asked, window, None])
                q, x = _largest(scores, fits, self.ids[some], self.row_ids[some], k)
                columns = [row_ids[asked[q]], np.full(len(q), window), self.row_ids[some][x], self.ids[some][x], scores[q, x]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "window", "row_id", "vec_id", "score"])


def best_in_windows(parts: DataFrame, asks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor with a score in each of its windows: anchor, window, rank, vec_id, score.

    ``asks`` comes from :func:`sent_to_parts`; window i holds scores from ``lows[i]`` to ``highs[i]``.
    """
    columns = ["part", "row_id", "vec_id", "label", "vector", "angles"]
    own = ["lows", "highs", "within", "beyond"]
    rows = parts.select(*columns, *[F.lit(None).cast(asks.schema[c].dataType).alias(c) for c in own], F.lit(False).alias("asks"))
    both = rows.union(asks.select(*columns, *own, F.lit(True).alias("asks")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, rows = None, [], None
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "asks")], 1)
            cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(marks)], strict=True):
                if high == low:
                    continue
                if marks[low, 0] != part:
                    part, held, rows = marks[low, 0], [], None
                if not marks[low, 1]:
                    held.append(batch.slice(low, high - low))
                    continue
                rows = rows or _Part(held)
                yield from rows.answers(batch.slice(low, high - low), same_label, k)

    dealt = both.repartition("part").sortWithinPartitions("part", "asks")
    found = dealt.mapInArrow(compare, "anchor long, window long, row_id long, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "row_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).drop("row_id")


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of every hard negative.

    ``vectors``: vec_id, label, embedding.  ``anchors`` is a condition on vec_id.  Components become
    ``floor(scale * x)``, and a score is the inner product with the anchor; ties go to the smaller vec_id.
    An anchor's positives are its ``positives`` best other rows of the same label.  For each, its
    ``negatives`` best rows of another label are returned whose score lies within ``percent`` of the
    positive's.  A negative positive score thus has no hard negatives, and a score of 0 only those of 0.

    Rows without an id or label take no part, nor do those that :func:`finite_vectors` leaves out or
    that are longer than 2^31 after scaling.  Rows that repeat a vec_id count as rows of their own.
    """
    parts = in_parts(whole_vectors(vectors, scale))
    bounds = checkpointed(part_bounds(parts))
    asks = parts.filter(anchors)
    every = asks.withColumn("lows", F.array(F.lit(-ANY))).withColumn("highs", F.array(F.lit(ANY)))

    # What an anchor finds in its own part bounds its search in all others.
    home = every.withColumn("within", F.lit(np.pi)).withColumn("beyond", F.lit(0.0))
    first = best_in_windows(parts, home, True, positives).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    known = every.join(first.withColumnRenamed("anchor", "row_id"), "row_id", "left")
    known = known.withColumn("lows", F.array(F.when(F.col("n") == positives, F.col("least")).otherwise(F.lit(-ANY)))).drop("n", "least", "part")
    best = checkpointed(best_in_windows(parts, sent_to_parts(known, bounds), True, positives).select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    exact = F.col("positive_score").cast("decimal(30,0)")
    low, high = (F.when(F.col("positive_score") >= 0, f(exact * p / 100).cast("long")) for f, p in zip((F.ceil, F.floor), percent, strict=True))
    windows = best.groupBy(F.col("anchor").alias("row_id")).agg(F.sort_array(F.collect_list(F.struct("window", low.alias("low"), high.alias("high")))).alias("found"))
    slots = F.sequence(F.lit(0), F.lit(positives - 1))

    def slot(name: str, empty: int) -> Column:
        return F.transform(slots, lambda i: F.coalesce(F.get("found", i)[name], F.lit(empty).cast("long")))

    windows = windows.withColumn("lows", slot("low", 1)).withColumn("highs", slot("high", 0)).drop("found")
    near = best_in_windows(parts, sent_to_parts(asks.drop("part").join(windows, "row_id"), bounds), False, negatives)
    named = best.join(asks.select(F.col("row_id").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return named.join(near, ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
