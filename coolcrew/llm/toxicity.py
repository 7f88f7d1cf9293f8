"""Expected severity of toxic language, by cumulative-link ordinal regression.

Grades 0 to K have K thresholds, and a text's grade exceeds threshold k with probability
``sigmoid(w.x - t_k)``: all thresholds share the weights ``w``.  ``x`` says which words, and which
beginnings of words, a text holds.  The weights are fitted on a bounded, grade-balanced sample of
labelled documents; every document is then scored over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.llm import tokens

BUCKETS = 1 << 20
BEGINNING = 5  # bytes: catches compounds of a word
SAMPLE_PER_GRADE = 5_000
FEATURES = 2_000
LEAST_TEXTS = 3  # a feature stands in at least so many sampled texts
STEPS, RATE, PENALTY = 400, 0.05, 1e-3


def _features(words: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and word beginning."""
    owner = words.texts()
    whole, start = words.hashes(), words.hashes(BEGINNING) + np.uint64(1)
    buckets = np.concatenate([whole, tokens.mixed(start)]) >> np.uint64(64 - 20)
    return np.concatenate([owner, owner]), buckets.astype(np.int64)


@dataclass
class SeverityModel:
    weights: np.ndarray  # by bucket; 0 where it isn't a feature
    thresholds: np.ndarray

    def margins(self, text: pa.Array) -> np.ndarray:
        out = np.zeros(len(text))
        for row, data, bounds in tokens.text_slices(text):
            owner, bucket = _features(tokens.find_words(data, bounds, tokens.ALNUM))
            used = np.flatnonzero(self.weights[bucket])
            pairs = np.unique(owner[used] * BUCKETS + bucket[used])  # a feature counts once per text
            n = len(bounds) - 1
            out[row : row + n] = np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], n)
        return out

    def exceed(self, margins: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - margins[:, None], -50, 50)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> DataFrame:
    """Up to ``per_grade`` texts of each grade, picked by a hash of doc_id: grade, text.

    Labels without a grade or doc_id and documents without text are left out; a repeated label counts
    once.  Counts by slice of the hash range first leave only slices that the sample reaches into, so
    one common grade isn't sorted whole in one task.
    """
    named = labels.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna().distinct()
    named = named.withColumn("_hash", F.xxhash64("doc_id")).withColumn("_slice", F.shiftright("_hash", 50))
    before = Window.partitionBy("grade").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = named.groupBy("grade", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).filter(F.col("_before") < per_grade)
    order = Window.partitionBy("grade").orderBy("_hash", "doc_id")
    picked = named.join(F.broadcast(slices.select("grade", "_slice")), ["grade", "_slice"])  # 16,384 slices a grade
    picked = picked.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_grade).select("doc_id", "grade")
    # The sample's size is bounded, so it can be broadcast.
    return docs.select("doc_id", "text").dropna().join(F.broadcast(picked), "doc_id").select("grade", "text")


def fit_severity(docs: DataFrame, labels: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> SeverityModel:
    """Fit the model to ``labels`` (doc_id, grade from 0).  Without two grades, nothing is severe."""
    def buckets(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for _, data, bounds in tokens.text_slices(batch.column("text")):
            owner, bucket = _features(tokens.find_words(data, bounds, tokens.ALNUM))
            pairs = np.unique(owner * BUCKETS + bucket)
            cuts = np.searchsorted(pairs, np.arange(1, len(bounds) - 1) * BUCKETS)
            out += np.split((pairs % BUCKETS).astype(np.int32), cuts)
        return [pa.array(out, pa.list_(pa.int32()))]

    found = T.StructField("buckets", T.ArrayType(T.IntegerType()))
    sample = tokens.mapped(labelled_sample(docs, labels, per_grade), ["grade"], [found], ["text"], buckets).toArrow()
    grades = sample.column("grade").to_numpy()
    lists = sample.column("buckets").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int32()))
    weights = np.zeros(BUCKETS, np.float32)
    if not len(grades) or grades.min() == grades.max():
        return SeverityModel(weights, np.array([np.inf]))
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    bucket = lists.flatten().to_numpy()
    chosen = _telling(row, bucket, grades)
    column = np.full(BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    used = column[bucket] >= 0
    x = np.zeros((len(grades), len(chosen)), np.float32)
    x[row[used], column[bucket[used]]] = 1
    weights[chosen], thresholds = _fit(x, grades)
    return SeverityModel(weights, thresholds)


def _telling(row: np.ndarray, bucket: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """The buckets whose texts' mean grade differs most surely from the mean of all."""
    n = np.bincount(bucket, minlength=BUCKETS)
    mean, spread = grades.mean(), grades.std()
    total = np.bincount(bucket, grades[row], BUCKETS)
    surprise = np.abs(total - n * mean) / (spread * np.sqrt(np.maximum(n, 1)))
    surprise[n < LEAST_TEXTS] = 0
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    return best[surprise[best] > 0]


def _fit(x: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a ridge penalty, by Adam over all rows."""
    top = int(grades.max())
    above = (grades[:, None] > np.arange(top)).astype(np.float32)
    share = np.bincount(grades, minlength=top + 1)
    each = (len(grades) / (np.count_nonzero(share) * share[grades])).astype(np.float32)  # grades weigh alike
    first = np.linspace(-1, 1, top) if top > 1 else np.zeros(1)
    state = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.diff(first))])
    m = v = np.zeros_like(state)

    def thresholds(state: np.ndarray) -> np.ndarray:
        tail = state[x.shape[1] :]
        return np.cumsum(np.concatenate([tail[:1], np.exp(tail[1:])]))

    for step in range(1, STEPS + 1):
        w, t = state[: x.shape[1]], thresholds(state)
        margin = x @ w.astype(np.float32)
        p = 1 / (1 + np.exp(np.clip(t - margin[:, None], -50, 50)))
        # Likelihood of a grade: the difference of two neighbouring exceedance probabilities.
        upper = np.concatenate([np.ones((len(x), 1)), p], 1)[np.arange(len(x)), grades]
        lower = np.concatenate([p, np.zeros((len(x), 1))], 1)[np.arange(len(x)), grades]
        slope = p * (1 - p) / np.maximum(upper - lower, 1e-9)[:, None]
        at_low = np.arange(top) == grades[:, None]
        at_up = np.arange(top) == grades[:, None] - 1
        by_threshold = (slope * at_low - slope * at_up) * each[:, None] / len(x)  # of the log-likelihood
        to_t = by_threshold.sum(0)
        to_w = -(x.T @ by_threshold.sum(1).astype(np.float32)) - PENALTY * w
        after = np.cumsum(to_t[::-1])[::-1]  # a gap moves every later threshold
        to_state = np.concatenate([to_w, after[:1], after[1:] * np.exp(state[x.shape[1] + 1 :])])
        m, v = 0.9 * m + 0.1 * to_state, 0.999 * v + 0.001 * to_state**2
        state = state + RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return state[: x.shape[1]], thresholds(state)


def score_severity(docs: DataFrame, model: SeverityModel, keep: list[str]) -> DataFrame:
    """Columns ``keep``, ``severity`` (expected grade) and ``grade`` (the median one).  Null text has no words."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))  # 4 MB

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        model = SeverityModel(*shared.value)
        p = model.exceed(model.margins(batch.column("_text")))
        return [pa.array(p.sum(1)), pa.array((p >= 0.5).sum(1))]

    fields = [T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType())]
    return tokens.mapped(docs.withColumn("_text", F.col("text")), keep, fields, ["_text"], score)


def _grades(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, severity, grade and toxic (a grade above 0) for every document.

    ``labels`` (doc_id, toxic) grades some of them, from 0; more than two grades may be given.
    """
    scored = score_severity(docs, fit_severity(docs, _grades(labels)), ["doc_id"])
    return scored.withColumn("toxic", F.col("grade") > 0)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of grade 0, unchanged."""
    model = fit_severity(docs, _grades(labels))
    rows = docs.select(F.struct("*").alias("_doc"), "text")
    return score_severity(rows, model, ["_doc"]).filter("grade = 0").select("_doc.*")
