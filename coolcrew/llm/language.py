"""Language of a text by a string kernel over the n-grams that it holds.

The blended-spectrum presence kernel of two texts is the number of byte n-grams (of one to three
bytes, hashed) that both hold, divided by the geometric mean of their own numbers.  Nystroem features
from landmark texts stand for the kernel, and one ridge regression per language separates it from
the rest.  As the kernel is an inner product, landmarks and regressions fold into one matrix of
n-grams by languages, so documents are scored by batched matrix products over their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.llm import tokens

BITS = 14
LONGEST = 3
PER_LANGUAGE = 1_000
LANDMARKS = 64  # per language
RIDGE = 1e-2
TEXTS_AT_ONCE = 256
UNKNOWN = "und"


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """0/1 matrix of texts by hashed byte n-grams."""
    n = len(bounds) - 1
    out = np.zeros(n << BITS, np.uint8)
    row = np.repeat(np.arange(n, dtype=np.int64) << BITS, np.diff(bounds))
    value = np.zeros(len(data), np.uint32)
    for size in range(1, LONGEST + 1):
        value = value[: len(data) - size + 1] * np.uint32(257) + data[size - 1 :] + np.uint32(1)
        bucket = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        whole = row[: len(value)] == row[size - 1 :]
        out[(row[: len(value)] + bucket)[whole]] = 1
        if len(data) <= size:
            break
    return out.reshape(n, 1 << BITS)


def _slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts bounded in bytes and in number, as each text takes a whole row of n-grams."""
    for at in range(0, len(column), TEXTS_AT_ONCE):
        yield from tokens.text_slices(column.slice(at, TEXTS_AT_ONCE))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, matrix of n-grams by languages, and offsets.

    ``labelled``: doc_id, text, lang, a stored table or a selection of its rows.  The rows of a language fall
    into ``per_language`` slots by a hash of their doc_id and place, and one row of each slot is used; rows
    without a text, language or doc_id aren't.
    """
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL").withColumn("_row", F.monotonically_increasing_id())
    mark = F.xxhash64("doc_id", "_row")
    picked = usable.groupBy("lang", F.pmod(mark, F.lit(per_language))).agg(F.min_by("_row", mark).alias("_row"))
    # Bounded by per_language rows for each language.
    sample = usable.select("doc_id", "text", "_row").join(F.broadcast(picked.select("lang", "_row")), "_row")

    def bits(batch: pa.RecordBatch) -> list[pa.Array]:
        packed = [row.tobytes() for _, data, bounds in _slices(batch.column("text"))
                  for row in np.packbits(presence(data, bounds), axis=1)]
        return [pa.array(packed, pa.binary())]

    rows = tokens.mapped(sample, ["doc_id", "lang"], [T.StructField("grams", T.BinaryType())], ["text"], bits)
    found = rows.toPandas().sort_values(["doc_id", "lang"])
    languages = sorted(found.lang.unique())
    if not languages:
        return [], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32)
    packed = np.frombuffer(b"".join(found.grams), np.uint8).reshape(len(found), -1)
    marks = _unit(np.unpackbits(packed[found.groupby("lang").cumcount().to_numpy() < LANDMARKS], axis=1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values[-1]
    root = marks.T @ (vectors[:, used] / np.sqrt(values[used]))  # texts times this are Nystroem features
    # A few rows at a time, as unpacked rows are 32 times larger.
    features = np.concatenate([_unit(np.unpackbits(packed[at : at + 256], axis=1)) @ root for at in range(0, len(packed), 256)])
    center = features.mean(0)
    features = features - center
    goal = np.where(found.lang.to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    square = features.T @ features + RIDGE * len(features) / len(features.T) * np.eye(features.shape[1])
    weights = np.linalg.solve(square, features.T @ (goal - goal.mean(0)))
    return languages, (root @ weights).astype(np.float32), (goal.mean(0) - center @ weights).astype(np.float32)


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], keep: list[str]) -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score`` (0 to 1) from whole texts.

    A null text and one without a letter have the language "und" and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, F.col("text").alias("_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        languages, weights, offsets = shared.value
        names, scores = [], [np.zeros(0)]
        for _, data, bounds in _slices(batch.column("_text")) if languages else ():
            margins = _unit(presence(data, bounds)) @ weights + offsets
            best = margins.argmax(1)
            names += [languages[k] for k in best]
            scores.append(np.clip((margins[np.arange(len(best)), best] + 1) / 2, 0, 1))
        if not languages:
            names, scores = [UNKNOWN] * len(batch), [np.zeros(len(batch))]
        letters = batch.column("_letters").to_numpy(zero_copy_only=False)
        named = [name if ok else UNKNOWN for name, ok in zip(names, letters, strict=True)]
        return [pa.array(named, pa.string()), pa.array(np.where(letters, np.concatenate(scores), 0.0))]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return tokens.mapped(rows, keep, fields, ["_text", "_letters"], predict)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, which the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every document, learned from the other documents' lang."""
    model = fit_languages(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    return predict_languages(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
