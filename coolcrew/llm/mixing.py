"""A training mix in which each source takes a wanted share of the words.

Systematic sampling: every document expects ``target / source words`` copies.  Expected copies are
summed along the source's documents, one random offset per source is added, and a document is
emitted once for each whole number that its part of the sum crosses.  Documents are summed in order
of size, so the words taken come near the target as well, not only the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.functions.ranking import with_position

WORDS = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words wanted from each source: source, source_size, target.

    ``sizes`` has one row per source.  Sources, in code-point order with null last, take ``weights``
    in turn and share all words by weight.  No target exceeds ``most`` times its source; the excess is
    shared again among the others.  That is the level L at which ``min(most * size, L * weight)``
    adds up to all words, found by running sums over sources in the order in which they fill up.
    """
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    rows = rows.withColumn("fills_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    rows = rows.withColumn("turn", F.row_number().over(order))
    first = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("turn", "level"))).over(everything)
    return rows.select("source", "source_size", F.least("cap", first["level"] * F.col("weight")).alias("target"))


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")


def _sampled(rows: DataFrame, seed: int) -> DataFrame:
    """Add source_size, target and copies to rows with source, size and a distinct ``row_key``."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = source_targets(sizes).withColumnRenamed("source", "_source")
    ranked = with_position(rows, [F.asc("size"), F.asc("row_key")], "place", groups=["source"])
    ranked = ranked.join(wanted, ranked.source.eqNullSafe(wanted._source)).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 30)) / float(1 << 30)

    def crossed(place: Column) -> Column:
        return F.floor(place * rate + offset)

    copies = crossed(F.col("place")) - crossed(F.col("place") - 1)
    # The sum's last digits may round a document of the full rate up.
    return ranked.withColumn("copies", F.least(copies, F.lit(MOST_COPIES)).cast("long"))


def mix_report(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """What the mix takes from every document: doc_id, size, source_size, target, taken (words).

    Null text has no words.  Reruns give the same result; rows that repeat a doc_id and a text are
    documents of their own.
    """
    rows = docs.select("doc_id", "source", _words().alias("size"), F.xxhash64("doc_id", "text").alias("row_key"))
    return _sampled(rows, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    Copies are decided on narrow rows and joined back, so a text moves once.  Rows that repeat a
    doc_id, source and text share their copies evenly; a remainder is dealt out at random.
    """
    key = F.xxhash64("doc_id", "text")
    taken = _sampled(docs.select("source", _words().alias("size"), key.alias("row_key")), seed)
    taken = taken.groupBy("row_key", "source").agg(F.avg("copies").alias("_each")).filter("_each > 0")
    rows = docs.select(F.struct("*").alias("_doc"), key.alias("_key"), F.col("source").alias("_from"))
    joined = rows.join(taken, (F.col("_key") == F.col("row_key")) & F.col("_from").eqNullSafe(F.col("source")))
    times = F.floor(F.col("_each") + F.rand(seed)).cast("int")
    return joined.select("_doc", F.explode(F.array_repeat(F.lit(0), times))).select("_doc.*")
