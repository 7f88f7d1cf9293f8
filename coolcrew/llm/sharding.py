"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree starts with all documents and ends in leaves of about the wanted bytes, or in a given number of
leaves.  Each node is cut once, along the widest of its dimensions, at the weighted median (for an odd number of leaves, the
matching quantile) of the documents' bytes.  All nodes of a level are cut together.  The medians are
found in the distributed table: bytes are summed by the leading digits of the coordinate, only the
digit range in which the cut falls is looked at again, and a running sum over the few rows left
there ends the search.  Only the cuts, fewer than the shards, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.functions.ranking import with_position
from coolcrew.session import checkpointed

OVERHEAD_BYTES = 8
TARGET_BYTES = 128 << 20
DIGITS = 3  # hexadecimal digits by which one pass narrows a cut
FEW_ROWS = 10_000
ROW_DIGITS = 16  # the end of a coordinate, which tells equal texts apart
AFTER = "g"  # follows all hexadecimal digits
WHOLE = 0.02  # equal texts stay together up to this share of a shard


def text_metadata(docs: DataFrame) -> DataFrame:
    """One narrow row per document: size, CRC-32 and the coordinates of the tree.

    A coordinate is a string of hexadecimal digits: the dimension's value (the logarithm of the
    size, or the text's hash), then the text's hash, then the row's own number.  Equal texts are thus neighbours in every dimension, and no two rows
    tie.  Null text counts as empty.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    size = F.length(text).cast("long")

    def digits(value: Column, n: int) -> Column:
        return F.lpad(F.hex(value), n, "0")

    rows = docs.select(F.col("doc_id"), (size + OVERHEAD_BYTES).alias("size"), F.crc32(text).alias("text_crc32"))
    content = F.concat(digits(F.col("text_crc32"), 8), digits(F.monotonically_increasing_id(), ROW_DIGITS))
    magnitude = F.floor(F.log2(F.col("size").cast("double")) * (1 << 26))
    return rows.select("*", F.concat(digits(magnitude, 8), content).alias("by_size"), content.alias("by_content"))


DIMENSIONS = ("by_size", "by_content")


def _by_node(values: dict[int, object]) -> Column:
    """The value of a row's node; null for other nodes."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("node")]


def _coordinate(dimension: dict[int, str]) -> Column:
    """A row's coordinate in the dimension that its node is cut along."""
    which = _by_node(dimension)
    return F.coalesce(*[F.when(which == d, F.col(d)) for d in DIMENSIONS])


def _widest(rows: DataFrame) -> tuple[dict[int, str], dict[int, int]]:
    """Each node's widest dimension, relative to that dimension's range over all rows, and its bytes."""
    value = {d: F.conv(F.substring(d, 1, 8), 16, 10).cast("double") for d in DIMENSIONS}
    ends = [f(value[d]).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("low", F.min), ("high", F.max))]
    found = rows.groupBy("node").agg(F.sum("size").alias("size"), *ends).collect()
    whole = {d: max(r[f"high_{d}"] for r in found) - min(r[f"low_{d}"] for r in found) or 1.0 for d in DIMENSIONS if found}
    wide = {r.node: max(DIMENSIONS, key=lambda d: (r[f"high_{d}"] - r[f"low_{d}"]) / whole[d]) for r in found}
    return wide, {r.node: r.size for r in found}


def _cuts(rows: DataFrame, want: dict[int, float], most_bytes: float) -> dict[int, str]:
    """The coordinate, by node, below which the rows hold the wanted bytes.  ``rows``: node, key, size.

    A group of equal texts is cut only if it holds more than ``most_bytes``.
    """
    prefix, before = dict.fromkeys(want, ""), dict.fromkeys(want, 0)

    def crossing(parts: DataFrame) -> list:
        """The first part of each node with which the running sum reaches the wanted bytes."""
        through = F.sum("size").over(Window.partitionBy("node").orderBy("key"))
        goal = _by_node({n: float(want[n] - before[n]) for n in want})
        reached = parts.withColumn("through", through).filter(F.col("through") >= goal)
        return reached.groupBy("node").agg(F.min_by(F.struct("key", "size", "through", "n"), "key").alias("at")).collect()

    def inside() -> DataFrame:
        return rows.filter(F.startswith("key", _by_node(prefix)))

    n_digits, most = 0, FEW_ROWS + 1
    while most > FEW_ROWS:
        n_digits += DIGITS
        found = crossing(inside().groupBy("node", F.substring("key", 1, n_digits).alias("key")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
        most = max(r["at"].n for r in found)
        for r in found:
            prefix[r.node] = r["at"].key
            before[r.node] += r["at"].through - r["at"].size
    def cut(at, node: int) -> str:
        """A key that sends the row or group at the median to the side that it unbalances less."""
        over = before[node] + at.through - want[node]
        return at.key + (AFTER if over <= at.size / 2 else "")

    text = F.expr(f"left(key, length(key) - {ROW_DIGITS})")
    groups = crossing(inside().groupBy("node", text.alias("key")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    whole = {r.node: cut(r["at"], r.node) for r in groups if r["at"].size <= most_bytes and len(prefix[r.node]) <= len(r["at"].key)}
    if len(whole) == len(want):
        return whole
    return {r.node: cut(r["at"], r.node) for r in crossing(inside().withColumn("n", F.lit(1)))} | whole


def kd_shards(rows: DataFrame, shards: int | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) to rows of :func:`text_metadata`, sizes near equal.

    Without a number of shards, there are as many as it takes for none to exceed ``target_bytes`` on average.
    A node is named by its first shard.  Every row gets a shard, also when there are fewer rows than
    shards; some shards then stay empty.
    """
    rows = checkpointed(rows.withColumn("node", F.lit(0)))
    if shards is None:
        shards = max(1, math.ceil((rows.agg(F.sum("size").alias("size")).first()["size"] or 0) / target_bytes))
    width = {0: shards}
    while max(width.values()) > 1:
        wide, size = _widest(rows)
        halves = {n: k // 2 for n, k in width.items() if k > 1}
        open_nodes = [n for n in halves if n in wide]
        width = {n + h: w for n, k in width.items() for h, w in ((0, k // 2 or 1), (k // 2, k - k // 2))}
        if not open_nodes:
            continue
        key = _coordinate({n: wide[n] for n in open_nodes})
        keyed = rows.select("node", "size", key.alias("key")).filter("key IS NOT NULL")
        wanted = {n: size[n] * halves[n] / (width[n] + width[n + halves[n]]) for n in open_nodes}
        cuts = _cuts(keyed, wanted, WHOLE * sum(size.values()) / shards)
        right = key >= _by_node(cuts)
        step = F.when(right, _by_node({n: halves[n] for n in open_nodes})).otherwise(0)
        rows = checkpointed(rows.withColumn("node", F.col("node") + step))
    return rows.withColumnRenamed("node", "shard")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near-equal UTF-8 bytes, or to shards of about ``target_bytes``.

    Returns doc_id, size (bytes of the text plus 8), text_crc32, law, shard, slot (gapless from 0
    within a shard) and grown_shard (always null: shards aren't bound to keys).  Equal texts share a
    shard, unless they hold over a fiftieth of one and a cut falls between them.  Null doc_ids and texts and repeated rows are kept.
    """
    placed = kd_shards(text_metadata(docs), shards, target_bytes).select("doc_id", "size", "text_crc32", "shard", "by_size")
    return with_position(placed, [F.asc("by_size")], "slot", groups=["shard"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("slot") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The documents with a ``shard`` column (one of that name is replaced), for a write with ``partitionBy("shard")``.

    The assignment is found on narrow metadata and joined back by doc_id and text hash, so texts are
    moved once.  Rows that repeat both share the shard of the first of them.
    """
    found = shard_documents(docs, shards, target_bytes).groupBy("doc_id", "text_crc32").agg(F.min("shard").alias("shard"))
    rows = docs.drop("shard")
    crc = F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))
    rows = rows.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), crc.alias("_crc"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_crc") == F.col("text_crc32"))
    return rows.join(found, same).select("_doc.*", "shard")
