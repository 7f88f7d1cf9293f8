"""Listing positions and pages without funnelling rows through one task.

``Window.orderBy(...)`` with no partition key moves every row to a single
partition.  :func:`with_position` instead range-sorts the data in parallel,
stores the sorted rows with the partition that each landed in, and adds the
number of rows in earlier partitions to each row's place in its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.session import checkpointed


def with_position(df: DataFrame, order: list[Column], name: str = "position", groups: list[str] | None = None) -> DataFrame:
    """Add the 1-based place of each row in ``order``, over all rows or within ``groups``.

    ``order`` should be a total order; rows that tie get places of their own in any order.
    The sorted rows are checkpointed before they are counted: a second
    evaluation could sample other range bounds and so number other partitions.
    A group may hold any share of the rows, as its rows spread over partitions.
    """
    groups = groups or []
    placed = checkpointed(
        df.orderBy(*groups, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = placed.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_at"), *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_pid") == F.col("_at")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_group{i}"))
    return (
        placed.join(offsets, same)
        .withColumn(name, F.col("_mid") + F.col("_shift") + F.lit(1))
        .drop("_pid", "_mid", "_at", "_shift", *[f"_group{i}" for i in range(len(groups))])
    )


def top_positions(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of ``order`` with their positions (n is bounded)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def page_of(df: DataFrame, order: list[Column], page: int, size: int, name: str = "position") -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of ``order`` with their positions.

    Only the page's own rows are numbered, so any depth takes the same path.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    skipped = (page - 1) * size
    rows = df.orderBy(*order).offset(skipped).limit(size)
    place = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.withColumn(name, place + F.lit(skipped))
