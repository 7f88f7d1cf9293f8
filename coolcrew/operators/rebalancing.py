"""Moving surplus stock to where it is short, before anything new is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.functions.columns import is_live
from coolcrew.functions.scan import sum_before
from coolcrew.operators.stock import warehouse_limits, warehouse_loads
from coolcrew.session import checkpointed


def _balances(t) -> DataFrame:
    """var_id, whouse_id and ``over``, the units above the warehouse's restock threshold (negative: below)."""
    variants = t.product_variant.filter(is_live("var_deleted_at")).join(t.product.filter(is_live("prod_deleted_at")), "prod_id", "left_semi").select("var_id")
    houses = t.warehouse.filter(is_live("whouse_deleted_at")).select("whouse_id", F.coalesce("whouse_restock_threshold", F.lit(0)).alias("_threshold"))
    lots = t.inventory.filter(is_live("inve_deleted_at") & (F.col("inve_type") == "Regular")).join(variants, "var_id", "left_semi")
    held = lots.groupBy("var_id", "whouse_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("_units"))
    return held.join(houses, "whouse_id").select("var_id", "whouse_id", (F.col("_units") - F.col("_threshold")).alias("over"))


def rebalance_stock(t) -> DataFrame:
    """Transfers that lift low stock to the restock threshold from other warehouses' surplus.

    Needs of variants that have a surplus somewhere claim a warehouse's free room in order of var_id; the last
    one is cut to what is left.  A variant's claims are served in order of whouse_id, from its largest surplus
    first.  One row per variant and pair of warehouses: var_id, from_whouse_id, to_whouse_id and units.
    """
    balances = checkpointed(_balances(t))
    spare = balances.filter("over > 0")
    needs = balances.filter("over < 0").join(spare.select("var_id").distinct(), "var_id", "left_semi").withColumn("need", -F.col("over"))
    room = warehouse_limits(t).join(warehouse_loads(t), "whouse_id", "left").select(
        "whouse_id", F.when(F.col("capacity").isNotNull(), F.greatest(F.col("capacity") - F.coalesce("load", F.lit(0)), F.lit(0))).alias("room"))
    queued = sum_before(needs, ["whouse_id"], None, "var_id", "need").join(room, "whouse_id")
    left = F.greatest(F.col("room") - F.col("before"), F.lit(0))
    claims = queued.select("var_id", "whouse_id", F.when(F.col("room").isNull(), F.col("need")).otherwise(F.least("need", left)).alias("units")).filter("units > 0")

    # Claims and surpluses of a variant lie end to end on two lines.  Each stretch between two borders belongs to
    # one claim and one surplus, so no pair is tried that moves nothing.
    def line(rows: DataFrame, side: str, units: str, *order) -> DataFrame:
        queue = Window.partitionBy("var_id").orderBy(*order)
        return rows.select("var_id", (F.sum(units).over(queue) - F.col(units)).alias("start"), F.col("whouse_id").alias(side), F.col(units).alias(f"{side}_units"))

    borders = line(claims, "to", "units", "whouse_id").unionByName(line(spare, "from", "over", F.desc("over"), "whouse_id"), allowMissingColumns=True)
    ends = borders.groupBy("var_id").agg(F.least(F.coalesce(F.sum("to_units"), F.lit(0)), F.coalesce(F.sum("from_units"), F.lit(0))).alias("end"))
    borders = borders.groupBy("var_id", "start").agg(F.max("to").alias("to"), F.max("from").alias("from")).join(ends, "var_id").filter("start < end")
    along = Window.partitionBy("var_id").orderBy("start")
    stretch = F.coalesce(F.lead("start").over(along), F.col("end")) - F.col("start")
    return borders.select("var_id", F.last("from", ignorenulls=True).over(along).alias("from_whouse_id"),
                          F.last("to", ignorenulls=True).over(along).alias("to_whouse_id"), stretch.alias("units"))


REBALANCE_STOCK_SQL = """
WITH s AS (
  SELECT i.var_id AS v, i.whouse_id AS w, SUM(COALESCE(i.quantity, 0)) - COALESCE(any_value(h.whouse_restock_threshold), 0) AS over
  FROM inventory i JOIN warehouse h ON h.whouse_id = i.whouse_id AND h.whouse_deleted_at IS NULL
  JOIN product_variant pv ON pv.var_id = i.var_id AND pv.var_deleted_at IS NULL JOIN product p ON p.prod_id = pv.prod_id AND p.prod_deleted_at IS NULL
  WHERE i.inve_deleted_at IS NULL AND i.inve_type = 'Regular' GROUP BY 1, 2),
r AS (SELECT whouse_id AS w, CASE WHEN whouse_storage_capacity > 0 THEN greatest(whouse_storage_capacity - COALESCE((
        SELECT SUM(quantity) FROM inventory i WHERE i.whouse_id = h.whouse_id AND inve_deleted_at IS NULL), 0), 0) END AS room FROM warehouse h),
n AS (SELECT v, s.w, -over AS need, room, SUM(-over) OVER (PARTITION BY s.w ORDER BY v) + over AS before FROM s JOIN r ON r.w = s.w
      WHERE over < 0 AND v IN (SELECT v FROM s WHERE over > 0)),
c AS (SELECT v, w, CASE WHEN room IS NULL THEN need ELSE greatest(least(need, room - before), 0) END AS u FROM n),
cl AS (SELECT v, w, SUM(u) OVER (PARTITION BY v ORDER BY w) - u AS a, SUM(u) OVER (PARTITION BY v ORDER BY w) AS b FROM c WHERE u > 0),
su AS (SELECT v, w, SUM(over) OVER (PARTITION BY v ORDER BY over DESC, w) - over AS a, SUM(over) OVER (PARTITION BY v ORDER BY over DESC, w) AS b FROM s WHERE over > 0)
SELECT cl.v, su.w, cl.w, CAST(least(cl.b, su.b) - greatest(cl.a, su.a) AS BIGINT) FROM cl JOIN su ON su.v = cl.v AND least(cl.b, su.b) > greatest(cl.a, su.a)
"""
