"""Catalogue and stock: prices, availability, sorting, paging and warehouse load.

Stock is aggregated per variant, then per product, then joined to the small
dimension rows, so shuffles carry one row per key instead of one per lot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.functions.columns import is_live
from coolcrew.functions.prices import order_total, price_free_install, price_with_install
from coolcrew.functions.ranking import page_of, with_position
from coolcrew.operators.details import sellable_by_variant


def variant_prices(t) -> DataFrame:
    """Price without and with installation of every variant, in exact cents."""
    return t.product_variant.select(
        "var_id", price_free_install().alias("price_free_install"), price_with_install().alias("price_with_install")
    )


VARIANT_PRICES_SQL = """
SELECT var_id,
  CAST(round(var_srp_price * (1 - var_discount_free_install_pct / 100), 2) AS DECIMAL(10,2)),
  CAST(round(var_srp_price * (1 - var_discount_with_install_pct / 100) + var_installation_fee, 2) AS DECIMAL(10,2))
FROM product_variant
"""


def price_bookings(t) -> DataFrame:
    """Every order repriced from its variant for its price type, with the order total."""
    prices = variant_prices(t).withColumnRenamed("var_id", "pb_variant_id")
    unit = F.coalesce(
        F.when(F.col("pb_price_type") == "free_install", F.col("price_free_install")).when(
            F.col("pb_price_type") == "with_install", F.col("price_with_install")
        ),
        F.lit(0).cast("decimal(10,2)"),
    ).cast("decimal(10,2)")
    return (
        t.product_booking.join(prices, "pb_variant_id", "left")
        .withColumn("unit_price", unit)
        .withColumn("total_amount", order_total(F.col("pb_quantity"), F.col("unit_price")))
    )


PRICE_BOOKINGS_SQL = """
WITH vp AS (SELECT var_id,
  round(var_srp_price * (1 - var_discount_free_install_pct / 100), 2) AS pf,
  round(var_srp_price * (1 - var_discount_with_install_pct / 100) + var_installation_fee, 2) AS pw FROM product_variant),
u AS (SELECT pb_id, pb_quantity, CAST(COALESCE(CASE pb_price_type WHEN 'free_install' THEN pf WHEN 'with_install' THEN pw END, 0) AS DECIMAL(10,2)) AS unit_price
      FROM product_booking pb LEFT JOIN vp ON vp.var_id = pb.pb_variant_id)
SELECT pb_id, unit_price, CASE WHEN pb_quantity * unit_price <= 99999999.99 THEN CAST(pb_quantity * unit_price AS DECIMAL(10,2)) END FROM u
"""


def _live_variants(t) -> DataFrame:
    products = t.product.filter(is_live("prod_deleted_at")).select("prod_id")
    return t.product_variant.filter(is_live("var_deleted_at")).join(products, "prod_id", "left_semi")


def catalog_availability(t) -> DataFrame:
    """Sellable stock per live variant of a live product, and per product totals."""
    per_variant = _live_variants(t).select("prod_id", "var_id").join(sellable_by_variant(t), "var_id", "left").select(
        "prod_id", "var_id", F.coalesce("sellable", F.lit(0)).cast("bigint").alias("sellable")
    )
    per_product = Window.partitionBy("prod_id")
    return per_variant.select(
        "prod_id", "var_id", "sellable",
        F.sum("sellable").over(per_product).cast("bigint").alias("inventory_count"),
        F.max(F.col("sellable") > 0).over(per_product).alias("has_inventory"),
    )


CATALOG_AVAILABILITY_SQL = """
WITH s AS (SELECT i.var_id, SUM(i.quantity) AS q FROM inventory i
           WHERE i.inve_deleted_at IS NULL AND i.inve_type = 'Regular' AND i.quantity > 0
             AND EXISTS (SELECT 1 FROM warehouse w WHERE w.whouse_id = i.whouse_id) GROUP BY i.var_id),
v AS (SELECT v.prod_id, v.var_id, COALESCE(s.q, 0) AS sellable FROM product_variant v
      JOIN product p ON p.prod_id = v.prod_id AND p.prod_deleted_at IS NULL
      LEFT JOIN s ON s.var_id = v.var_id WHERE v.var_deleted_at IS NULL)
SELECT prod_id, var_id, sellable, SUM(sellable) OVER (PARTITION BY prod_id), bool_or(sellable > 0) OVER (PARTITION BY prod_id) FROM v
"""


def product_price_range(t) -> DataFrame:
    """Lowest and highest list price over each live product's live variants."""
    ranges = t.product_variant.filter(is_live("var_deleted_at")).groupBy("prod_id").agg(
        F.min("var_srp_price").alias("lowest_price"), F.max("var_srp_price").alias("highest_price")
    )
    return t.product.filter(is_live("prod_deleted_at")).select("prod_id").join(ranges, "prod_id", "left")


PRODUCT_PRICE_RANGE_SQL = """
SELECT p.prod_id, min(v.var_srp_price), max(v.var_srp_price) FROM product p
LEFT JOIN product_variant v ON v.prod_id = p.prod_id AND v.var_deleted_at IS NULL
WHERE p.prod_deleted_at IS NULL GROUP BY p.prod_id
"""


def catalog_rows(t) -> DataFrame:
    """Per live product: name, description, price range, first-variant price and sellable units."""
    live_variants = t.product_variant.filter(is_live("var_deleted_at"))
    stock = live_variants.select("prod_id", "var_id").join(sellable_by_variant(t), "var_id")
    per_product = (
        live_variants.select("prod_id", "var_id", "var_srp_price", F.lit(None).cast("bigint").alias("sellable"))
        .unionByName(stock.select("prod_id", "var_id", F.lit(None).cast("decimal(10,2)").alias("var_srp_price"), "sellable"))
        .groupBy("prod_id")
        .agg(
            F.min("var_srp_price").alias("lowest_price"),
            F.max("var_srp_price").alias("highest_price"),
            F.min_by("var_srp_price", F.when(F.col("var_srp_price").isNotNull(), F.col("var_id"))).alias("first_price"),
            F.sum("sellable").alias("units"),
        )
    )
    return (
        t.product.filter(is_live("prod_deleted_at"))
        .select("prod_id", "prod_name", "prod_description")
        .join(per_product, "prod_id", "left")
        .withColumn("inventory_count", F.coalesce("units", F.lit(0)).cast("bigint"))
        .withColumn("sort_price", F.coalesce("first_price", F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)"))
        .drop("units", "first_price")
    )


def _availability(availability: str | None) -> Column:
    if availability == "Available":
        return F.col("inventory_count") > 0
    if availability == "Out of Stock":
        return F.col("inventory_count") <= 0
    return F.lit(True)


def _price_overlap(min_price, max_price) -> Column:
    cond = F.col("lowest_price").isNotNull()
    if max_price is not None:
        cond = cond & (F.col("lowest_price") <= F.lit(max_price))
    if min_price is not None:
        cond = cond & (F.col("highest_price") >= F.lit(min_price))
    return cond


def filter_catalog(t, min_price=20000, max_price=40000, availability="Available", term="inverter") -> DataFrame:
    """Products whose price range overlaps the request, by availability and search term."""
    rows = catalog_rows(t).filter(_price_overlap(min_price, max_price) & _availability(availability))
    if term is not None and term.strip():
        needle = F.lower(F.lit(term.strip()))
        rows = rows.filter(
            F.coalesce(F.lower("prod_name").contains(needle), F.lit(False))
            | F.coalesce(F.lower("prod_description").contains(needle), F.lit(False))
        )
    return rows.select("prod_id", "prod_name", "lowest_price", "highest_price", "inventory_count")


FILTER_CATALOG_SQL = """
WITH s AS (SELECT i.var_id, SUM(i.quantity) AS q FROM inventory i
           WHERE i.inve_deleted_at IS NULL AND i.inve_type = 'Regular' AND i.quantity > 0
             AND EXISTS (SELECT 1 FROM warehouse w WHERE w.whouse_id = i.whouse_id) GROUP BY i.var_id),
c AS (SELECT p.prod_id, p.prod_name, p.prod_description, min(v.var_srp_price) AS lo, max(v.var_srp_price) AS hi,
             COALESCE(SUM(s.q), 0) AS inv
      FROM product p JOIN product_variant v ON v.prod_id = p.prod_id AND v.var_deleted_at IS NULL
      LEFT JOIN s ON s.var_id = v.var_id WHERE p.prod_deleted_at IS NULL GROUP BY 1, 2, 3)
SELECT prod_id, prod_name, lo, hi, inv FROM c WHERE lo <= 40000 AND hi >= 20000 AND inv > 0
  AND (contains(lower(prod_name), 'inverter') OR COALESCE(contains(lower(prod_description), 'inverter'), false))
"""


def catalog_order(by: str) -> list[Column]:
    if by == "price-low":
        return [F.asc("sort_price"), F.asc("prod_id")]
    if by == "price-high":
        return [F.desc("sort_price"), F.asc("prod_id")]
    if by == "name-asc":
        return [F.asc("prod_name"), F.asc("prod_id")]
    return [F.asc("prod_id")]


def sort_catalog(t, by: str = "price-low") -> DataFrame:
    """Live products ordered by first-variant price, name or id, with positions."""
    rows = catalog_rows(t).select("prod_id", "prod_name", "sort_price")
    return with_position(rows, catalog_order(by)).select("prod_id", "sort_price", "position")


SORT_CATALOG_SQL = """
SELECT prod_id, sp, row_number() OVER (ORDER BY sp, prod_id) FROM (
  SELECT p.prod_id, COALESCE((SELECT v.var_srp_price FROM product_variant v WHERE v.prod_id = p.prod_id
     AND v.var_deleted_at IS NULL ORDER BY v.var_id LIMIT 1), 0) AS sp
  FROM product p WHERE p.prod_deleted_at IS NULL)
"""


def catalog_page(t, min_price=0, max_price=60000, availability="Available", page: int = 2, size: int = 12) -> DataFrame:
    """One page of the customer catalogue: price overlap, availability, first-variant price order."""
    rows = catalog_rows(t).filter(_price_overlap(min_price, max_price) & _availability(availability))
    return page_of(rows, catalog_order("price-low"), page, size).select(
        "prod_id", "position", "sort_price", "lowest_price", "highest_price", "inventory_count"
    )


CATALOG_PAGE_SQL = """
WITH s AS (SELECT i.var_id, SUM(i.quantity) AS q FROM inventory i
           WHERE i.inve_deleted_at IS NULL AND i.inve_type = 'Regular' AND i.quantity > 0
             AND EXISTS (SELECT 1 FROM warehouse w WHERE w.whouse_id = i.whouse_id) GROUP BY i.var_id),
c AS (SELECT p.prod_id, min(v.var_srp_price) AS lo, max(v.var_srp_price) AS hi, COALESCE(SUM(s.q), 0) AS inv,
             arg_min(v.var_srp_price, v.var_id) AS sp
      FROM product p JOIN product_variant v ON v.prod_id = p.prod_id AND v.var_deleted_at IS NULL
      LEFT JOIN s ON s.var_id = v.var_id WHERE p.prod_deleted_at IS NULL GROUP BY 1),
r AS (SELECT prod_id, row_number() OVER (ORDER BY sp, prod_id) AS position, sp, lo, hi, inv FROM c
      WHERE lo <= 60000 AND hi >= 0 AND inv > 0)
SELECT * FROM r WHERE position BETWEEN 13 AND 24
"""


def _warehouse_load(t) -> DataFrame:
    """whouse_id, units and distinct variants over live lots."""
    return t.inventory.filter(is_live("inve_deleted_at")).groupBy("whouse_id").agg(
        F.sum("quantity").alias("units"), F.count_distinct("var_id").alias("variants")
    )


def _live_warehouses_with_load(t) -> DataFrame:
    return (
        t.warehouse.filter(is_live("whouse_deleted_at"))
        .join(_warehouse_load(t), "whouse_id", "left")
        .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
        .withColumn("variants", F.coalesce("variants", F.lit(0)).cast("bigint"))
    )


def warehouse_stock(t) -> DataFrame:
    """Units and distinct variants per live warehouse, empty ones included."""
    return (
        _live_warehouses_with_load(t)
        .select("whouse_id", "whouse_name", "units", "variants")
        .orderBy(F.asc_nulls_last("whouse_name"), "whouse_id")
    )


WAREHOUSE_STOCK_SQL = """
SELECT w.whouse_id, w.whouse_name, COALESCE(SUM(i.quantity), 0), count(DISTINCT i.var_id)
FROM warehouse w LEFT JOIN inventory i ON i.whouse_id = w.whouse_id AND i.inve_deleted_at IS NULL
WHERE w.whouse_deleted_at IS NULL GROUP BY 1, 2
"""


def warehouse_utilization(t) -> DataFrame:
    """Percentage of capacity used, free space and a traffic-light band per live warehouse."""
    cap = F.col("whouse_storage_capacity")
    pct = F.round(F.col("units").cast("decimal(20,0)") * F.lit(100) / cap.cast("decimal(10,0)"), 2)
    util = F.when(cap > 0, pct).otherwise(F.lit(0)).cast("decimal(12,2)")
    return _live_warehouses_with_load(t).select(
        "whouse_id",
        cap.alias("capacity"),
        "units",
        util.alias("utilization"),
        F.when(cap > 0, cap.cast("bigint") - F.col("units")).alias("free_space"),
        F.when(util >= 90, "danger").when(util >= 70, "warning").otherwise("success").alias("band"),
    )


WAREHOUSE_UTILIZATION_SQL = """
WITH l AS (SELECT w.whouse_id, w.whouse_storage_capacity AS cap, COALESCE(SUM(i.quantity), 0) AS units
           FROM warehouse w LEFT JOIN inventory i ON i.whouse_id = w.whouse_id AND i.inve_deleted_at IS NULL
           WHERE w.whouse_deleted_at IS NULL GROUP BY 1, 2),
u AS (SELECT *, CASE WHEN cap > 0 THEN round(CAST(units AS DECIMAL(20,0)) * 100 / cap, 2) ELSE 0 END AS util FROM l)
SELECT whouse_id, cap, units, CAST(util AS DECIMAL(12,2)), CASE WHEN cap > 0 THEN cap - units END,
       CASE WHEN util >= 90 THEN 'danger' WHEN util >= 70 THEN 'warning' ELSE 'success' END FROM u
"""


def warehouses_with_space(t) -> DataFrame:
    """Live warehouses with a set capacity and free room, roomiest first."""
    cap = F.col("whouse_storage_capacity")
    return (
        _live_warehouses_with_load(t)
        .filter(cap > 0)
        .select("whouse_id", cap.alias("capacity"), "units", (cap.cast("bigint") - F.col("units")).alias("available_space"))
        .filter(F.col("available_space") > 0)
        .orderBy(F.desc("available_space"), "whouse_id")
    )


WAREHOUSES_WITH_SPACE_SQL = """
SELECT * FROM (SELECT w.whouse_id, w.whouse_storage_capacity AS capacity, COALESCE(SUM(i.quantity), 0) AS units,
       w.whouse_storage_capacity - COALESCE(SUM(i.quantity), 0) AS available_space
FROM warehouse w LEFT JOIN inventory i ON i.whouse_id = w.whouse_id AND i.inve_deleted_at IS NULL
WHERE w.whouse_deleted_at IS NULL AND w.whouse_storage_capacity > 0 GROUP BY 1, 2) WHERE available_space > 0
"""


def inventory_summary(t) -> DataFrame:
    """One row: live products, live warehouses, units in live lots, low-stock lots."""
    live_wh = t.warehouse.filter(is_live("whouse_deleted_at"))
    lots = t.inventory.filter(is_live("inve_deleted_at"))
    low = lots.join(
        live_wh.filter(F.col("whouse_restock_threshold") > 0).select("whouse_id", "whouse_restock_threshold"), "whouse_id"
    ).filter(F.col("quantity") <= F.col("whouse_restock_threshold"))
    parts = [
        t.product.filter(is_live("prod_deleted_at")).select(F.lit(1).alias("p"), F.lit(0).alias("w"), F.lit(None).cast("bigint").alias("q"), F.lit(None).cast("bigint").alias("low")),
        live_wh.select(F.lit(0).alias("p"), F.lit(1).alias("w"), F.lit(None).cast("bigint").alias("q"), F.lit(None).cast("bigint").alias("low")),
        lots.select(F.lit(0).alias("p"), F.lit(0).alias("w"), F.col("quantity").cast("bigint").alias("q"), F.lit(None).cast("bigint").alias("low")),
        low.select(F.lit(0).alias("p"), F.lit(0).alias("w"), F.lit(None).cast("bigint").alias("q"), F.col("inve_id").alias("low")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("warehouses"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("low").cast("bigint").alias("low_stock_lots"),
    )


INVENTORY_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM product WHERE prod_deleted_at IS NULL),
       (SELECT count(*) FROM warehouse WHERE whouse_deleted_at IS NULL),
       (SELECT COALESCE(SUM(quantity), 0) FROM inventory WHERE inve_deleted_at IS NULL),
       (SELECT count(DISTINCT i.inve_id) FROM inventory i JOIN warehouse w ON w.whouse_id = i.whouse_id
        WHERE i.inve_deleted_at IS NULL AND w.whouse_deleted_at IS NULL AND w.whouse_restock_threshold > 0
          AND i.quantity <= w.whouse_restock_threshold)
"""
