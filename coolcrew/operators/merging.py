"""Merging records: customers with several accounts, products held twice, and another branch's stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.columns import as_datetime, is_live, ts
from coolcrew.session import checkpointed

AS_OF = "2026-01-01 00:00:00"


def duplicate_customers(t) -> DataFrame:
    """Live customer accounts to absorb, the account that stays, and the bookings that move.

    Emails are equal when they match after trimming spaces and lower-casing; the lowest id stays.
    """
    customers = t.user_account.filter(is_live("ua_deleted_at") & (F.col("ua_role_id") == 1)).select(
        "ua_id", F.lower(F.trim("ua_email")).alias("_email")).filter("_email <> ''")
    kept = customers.groupBy("_email").agg(F.min("ua_id").alias("kept_id"))
    absorbed = customers.join(kept, "_email").filter("ua_id <> kept_id").select("ua_id", "kept_id")
    service = t.service_booking.groupBy(F.col("sb_customer_id").alias("ua_id")).agg(F.count(F.lit(1)).alias("service_bookings"))
    orders = t.product_booking.groupBy(F.col("pb_customer_id").alias("ua_id")).agg(F.count(F.lit(1)).alias("product_orders"))
    return absorbed.join(service, "ua_id", "left").join(orders, "ua_id", "left").fillna(0, ["service_bookings", "product_orders"])


DUPLICATE_CUSTOMERS_SQL = """
WITH c AS (SELECT ua_id, min(ua_id) OVER (PARTITION BY lower(trim(ua_email))) AS kept FROM user_account
           WHERE ua_deleted_at IS NULL AND ua_role_id = 1 AND trim(ua_email) <> '')
SELECT ua_id, kept, (SELECT count(*) FROM service_booking WHERE sb_customer_id = ua_id),
       (SELECT count(*) FROM product_booking WHERE pb_customer_id = ua_id)
FROM c WHERE ua_id <> kept
"""


def absorb_customers(t, absorbed: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """Tables in which absorbed accounts (ua_id, kept_id) are soft-deleted and their bookings moved."""
    moves = absorbed.select(F.col("ua_id").alias("_from"), F.col("kept_id").alias("_to"))

    def moved(table: DataFrame, column: str) -> DataFrame:
        joined = table.join(moves, F.col(column) == F.col("_from"), "left")
        return joined.withColumn(column, F.coalesce("_to", column)).select(*table.columns)

    accounts = t.user_account.join(moves, F.col("ua_id") == F.col("_from"), "left").withColumn(
        "ua_deleted_at", F.when(F.col("_to").isNotNull(), ts(as_datetime(as_of))).otherwise(F.col("ua_deleted_at")))
    return {
        "user_account": accounts.select(*t.user_account.columns),
        "service_booking": moved(t.service_booking, "sb_customer_id"),
        "product_booking": moved(t.product_booking, "pb_customer_id"),
    }


def import_branch_stock(t, branch, as_of=AS_OF) -> dict[str, DataFrame]:
    """Append a branch's products, variants, warehouses and lots under fresh ids.

    ``branch`` is a bundle of the branch's tables.  All ids of a table move up by one distance, past
    every id in use, so references move with them and no id map is stored.  Variants without a copied
    product, and lots without a copied variant or warehouse, are left out.
    """
    stamp = ts(as_datetime(as_of))
    keys = {"product": "prod_id", "product_variant": "var_id", "warehouse": "whouse_id", "inventory": "inve_id"}
    shift = {}
    for table, key in keys.items():
        top = t.table(table).agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        least = branch.table(table).agg(F.coalesce(F.min(key), F.lit(1))).first()[0]
        shift[key] = top - least + 1
    variants = branch.product_variant.join(branch.product.select("prod_id"), "prod_id", "left_semi")
    lots = branch.inventory.join(variants.select("var_id"), "var_id", "left_semi").join(
        branch.warehouse.select("whouse_id"), "whouse_id", "left_semi")
    rows = {"product": branch.product, "product_variant": variants, "warehouse": branch.warehouse, "inventory": lots}
    parents = {"product_variant": "prod_id", "inventory": "var_id"}
    out, report = {}, None
    for table, copied in rows.items():
        key, parent = keys[table], parents.get(table)
        moved = {c: F.col(c) + F.lit(shift[c]) for c in copied.columns if c in shift}
        stamped = {c: stamp for c in copied.columns if c.endswith(("_created_at", "_updated_at"))}
        none = F.lit(None).cast("bigint")
        part = copied.select(
            F.lit(table).alias("table_name"), F.col(key).alias("source_id"), moved[key].alias("new_id"),
            (moved[parent] if parent else none).alias("parent_id"),
            (moved["whouse_id"] if table == "inventory" else none).alias("whouse_id"))
        report = part if report is None else report.unionByName(part)
        out[table] = t.table(table).unionByName(copied.withColumns(moved | stamped))
    return {"report": report} | out


def duplicate_products(t) -> DataFrame:
    """Live products and variants to absorb, the rows that stay, and what moves.

    Products are one if their names are equal after trimming spaces and lower-casing; their live variants are
    one if their capacities are equal without spaces and case.  The lowest id stays.  Columns are table_name,
    row_id, kept_id, variants (of an absorbed product, those that stay and move), orders and lots (of an absorbed
    variant).
    """
    named = t.product.filter(is_live("prod_deleted_at")).select("prod_id", F.lower(F.trim("prod_name")).alias("_name"))
    groups = named.filter("_name <> ''").groupBy("_name").agg(F.min("prod_id").alias("kept_product"))
    homes = named.join(groups, "_name", "left").select("prod_id", F.coalesce("kept_product", "prod_id").alias("kept_product"))
    variants = t.product_variant.filter(is_live("var_deleted_at")).join(homes, "prod_id").select(
        "var_id", "prod_id", "kept_product", F.lower(F.replace("var_capacity", F.lit(" "), F.lit(""))).alias("_capacity"))
    alike = variants.filter("_capacity <> ''").groupBy("kept_product", "_capacity").agg(F.min("var_id").alias("kept_variant"))
    variants = variants.join(alike, ["kept_product", "_capacity"], "left").withColumn("kept_variant", F.coalesce("kept_variant", "var_id"))
    variants = checkpointed(variants.select("var_id", "prod_id", "kept_product", "kept_variant"))

    orders = t.product_booking.groupBy(F.col("pb_variant_id").alias("row_id")).agg(F.count(F.lit(1)).alias("orders"))
    lots = t.inventory.groupBy(F.col("var_id").alias("row_id")).agg(F.count(F.lit(1)).alias("lots"))
    moved = variants.filter("var_id = kept_variant AND prod_id <> kept_product").groupBy(F.col("prod_id").alias("row_id")).agg(F.count(F.lit(1)).alias("variants"))
    none = F.lit(0).cast("long")
    absorbed_variants = variants.filter("var_id <> kept_variant").select(F.lit("product_variant").alias("table_name"), F.col("var_id").alias("row_id"), F.col("kept_variant").alias("kept_id"))
    absorbed_products = homes.filter("prod_id <> kept_product").select(F.lit("product").alias("table_name"), F.col("prod_id").alias("row_id"), F.col("kept_product").alias("kept_id"))
    rows = absorbed_variants.withColumn("variants", none).join(orders, "row_id", "left").join(lots, "row_id", "left").unionByName(
        absorbed_products.join(moved, "row_id", "left"), allowMissingColumns=True)
    return rows.select("table_name", "row_id", "kept_id", *[F.coalesce(c, none).alias(c) for c in ("variants", "orders", "lots")])


def absorb_products(t, absorbed: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """Tables in which the rows of :func:`duplicate_products` are soft-deleted, and what belonged to them has moved."""
    def moves(table: str) -> DataFrame:
        return absorbed.filter(F.col("table_name") == table).select(F.col("row_id").alias("_from"), F.col("kept_id").alias("_to"))

    def joined(table: DataFrame, column: str, rows: DataFrame) -> DataFrame:
        return table.join(rows, F.col(column) == F.col("_from"), "left").drop("_from")

    now, gone = ts(as_datetime(as_of)), F.col("_to").isNotNull()
    products = joined(t.product, "prod_id", moves("product")).withColumn("prod_deleted_at", F.when(gone, now).otherwise(F.col("prod_deleted_at")))
    variants = joined(t.product_variant, "var_id", moves("product_variant")).withColumn("var_deleted_at", F.when(gone, now).otherwise(F.col("var_deleted_at"))).drop("_to")
    # Only live variants that stay move to the product that stays.
    variants = joined(variants, "prod_id", moves("product")).withColumn("prod_id", F.when(is_live("var_deleted_at"), F.coalesce("_to", "prod_id")).otherwise(F.col("prod_id")))
    orders = joined(t.product_booking, "pb_variant_id", moves("product_variant")).withColumn("pb_variant_id", F.coalesce("_to", "pb_variant_id"))
    lots = joined(t.inventory, "var_id", moves("product_variant")).withColumn("var_id", F.coalesce("_to", "var_id"))
    found = {"product": products, "product_variant": variants, "product_booking": orders, "inventory": lots}
    return {name: df.select(*t.table(name).columns) for name, df in found.items()}


DUPLICATE_PRODUCTS_SQL = """
WITH p AS (SELECT prod_id, CASE WHEN trim(prod_name) <> '' THEN min(prod_id) OVER (PARTITION BY lower(trim(prod_name))) ELSE prod_id END AS kp
           FROM product WHERE prod_deleted_at IS NULL),
c AS (SELECT var_id, v.prod_id, kp, lower(replace(var_capacity, ' ', '')) AS cap FROM product_variant v JOIN p ON p.prod_id = v.prod_id WHERE var_deleted_at IS NULL),
v AS (SELECT *, CASE WHEN cap <> '' THEN min(var_id) OVER (PARTITION BY kp, cap) ELSE var_id END AS kv FROM c)
SELECT 'product', prod_id, kp, (SELECT count(*) FROM v WHERE v.prod_id = p.prod_id AND var_id = kv), 0, 0 FROM p WHERE prod_id <> kp
UNION ALL
SELECT 'product_variant', var_id, kv, 0, (SELECT count(*) FROM product_booking WHERE pb_variant_id = var_id), (SELECT count(*) FROM inventory i WHERE i.var_id = v.var_id)
FROM v WHERE var_id <> kv
"""
