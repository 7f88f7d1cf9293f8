"""Full documents of product orders, and stock sheets of products and warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.columns import full_name, is_live
from coolcrew.functions.prices import order_total, price_free_install, price_with_install

CREW = "array<struct<id:bigint,name:string,email:string,phone:string,status:string,notes:string>>"


def order_documents(t) -> DataFrame:
    """One document per live product order, kept when its customer, variant or product is missing.

    ``crew`` lists the assignments of known technicians, latest first.
    """
    people = t.user_account.select("ua_id", full_name("ua_first_name", "ua_last_name").alias("name"), "ua_email", "ua_phone_number")
    technicians = people.join(t.technician, F.col("ua_id") == F.col("te_account_id"), "left_semi")
    age = F.expr("-timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', pa_assigned_at)")
    member = F.struct(
        F.col("ua_id").alias("id"), "name", F.col("ua_email").alias("email"), F.coalesce("ua_phone_number", F.lit("")).alias("phone"),
        F.coalesce("pa_status", F.lit("assigned")).alias("status"), F.coalesce("pa_notes", F.lit("")).alias("notes"))
    entry = F.struct(F.col("pa_assigned_at").isNull().alias("undated"), age.alias("age"), "ua_id", "pa_id", member.alias("member"))
    crews = t.product_assignment.join(technicians, F.col("pa_technician_id") == F.col("ua_id")).groupBy(
        F.col("pa_order_id").alias("pb_id")).agg(F.sort_array(F.collect_list(entry))["member"].alias("crew"))
    customers = people.select(F.col("ua_id").alias("pb_customer_id"), F.col("name").alias("customer_name"), F.col("ua_email").alias("customer_email"))
    variants = t.product_variant.join(t.product.select("prod_id", "prod_name"), "prod_id", "left").select(
        F.col("var_id").alias("pb_variant_id"), "prod_name", "var_capacity", price_free_install().alias("price_free_install"),
        price_with_install().alias("price_with_install"))
    return (
        t.product_booking.filter(is_live("pb_deleted_at"))
        .join(customers, "pb_customer_id", "left").join(variants, "pb_variant_id", "left").join(crews, "pb_id", "left")
        .select("pb_id", "pb_status", "customer_name", "customer_email", "prod_name", "var_capacity", "price_free_install",
                "price_with_install", order_total(F.col("pb_quantity"), F.col("pb_unit_price")).alias("total_amount"),
                F.coalesce(F.col("crew").cast(CREW), F.array().cast(CREW)).alias("crew"))
    )


ORDER_DOCUMENTS_SQL = """
WITH c AS (SELECT pa_order_id AS id, list({'id': ua_id, 'name': ua_first_name || ' ' || ua_last_name, 'email': ua_email,
             'phone': coalesce(ua_phone_number, ''), 'status': coalesce(pa_status, 'assigned'), 'notes': coalesce(pa_notes, '')}
             ORDER BY pa_assigned_at DESC NULLS LAST, ua_id, pa_id) AS crew
           FROM product_assignment JOIN user_account ON ua_id = pa_technician_id
           WHERE ua_id IN (SELECT te_account_id FROM technician) GROUP BY 1)
SELECT pb_id, pb_status, ua_first_name || ' ' || ua_last_name, ua_email, prod_name, var_capacity,
  CAST(round(var_srp_price * (1 - CAST(var_discount_free_install_pct / 100 AS DECIMAL(9,4))), 2) AS DECIMAL(10,2)),
  CAST(round(var_srp_price * (1 - CAST(var_discount_with_install_pct / 100 AS DECIMAL(9,4))) + var_installation_fee, 2) AS DECIMAL(10,2)),
  TRY_CAST(CAST(pb_quantity AS DECIMAL(10,0)) * pb_unit_price AS DECIMAL(10,2)), coalesce(crew, [])
FROM product_booking LEFT JOIN user_account ON ua_id = pb_customer_id LEFT JOIN product_variant v ON var_id = pb_variant_id
LEFT JOIN product p ON p.prod_id = v.prod_id LEFT JOIN c ON c.id = pb_id WHERE pb_deleted_at IS NULL
"""


def stock_sheets(t) -> DataFrame:
    """The lots of every live product and of every live warehouse, from one pass over the stock.

    Only the sheet's own product or warehouse and the lot must be live; what else a lot names must exist.
    """
    lots = (
        t.inventory.filter(is_live("inve_deleted_at"))
        .join(t.product_variant.select("var_id", "var_capacity", "prod_id"), "var_id")
        .join(t.product.select("prod_id", "prod_name", is_live("prod_deleted_at").alias("_product_live")), "prod_id")
        .join(t.warehouse.select("whouse_id", "whouse_name", is_live("whouse_deleted_at").alias("_site_live")), "whouse_id")
    )
    sheets = F.array(
        F.struct(F.lit("product").alias("sheet"), F.col("prod_id").alias("sheet_id"), F.col("_product_live").alias("live")),
        F.struct(F.lit("warehouse").alias("sheet"), F.col("whouse_id").alias("sheet_id"), F.col("_site_live").alias("live")))
    rows = lots.withColumn("_on", F.explode(F.filter(sheets, lambda s: s["live"])))
    return rows.select("_on.sheet", "_on.sheet_id", "inve_id", "prod_name", "var_capacity", "whouse_name", "inve_type", "quantity")


STOCK_SHEETS_SQL = """
WITH l AS (SELECT * FROM inventory JOIN product_variant USING (var_id) JOIN product USING (prod_id) JOIN warehouse USING (whouse_id)
           WHERE inve_deleted_at IS NULL)
SELECT 'product', prod_id, inve_id, prod_name, var_capacity, whouse_name, inve_type, quantity FROM l WHERE prod_deleted_at IS NULL
UNION ALL
SELECT 'warehouse', whouse_id, inve_id, prod_name, var_capacity, whouse_name, inve_type, quantity FROM l WHERE whouse_deleted_at IS NULL
"""
