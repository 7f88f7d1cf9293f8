"""Runnable detail, catalogue and stock jobs of ``(spark, location)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolcrew.operators import catalog, details, followup, histories, matching, rebalancing, sheets
from coolcrew.session import new_output_path
from coolcrew.sources.tables import load_tables, table_schema, write_table


def user_profiles(spark: SparkSession, location: str, role: int = 2) -> DataFrame:
    return details.user_profiles(load_tables(spark, location), role)


def service_booking_detail(spark: SparkSession, location: str) -> DataFrame:
    return details.service_booking_detail(load_tables(spark, location))


def product_booking_detail(spark: SparkSession, location: str) -> DataFrame:
    return details.product_booking_detail(load_tables(spark, location))


def inventory_detail(spark: SparkSession, location: str) -> DataFrame:
    return details.inventory_detail(load_tables(spark, location))


def sellable_lots(spark: SparkSession, location: str) -> DataFrame:
    return details.sellable_lots(load_tables(spark, location))


def low_stock(spark: SparkSession, location: str) -> DataFrame:
    return details.low_stock(load_tables(spark, location))


def restock_plan(spark: SparkSession, location: str) -> DataFrame:
    return details.restock_plan(load_tables(spark, location))


def booking_crew(spark: SparkSession, location: str) -> DataFrame:
    return details.booking_crew(load_tables(spark, location))


def technician_assignments(spark: SparkSession, location: str) -> DataFrame:
    return details.technician_assignments(load_tables(spark, location))


def technician_queue(spark: SparkSession, location: str) -> DataFrame:
    return details.technician_queue(load_tables(spark, location))


def unassigned_bookings(spark: SparkSession, location: str, status: str = "confirmed") -> DataFrame:
    return details.unassigned_bookings(load_tables(spark, location), status)


def technician_schedule(spark: SparkSession, location: str, start="2026-01-01", end="2026-01-08") -> DataFrame:
    return details.technician_schedule(load_tables(spark, location), start, end)


def product_documents(spark: SparkSession, location: str) -> DataFrame:
    return details.product_documents(load_tables(spark, location))


def variant_prices(spark: SparkSession, location: str) -> DataFrame:
    return catalog.variant_prices(load_tables(spark, location))


def price_bookings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Reprice every order, write the repriced ``product_booking`` snapshot and
    return ``pb_id, unit_price, total_amount`` read back from it.

    An order whose total no longer fits decimal(10,2) keeps its row with a null
    total in the report; the stored unit price is still updated.
    """
    output = output or new_output_path(spark, "price_bookings")
    priced = catalog.price_bookings(load_tables(spark, location))
    cols = [f.name for f in table_schema("product_booking").fields]
    snapshot = priced.withColumn("pb_unit_price", F.col("unit_price")).select(*cols, "total_amount")
    write_table(snapshot, output, "product_booking_priced")
    stored = spark.read.parquet(f"{output}/product_booking_priced.parquet")
    write_table(stored.select(*cols), output, "product_booking")
    return stored.select("pb_id", F.col("pb_unit_price").alias("unit_price"), "total_amount")


def catalog_availability(spark: SparkSession, location: str) -> DataFrame:
    return catalog.catalog_availability(load_tables(spark, location))


def product_price_range(spark: SparkSession, location: str) -> DataFrame:
    return catalog.product_price_range(load_tables(spark, location))


def filter_catalog(spark: SparkSession, location: str, **criteria) -> DataFrame:
    return catalog.filter_catalog(load_tables(spark, location), **criteria)


def sort_catalog(spark: SparkSession, location: str, by: str = "price-low") -> DataFrame:
    return catalog.sort_catalog(load_tables(spark, location), by)


def catalog_page(spark: SparkSession, location: str, **criteria) -> DataFrame:
    return catalog.catalog_page(load_tables(spark, location), **criteria)


def warehouse_stock(spark: SparkSession, location: str) -> DataFrame:
    return catalog.warehouse_stock(load_tables(spark, location))


def warehouse_utilization(spark: SparkSession, location: str) -> DataFrame:
    return catalog.warehouse_utilization(load_tables(spark, location))


def warehouses_with_space(spark: SparkSession, location: str) -> DataFrame:
    return catalog.warehouses_with_space(load_tables(spark, location))


def inventory_summary(spark: SparkSession, location: str) -> DataFrame:
    return catalog.inventory_summary(load_tables(spark, location))




def technician_day_load(spark: SparkSession, location: str) -> DataFrame:
    return details.technician_day_load(load_tables(spark, location))


def order_documents(spark: SparkSession, location: str) -> DataFrame:
    return sheets.order_documents(load_tables(spark, location))


def stock_sheets(spark: SparkSession, location: str) -> DataFrame:
    return sheets.stock_sheets(load_tables(spark, location))


def service_turnaround(spark: SparkSession, location: str) -> DataFrame:
    return followup.service_turnaround(load_tables(spark, location))


def maintenance_reminders(spark: SparkSession, location: str, as_of="2026-01-01") -> DataFrame:
    return followup.maintenance_reminders(load_tables(spark, location), as_of)


def match_signups_to_accounts(spark: SparkSession, location: str) -> DataFrame:
    return matching.match_signups_to_accounts(load_tables(spark, location))


def customer_statements(spark: SparkSession, location: str) -> DataFrame:
    return histories.customer_statements(load_tables(spark, location))


def booking_timeline(spark: SparkSession, location: str) -> DataFrame:
    return histories.booking_timeline(load_tables(spark, location))


def rebalance_stock(spark: SparkSession, location: str) -> DataFrame:
    return rebalancing.rebalance_stock(load_tables(spark, location))
