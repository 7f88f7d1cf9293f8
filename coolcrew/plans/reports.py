"""Runnable report jobs: ``job(spark, location)`` loads the tables at
``location`` and returns the report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coolcrew.operators import reports
from coolcrew.session import new_output_path
from coolcrew.sources.tables import load_tables

AS_OF = "2026-01-01 00:00:00"


def revenue_by_month(spark: SparkSession, location: str, year: int = 2025) -> DataFrame:
    return reports.revenue_by_month(load_tables(spark, location), year)


def year_report(spark: SparkSession, location: str, year: int = 2025) -> DataFrame:
    return reports.year_report(load_tables(spark, location), year)


def dashboard_totals(spark: SparkSession, location: str, year: int = 2025) -> DataFrame:
    return reports.dashboard_totals(load_tables(spark, location), year)


def bookings_by_status(spark: SparkSession, location: str) -> DataFrame:
    return reports.bookings_by_status(load_tables(spark, location))


def service_bookings_by_type(spark: SparkSession, location: str) -> DataFrame:
    return reports.service_bookings_by_type(load_tables(spark, location))


def bookings_by_month(spark: SparkSession, location: str, year: int = 2025) -> DataFrame:
    return reports.bookings_by_month(load_tables(spark, location), year)


def technician_performance(spark: SparkSession, location: str) -> DataFrame:
    return reports.technician_performance(load_tables(spark, location))


def technician_workload(spark: SparkSession, location: str) -> DataFrame:
    return reports.technician_workload(load_tables(spark, location))


def refresh_customer_statistics(
    spark: SparkSession, location: str, as_of: str = AS_OF, output: str | None = None
) -> DataFrame:
    """Recompute every customer's counters, write them as the ``customer``
    statistics table, and return the counters read back from it."""
    output = output or new_output_path(spark, "customer_statistics")
    stats = reports.customer_statistics(load_tables(spark, location))
    reports.customer_statistics_table(stats, as_of).write.parquet(f"{output}/customer.parquet")
    stored = spark.read.parquet(f"{output}/customer.parquet")
    return stored.select(
        stored.cu_account_id.alias("customer_id"),
        stored.cu_active_bookings.alias("active_bookings"),
        stored.cu_pending_services.alias("pending_services"),
        stored.cu_completed_services.alias("completed_services"),
        stored.cu_product_orders.alias("product_orders"),
        stored.cu_total_bookings.alias("total_bookings"),
    )


def system_statistics(spark: SparkSession, location: str) -> DataFrame:
    return reports.system_statistics(load_tables(spark, location))


def product_booking_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.product_booking_summary(load_tables(spark, location))


def top_selling_products(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    return reports.top_selling_products(load_tables(spark, location), k)


def catalog_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.catalog_summary(load_tables(spark, location))
