"""Runnable listing and search jobs of ``(spark, location)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coolcrew.operators import listing
from coolcrew.sources.tables import load_tables


def live_service_bookings(spark: SparkSession, location: str) -> DataFrame:
    return listing.live_service_bookings(load_tables(spark, location))


def filter_service_bookings(spark: SparkSession, location: str, **criteria) -> DataFrame:
    return listing.filter_service_bookings(load_tables(spark, location), **criteria)


def count_service_bookings(spark: SparkSession, location: str, **criteria) -> DataFrame:
    return listing.count_service_bookings(load_tables(spark, location), **criteria)


def filter_product_bookings(spark: SparkSession, location: str, **criteria) -> DataFrame:
    return listing.filter_product_bookings(load_tables(spark, location), **criteria)


def filter_date_preset(spark: SparkSession, location: str, preset: str = "last30days") -> DataFrame:
    return listing.filter_date_preset(load_tables(spark, location), preset)


def filter_users(spark: SparkSession, location: str, role=None, status=None) -> DataFrame:
    return listing.filter_users(load_tables(spark, location), role, status)


def search_users(spark: SparkSession, location: str, term: str = "mar") -> DataFrame:
    return listing.search_users(load_tables(spark, location), term)


def recently_active_users(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    return listing.recently_active_users(load_tables(spark, location), days=days)


def dormant_users(spark: SparkSession, location: str, days: int = 90) -> DataFrame:
    return listing.dormant_users(load_tables(spark, location), days=days)


def search_booking_history(spark: SparkSession, location: str, **criteria) -> DataFrame:
    return listing.search_booking_history(load_tables(spark, location), **criteria)


def search_warehouses(spark: SparkSession, location: str, term: str = "brgy", limit: int = 10) -> DataFrame:
    return listing.search_warehouses(load_tables(spark, location), term, limit)


def active_service_types(spark: SparkSession, location: str) -> DataFrame:
    return listing.active_service_types(load_tables(spark, location))


def technician_directory(spark: SparkSession, location: str, available: bool | None = True) -> DataFrame:
    return listing.technician_directory(load_tables(spark, location), available)


def listing_text_search(spark: SparkSession, location: str, query: str = "urgent repair") -> DataFrame:
    return listing.listing_text_search(load_tables(spark, location), query)


def paginate_service_bookings(spark: SparkSession, location: str, **paging) -> DataFrame:
    return listing.paginate_service_bookings(load_tables(spark, location), **paging)


def lookup_accounts_by_email(spark: SparkSession, location: str) -> DataFrame:
    return listing.lookup_accounts_by_email(load_tables(spark, location))
