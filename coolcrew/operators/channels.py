"""Both booking channels in one shape.

Service bookings and product orders, and their two assignment tables, are
near twins.  Normalising them once lets every operator handle both channels
with one plan; ``channel`` is part of every key because ids overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVICE = "service"
PRODUCT = "product"


def service_bookings(t) -> DataFrame:
    return t.service_booking.select(
        F.lit(SERVICE).alias("channel"),
        F.col("sb_id").alias("booking_id"),
        F.col("sb_customer_id").alias("customer_id"),
        F.col("sb_preferred_date").alias("preferred_date"),
        F.col("sb_preferred_time").alias("preferred_time"),
        F.col("sb_status").alias("status"),
        F.col("sb_address").alias("address"),
        F.col("sb_deleted_at").alias("deleted_at"),
    )


def product_bookings(t) -> DataFrame:
    return t.product_booking.select(
        F.lit(PRODUCT).alias("channel"),
        F.col("pb_id").alias("booking_id"),
        F.col("pb_customer_id").alias("customer_id"),
        F.col("pb_preferred_date").alias("preferred_date"),
        F.col("pb_preferred_time").alias("preferred_time"),
        F.col("pb_status").alias("status"),
        F.col("pb_address").alias("address"),
        F.col("pb_deleted_at").alias("deleted_at"),
    )


def bookings(t) -> DataFrame:
    """channel, booking_id, customer_id, preferred_date/time, status, address, deleted_at."""
    return service_bookings(t).unionByName(product_bookings(t))


def _assignments(df: DataFrame, channel: str, p: str, booking: str) -> DataFrame:
    return df.select(
        F.lit(channel).alias("channel"),
        F.col(f"{p}_id").alias("assignment_id"),
        F.col(booking).alias("booking_id"),
        F.col(f"{p}_technician_id").alias("technician_id"),
        F.col(f"{p}_status").alias("status"),
        F.col(f"{p}_notes").alias("notes"),
        F.col(f"{p}_assigned_at").alias("assigned_at"),
        F.col(f"{p}_started_at").alias("started_at"),
        F.col(f"{p}_completed_at").alias("completed_at"),
        F.col(f"{p}_updated_at").alias("updated_at"),
    )


def service_assignments(t) -> DataFrame:
    return _assignments(t.booking_assignment, SERVICE, "ba", "ba_booking_id")


def product_assignments(t) -> DataFrame:
    return _assignments(t.product_assignment, PRODUCT, "pa", "pa_order_id")


def assignments(t) -> DataFrame:
    """channel, assignment_id, booking_id, technician_id, status, notes and times."""
    return service_assignments(t).unionByName(product_assignments(t))


def assignment_table(channel: str) -> tuple[str, str]:
    """(table name, column prefix) of a channel's assignment table."""
    return ("booking_assignment", "ba") if channel == SERVICE else ("product_assignment", "pa")
