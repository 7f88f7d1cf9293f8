"""Declared schemas of the business tables and a lazy, typed loader.

Every job reads through :class:`Tables`, so each table is read with an
explicit schema (no inference, no full-file listing of types) and Spark can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, str] = {
    "user_account": (
        "ua_id bigint, ua_profile_url string, ua_first_name string, ua_last_name string, "
        "ua_address string, ua_email string, ua_hashed_password string, ua_phone_number string, "
        "ua_role_id bigint, ua_is_active boolean, ua_remember_token string, "
        "ua_remember_token_expires_at timestamp_ntz, ua_last_login timestamp_ntz, "
        "ua_created_at timestamp_ntz, ua_updated_at timestamp_ntz, ua_deleted_at timestamp_ntz"
    ),
    "technician": (
        "te_account_id bigint, te_is_available boolean, te_created_at timestamp_ntz, "
        "te_updated_at timestamp_ntz"
    ),
    "service_type": (
        "st_id bigint, st_code string, st_name string, st_description string, st_is_active boolean, "
        "st_created_at timestamp_ntz, st_updated_at timestamp_ntz"
    ),
    "service_booking": (
        "sb_id bigint, sb_customer_id bigint, sb_service_type_id bigint, sb_preferred_date date, "
        "sb_preferred_time int, sb_address string, sb_description string, sb_status string, "
        "sb_priority string, sb_estimated_cost decimal(10,2), sb_created_at timestamp_ntz, "
        "sb_updated_at timestamp_ntz, sb_deleted_at timestamp_ntz"
    ),
    "booking_assignment": (
        "ba_id bigint, ba_booking_id bigint, ba_technician_id bigint, ba_status string, ba_notes string, "
        "ba_assigned_at timestamp_ntz, ba_started_at timestamp_ntz, ba_completed_at timestamp_ntz, "
        "ba_updated_at timestamp_ntz"
    ),
    "product": (
        "prod_id bigint, prod_image string, prod_name string, prod_description string, "
        "prod_created_at timestamp_ntz, prod_updated_at timestamp_ntz, prod_deleted_at timestamp_ntz"
    ),
    "product_variant": (
        "var_id bigint, var_capacity string, var_srp_price decimal(10,2), "
        "var_discount_free_install_pct decimal(5,2), var_discount_with_install_pct decimal(5,2), "
        "var_installation_fee decimal(10,2), var_power_consumption string, prod_id bigint, "
        "var_created_at timestamp_ntz, var_updated_at timestamp_ntz, var_deleted_at timestamp_ntz"
    ),
    "product_booking": (
        "pb_id bigint, pb_customer_id bigint, pb_variant_id bigint, pb_quantity int, "
        "pb_unit_price decimal(10,2), pb_status string, pb_price_type string, "
        "pb_order_date timestamp_ntz, pb_preferred_date date, pb_preferred_time int, pb_address string, "
        "pb_description string, pb_created_at timestamp_ntz, pb_updated_at timestamp_ntz, "
        "pb_deleted_at timestamp_ntz"
    ),
    "product_assignment": (
        "pa_id bigint, pa_order_id bigint, pa_technician_id bigint, pa_status string, pa_notes string, "
        "pa_assigned_at timestamp_ntz, pa_started_at timestamp_ntz, pa_completed_at timestamp_ntz, "
        "pa_updated_at timestamp_ntz"
    ),
    "warehouse": (
        "whouse_id bigint, whouse_name string, whouse_location string, whouse_storage_capacity int, "
        "whouse_restock_threshold int, whouse_created_at timestamp_ntz, whouse_updated_at timestamp_ntz, "
        "whouse_deleted_at timestamp_ntz"
    ),
    "inventory": (
        "inve_id bigint, var_id bigint, whouse_id bigint, inve_type string, quantity int, "
        "inve_created_at timestamp_ntz, inve_updated_at timestamp_ntz, inve_deleted_at timestamp_ntz"
    ),
    "api_request": (
        "request_id bigint, received_at timestamp_ntz, client_sent_at timestamp_ntz, actor_id bigint, "
        "kind string, body string"
    ),
    "product_feature": (
        "feature_id bigint, feature_name string, prod_id bigint, feature_created_at timestamp_ntz, "
        "feature_updated_at timestamp_ntz, feature_deleted_at timestamp_ntz"
    ),
    "product_spec": (
        "spec_id bigint, spec_name string, spec_value string, prod_id bigint, spec_created_at timestamp_ntz, "
        "spec_updated_at timestamp_ntz, spec_deleted_at timestamp_ntz"
    ),
    "order_edit": (
        "oe_id bigint, oe_received_at timestamp_ntz, oe_actor_id bigint, oe_order_id bigint, oe_action string, "
        "oe_quantity int, oe_status string, oe_price_type string, oe_preferred_date date, oe_preferred_time int"
    ),
}

# Lists that belong to products, and the log of order edits; extracts of the twelve main tables can come without them.
DETAIL_TABLES = ("product_feature", "product_spec", "order_edit")
TABLE_NAMES: tuple[str, ...] = tuple(name for name in TABLE_SCHEMAS if name not in DETAIL_TABLES)

# Soft-delete column of each table; tables without one are always live.
DELETED_AT: dict[str, str | None] = {
    "user_account": "ua_deleted_at",
    "technician": None,
    "service_type": None,
    "service_booking": "sb_deleted_at",
    "booking_assignment": None,
    "product": "prod_deleted_at",
    "product_variant": "var_deleted_at",
    "product_booking": "pb_deleted_at",
    "product_assignment": None,
    "warehouse": "whouse_deleted_at",
    "inventory": "inve_deleted_at",
    "api_request": None,
    "product_feature": "feature_deleted_at",
    "product_spec": "spec_deleted_at",
    "order_edit": None,
}


def table_schema(name: str) -> T.StructType:
    """The declared schema of one table as a ``StructType``."""
    return T._parse_datatype_string(TABLE_SCHEMAS[name])


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column names and types."""


def check_schema(spark: SparkSession, location: str, name: str) -> None:
    """Fail when the Parquet footer disagrees with the declared schema.

    Only file metadata is read; no data is scanned.
    """
    found = spark.read.parquet(table_path(location, name)).schema
    want = table_schema(name)
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    exp = [(f.name, f.dataType.simpleString()) for f in want.fields]
    if got != exp:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {exp}")


FORMATS = ("parquet", "csv", "json")
# Text extracts keep microseconds and never trim values.
TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
CSV_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    **TEXT_OPTIONS,
}


def table_file(location: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(location, f"{name}.{fmt}")


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table read with its declared schema from Parquet, CSV (with header) or JSON Lines."""
    reader = spark.read.schema(table_schema(name))
    path = table_file(location, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).option("multiLine", True).csv(path)
    if fmt == "json":
        return reader.options(**TEXT_OPTIONS).json(path)
    raise ValueError(f"unknown table format {fmt}")


class Tables:
    """Lazily loaded bundle of the business tables under one location.

    Attribute access (``t.service_booking``) returns the typed DataFrame.
    ``replace`` returns a bundle where some tables are swapped for new
    DataFrames, which is how write jobs chain snapshots.
    """

    def __init__(self, spark: SparkSession, location: str | None, frames: dict | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.location is None:
                raise AttributeError(f"table {name} is not in this bundle")
            frames[name] = read_table(self.spark, self.location, name, self.__dict__.get("fmt", "parquet"))
        return frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.location, merged, self.fmt)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> Tables:
    """Typed bundle of the tables stored at ``location`` (``<name>.<fmt>`` each)."""
    return Tables(spark, location, fmt=fmt)


def export_tables(tables: Tables, location: str, fmt: str, names=None) -> None:
    """Write tables as file extracts (CSV with header, or JSON Lines keeping nulls)."""
    for name in names or TABLE_NAMES:
        writer = tables.table(name).write.mode("errorifexists")
        path = table_file(location, name, fmt)
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(path)
        elif fmt == "json":
            writer.options(**TEXT_OPTIONS).option("ignoreNullFields", False).json(path)
        else:
            writer.parquet(path)


def write_table(df: DataFrame, location: str, name: str) -> str:
    """Write one table of a snapshot as Parquet; never overwrites."""
    path = table_path(location, name)
    df.write.mode("errorifexists").parquet(path)
    return path
