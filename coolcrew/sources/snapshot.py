"""Snapshots in and out: the typed load of raw extracts, the parsed request
log, and JSON Lines exports.

A snapshot is a folder with one Parquet table per name.  Jobs never write
over their input: each run writes a new folder, which is how results stay
consistent when executors are lost and tasks are retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolcrew.functions.columns import count_if
from coolcrew.sources.requests import PARSED_COLUMNS, parse_request_log
from coolcrew.sources.tables import CSV_OPTIONS, DELETED_AT, TABLE_NAMES, check_schema, load_tables, write_table


def table_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows, live_rows, distinct_keys of one table."""
    deleted = DELETED_AT.get(name)
    live = count_if(F.col(deleted).isNull()) if deleted else F.count(F.lit(1))
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        live.cast("bigint").alias("live_rows"),
        F.count_distinct(F.col(df.columns[0])).alias("distinct_keys"),
    )


def load_domain_tables(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Check and copy the twelve raw extracts into a typed snapshot at ``output``.

    Each table is read with its declared schema; a stored column or type that
    differs makes the job fail (nothing is coerced).  Rows are copied as they
    are, repeated rows and dirty values included.  Returns the row counts per
    table, computed from the written snapshot.
    """
    for name in TABLE_NAMES:
        check_schema(spark, location, name)
    raw = load_tables(spark, location)
    for name in TABLE_NAMES:
        write_table(raw.table(name), output, name)
    snap = load_tables(spark, output)
    return reduce(DataFrame.unionByName, [table_counts(snap.table(n), n) for n in TABLE_NAMES])


LOAD_DOMAIN_TABLES_SQL = """
SELECT 'user_account' AS table_name, count(*) AS rows, count(*) FILTER (WHERE ua_deleted_at IS NULL) AS live_rows, count(DISTINCT ua_id) AS distinct_keys FROM user_account
UNION ALL
SELECT 'technician' AS table_name, count(*) AS rows, count(*) AS live_rows, count(DISTINCT te_account_id) AS distinct_keys FROM technician
UNION ALL
SELECT 'service_type' AS table_name, count(*) AS rows, count(*) AS live_rows, count(DISTINCT st_id) AS distinct_keys FROM service_type
UNION ALL
SELECT 'service_booking' AS table_name, count(*) AS rows, count(*) FILTER (WHERE sb_deleted_at IS NULL) AS live_rows, count(DISTINCT sb_id) AS distinct_keys FROM service_booking
UNION ALL
SELECT 'booking_assignment' AS table_name, count(*) AS rows, count(*) AS live_rows, count(DISTINCT ba_id) AS distinct_keys FROM booking_assignment
UNION ALL
SELECT 'product' AS table_name, count(*) AS rows, count(*) FILTER (WHERE prod_deleted_at IS NULL) AS live_rows, count(DISTINCT prod_id) AS distinct_keys FROM product
UNION ALL
SELECT 'product_variant' AS table_name, count(*) AS rows, count(*) FILTER (WHERE var_deleted_at IS NULL) AS live_rows, count(DISTINCT var_id) AS distinct_keys FROM product_variant
UNION ALL
SELECT 'product_booking' AS table_name, count(*) AS rows, count(*) FILTER (WHERE pb_deleted_at IS NULL) AS live_rows, count(DISTINCT pb_id) AS distinct_keys FROM product_booking
UNION ALL
SELECT 'product_assignment' AS table_name, count(*) AS rows, count(*) AS live_rows, count(DISTINCT pa_id) AS distinct_keys FROM product_assignment
UNION ALL
SELECT 'warehouse' AS table_name, count(*) AS rows, count(*) FILTER (WHERE whouse_deleted_at IS NULL) AS live_rows, count(DISTINCT whouse_id) AS distinct_keys FROM warehouse
UNION ALL
SELECT 'inventory' AS table_name, count(*) AS rows, count(*) FILTER (WHERE inve_deleted_at IS NULL) AS live_rows, count(DISTINCT inve_id) AS distinct_keys FROM inventory
UNION ALL
SELECT 'api_request' AS table_name, count(*) AS rows, count(*) AS live_rows, count(DISTINCT request_id) AS distinct_keys FROM api_request
"""

PARSE_REQUEST_LOG_SQL = r"""
SELECT request_id, kind, actor_id, received_at,
       CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AND regexp_matches(body, '\}\s*$') AS is_json,
       COALESCE(client_sent_at < received_at - INTERVAL 1 HOUR, false) AS late
FROM (SELECT DISTINCT request_id, kind, actor_id, received_at, client_sent_at, body FROM api_request)
"""


def write_parsed_requests(api_request: DataFrame, output: str) -> tuple[str, str]:
    """Write distinct parsed requests partitioned by kind, and a quarantine of
    bodies that are not JSON objects (raw text kept).  Returns both paths."""
    parsed = parse_request_log(api_request)
    requests_path = f"{output}/requests"
    quarantine_path = f"{output}/quarantine"
    parsed.filter("is_json").select(*PARSED_COLUMNS, "client_sent_at", "fields").write.partitionBy("kind").parquet(
        requests_path
    )
    parsed.filter(~F.col("is_json")).select(*PARSED_COLUMNS, "client_sent_at", "body").write.parquet(quarantine_path)
    return requests_path, quarantine_path


def read_parsed_requests(spark: SparkSession, requests_path: str, quarantine_path: str) -> DataFrame:
    """The per-request report (request_id, kind, actor_id, received_at, is_json, late) of a written log."""
    good = spark.read.parquet(requests_path).select(*PARSED_COLUMNS)
    bad = spark.read.parquet(quarantine_path).select(*PARSED_COLUMNS)
    return good.unionByName(bad)


def export_json_lines(df: DataFrame, path: str) -> str:
    """Write JSON Lines keeping null fields (``"x": null``) so every key is present."""
    df.write.option("ignoreNullFields", "false").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)



USER_EXPORT_HEADER = ["ID", "First Name", "Last Name", "Email", "Role", "Status", "Registered", "Last Login"]


def users_export_rows(t) -> DataFrame:
    """Every account with a known role, deleted ones included, in export form."""
    from coolcrew.functions.columns import ROLE_NAMES, is_true

    role = None
    for rid, name in ROLE_NAMES.items():
        role = (F.when if role is None else role.when)(F.col("ua_role_id") == rid, F.lit(name))
    return t.user_account.filter(F.col("ua_role_id").isin(*ROLE_NAMES)).select(
        F.col("ua_id").cast("string").alias("ID"),
        F.col("ua_first_name").alias("First Name"),
        F.col("ua_last_name").alias("Last Name"),
        F.col("ua_email").alias("Email"),
        role.alias("Role"),
        F.when(is_true("ua_is_active"), "Active").otherwise("Inactive").alias("Status"),
        F.date_format("ua_created_at", "yyyy-MM-dd").alias("Registered"),
        F.coalesce(F.date_format("ua_last_login", "yyyy-MM-dd HH:mm"), F.lit("Never")).alias("Last Login"),
    )


def export_users_csv(t, path: str) -> str:
    """Write the user list as CSV with a header row; quotes are escaped by doubling."""
    users_export_rows(t).write.options(**CSV_OPTIONS).csv(path)
    return path


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in USER_EXPORT_HEADER)
    return spark.read.options(**CSV_OPTIONS).option("multiLine", True).schema(schema).csv(path)


EXPORT_USERS_CSV_SQL = r"""
SELECT CAST(ua_id AS VARCHAR), ua_first_name, ua_last_name, ua_email,
       CASE ua_role_id WHEN 1 THEN 'customer' WHEN 2 THEN 'technician' WHEN 3 THEN 'admin' END,
       CASE WHEN ua_is_active THEN 'Active' ELSE 'Inactive' END,
       strftime(ua_created_at, '%Y-%m-%d'),
       COALESCE(strftime(ua_last_login, '%Y-%m-%d %H:%M'), 'Never')
FROM user_account WHERE ua_role_id IN (1, 2, 3)
"""
