"""Whole screens as single jobs: the admin service list and JSON export.

The expensive per-row lookups of a web listing (type, customer, crew for
every row) become joins; the crew of a page is built only for the rows on
that page, after paging, so its cost does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.columns import full_name, is_live
from coolcrew.functions.ranking import page_of
from coolcrew.operators.listing import listing_order, words_match

CREW_ENTRY = "struct<technician_id:bigint,technician_name:string,status:string,notes:string>"


def _listed(t, statuses) -> DataFrame:
    customers = t.user_account.select(
        F.col("ua_id").alias("sb_customer_id"), full_name("ua_first_name", "ua_last_name").alias("customer_name"),
        F.col("ua_email").alias("customer_email"),
    )
    # service_type is a fixed catalogue of a handful of rows.
    types = F.broadcast(
        t.service_type.select(F.col("st_id").alias("sb_service_type_id"), F.col("st_code").alias("type_code"),
                              F.col("st_name").alias("type_name"))
    )
    sb = t.service_booking.filter(is_live("sb_deleted_at"))
    if statuses is not None:
        sb = sb.filter(F.col("sb_status").isin(*sorted(statuses)))
    return sb.join(types, "sb_service_type_id").join(customers, "sb_customer_id")


def admin_service_listing(t, statuses=("pending", "confirmed"), query: str = "repair", page: int = 1, size: int = 50) -> DataFrame:
    """Filter, search, sort and page the admin service list, with each row's crew ids."""
    rows = _listed(t, statuses).filter(
        words_match(query, [F.col("sb_id").cast("string"), F.col("customer_name"), F.col("type_name"),
                            F.col("sb_status"), F.col("sb_priority"), F.col("sb_address")])
    )
    shown = page_of(rows, listing_order(), page, size).select("sb_id", "position", "type_name", "customer_name")
    crew = (
        t.booking_assignment.filter(~F.coalesce(F.col("ba_status") == "cancelled", F.lit(False)))
        .select(F.col("ba_booking_id").alias("sb_id"), "ba_technician_id")
        .join(shown.select("sb_id"), "sb_id", "left_semi")
        .groupBy("sb_id")
        .agg(F.sort_array(F.collect_list("ba_technician_id")).alias("crew"))
    )
    return shown.join(crew, "sb_id", "left").select(
        "sb_id", "position", "type_name", "customer_name",
        F.coalesce("crew", F.array().cast("array<bigint>")).alias("crew"),
    ).orderBy("position")


ADMIN_SERVICE_LISTING_SQL = """
WITH l AS (
  SELECT sb.*, st.st_name AS type_name, ua.ua_first_name || ' ' || ua.ua_last_name AS customer_name
  FROM service_booking sb JOIN service_type st ON st.st_id = sb.sb_service_type_id
  JOIN user_account ua ON ua.ua_id = sb.sb_customer_id
  WHERE sb.sb_deleted_at IS NULL AND sb.sb_status IN ('pending','confirmed')),
m AS (SELECT *, row_number() OVER (ORDER BY sb_preferred_date DESC, sb_preferred_time DESC, sb_id) AS position FROM l
      WHERE contains(CAST(sb_id AS VARCHAR), 'repair') OR contains(lower(customer_name), 'repair')
         OR contains(lower(type_name), 'repair') OR COALESCE(contains(lower(sb_status), 'repair'), false)
         OR COALESCE(contains(lower(sb_priority), 'repair'), false) OR COALESCE(contains(lower(sb_address), 'repair'), false))
SELECT sb_id, position, type_name, customer_name,
  COALESCE((SELECT list(ba_technician_id ORDER BY ba_technician_id) FROM booking_assignment
            WHERE ba_booking_id = m.sb_id AND ba_status IS DISTINCT FROM 'cancelled'), [])
FROM m WHERE position BETWEEN 1 AND 50
"""


def service_bookings_export(t) -> DataFrame:
    """Live service bookings with type, customer and non-cancelled crew, as nested rows."""
    techs = t.user_account.select(
        F.col("ua_id").alias("technician_id"), full_name("ua_first_name", "ua_last_name").alias("technician_name")
    )
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ba_assigned_at)")
    member = F.struct(
        F.col("ba_assigned_at").isNull().alias("k0"), (-micros).alias("k1"), F.col("technician_id").alias("k2"),
        F.struct("technician_id", "technician_name", F.col("ba_status").alias("status"),
                 F.col("ba_notes").alias("notes")).alias("m"),
    )
    crews = (
        t.booking_assignment.filter(~F.coalesce(F.col("ba_status") == "cancelled", F.lit(False)))
        .withColumnRenamed("ba_technician_id", "technician_id")
        .join(techs, "technician_id", "left")
        .groupBy(F.col("ba_booking_id").alias("sb_id"))
        .agg(F.sort_array(F.collect_list(member)).alias("crew"))
        .select("sb_id", F.transform("crew", lambda x: x["m"]).alias("crew"))
    )
    return _listed(t, None).join(crews, "sb_id", "left").select(
        "sb_id", "sb_status", "sb_preferred_date", "sb_preferred_time", "type_code", "type_name", "customer_name",
        "customer_email", F.coalesce("crew", F.array().cast(f"array<{CREW_ENTRY}>")).alias("crew"),
    )


SERVICE_BOOKINGS_EXPORT_SQL = """
SELECT sb_id, sb_status, sb_preferred_date, sb_preferred_time, st.st_code, st.st_name,
       ua.ua_first_name || ' ' || ua.ua_last_name, ua.ua_email,
       COALESCE((SELECT list({'technician_id': ba_technician_id, 'technician_name': t.ua_first_name || ' ' || t.ua_last_name,
                              'status': ba_status, 'notes': ba_notes} ORDER BY ba_assigned_at DESC NULLS LAST, ba_technician_id)
                 FROM booking_assignment LEFT JOIN user_account t ON t.ua_id = ba_technician_id
                 WHERE ba_booking_id = sb.sb_id AND ba_status IS DISTINCT FROM 'cancelled'), [])
FROM service_booking sb JOIN service_type st ON st.st_id = sb.sb_service_type_id
JOIN user_account ua ON ua.ua_id = sb.sb_customer_id WHERE sb.sb_deleted_at IS NULL
"""
