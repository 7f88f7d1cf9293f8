"""Listings, filters and searches over bookings, accounts, types and warehouses.

Filters are plain predicates so Catalyst pushes them into the Parquet scan;
"has any assignment" style criteria are semi/anti joins, so a booking is
returned once however many assignments match.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.columns import ROLE_NAMES, as_datetime, day, full_name, is_live, is_true, ts
from coolcrew.functions.json_fields import get
from coolcrew.functions.ranking import page_of, top_positions, with_position
from coolcrew.sources.requests import requests_of_kind

AS_OF = "2026-01-01 00:00:00"
PRIORITIES = ("normal", "moderate", "urgent")

def listing_order() -> list[Column]:
    """Admin list order: latest preferred slot first, then id."""
    return [F.desc_nulls_last("sb_preferred_date"), F.desc_nulls_last("sb_preferred_time"), F.asc("sb_id")]


def live_service_bookings(t) -> DataFrame:
    """Live service bookings with their place in the admin list (latest slot first)."""
    live = t.service_booking.filter(is_live("sb_deleted_at")).select(
        "sb_id", "sb_preferred_date", "sb_preferred_time", "sb_status"
    )
    return with_position(live, listing_order())


LIVE_SERVICE_BOOKINGS_SQL = """
SELECT sb_id, sb_preferred_date, sb_preferred_time, sb_status,
       row_number() OVER (ORDER BY sb_preferred_date DESC, sb_preferred_time DESC, sb_id) AS position
FROM service_booking WHERE sb_deleted_at IS NULL
"""


def _service_filter(
    t,
    statuses,
    priorities,
    date_from,
    date_to,
    technician_id=None,
    has_technician: bool | None = None,
) -> DataFrame:
    sb = t.service_booking.filter(is_live("sb_deleted_at"))
    if statuses is not None:
        sb = sb.filter(F.col("sb_status").isin(*sorted(statuses)))
    if priorities is not None:
        sb = sb.filter(F.col("sb_priority").isin(*sorted(priorities)))
    if date_from is not None:
        sb = sb.filter(F.col("sb_preferred_date") >= day(date_from))
    if date_to is not None:
        sb = sb.filter(F.col("sb_preferred_date") <= day(date_to))
    crews = t.booking_assignment.select(F.col("ba_booking_id").alias("sb_id"), "ba_technician_id")
    if technician_id is not None:
        sb = sb.join(crews.filter(F.col("ba_technician_id") == F.lit(technician_id)), "sb_id", "left_semi")
    if has_technician is not None:
        sb = sb.join(crews, "sb_id", "left_semi" if has_technician else "left_anti")
    return sb


def filter_service_bookings(
    t,
    statuses=("confirmed", "in-progress"),
    priorities=("urgent",),
    date_from="2025-10-01",
    date_to="2025-12-31",
    technician_id=None,
    has_technician: bool | None = None,
) -> DataFrame:
    """Live service bookings matching every given criterion (None omits one)."""
    return _service_filter(t, statuses, priorities, date_from, date_to, technician_id, has_technician).select(
        "sb_id", "sb_status", "sb_priority", "sb_preferred_date"
    )


FILTER_SERVICE_BOOKINGS_SQL = """
SELECT sb_id, sb_status, sb_priority, sb_preferred_date FROM service_booking
WHERE sb_deleted_at IS NULL AND sb_status IN ('confirmed','in-progress') AND sb_priority IN ('urgent')
  AND sb_preferred_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
"""


def count_service_bookings(
    t,
    statuses=("pending", "confirmed"),
    priorities=PRIORITIES,
    date_from="2025-01-01",
    date_to="2025-12-31",
    has_technician: bool | None = True,
) -> DataFrame:
    """Number of live service bookings matching the listing criteria, each once."""
    return _service_filter(t, statuses, priorities, date_from, date_to, None, has_technician).agg(
        F.count(F.lit(1)).alias("bookings")
    )


COUNT_SERVICE_BOOKINGS_SQL = """
SELECT count(*) AS bookings FROM service_booking sb
WHERE sb_deleted_at IS NULL AND sb_status IN ('pending','confirmed') AND sb_priority IN ('normal','moderate','urgent')
  AND sb_preferred_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND EXISTS (SELECT 1 FROM booking_assignment ba WHERE ba.ba_booking_id = sb.sb_id)
"""


def filter_product_bookings(
    t,
    status: str | None = "confirmed",
    prod_id=None,
    technician_id=None,
    has_technician: bool | None = False,
) -> DataFrame:
    """Live product orders by status, product, technician or crew presence, newest first."""
    pb = t.product_booking.filter(is_live("pb_deleted_at"))
    if status is not None:
        pb = pb.filter(F.col("pb_status") == F.lit(status))
    if prod_id is not None:
        variants = t.product_variant.filter(F.col("prod_id") == F.lit(prod_id)).select(
            F.col("var_id").alias("pb_variant_id")
        )
        pb = pb.join(variants, "pb_variant_id", "left_semi")
    crews = t.product_assignment.select(F.col("pa_order_id").alias("pb_id"), "pa_technician_id")
    if technician_id is not None:
        pb = pb.join(crews.filter(F.col("pa_technician_id") == F.lit(technician_id)), "pb_id", "left_semi")
    elif has_technician is not None:
        pb = pb.join(crews, "pb_id", "left_semi" if has_technician else "left_anti")
    return pb.select("pb_id", "pb_status", "pb_order_date").orderBy(
        F.desc_nulls_last("pb_order_date"), F.desc("pb_id")
    )


FILTER_PRODUCT_BOOKINGS_SQL = """
SELECT pb_id, pb_status, pb_order_date FROM product_booking pb
WHERE pb_deleted_at IS NULL AND pb_status = 'confirmed'
  AND NOT EXISTS (SELECT 1 FROM product_assignment pa WHERE pa.pa_order_id = pb.pb_id)
"""


def date_preset_window(preset: str, as_of) -> tuple[_dt.datetime | None, _dt.datetime | None] | None:
    """[start, end) of a named window relative to ``as_of``; None for an unknown preset."""
    d = as_datetime(as_of).date()
    midnight = _dt.datetime(d.year, d.month, d.day)
    first = _dt.datetime(d.year, d.month, 1)
    next_first = _dt.datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)
    prev_first = _dt.datetime(d.year - (d.month == 1), (d.month - 2) % 12 + 1, 1)
    windows = {
        "today": (midnight, midnight + _dt.timedelta(days=1)),
        "yesterday": (midnight - _dt.timedelta(days=1), midnight),
        "last7days": (midnight - _dt.timedelta(days=7), None),
        "last30days": (midnight - _dt.timedelta(days=30), None),
        "thisMonth": (first, next_first),
        "lastMonth": (prev_first, first),
    }
    return windows.get(preset)


def filter_date_preset(t, preset: str = "last30days", as_of=AS_OF) -> DataFrame:
    """Live product orders whose order time falls in a named window."""
    pb = t.product_booking.filter(is_live("pb_deleted_at"))
    window = date_preset_window(preset, as_of)
    if window is not None:
        start, end = window
        pb = pb.filter(F.col("pb_order_date") >= ts(start))
        if end is not None:
            pb = pb.filter(F.col("pb_order_date") < ts(end))
    return pb.select("pb_id", "pb_order_date")


FILTER_DATE_PRESET_SQL = """
SELECT pb_id, pb_order_date FROM product_booking
WHERE pb_deleted_at IS NULL AND pb_order_date >= TIMESTAMP '2025-12-02 00:00:00'
"""


def role_name(col: str = "ua_role_id") -> Column:
    expr = None
    for rid, name in ROLE_NAMES.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == F.lit(rid), F.lit(name))
    return expr


def filter_users(t, role: str | None = None, status: str | None = None) -> DataFrame:
    """Live accounts with role name and active state, ordered by last then first name."""
    ua = t.user_account.filter(is_live("ua_deleted_at"))
    if role is not None:
        ids = [rid for rid, name in ROLE_NAMES.items() if name == role]
        ua = ua.filter(F.col("ua_role_id").isin(*ids))
    if status == "active":
        ua = ua.filter(is_true("ua_is_active"))
    elif status == "inactive":
        ua = ua.filter(~is_true("ua_is_active"))
    listed = ua.select(
        "ua_id", "ua_first_name", "ua_last_name", role_name().alias("role_name"),
        F.when(is_true("ua_is_active"), "active").otherwise("inactive").alias("status"),
    )
    return with_position(listed, [F.asc("ua_last_name"), F.asc("ua_first_name"), F.asc("ua_id")])


FILTER_USERS_SQL = """
SELECT ua_id, ua_first_name, ua_last_name,
  CASE ua_role_id WHEN 1 THEN 'customer' WHEN 2 THEN 'technician' WHEN 3 THEN 'admin' END AS role_name,
  CASE WHEN ua_is_active THEN 'active' ELSE 'inactive' END AS status,
  row_number() OVER (ORDER BY ua_last_name COLLATE "C", ua_first_name COLLATE "C", ua_id) AS position
FROM user_account WHERE ua_deleted_at IS NULL
"""


def search_users(t, term: str = "mar") -> DataFrame:
    """Live accounts whose first name, last name or email matches ``%term%`` ignoring case."""
    pattern = F.lower(F.lit(f"%{term}%"))
    hit = (
        F.like(F.lower("ua_first_name"), pattern)
        | F.like(F.lower("ua_last_name"), pattern)
        | F.like(F.lower("ua_email"), pattern)
    )
    return t.user_account.filter(is_live("ua_deleted_at") & F.coalesce(hit, F.lit(False))).select(
        "ua_id", "ua_first_name", "ua_last_name", "ua_email"
    )


SEARCH_USERS_SQL = """
SELECT ua_id, ua_first_name, ua_last_name, ua_email FROM user_account
WHERE ua_deleted_at IS NULL AND (lower(ua_first_name) LIKE '%mar%' OR lower(ua_last_name) LIKE '%mar%'
  OR lower(ua_email) LIKE '%mar%')
"""


def recently_active_users(t, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Live, active accounts that logged in within ``days`` of ``as_of``, latest first."""
    cutoff = as_datetime(as_of) - _dt.timedelta(days=days)
    ua = t.user_account.filter(
        is_live("ua_deleted_at") & is_true("ua_is_active") & (F.col("ua_last_login") >= ts(cutoff))
    ).select("ua_id", "ua_last_login")
    return with_position(ua, [F.desc("ua_last_login"), F.asc("ua_id")])


RECENTLY_ACTIVE_USERS_SQL = """
SELECT ua_id, ua_last_login, row_number() OVER (ORDER BY ua_last_login DESC, ua_id) AS position
FROM user_account WHERE ua_deleted_at IS NULL AND ua_is_active AND ua_last_login >= TIMESTAMP '2025-12-02 00:00:00'
"""


def dormant_users(t, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Live accounts that never logged in or not within ``days``, never-logged-in first."""
    cutoff = as_datetime(as_of) - _dt.timedelta(days=days)
    ua = t.user_account.filter(
        is_live("ua_deleted_at") & (F.col("ua_last_login").isNull() | (F.col("ua_last_login") < ts(cutoff)))
    ).select("ua_id", "ua_last_login")
    return with_position(ua, [F.asc_nulls_first("ua_last_login"), F.asc("ua_id")])


DORMANT_USERS_SQL = """
SELECT ua_id, ua_last_login, row_number() OVER (ORDER BY ua_last_login ASC NULLS FIRST, ua_id) AS position
FROM user_account WHERE ua_deleted_at IS NULL AND (ua_last_login IS NULL OR ua_last_login < TIMESTAMP '2025-10-03 00:00:00')
"""


def _contains_ci(col: Column, needle: str) -> Column:
    return F.coalesce(F.lower(col).contains(F.lower(F.lit(needle))), F.lit(False))


def search_booking_history(
    t, as_of=AS_OF, days: int = 90, status: str = "Completed", term: str = "clean"
) -> DataFrame:
    """Booking history of both channels by recency, status (any case) and a free-text term."""
    as_of = as_datetime(as_of)
    term = term.strip()
    since = as_of - _dt.timedelta(days=days)
    midnight = _dt.datetime(since.year, since.month, since.day)
    types = F.broadcast(t.service_type.select(F.col("st_id").alias("sb_service_type_id"), "st_name", "st_description"))
    service = (
        t.service_booking.filter(
            is_live("sb_deleted_at")
            & (F.lower("sb_status") == F.lower(F.lit(status)))
            & (F.col("sb_created_at") >= ts(midnight))
        )
        .join(types, "sb_service_type_id", "left")
        .filter(
            _contains_ci(F.col("st_name"), term)
            | _contains_ci(F.col("st_description"), term)
            | _contains_ci(F.concat(F.lit("srv-"), F.col("sb_id").cast("string")), term)
        )
        .select(F.lit("service").alias("channel"), F.col("sb_id").alias("booking_id"),
                F.col("sb_customer_id").alias("customer_id"))
    )
    variants = t.product_variant.select(F.col("var_id").alias("pb_variant_id"), "var_capacity", "prod_id")
    products = t.product.select("prod_id", "prod_name")
    product = (
        t.product_booking.filter(
            is_live("pb_deleted_at")
            & (F.lower("pb_status") == F.lower(F.lit(status)))
            & (F.col("pb_order_date") >= ts(since))
        )
        .join(variants, "pb_variant_id", "left")
        .join(products, "prod_id", "left")
        .filter(
            _contains_ci(F.col("prod_name"), term)
            | _contains_ci(F.col("var_capacity"), term)
            | _contains_ci(F.concat(F.lit("pb-"), F.col("pb_id").cast("string")), term)
        )
        .select(F.lit("product").alias("channel"), F.col("pb_id").alias("booking_id"),
                F.col("pb_customer_id").alias("customer_id"))
    )
    return service.unionByName(product)


SEARCH_BOOKING_HISTORY_SQL = """
SELECT 'service' AS channel, sb_id AS booking_id, sb_customer_id AS customer_id
FROM service_booking sb LEFT JOIN service_type st ON st.st_id = sb.sb_service_type_id
WHERE sb_deleted_at IS NULL AND lower(sb_status) = 'completed' AND sb_created_at >= TIMESTAMP '2025-10-03 00:00:00'
  AND (contains(lower(st_name), 'clean') IS TRUE OR contains(lower(st_description), 'clean') IS TRUE
       OR contains('srv-' || CAST(sb_id AS VARCHAR), 'clean'))
UNION ALL
SELECT 'product', pb_id, pb_customer_id FROM product_booking pb
LEFT JOIN product_variant v ON v.var_id = pb.pb_variant_id LEFT JOIN product p ON p.prod_id = v.prod_id
WHERE pb_deleted_at IS NULL AND lower(pb_status) = 'completed' AND pb_order_date >= TIMESTAMP '2025-10-03 00:00:00'
  AND (contains(lower(p.prod_name), 'clean') IS TRUE OR contains(lower(v.var_capacity), 'clean') IS TRUE
       OR contains('pb-' || CAST(pb_id AS VARCHAR), 'clean'))
"""


def search_warehouses(t, term: str = "brgy", limit: int = 10) -> DataFrame:
    """First ``limit`` live warehouses by name whose name or location contains ``term``."""
    hits = t.warehouse.filter(
        is_live("whouse_deleted_at")
        & (_contains_ci(F.col("whouse_name"), term) | _contains_ci(F.col("whouse_location"), term))
    ).select("whouse_id", "whouse_name", "whouse_location")
    ranked = top_positions(hits, [F.asc_nulls_last("whouse_name"), F.asc("whouse_id")], limit, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "whouse_id", "whouse_name", "whouse_location")


SEARCH_WAREHOUSES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY whouse_name COLLATE "C" ASC NULLS LAST, whouse_id) AS INT) AS rank,
         whouse_id, whouse_name, whouse_location FROM warehouse
  WHERE whouse_deleted_at IS NULL AND (contains(lower(whouse_name), 'brgy') IS TRUE OR contains(lower(whouse_location), 'brgy') IS TRUE)
) WHERE rank <= 10
"""


def active_service_types(t) -> DataFrame:
    """Service types open for booking, by name."""
    active = t.service_type.filter(is_true("st_is_active")).select("st_id", "st_code", "st_name", "st_description")
    return with_position(active, [F.asc("st_name"), F.asc("st_id")])


ACTIVE_SERVICE_TYPES_SQL = """
SELECT st_id, st_code, st_name, st_description, row_number() OVER (ORDER BY st_name COLLATE "C", st_id) AS position
FROM service_type WHERE st_is_active
"""


def technician_directory(t, available: bool | None = True) -> DataFrame:
    """Technicians with an active account, optionally only the available ones."""
    te = t.technician
    if available is not None:
        te = te.filter(F.col("te_is_available") == F.lit(available))
    accounts = t.user_account.filter(is_true("ua_is_active")).select(
        F.col("ua_id").alias("te_account_id"), "ua_first_name", "ua_last_name", "ua_email", "ua_phone_number"
    )
    return te.join(accounts, "te_account_id").select(
        "te_account_id", full_name("ua_first_name", "ua_last_name").alias("full_name"),
        "ua_email", "ua_phone_number", "te_is_available",
    )


TECHNICIAN_DIRECTORY_SQL = """
SELECT te_account_id, ua_first_name || ' ' || ua_last_name AS full_name, ua_email, ua_phone_number, te_is_available
FROM technician te JOIN user_account ua ON ua.ua_id = te.te_account_id
WHERE ua.ua_is_active AND te.te_is_available = true
"""


def _listed_columns(t) -> DataFrame:
    """Live service bookings with the text columns the admin list shows."""
    customers = t.user_account.select(
        F.col("ua_id").alias("sb_customer_id"), full_name("ua_first_name", "ua_last_name").alias("customer_name")
    )
    types = F.broadcast(t.service_type.select(F.col("st_id").alias("sb_service_type_id"), F.col("st_name").alias("type_name")))
    return (
        t.service_booking.filter(is_live("sb_deleted_at"))
        .join(customers, "sb_customer_id", "left")
        .join(types, "sb_service_type_id", "left")
    )


def words_match(query: str, columns: list[Column]) -> Column:
    """Every white-space word of ``query`` occurs, ignoring case, in some column."""
    cond = F.lit(True)
    for word in query.split():
        needle = F.lower(F.lit(word))
        hit = F.lit(False)
        for col in columns:
            hit = hit | F.coalesce(F.lower(col).contains(needle), F.lit(False))
        cond = cond & hit
    return cond


def _listing_text() -> list[Column]:
    return [
        F.col("sb_id").cast("string"),
        F.coalesce(F.col("customer_name"), F.lit("")),
        F.coalesce(F.col("type_name"), F.lit("")),
        F.col("sb_status"),
        F.col("sb_priority"),
        F.col("sb_address"),
    ]


def listing_text_search(t, query: str = "urgent repair") -> DataFrame:
    """Service bookings where every word of ``query`` appears in some listed column."""
    return _listed_columns(t).filter(words_match(query, _listing_text())).select("sb_id")


LISTING_TEXT_SEARCH_SQL = """
WITH l AS (
  SELECT sb_id, CAST(sb_id AS VARCHAR) AS c1, COALESCE(ua.ua_first_name || ' ' || ua.ua_last_name, '') AS c2,
         COALESCE(st.st_name, '') AS c3, sb_status AS c4, sb_priority AS c5, sb_address AS c6
  FROM service_booking sb LEFT JOIN user_account ua ON ua.ua_id = sb.sb_customer_id
  LEFT JOIN service_type st ON st.st_id = sb.sb_service_type_id WHERE sb_deleted_at IS NULL)
SELECT sb_id FROM l WHERE
  (contains(lower(c1),'urgent') OR contains(lower(c2),'urgent') OR contains(lower(c3),'urgent')
   OR COALESCE(contains(lower(c4),'urgent'), false) OR COALESCE(contains(lower(c5),'urgent'), false) OR COALESCE(contains(lower(c6),'urgent'), false))
  AND (contains(lower(c1),'repair') OR contains(lower(c2),'repair') OR contains(lower(c3),'repair')
   OR COALESCE(contains(lower(c4),'repair'), false) OR COALESCE(contains(lower(c5),'repair'), false) OR COALESCE(contains(lower(c6),'repair'), false))
"""


def parse_order(order: str, columns: list[str]) -> list[Column]:
    """Sort terms ``col ASC|DESC`` naming known columns; others are ignored."""
    terms = []
    for raw in order.split(","):
        parts = raw.split()
        if len(parts) != 2 or parts[0] not in columns or parts[1].upper() not in ("ASC", "DESC"):
            continue
        col = F.col(parts[0])
        terms.append(col.asc_nulls_last() if parts[1].upper() == "ASC" else col.desc_nulls_last())
    return terms


def paginate_service_bookings(
    t, order: str = "sb_priority ASC, sb_preferred_date DESC, bogus DESC", page: int = 3, size: int = 25
) -> DataFrame:
    """One page of live service bookings under a caller-given sort, with the page count."""
    live = t.service_booking.filter(is_live("sb_deleted_at"))
    terms = parse_order(order, live.columns) + [F.asc("sb_id")]
    pages = live.agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("bigint").alias("total_pages"))
    return page_of(live, terms, page, size).select(
        "sb_id", "position", pages.scalar().alias("total_pages")
    )


PAGINATE_SERVICE_BOOKINGS_SQL = """
SELECT sb_id, position, (SELECT CAST(ceil(count(*) / 25.0) AS BIGINT) FROM service_booking WHERE sb_deleted_at IS NULL) AS total_pages
FROM (SELECT sb_id, row_number() OVER (ORDER BY sb_priority COLLATE "C" ASC NULLS LAST, sb_preferred_date DESC NULLS LAST, sb_id) AS position
      FROM service_booking WHERE sb_deleted_at IS NULL) WHERE position BETWEEN 51 AND 75
"""


def lookup_accounts_by_email(t) -> DataFrame:
    """Resolve the email of every login request to its account, deleted ones included."""
    logins = requests_of_kind(t.api_request, "login").filter(
        F.col("is_json") & F.map_contains_key(F.col("fields"), F.lit("email"))
    ).select("request_id", get(F.col("fields"), "email").alias("email"))
    accounts = t.user_account.select(F.col("ua_email").alias("email"), "ua_id", "ua_deleted_at")
    return logins.join(accounts, "email", "left").select(
        "request_id", "email", "ua_id", F.when(F.col("ua_id").isNotNull(), F.col("ua_deleted_at").isNotNull()).alias("deleted")
    )


LOOKUP_ACCOUNTS_BY_EMAIL_SQL = """
SELECT r.request_id, r.email, ua.ua_id, CASE WHEN ua.ua_id IS NOT NULL THEN ua.ua_deleted_at IS NOT NULL END AS deleted
FROM (SELECT DISTINCT request_id, json_extract_string(body, '$.email') AS email FROM api_request
      WHERE kind = 'login' AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.email')) r
LEFT JOIN user_account ua ON ua.ua_email = r.email
"""



def filter_rows(df: DataFrame, equals: dict | None = None, term: str | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Generic listing filter: every ``column == value`` of ``equals`` holds and
    every white-space word of ``term`` occurs, ignoring case, in some of ``columns``."""
    for col, value in (equals or {}).items():
        df = df.filter(F.col(col) == F.lit(value))
    if term and term.strip():
        cols = [F.col(c).cast("string") for c in (columns or df.columns)]
        df = df.filter(words_match(term, cols))
    return df
