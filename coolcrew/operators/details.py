"""Detail views: bookings, orders, lots and assignments joined to their
dimensions, plus nested crews and product documents.

Dimensions are joined by key and left to Spark's size-checked join choice
(broadcast below ``spark.sql.autoBroadcastJoinThreshold``, sort-merge above);
only ``service_type``, a fixed catalogue, is always broadcast.  Nested arrays
are built per key with ``collect_list`` after the join, so no group ever holds
more than one booking's crew or one product's children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.functions.columns import ACTIVE_ASSIGNMENT, day, full_name, is_live
from coolcrew.operators import channels


def _micros(col: str) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, for sort keys."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def _types(t) -> DataFrame:
    # service_type is a fixed catalogue of a handful of rows.
    return F.broadcast(t.service_type)


def user_profiles(t, role: int = 2) -> DataFrame:
    """Live accounts of one role with the technician availability flag."""
    ua = t.user_account.filter(is_live("ua_deleted_at") & (F.col("ua_role_id") == F.lit(role)))
    cols = ["ua_id", "ua_first_name", "ua_last_name", "ua_email", "ua_phone_number", "ua_is_active"]
    if role == 2:
        te = t.technician.select(F.col("te_account_id").alias("ua_id"), "te_is_available")
        return ua.join(te, "ua_id", "left").select(*cols, "te_is_available")
    return ua.select(*cols, F.lit(None).cast("boolean").alias("te_is_available"))


USER_PROFILES_SQL = """
SELECT ua_id, ua_first_name, ua_last_name, ua_email, ua_phone_number, ua_is_active, te.te_is_available
FROM user_account ua LEFT JOIN technician te ON te.te_account_id = ua.ua_id
WHERE ua.ua_deleted_at IS NULL AND ua.ua_role_id = 2
"""


def service_booking_detail(t) -> DataFrame:
    """Live service bookings with their type and customer contact details."""
    customers = t.user_account.select(
        F.col("ua_id").alias("sb_customer_id"),
        F.col("ua_first_name").alias("customer_first_name"),
        F.col("ua_last_name").alias("customer_last_name"),
        F.col("ua_email").alias("customer_email"),
        F.col("ua_phone_number").alias("customer_phone"),
    )
    types = _types(t).select(F.col("st_id").alias("sb_service_type_id"), "st_code", "st_name", "st_description")
    return (
        t.service_booking.filter(is_live("sb_deleted_at"))
        .join(types, "sb_service_type_id")
        .join(customers, "sb_customer_id")
        .select("sb_id", "sb_status", "st_code", "st_name", "st_description", "customer_first_name",
                "customer_last_name", "customer_email", "customer_phone")
    )


SERVICE_BOOKING_DETAIL_SQL = """
SELECT sb_id, sb_status, st_code, st_name, st_description, ua_first_name, ua_last_name, ua_email, ua_phone_number
FROM service_booking sb JOIN service_type st ON st.st_id = sb.sb_service_type_id
JOIN user_account ua ON ua.ua_id = sb.sb_customer_id WHERE sb.sb_deleted_at IS NULL
"""


def product_booking_detail(t) -> DataFrame:
    """Live product orders with customer, variant prices and product."""
    customers = t.user_account.select(
        F.col("ua_id").alias("pb_customer_id"), full_name("ua_first_name", "ua_last_name").alias("customer_name")
    )
    variants = t.product_variant.select(F.col("var_id").alias("pb_variant_id"), "var_capacity", "var_srp_price", "prod_id")
    return (
        t.product_booking.filter(is_live("pb_deleted_at"))
        .join(customers, "pb_customer_id")
        .join(variants, "pb_variant_id")
        .join(t.product.select("prod_id", "prod_name"), "prod_id")
        .select("pb_id", "pb_status", "pb_quantity", "customer_name", "var_capacity", "var_srp_price",
                "prod_id", "prod_name")
    )


PRODUCT_BOOKING_DETAIL_SQL = """
SELECT pb_id, pb_status, pb_quantity, ua.ua_first_name || ' ' || ua.ua_last_name, v.var_capacity, v.var_srp_price,
       p.prod_id, p.prod_name
FROM product_booking pb JOIN user_account ua ON ua.ua_id = pb.pb_customer_id
JOIN product_variant v ON v.var_id = pb.pb_variant_id JOIN product p ON p.prod_id = v.prod_id
WHERE pb.pb_deleted_at IS NULL
"""


def inventory_detail(t) -> DataFrame:
    """Live lots with variant, live product and live warehouse, for the stock list."""
    variants = t.product_variant.select("var_id", "var_capacity", "prod_id")
    products = t.product.filter(is_live("prod_deleted_at")).select("prod_id", "prod_name")
    warehouses = t.warehouse.filter(is_live("whouse_deleted_at")).select("whouse_id", "whouse_name")
    return (
        t.inventory.filter(is_live("inve_deleted_at"))
        .join(variants, "var_id")
        .join(products, "prod_id")
        .join(warehouses, "whouse_id")
        .select("inve_id", "var_id", "var_capacity", "prod_id", "prod_name", "whouse_id", "whouse_name",
                "inve_type", "quantity")
    )


INVENTORY_DETAIL_SQL = """
SELECT i.inve_id, i.var_id, v.var_capacity, p.prod_id, p.prod_name, w.whouse_id, w.whouse_name, i.inve_type, i.quantity
FROM inventory i JOIN product_variant v ON v.var_id = i.var_id
JOIN product p ON p.prod_id = v.prod_id AND p.prod_deleted_at IS NULL
JOIN warehouse w ON w.whouse_id = i.whouse_id AND w.whouse_deleted_at IS NULL
WHERE i.inve_deleted_at IS NULL
"""


def sellable_lot_rows(t) -> DataFrame:
    """Live Regular lots holding stock in a warehouse that exists (the sellable stock)."""
    return t.inventory.filter(
        is_live("inve_deleted_at") & (F.col("inve_type") == "Regular") & (F.col("quantity") > 0)
    ).join(t.warehouse.select("whouse_id"), "whouse_id", "left_semi")


def sellable_lots(t) -> DataFrame:
    """Sellable lots with variant capacity and warehouse name."""
    return (
        t.inventory.filter(is_live("inve_deleted_at") & (F.col("inve_type") == "Regular") & (F.col("quantity") > 0))
        .join(t.product_variant.select("var_id", "var_capacity"), "var_id")
        .join(t.warehouse.select("whouse_id", "whouse_name"), "whouse_id")
        .select("inve_id", "var_id", "var_capacity", "whouse_id", "whouse_name", "quantity", "inve_updated_at")
    )


SELLABLE_LOTS_SQL = """
SELECT i.inve_id, i.var_id, v.var_capacity, w.whouse_id, w.whouse_name, i.quantity, i.inve_updated_at
FROM inventory i JOIN product_variant v ON v.var_id = i.var_id JOIN warehouse w ON w.whouse_id = i.whouse_id
WHERE i.inve_deleted_at IS NULL AND i.inve_type = 'Regular' AND i.quantity > 0
"""


def low_stock(t) -> DataFrame:
    """Live lots at or below their live warehouse's restock threshold, smallest first."""
    variants = t.product_variant.select("var_id", "var_capacity", "prod_id")
    products = t.product.filter(is_live("prod_deleted_at")).select("prod_id", "prod_name")
    warehouses = t.warehouse.filter(
        is_live("whouse_deleted_at") & (F.col("whouse_restock_threshold") > 0)
    ).select("whouse_id", "whouse_name", F.col("whouse_restock_threshold").alias("threshold"))
    return (
        t.inventory.filter(is_live("inve_deleted_at"))
        .join(warehouses, "whouse_id")
        .filter(F.col("quantity") <= F.col("threshold"))
        .join(variants, "var_id")
        .join(products, "prod_id")
        .select("inve_id", "prod_id", "prod_name", "var_id", "var_capacity", "whouse_id", "whouse_name",
                "quantity", "threshold")
        .orderBy("quantity", "inve_id")
    )


LOW_STOCK_SQL = """
SELECT i.inve_id, p.prod_id, p.prod_name, v.var_id, v.var_capacity, w.whouse_id, w.whouse_name, i.quantity,
       w.whouse_restock_threshold AS threshold
FROM inventory i JOIN product_variant v ON v.var_id = i.var_id
JOIN product p ON p.prod_id = v.prod_id AND p.prod_deleted_at IS NULL
JOIN warehouse w ON w.whouse_id = i.whouse_id AND w.whouse_deleted_at IS NULL AND w.whouse_restock_threshold > 0
WHERE i.inve_deleted_at IS NULL AND i.quantity <= w.whouse_restock_threshold
"""


def restock_plan(t) -> DataFrame:
    """Units needed per low-stock lot to reach the threshold, and a reorder of at least one."""
    lots = low_stock(t)
    needed = F.col("threshold") - F.col("quantity")
    return lots.select(
        "inve_id", "whouse_id", "quantity", "threshold", needed.alias("needed"),
        F.greatest(needed, F.lit(1)).alias("suggested"),
    )


RESTOCK_PLAN_SQL = """
SELECT i.inve_id, w.whouse_id, i.quantity, w.whouse_restock_threshold,
       w.whouse_restock_threshold - i.quantity, greatest(w.whouse_restock_threshold - i.quantity, 1)
FROM inventory i JOIN product_variant v ON v.var_id = i.var_id
JOIN product p ON p.prod_id = v.prod_id AND p.prod_deleted_at IS NULL
JOIN warehouse w ON w.whouse_id = i.whouse_id AND w.whouse_deleted_at IS NULL AND w.whouse_restock_threshold > 0
WHERE i.inve_deleted_at IS NULL AND i.quantity <= w.whouse_restock_threshold
"""

CREW_MEMBER = (
    "struct<technician_id:bigint,first_name:string,last_name:string,phone:string,status:string,notes:string>"
)


def booking_crew(t) -> DataFrame:
    """Per live booking of both channels, its crew as an ordered array (never null)."""
    techs = t.user_account.select(
        F.col("ua_id").alias("technician_id"), F.col("ua_first_name").alias("first_name"),
        F.col("ua_last_name").alias("last_name"), F.col("ua_phone_number").alias("phone"),
    )
    shown = channels.assignments(t).filter(
        (F.col("channel") == channels.PRODUCT) | ~F.coalesce(F.col("status") == "cancelled", F.lit(False))
    )
    member = F.struct(
        F.col("assigned_at").isNull().alias("k0"),
        (-_micros("assigned_at")).alias("k1"),
        F.col("technician_id").alias("k2"),
        F.struct("technician_id", "first_name", "last_name", "phone", "status", "notes").alias("m"),
    )
    crews = (
        shown.join(techs, "technician_id")
        .groupBy("channel", "booking_id")
        .agg(F.sort_array(F.collect_list(member)).alias("crew"))
        .select("channel", "booking_id", F.transform("crew", lambda x: x["m"]).alias("crew"))
    )
    live = channels.bookings(t).filter(is_live("deleted_at")).select("channel", "booking_id")
    empty = F.array().cast(f"array<{CREW_MEMBER}>")
    return live.join(crews, ["channel", "booking_id"], "left").select(
        "channel", "booking_id", F.coalesce(F.col("crew"), empty).alias("crew")
    )


def technician_assignments(t) -> DataFrame:
    """Every assignment over both channels with slot, address, booking status, customer and item."""
    customers = t.user_account.select(
        F.col("ua_id").alias("customer_id"), full_name("ua_first_name", "ua_last_name").alias("customer_name")
    )
    service_items = t.service_booking.join(
        _types(t).select(F.col("st_id").alias("sb_service_type_id"), "st_name"), "sb_service_type_id"
    ).select(F.lit(channels.SERVICE).alias("channel"), F.col("sb_id").alias("booking_id"),
             F.col("st_name").alias("item"))
    product_items = (
        t.product_booking.select("pb_id", F.col("pb_variant_id").alias("var_id"))
        .join(t.product_variant.select("var_id", "prod_id"), "var_id")
        .join(t.product.select("prod_id", "prod_name"), "prod_id")
        .select(F.lit(channels.PRODUCT).alias("channel"), F.col("pb_id").alias("booking_id"),
                F.col("prod_name").alias("item"))
    )
    items = service_items.unionByName(product_items)
    booked = channels.bookings(t).select(
        "channel", "booking_id", "customer_id", "preferred_date", "preferred_time", "address",
        F.col("status").alias("booking_status"),
    )
    return (
        channels.assignments(t)
        .join(booked, ["channel", "booking_id"])
        .join(customers, "customer_id")
        .join(items, ["channel", "booking_id"])
        .select("channel", "assignment_id", "technician_id", "booking_id", "status", "preferred_date",
                "preferred_time", "address", "booking_status", "customer_name", "item")
        .orderBy("technician_id", F.desc("preferred_date"), F.desc("preferred_time"), "channel", "assignment_id")
    )


TECHNICIAN_ASSIGNMENTS_SQL = """
SELECT 'service', ba_id, ba_technician_id, ba_booking_id, ba_status, sb_preferred_date, sb_preferred_time, sb_address,
       sb_status, ua.ua_first_name || ' ' || ua.ua_last_name, st.st_name
FROM booking_assignment ba JOIN service_booking sb ON sb.sb_id = ba.ba_booking_id
JOIN user_account ua ON ua.ua_id = sb.sb_customer_id JOIN service_type st ON st.st_id = sb.sb_service_type_id
UNION ALL
SELECT 'product', pa_id, pa_technician_id, pa_order_id, pa_status, pb_preferred_date, pb_preferred_time, pb_address,
       pb_status, ua.ua_first_name || ' ' || ua.ua_last_name, p.prod_name
FROM product_assignment pa JOIN product_booking pb ON pb.pb_id = pa.pa_order_id
JOIN user_account ua ON ua.ua_id = pb.pb_customer_id JOIN product_variant v ON v.var_id = pb.pb_variant_id
JOIN product p ON p.prod_id = v.prod_id
"""


def technician_queue(t, assignment_statuses=ACTIVE_ASSIGNMENT, booking_statuses=None) -> DataFrame:
    """Each technician's live service bookings under the given assignment statuses, earliest first."""
    ba = t.booking_assignment.filter(F.col("ba_status").isin(*assignment_statuses)).select(
        F.col("ba_technician_id").alias("technician_id"), F.col("ba_booking_id").alias("sb_id"), "ba_status"
    )
    sb = t.service_booking.filter(is_live("sb_deleted_at"))
    if booking_statuses is not None:
        sb = sb.filter(F.col("sb_status").isin(*booking_statuses))
    return (
        ba.join(sb.select("sb_id", "sb_preferred_date", "sb_preferred_time", "sb_status"), "sb_id")
        .select("technician_id", "sb_id", "sb_preferred_date", "sb_preferred_time", "ba_status", "sb_status")
        .orderBy("technician_id", "sb_preferred_date", "sb_preferred_time", "sb_id")
    )


TECHNICIAN_QUEUE_SQL = """
SELECT ba_technician_id, sb_id, sb_preferred_date, sb_preferred_time, ba_status, sb_status
FROM booking_assignment ba JOIN service_booking sb ON sb.sb_id = ba.ba_booking_id AND sb.sb_deleted_at IS NULL
WHERE ba.ba_status IN ('assigned', 'in-progress')
"""


def unassigned_bookings(t, status: str = "confirmed") -> DataFrame:
    """Live service bookings in a status with no active technician assignment."""
    active = t.booking_assignment.filter(F.col("ba_status").isin(*ACTIVE_ASSIGNMENT)).select(
        F.col("ba_booking_id").alias("sb_id")
    )
    return (
        t.service_booking.filter(is_live("sb_deleted_at") & (F.col("sb_status") == F.lit(status)))
        .join(active, "sb_id", "left_anti")
        .select("sb_id", "sb_customer_id", "sb_preferred_date", "sb_preferred_time")
    )


UNASSIGNED_BOOKINGS_SQL = """
SELECT sb_id, sb_customer_id, sb_preferred_date, sb_preferred_time FROM service_booking sb
WHERE sb_deleted_at IS NULL AND sb_status = 'confirmed' AND NOT EXISTS (
  SELECT 1 FROM booking_assignment ba WHERE ba.ba_booking_id = sb.sb_id AND ba.ba_status IN ('assigned','in-progress'))
"""


def technician_schedule(t, start="2026-01-01", end="2026-01-08") -> DataFrame:
    """Active assignments of both channels in an inclusive date range, labelled, in slot order."""
    customers = t.user_account.filter(F.col("ua_role_id") == 1).select(
        F.col("ua_id").alias("customer_id"), full_name("ua_first_name", "ua_last_name").alias("customer_name")
    )
    service_labels = t.service_booking.join(
        _types(t).select(F.col("st_id").alias("sb_service_type_id"), "st_name"), "sb_service_type_id"
    ).select(F.lit(channels.SERVICE).alias("channel"), F.col("sb_id").alias("booking_id"), F.col("st_name").alias("label"))
    product_labels = (
        t.product_booking.select("pb_id", F.col("pb_variant_id").alias("var_id"))
        .join(t.product_variant.select("var_id", "prod_id", "var_capacity"), "var_id")
        .join(t.product.select("prod_id", "prod_name"), "prod_id")
        .select(F.lit(channels.PRODUCT).alias("channel"), F.col("pb_id").alias("booking_id"),
                F.concat("prod_name", F.lit(" ("), "var_capacity", F.lit(")")).alias("label"))
    )
    booked = channels.bookings(t).filter(
        (F.col("preferred_date") >= day(start)) & (F.col("preferred_date") <= day(end))
    ).select("channel", "booking_id", "customer_id", "preferred_date", "preferred_time")
    return (
        channels.assignments(t)
        .filter(F.col("status").isin(*ACTIVE_ASSIGNMENT))
        .join(booked, ["channel", "booking_id"])
        .join(customers, "customer_id")
        .join(service_labels.unionByName(product_labels), ["channel", "booking_id"])
        .select("channel", "assignment_id", "technician_id", "booking_id", "preferred_date", "preferred_time",
                "customer_name", "label")
        .orderBy("preferred_date", "preferred_time", "channel", "assignment_id")
    )


TECHNICIAN_SCHEDULE_SQL = """
SELECT 'service', ba_id, ba_technician_id, ba_booking_id, sb_preferred_date, sb_preferred_time,
       ua.ua_first_name || ' ' || ua.ua_last_name, st.st_name
FROM booking_assignment ba JOIN service_booking sb ON sb.sb_id = ba.ba_booking_id
JOIN user_account ua ON ua.ua_id = sb.sb_customer_id AND ua.ua_role_id = 1
JOIN service_type st ON st.st_id = sb.sb_service_type_id
WHERE ba.ba_status IN ('assigned','in-progress') AND sb_preferred_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-08'
UNION ALL
SELECT 'product', pa_id, pa_technician_id, pa_order_id, pb_preferred_date, pb_preferred_time,
       ua.ua_first_name || ' ' || ua.ua_last_name, p.prod_name || ' (' || v.var_capacity || ')'
FROM product_assignment pa JOIN product_booking pb ON pb.pb_id = pa.pa_order_id
JOIN user_account ua ON ua.ua_id = pb.pb_customer_id AND ua.ua_role_id = 1
JOIN product_variant v ON v.var_id = pb.pb_variant_id JOIN product p ON p.prod_id = v.prod_id
WHERE pa.pa_status IN ('assigned','in-progress') AND pb_preferred_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-08'
"""

VARIANT_ENTRY = "struct<var_id:bigint,var_capacity:string,var_srp_price:decimal(10,2),sellable:bigint>"
LOT_ENTRY = "struct<inve_id:bigint,var_id:bigint,whouse_id:bigint,inve_type:string,quantity:int>"


def sellable_by_variant(t) -> DataFrame:
    """var_id, sellable units (sum over sellable lots)."""
    return sellable_lot_rows(t).groupBy("var_id").agg(F.sum("quantity").cast("bigint").alias("sellable"))


def product_documents(t) -> DataFrame:
    """One nested document per live product: live variants with sellable stock, and their live lots."""
    products = t.product.filter(is_live("prod_deleted_at")).select("prod_id", "prod_name")
    variants = (
        t.product_variant.filter(is_live("var_deleted_at"))
        .join(products.select("prod_id"), "prod_id", "left_semi")
        .select("var_id", "var_capacity", "var_srp_price", "prod_id")
    )
    with_stock = variants.join(sellable_by_variant(t), "var_id", "left").withColumn(
        "sellable", F.coalesce("sellable", F.lit(0)).cast("bigint")
    )
    variant_docs = with_stock.groupBy("prod_id").agg(
        F.sort_array(F.collect_list(F.struct("var_id", "var_capacity", "var_srp_price", "sellable"))).alias("variants")
    )
    lot_docs = (
        t.inventory.filter(is_live("inve_deleted_at"))
        .join(variants.select("var_id", "prod_id"), "var_id")
        .groupBy("prod_id")
        .agg(F.sort_array(F.collect_list(F.struct("inve_id", "var_id", "whouse_id", "inve_type", "quantity"))).alias("lots"))
    )
    return (
        products.join(variant_docs, "prod_id", "left")
        .join(lot_docs, "prod_id", "left")
        .select(
            "prod_id", "prod_name",
            F.coalesce("variants", F.array().cast(f"array<{VARIANT_ENTRY}>")).alias("variants"),
            F.coalesce("lots", F.array().cast(f"array<{LOT_ENTRY}>")).alias("lots"),
        )
    )



BOOKING_CREW_SQL = """
WITH a AS (
  SELECT 'service' AS channel, ba_booking_id AS booking_id, ba_technician_id AS tid, ba_status AS status,
         ba_notes AS notes, ba_assigned_at AS assigned FROM booking_assignment WHERE ba_status IS DISTINCT FROM 'cancelled'
  UNION ALL SELECT 'product', pa_order_id, pa_technician_id, pa_status, pa_notes, pa_assigned_at FROM product_assignment),
c AS (SELECT channel, booking_id,
        list({'technician_id': tid, 'first_name': ua_first_name, 'last_name': ua_last_name, 'phone': ua_phone_number,
              'status': status, 'notes': notes} ORDER BY assigned DESC NULLS LAST, tid) AS crew
      FROM a JOIN user_account ua ON ua.ua_id = a.tid GROUP BY 1, 2),
b AS (SELECT 'service' AS channel, sb_id AS booking_id FROM service_booking WHERE sb_deleted_at IS NULL
      UNION ALL SELECT 'product', pb_id FROM product_booking WHERE pb_deleted_at IS NULL)
SELECT b.channel, b.booking_id, COALESCE(c.crew, []) FROM b LEFT JOIN c USING (channel, booking_id)
"""

PRODUCT_DOCUMENTS_SQL = """
WITH lp AS (SELECT prod_id, prod_name FROM product WHERE prod_deleted_at IS NULL),
lv AS (SELECT v.* FROM product_variant v JOIN lp USING (prod_id) WHERE v.var_deleted_at IS NULL),
s AS (SELECT i.var_id, SUM(i.quantity) AS q FROM inventory i
      WHERE i.inve_deleted_at IS NULL AND i.inve_type = 'Regular' AND i.quantity > 0
        AND EXISTS (SELECT 1 FROM warehouse w WHERE w.whouse_id = i.whouse_id) GROUP BY i.var_id),
vd AS (SELECT lv.prod_id, list({'var_id': lv.var_id, 'var_capacity': lv.var_capacity, 'var_srp_price': lv.var_srp_price,
                                'sellable': COALESCE(s.q, 0)} ORDER BY lv.var_id) AS variants
       FROM lv LEFT JOIN s ON s.var_id = lv.var_id GROUP BY 1),
ld AS (SELECT lv.prod_id, list({'inve_id': i.inve_id, 'var_id': i.var_id, 'whouse_id': i.whouse_id,
                                'inve_type': i.inve_type, 'quantity': i.quantity} ORDER BY i.inve_id) AS lots
       FROM inventory i JOIN lv ON lv.var_id = i.var_id WHERE i.inve_deleted_at IS NULL GROUP BY 1)
SELECT lp.prod_id, lp.prod_name, COALESCE(vd.variants, []), COALESCE(ld.lots, [])
FROM lp LEFT JOIN vd USING (prod_id) LEFT JOIN ld USING (prod_id)
"""


def technician_day_load(t) -> DataFrame:
    """Per technician and preferred date: active jobs over both channels and the
    peak number of jobs that start within any three-hour span (overbooking)."""
    from coolcrew.operators.scheduling import WINDOW_SECONDS

    jobs = (
        channels.assignments(t)
        .filter(F.col("status").isin(*ACTIVE_ASSIGNMENT))
        .join(channels.bookings(t).select("channel", "booking_id", "preferred_date", "preferred_time"),
              ["channel", "booking_id"])
    )
    span = (
        Window.partitionBy("technician_id", "preferred_date")
        .orderBy("preferred_time")
        .rangeBetween(0, WINDOW_SECONDS)
    )
    with_peak = jobs.withColumn("_starting", F.count(F.lit(1)).over(span))
    return with_peak.groupBy("technician_id", F.col("preferred_date").alias("work_date")).agg(
        F.count(F.lit(1)).alias("active_jobs"),
        F.count_if(F.col("channel") == channels.SERVICE).alias("service_jobs"),
        F.count_if(F.col("channel") == channels.PRODUCT).alias("product_jobs"),
        F.min("preferred_time").alias("first_slot"),
        F.max("preferred_time").alias("last_slot"),
        F.max("_starting").alias("peak_3h"),
    )


TECHNICIAN_DAY_LOAD_SQL = """
WITH b AS (SELECT 'service' AS channel, sb_id AS bid, sb_preferred_date AS d, sb_preferred_time AS tm FROM service_booking
           UNION ALL SELECT 'product', pb_id, pb_preferred_date, pb_preferred_time FROM product_booking),
j AS (SELECT 'service' AS channel, ba_technician_id AS tid, d, tm FROM booking_assignment JOIN b ON b.channel = 'service' AND b.bid = ba_booking_id
      WHERE ba_status IN ('assigned','in-progress')
      UNION ALL SELECT 'product', pa_technician_id, d, tm FROM product_assignment JOIN b ON b.channel = 'product' AND b.bid = pa_order_id
      WHERE pa_status IN ('assigned','in-progress')),
w AS (SELECT *, count(*) OVER (PARTITION BY tid, d ORDER BY tm RANGE BETWEEN CURRENT ROW AND 10800 FOLLOWING) AS starting FROM j)
SELECT tid, d, count(*), count(*) FILTER (WHERE channel = 'service'), count(*) FILTER (WHERE channel = 'product'),
       min(tm), max(tm), max(starting) FROM w GROUP BY tid, d
"""
