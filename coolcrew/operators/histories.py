"""What happened to each booking, and what each customer was charged."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.functions.columns import full_name, is_live
from coolcrew.functions.json_fields import as_long, get
from coolcrew.operators import channels
from coolcrew.operators.references import booking_table
from coolcrew.sources.requests import parse_request_log

MONEY = "decimal(38,2)"


def customer_statements(t) -> DataFrame:
    """One statement per customer and month with all completed orders and visits.

    Columns are customer_id, month (its first day), customer_name, lines (channel, id, item, amount, in order of
    time), total, and year_to_date, the customer's total since January.  Names of deleted accounts, products
    and service types are shown; where one is missing, the name is null.
    """
    models = t.product_variant.join(t.product, "prod_id").select(F.col("var_id").alias("pb_variant_id"), F.col("prod_name").alias("item"))
    orders = t.product_booking.filter(is_live("pb_deleted_at") & (F.col("pb_status") == "completed")).join(models, "pb_variant_id", "left").select(
        F.col("pb_customer_id").alias("customer_id"), F.col("pb_order_date").alias("at"), F.lit("product").alias("channel"), F.col("pb_id").alias("id"), "item",
        (F.col("pb_quantity").cast("decimal(10,0)") * F.col("pb_unit_price")).cast(MONEY).alias("amount"))
    types = t.service_type.select(F.col("st_id").alias("sb_service_type_id"), F.col("st_name").alias("item"))
    visits = t.service_booking.filter(is_live("sb_deleted_at") & (F.col("sb_status") == "completed")).join(F.broadcast(types), "sb_service_type_id", "left").select(
        F.col("sb_customer_id").alias("customer_id"), F.col("sb_created_at").alias("at"), F.lit("service").alias("channel"), F.col("sb_id").alias("id"), "item",
        F.coalesce("sb_estimated_cost", F.lit(0)).cast(MONEY).alias("amount"))
    lines = orders.unionByName(visits).filter("at IS NOT NULL").withColumn("month", F.trunc("at", "month"))
    months = lines.groupBy("customer_id", "month").agg(
        F.sort_array(F.collect_list(F.struct("at", "channel", "id", "item", "amount"))).alias("lines"), F.sum("amount").cast(MONEY).alias("total"))
    year = Window.partitionBy("customer_id", F.year("month")).orderBy("month")
    people = t.user_account.select(F.col("ua_id").alias("customer_id"), full_name("ua_first_name", "ua_last_name").alias("customer_name"))
    shown = F.transform("lines", lambda line: line.dropFields("at"))
    return months.withColumn("year_to_date", F.sum("total").over(year).cast(MONEY)).join(people, "customer_id", "left").select(
        "customer_id", "month", "customer_name", shown.alias("lines"), "total", "year_to_date")


CUSTOMER_STATEMENTS_SQL = """
WITH l AS (
  SELECT pb_customer_id AS cid, pb_order_date AS tm, 'product' AS ch, pb_id AS id, p.prod_name AS item,
         CAST(pb_quantity * pb_unit_price AS DECIMAL(38,2)) AS amount
  FROM product_booking LEFT JOIN product_variant v ON v.var_id = pb_variant_id LEFT JOIN product p ON p.prod_id = v.prod_id
  WHERE pb_deleted_at IS NULL AND pb_status = 'completed' AND pb_order_date IS NOT NULL
  UNION ALL
  SELECT sb_customer_id, sb_created_at, 'service', sb_id, st_name, CAST(COALESCE(sb_estimated_cost, 0) AS DECIMAL(38,2))
  FROM service_booking LEFT JOIN service_type ON st_id = sb_service_type_id
  WHERE sb_deleted_at IS NULL AND sb_status = 'completed' AND sb_created_at IS NOT NULL),
m AS (SELECT cid, CAST(date_trunc('month', tm) AS DATE) AS month,
             list({'channel': ch, 'id': id, 'item': item, 'amount': amount} ORDER BY tm, ch, id) AS lines, SUM(amount) AS total
      FROM l GROUP BY 1, 2)
SELECT cid, month, ua_first_name || ' ' || ua_last_name, lines, total, SUM(total) OVER (PARTITION BY cid, year(month) ORDER BY month)
FROM m LEFT JOIN user_account ON ua_id = cid
"""


def booking_timeline(t) -> DataFrame:
    """Everything that happened to or was asked for each booking, in order of time.

    Events are created, deleted, assigned, started and completed, the kind of each request that names the
    booking, and order_edit.  Requests and edits count whether or not they can succeed.  Columns are channel,
    booking_id, position, happened_at, event, source_id (of the booking, assignment, request or edit), actor_id
    and status, the one that a request or edit asks for.
    """
    def events(rows: DataFrame, event: str | Column, at: str, source: str, actor: str | None, status: Column | None = None, channel: Column | None = None) -> DataFrame:
        return rows.select(
            (F.col("channel") if channel is None else channel).alias("channel"), "booking_id", F.col(at).alias("happened_at"),
            (F.lit(event) if isinstance(event, str) else event).alias("event"), F.col(source).alias("source_id"),
            (F.col(actor) if actor else F.lit(None).cast("long")).alias("actor_id"), (F.lit(None).cast("string") if status is None else status).alias("status"))

    visits = t.service_booking.select(F.lit(channels.SERVICE).alias("channel"), F.col("sb_id").alias("booking_id"), F.col("sb_customer_id").alias("customer_id"),
                                      F.col("sb_created_at").alias("created_at"), F.col("sb_deleted_at").alias("deleted_at"))
    orders = t.product_booking.select(F.lit(channels.PRODUCT).alias("channel"), F.col("pb_id").alias("booking_id"), F.col("pb_customer_id").alias("customer_id"),
                                      F.col("pb_created_at").alias("created_at"), F.col("pb_deleted_at").alias("deleted_at"))
    bookings = visits.unionByName(orders)
    crews = channels.assignments(t)
    fields = F.col("fields")
    requests = parse_request_log(t.api_request).filter("is_json").withColumn("_table", booking_table()).filter("_table IS NOT NULL").withColumn(
        "booking_id", as_long(get(fields, "booking_id"))).filter("booking_id IS NOT NULL")
    asked_for = F.when(F.col("_table") == "service_booking", channels.SERVICE).otherwise(channels.PRODUCT)
    edits = t.order_edit.withColumn("booking_id", F.col("oe_order_id"))
    named = [events(requests, F.col("kind"), "received_at", "request_id", "actor_id", get(fields, "status"), asked_for),
             events(edits, "order_edit", "oe_received_at", "oe_id", "oe_actor_id", F.col("oe_status"), F.lit(channels.PRODUCT))]
    named += [events(crews, event, f"{event}_at", "assignment_id", "technician_id") for event in ("assigned", "started", "completed")]
    known = bookings.select("channel", "booking_id")
    every = reduce(DataFrame.unionByName, named).join(known, ["channel", "booking_id"], "left_semi").unionByName(
        events(bookings, "created", "created_at", "booking_id", "customer_id")).unionByName(events(bookings, "deleted", "deleted_at", "booking_id", None))
    place = F.row_number().over(Window.partitionBy("channel", "booking_id").orderBy("happened_at", "event", "source_id"))
    return every.filter("happened_at IS NOT NULL").withColumn("position", place).select(
        "channel", "booking_id", "position", "happened_at", "event", "source_id", "actor_id", "status")


BOOKING_TIMELINE_SQL = r"""
WITH b AS (SELECT 'service' AS ch, sb_id AS id, sb_customer_id AS cid, sb_created_at AS made, sb_deleted_at AS gone FROM service_booking
           UNION ALL SELECT 'product', pb_id, pb_customer_id, pb_created_at, pb_deleted_at FROM product_booking),
a AS (SELECT 'service' AS ch, ba_booking_id AS id, ba_id AS aid, ba_technician_id AS tid, ba_assigned_at AS t1, ba_started_at AS t2, ba_completed_at AS t3 FROM booking_assignment
      UNION ALL SELECT 'product', pa_order_id, pa_id, pa_technician_id, pa_assigned_at, pa_started_at, pa_completed_at FROM product_assignment),
r AS (SELECT DISTINCT request_id, received_at, actor_id, kind, body FROM api_request WHERE json_valid(body) AND regexp_matches(body, '\}\s*$')),
q AS (SELECT *, CASE WHEN kind = 'booking_cancel' THEN 'service' WHEN kind = 'order_status' THEN 'product'
                     WHEN json_extract_string(body, '$.channel') IN ('service', 'product') THEN json_extract_string(body, '$.channel') END AS ch,
             CASE WHEN regexp_full_match(json_extract_string(body, '$.booking_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.booking_id') AS BIGINT) END AS id
      FROM r WHERE json_type(body) = 'OBJECT'),
e AS (SELECT ch, id, made AS tm, 'created' AS ev, id AS src, cid AS actor, NULL AS st FROM b
      UNION ALL SELECT ch, id, gone, 'deleted', id, NULL, NULL FROM b
      UNION ALL SELECT ch, id, t1, 'assigned', aid, tid, NULL FROM a UNION ALL SELECT ch, id, t2, 'started', aid, tid, NULL FROM a
      UNION ALL SELECT ch, id, t3, 'completed', aid, tid, NULL FROM a
      UNION ALL SELECT ch, id, received_at, kind, request_id, actor_id, json_extract_string(body, '$.status') FROM q
      UNION ALL SELECT 'product', oe_order_id, oe_received_at, 'order_edit', oe_id, oe_actor_id, oe_status FROM order_edit)
SELECT ch, id, row_number() OVER (PARTITION BY ch, id ORDER BY tm, ev, src), tm, ev, src, actor, st
FROM e WHERE tm IS NOT NULL AND (ch, id) IN (SELECT ch, id FROM b)
"""
