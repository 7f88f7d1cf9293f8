"""Follow-up on service visits: how long they took, and when the next one is due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.columns import day, is_live
from coolcrew.functions.ranking import with_position
from coolcrew.session import checkpointed

PERCENTILES = {"median": 0.5, "p90": 0.9}
STEPS = ("assign", "start", "finish")
OPEN_STATUSES = ("pending", "confirmed", "in-progress")
MAINTENANCE_PLAN = "maint-plan"
MANILA_OFFSET = 8 * 3600  # seconds east of UTC, all year


def _hours_since_created(at: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, sb_created_at, {at})") / 3.6e9


def service_turnaround(t) -> DataFrame:
    """Hours from booking to assignment, start and finish, per service type and month of creation.

    Counts live completed bookings and their assignments that aren't cancelled.  Percentiles are exact
    and interpolate between neighbours: a duration's place in its group comes from a distributed sort,
    so a service type may hold any share of the bookings.
    """
    done = t.service_booking.filter(is_live("sb_deleted_at") & (F.col("sb_status") == "completed")).join(
        F.broadcast(t.service_type.select(F.col("st_id").alias("sb_service_type_id"))), "sb_service_type_id", "left_semi")
    crews = t.booking_assignment.filter(~F.col("ba_status").eqNullSafe("cancelled")).groupBy("ba_booking_id").agg(
        F.min("ba_assigned_at").alias("assign"), F.min("ba_started_at").alias("start"), F.max("ba_completed_at").alias("finish"))
    bookings = checkpointed(done.join(crews, F.col("sb_id") == F.col("ba_booking_id"), "left").select(
        F.col("sb_service_type_id").alias("st_id"), F.trunc(F.col("sb_created_at").cast("date"), "month").alias("month"),
        *[_hours_since_created(step).alias(step) for step in STEPS]))
    durations = bookings.select("st_id", "month", F.explode(F.create_map(
        *[c for step in STEPS for c in (F.lit(step), F.col(step))])).alias("step", "hours")).dropna()
    placed = with_position(durations, [F.asc("hours")], "place", groups=["st_id", "month", "step"])
    placed = placed.join(placed.groupBy("st_id", "month", "step").agg(F.max("place").alias("n")), ["st_id", "month", "step"])

    def percentile(step: str, share: float) -> Column:
        # Only the neighbours of the wanted place weigh more than 0.
        weight = F.greatest(F.lit(0.0), 1 - F.abs(F.col("place") - 1 - share * (F.col("n") - 1)))
        return F.sum(F.when(F.col("step") == step, weight * F.col("hours")))

    wanted = {f"{step}_{name}": percentile(step, share) for step in STEPS for name, share in PERCENTILES.items()}
    found = placed.groupBy("st_id", "month").agg(*[c.alias(name) for name, c in wanted.items()])
    counts = bookings.groupBy("st_id", "month").agg(F.count(F.lit(1)).alias("bookings"))
    # Bookings without a month have no durations, so a plain join finds all.
    return counts.join(found, ["st_id", "month"], "left").select("st_id", "month", "bookings", *wanted)


SERVICE_TURNAROUND_SQL = """
WITH c AS (SELECT ba_booking_id AS id, min(ba_assigned_at) AS a, min(ba_started_at) AS s, max(ba_completed_at) AS f
           FROM booking_assignment WHERE ba_status IS DISTINCT FROM 'cancelled' GROUP BY 1),
d AS (SELECT sb_service_type_id AS st_id, CAST(date_trunc('month', sb_created_at) AS DATE) AS month,
        (epoch_us(a) - epoch_us(sb_created_at)) / 3.6e9 AS a, (epoch_us(s) - epoch_us(sb_created_at)) / 3.6e9 AS s,
        (epoch_us(f) - epoch_us(sb_created_at)) / 3.6e9 AS f
      FROM service_booking LEFT JOIN c ON c.id = sb_id
      WHERE sb_deleted_at IS NULL AND sb_status = 'completed' AND sb_service_type_id IN (SELECT st_id FROM service_type))
SELECT st_id, month, count(*), quantile_cont(a, 0.5), quantile_cont(a, 0.9), quantile_cont(s, 0.5), quantile_cont(s, 0.9),
       quantile_cont(f, 0.5), quantile_cont(f, 0.9)
FROM d GROUP BY ALL
"""


def _months_later(date: Column, months: int) -> Column:
    """Same day of a later month; a day that the month lacks runs over into the next one."""
    return F.date_add(F.add_months(F.trunc(date, "month"), months), F.dayofmonth(date) - 1)


def maintenance_reminders(t, as_of="2026-01-01") -> DataFrame:
    """Next yearly visit, reminder date and lateness of every customer with a completed plan visit."""
    plans = t.service_type.filter(F.col("st_code") == MAINTENANCE_PLAN).select(F.col("st_id").alias("sb_service_type_id"))
    visits = t.service_booking.filter(is_live("sb_deleted_at")).join(F.broadcast(plans), "sb_service_type_id", "left_semi")
    date, status = F.col("sb_preferred_date"), F.col("sb_status")
    customers = visits.groupBy("sb_customer_id").agg(
        F.max(F.when(status == "completed", date)).alias("last_visit"),
        F.max(F.when(status.isin(*OPEN_STATUSES), date)).alias("_open"),
    ).filter("last_visit IS NOT NULL")
    due = customers.withColumn("next_due", _months_later(F.col("last_visit"), 12))
    due = due.withColumn("remind_on", _months_later(F.col("next_due"), -1))
    return due.select(
        "sb_customer_id", "last_visit", "next_due", "remind_on",
        (F.unix_date("remind_on").cast("bigint") * 86_400 - MANILA_OFFSET).alias("remind_epoch"),
        F.datediff(day(as_of), "next_due").alias("days_late"),
        F.coalesce(F.col("_open") > F.col("last_visit"), F.lit(False)).alias("booked"),
    )


MAINTENANCE_REMINDERS_SQL = """
WITH v AS (SELECT sb_customer_id AS c, sb_preferred_date AS d, sb_status AS s FROM service_booking
           JOIN service_type ON st_id = sb_service_type_id WHERE sb_deleted_at IS NULL AND st_code = 'maint-plan'),
l AS (SELECT c, max(d) AS last FROM v WHERE s = 'completed' GROUP BY c),
n AS (SELECT *, CAST(date_trunc('month', last) + INTERVAL 1 YEAR AS DATE) + CAST(day(last) - 1 AS INT) AS due FROM l),
r AS (SELECT *, CAST(date_trunc('month', due) - INTERVAL 1 MONTH AS DATE) + CAST(day(due) - 1 AS INT) AS remind FROM n)
SELECT c, last, due, remind, CAST(epoch(CAST(remind AS TIMESTAMP)) AS BIGINT) - 28800, DATE '2026-01-01' - due,
       EXISTS (SELECT 1 FROM v WHERE v.c = r.c AND v.d > r.last AND v.s IN ('pending', 'confirmed', 'in-progress'))
FROM r
"""
