"""Staffing of confirmed service bookings that nobody is assigned to.

Bookings take turns, since each one changes who is free and who has least to do, but only those of one
date affect each other.  So every date is staffed on its own.  A date with n open bookings and m busy
technicians needs only the first n + m technicians by id: whoever comes later is never picked.
"""

from __future__ import annotations

import bisect
import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.functions.columns import ACTIVE_ASSIGNMENT, as_datetime, is_live, ts
from coolcrew.functions.fold import KeyedFold, ordered_fold
from coolcrew.functions.ranking import with_position
from coolcrew.operators import channels
from coolcrew.operators.scheduling import WINDOW_SECONDS
from coolcrew.session import checkpointed

AS_OF = "2026-01-01 00:00:00"


class DayFold(KeyedFold):
    """One date: technicians and their jobs first, then the open bookings in order of time.

    Technicians wait in a heap by jobs and id.  Whoever is found busy moves to a second heap until the time
    at which no job is near any more, so nobody is looked at again for each booking in between.
    """

    def begin(self, key: tuple) -> None:
        self.jobs: dict[int, int] = {}
        self.times: dict[int, list[int]] = {}
        self.ready: list[tuple[int, int]] = []
        self.busy: list[tuple[int, int]] = []
        self.started = False

    def _free_from(self, technician: int, time: int) -> int:
        """The first time from ``time`` on with no job within the window."""
        times = self.times[technician]
        at = bisect.bisect_left(times, time - WINDOW_SECONDS)
        while at < len(times) and times[at] <= time + WINDOW_SECONDS:
            time = times[at] + WINDOW_SECONDS + 1
            at += 1
        return time

    def _pick(self, time: int | None) -> int | None:
        while self.busy and time is not None and self.busy[0][0] <= time:
            technician = heapq.heappop(self.busy)[1]
            heapq.heappush(self.ready, (self.jobs[technician], technician))
        while self.ready:
            technician = heapq.heappop(self.ready)[1]
            free = time if time is None else self._free_from(technician, time)
            if free == time:
                return technician
            heapq.heappush(self.busy, (free, technician))
        return None

    def step(self, row: dict) -> list[dict]:
        technician, time = row["technician_id"], row["time"]
        if row["sb_id"] is None:
            self.jobs.setdefault(technician, 0)
            times = self.times.setdefault(technician, [])
            if row["job"]:
                self.jobs[technician] += 1
                if time is not None:
                    bisect.insort(times, time)
            return []
        if not self.started:
            self.ready = sorted((n, k) for k, n in self.jobs.items())
            self.started = True
        technician = self._pick(time)
        if technician is None:
            return [{"sb_id": row["sb_id"]}]
        self.jobs[technician] += 1
        if time is not None:
            bisect.insort(self.times[technician], time)
        heapq.heappush(self.ready, (self.jobs[technician], technician))
        return [{"sb_id": row["sb_id"], "technician_id": technician, "jobs_that_day": self.jobs[technician]}]


def dispatch_open_bookings(t, as_of=AS_OF) -> dict[str, DataFrame]:
    """A free technician for every live, confirmed service booking without an active assignment.

    Bookings are staffed by preferred date, time and id.  A technician is free if none of their jobs, the
    bookings of either channel under their active assignments, lies on that date within three hours.  The
    free one with the fewest jobs on that date gets the booking, in ties the lowest id.  The report has
    sb_id, technician_id (null if nobody is free) and jobs_that_day, this one included.  Proposals become
    service assignments; a pair of booking and technician that is stored already becomes assigned again.
    """
    active = channels.assignments(t).filter(F.col("status").isin(*ACTIVE_ASSIGNMENT))
    mine = active.filter(F.col("channel") == channels.SERVICE).select(F.col("booking_id").alias("sb_id"))
    to_staff = t.service_booking.filter(is_live("sb_deleted_at") & (F.col("sb_status") == "confirmed")).join(mine, "sb_id", "left_anti").select(
        F.col("sb_preferred_date").alias("date"), F.col("sb_preferred_time").alias("time"), "sb_id")
    accounts = t.user_account.filter("ua_is_active").select(F.col("ua_id").alias("te_account_id"))
    able = t.technician.filter("te_is_available").join(accounts, "te_account_id", "left_semi").select(F.col("te_account_id").alias("technician_id"))
    slots = channels.bookings(t).select("channel", "booking_id", F.col("preferred_date").alias("date"), F.col("preferred_time").alias("time"))
    jobs = active.join(slots, ["channel", "booking_id"]).join(able, "technician_id", "left_semi").join(
        to_staff.select("date").distinct(), "date", "left_semi").select("date", "time", "technician_id", F.lit(True).alias("job"))

    needed = to_staff.select("date").union(jobs.select("date", "technician_id").distinct().select("date")).groupBy("date").count()
    ranked = with_position(able, [F.asc("technician_id")], "rank")
    idle = needed.select("date", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("rank")).join(ranked, "rank").select("date", "technician_id")
    rows = to_staff.unionByName(jobs, True).unionByName(idle, True)
    schema = T.StructType.fromDDL("sb_id bigint, technician_id bigint, jobs_that_day int")
    rows = rows.withColumn("phase", F.col("sb_id").isNotNull())
    report = checkpointed(ordered_fold(rows, ["date"], ["phase", "time", "sb_id"], DayFold, schema))
    return {"report": report, "booking_assignment": _with_proposals(t, report, ts(as_datetime(as_of)))}


def _with_proposals(t, report: DataFrame, now: F.Column) -> DataFrame:
    """Service assignments with every proposed pair assigned."""
    base = t.booking_assignment
    pairs = report.filter("technician_id IS NOT NULL").select(F.col("sb_id").alias("ba_booking_id"), F.col("technician_id").alias("ba_technician_id"))
    again = base.join(pairs.withColumn("_again", F.lit(True)), ["ba_booking_id", "ba_technician_id"], "left")
    kept = again.withColumn("ba_status", F.when(F.col("_again"), "assigned").otherwise(F.col("ba_status"))).withColumn(
        "ba_updated_at", F.when(F.col("_again"), now).otherwise(F.col("ba_updated_at"))).select(*base.columns)
    # A booking gets one proposal, so its id tells new assignments apart.
    top, first = base.agg(F.coalesce(F.max("ba_id"), F.lit(0))).scalar(), report.agg(F.min("sb_id")).scalar()
    fresh = pairs.join(base, ["ba_booking_id", "ba_technician_id"], "left_anti")
    values = {"ba_id": top + F.col("ba_booking_id") - first + 1, "ba_booking_id": F.col("ba_booking_id"), "ba_technician_id": F.col("ba_technician_id"),
              "ba_status": F.lit("assigned"), "ba_assigned_at": now, "ba_updated_at": now}
    return kept.unionByName(fresh.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in base.schema]))
