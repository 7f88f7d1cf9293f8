"""Staffing of open bookings against a plain loop over all bookings and technicians."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coolcrew.operators import dispatch
from coolcrew.plans import writes
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.rows import rows

ACTIVE = ("assigned", "in-progress")
NAMES = ("service_booking", "product_booking", "booking_assignment", "product_assignment", "technician", "user_account")


def staffed(tables):
    on = {r["ua_id"] for r in tables["user_account"] if r["ua_is_active"]}
    able = sorted(r["te_account_id"] for r in tables["technician"] if r["te_is_available"] and r["te_account_id"] in on)
    slots = {("sb", r["sb_id"]): (r["sb_preferred_date"], r["sb_preferred_time"]) for r in tables["service_booking"]}
    slots |= {("pb", r["pb_id"]): (r["pb_preferred_date"], r["pb_preferred_time"]) for r in tables["product_booking"]}
    jobs, taken = {k: [] for k in able}, set()
    for table, p, key, book in (("booking_assignment", "ba", "ba_booking_id", "sb"), ("product_assignment", "pa", "pa_order_id", "pb")):
        for r in tables[table]:
            if r[f"{p}_status"] in ACTIVE:
                taken.add((book, r[key]))
                if r[f"{p}_technician_id"] in jobs and (book, r[key]) in slots:
                    jobs[r[f"{p}_technician_id"]].append(slots[book, r[key]])
    todo = [r for r in tables["service_booking"] if r["sb_deleted_at"] is None and r["sb_status"] == "confirmed" and ("sb", r["sb_id"]) not in taken]
    out = set()
    for r in sorted(todo, key=lambda r: (r["sb_preferred_date"], r["sb_preferred_time"], r["sb_id"])):
        day, time = r["sb_preferred_date"], r["sb_preferred_time"]
        free = [(sum(d == day for d, _ in jobs[k]), k) for k in able if not any(d == day and abs(s - time) <= 10_800 for d, s in jobs[k])]
        if free:
            n, best = min(free)
            jobs[best].append((day, time))
            out.add((r["sb_id"], best, n + 1))
        else:
            out.add((r["sb_id"], None, None))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_bookings_are_staffed_as_by_a_loop(spark, out_dir, scale):
    want = staffed({n: rows(scale, n) for n in NAMES})
    got = writes.dispatch_open_bookings(spark, data_dir(scale), output=f"{out_dir}/dispatch").collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
    pairs = [(r.ba_booking_id, r.ba_technician_id, r.ba_status) for r in load_tables(spark, f"{out_dir}/dispatch").booking_assignment.collect()]
    assert len({p[:2] for p in pairs}) == len(pairs)
    assert {(b, k, "assigned") for b, k, _ in want if k is not None} <= set(pairs)


def test_full_days(spark):
    """All bookings of the small extract on three days, most of them open: technicians run out, and ties are common."""
    tables = {n: rows("sf0.01", n) for n in NAMES}
    first = dt.date(2025, 1, 1)
    for r in tables["service_booking"]:
        r.update(sb_preferred_date=first + dt.timedelta(days=r["sb_id"] % 3), sb_status="confirmed")
    tables["booking_assignment"] = [r for r in tables["booking_assignment"] if r["ba_id"] % 5 == 0]
    t = load_tables(spark, data_dir("sf0.01"))
    moved = F.date_add(F.lit(first), (F.col("sb_id") % 3).cast("int"))
    t = t.replace(service_booking=t.service_booking.withColumn("sb_preferred_date", moved).withColumn("sb_status", F.lit("confirmed")),
                  booking_assignment=t.booking_assignment.filter("ba_id % 5 = 0"))
    want = staffed(tables)
    assert {tuple(r) for r in dispatch.dispatch_open_bookings(t)["report"].collect()} == want
    assert any(k is None for _, k, _ in want) and max(n or 0 for *_, n in want) > 2
