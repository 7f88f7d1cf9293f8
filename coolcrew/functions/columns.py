"""Small Column builders shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and fold to constants where possible.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE_ASSIGNMENT = ("assigned", "in-progress")
BOOKING_STATUSES = ("pending", "confirmed", "in-progress", "completed", "cancelled")
ASSIGNMENT_STATUSES = ("assigned", "in-progress", "completed", "cancelled")
STOCK_TYPES = ("Regular", "Display", "Reserve", "Damaged", "Returned", "Quarantine")
# Role ids of user_account.ua_role_id and their names.
ROLE_NAMES = {1: "customer", 2: "technician", 3: "admin"}


def ts(value) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def day(value) -> Column:
    """A DATE literal."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    return F.lit(value)


def as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def is_live(col: str) -> Column:
    return F.col(col).isNull()


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; null when either part is null."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def year_bounds(col: str, year: int) -> Column:
    """Half-open timestamp range of one calendar year (pushes down to the scan)."""
    return (F.col(col) >= ts(f"{year}-01-01 00:00:00")) & (F.col(col) < ts(f"{year + 1}-01-01 00:00:00"))


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def seconds_of_day(text: Column, with_seconds: bool = False) -> Column:
    """Seconds since midnight of a strict ``HH:MM`` text, or ``HH:MM:SS`` if allowed, else null."""
    ok = text.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]" + (r"(:[0-5][0-9])?\z" if with_seconds else r"\z"))
    parts = [F.coalesce(F.substring(text, at, 2).try_cast("int"), F.lit(0)) for at in (1, 4, 7)]
    return F.when(ok, parts[0] * 3600 + parts[1] * 60 + parts[2])


def strict_date(text: Column) -> Column:
    """A DATE from a strict ``yyyy-MM-dd`` text (real calendar day), else null."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def is_true(col: str) -> Column:
    """True only for a stored true (null counts as false)."""
    return F.coalesce(F.col(col), F.lit(False))
