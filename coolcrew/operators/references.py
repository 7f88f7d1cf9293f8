"""Which stored rows the request log refers to, before the log is applied."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.json_fields import as_long, get, parse_array, parse_object
from coolcrew.sources.requests import parse_request_log
from coolcrew.sources.tables import DELETED_AT

# Table and key column that each top-level field of a request names.
FIELDS = {
    "email": ("user_account", "ua_email"),
    "service_type": ("service_type", "st_code"),
    "variant_id": ("product_variant", "var_id"),
    "product_id": ("product", "prod_id"),
    "inventory_id": ("inventory", "inve_id"),
    "warehouse_id": ("warehouse", "whouse_id"),
    "target_warehouse_id": ("warehouse", "whouse_id"),
    "technician_id": ("technician", "te_account_id"),
}
BOOKINGS = {"service_booking": "sb_id", "product_booking": "pb_id"}
TEXT_KEYS = ("ua_email", "st_code")


def _reference(field: str, value: Column, table: Column, position: Column, text: bool = False) -> Column:
    """One lookup; ids are compared as numbers, so a digit string finds the same row."""
    key = value if text else as_long(value).cast("string")
    return F.struct(F.lit(field).alias("field"), position.cast("int").alias("position"), value.alias("value"),
                    table.alias("table"), key.alias("key"))


def booking_table() -> Column:
    """The table that a parsed request's booking_id names: by its kind, else by its channel."""
    kind, channel = F.col("kind"), get(F.col("fields"), "channel")
    return (
        F.when(kind == "booking_cancel", "service_booking").when(kind == "order_status", "product_booking")
        .when(channel == "service", "service_booking").when(channel == "product", "product_booking")
    )


def request_references(t) -> DataFrame:
    """request_id, field, position, value, table and key of everything that requests mention."""
    f, kind = F.col("fields"), F.col("kind")
    one = F.lit(1)
    simple = [
        _reference(name, F.when(kind == "login", get(f, name)) if name == "email" else get(f, name), F.lit(table), one, key in TEXT_KEYS)
        for name, (table, key) in FIELDS.items()
    ]
    booked = booking_table()
    booking = _reference("booking_id", F.when(booked.isNotNull(), get(f, "booking_id")), booked, one)
    crew = F.transform(
        parse_array(get(f, "technicians")),
        lambda e, i: _reference("technicians", get(parse_object(e), "id"), F.lit("technician"), i + 1),
    )
    named = F.array(*simple, booking)
    mentions = F.concat(named, F.coalesce(crew, F.filter(named, lambda r: F.lit(False))))
    return (
        parse_request_log(t.api_request).filter("is_json")
        .select("request_id", F.explode(F.filter(mentions, lambda r: r["value"].isNotNull())).alias("r"))
        .select("request_id", "r.*")
    )


def stored_keys(t) -> DataFrame:
    """table, key and live of every row that a request can name."""
    def keys(table: str, key: str) -> DataFrame:
        gone = DELETED_AT[table]
        live = F.lit(True) if gone is None else F.col(gone).isNull()
        return t.table(table).select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"), live.alias("live"))

    targets = dict(FIELDS.values()) | BOOKINGS
    return reduce(DataFrame.unionByName, [keys(table, key) for table, key in targets.items()])


def resolve_references(t) -> DataFrame:
    """request_id, field, position, value and state (live, deleted or missing) of every reference.

    ``position`` is the place in the list for crew members and 1 elsewhere.  A key that several rows
    hold is live if one of them is.
    """
    found = stored_keys(t).groupBy("table", "key").agg(F.bool_or("live").alias("live"))
    state = F.when(F.col("live"), "live").when(~F.col("live"), "deleted").otherwise("missing")
    return request_references(t).join(found, ["table", "key"], "left").select(
        "request_id", "field", "position", "value", state.alias("state"))
