"""Bulk table maintenance: upserts and partial updates as set-based jobs.

Both take a batch of requests as a DataFrame with a ``seq`` column giving
arrival order, and return a verdict per request plus the new table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coolcrew.functions.columns import BOOKING_STATUSES, STOCK_TYPES, as_datetime, is_live, ts
from coolcrew.functions.json_fields import blank
from coolcrew.functions.prices import price_free_install, price_with_install

AS_OF = "2026-01-01 00:00:00"

UPSERT_COLUMNS = ["seq", "st_id", "st_code", "st_name", "st_description", "st_is_active"]


def upsert_service_types(t, rows: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """Update service types by id, or insert them when their code is new.

    Code and name are required.  A code may not be taken by another type,
    stored or named by an earlier complete request of the batch; a type keeps its
    stored code to the end of the batch.  Several updates of one id: the last wins.  Returns a verdict per request and the new table.
    """
    stamp = ts(as_datetime(as_of))
    stored = t.service_type.select(F.col("st_id").alias("_sid"), F.col("st_code").alias("_scode"))
    req = rows.select(*UPSERT_COLUMNS).join(stored, F.col("st_id") == F.col("_sid"), "left")
    is_update = F.col("_sid").isNotNull()
    owners = t.service_type.select(F.col("st_code").alias("_code"), F.col("st_id").alias("_owner"))
    req = req.join(owners, F.col("st_code") == F.col("_code"), "left")
    complete = ~(blank(F.col("st_code")) | blank(F.col("st_name")))
    claims = complete & F.col("_owner").isNull()
    claimant = F.when(is_update, F.col("st_id")).otherwise(-F.col("seq"))
    first = F.min(F.when(claims, F.struct("seq", claimant.alias("by")))).over(Window.partitionBy("st_code"))
    req = req.withColumn("_claimant", claimant).withColumn("_first", first)
    reason = (
        F.when(~complete, "missing_field")
        .when(F.col("_owner").isNotNull() & (~is_update | (F.col("_owner") != F.col("st_id"))), "code_taken")
        .when(F.col("_owner").isNull() & (F.col("_claimant") != F.col("_first.by")), "code_taken")
    )
    judged = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    top = t.service_type.agg(F.coalesce(F.max("st_id"), F.lit(0))).scalar()
    first_seq = rows.agg(F.min("seq")).scalar()
    judged = judged.withColumn(
        "st_id", F.when(is_update, F.col("st_id")).when(F.col("accepted"), top + F.col("seq") - first_seq + F.lit(1))
    )
    report = judged.select(
        "seq", "st_id", F.when(~F.col("accepted"), "rejected").when(is_update, "updated").otherwise("inserted").alias("action"),
        "reason",
    )
    ok = judged.filter("accepted")
    updates = ok.filter(is_update).groupBy("st_id").agg(
        F.max_by(F.struct("st_code", "st_name", "st_description", "st_is_active"), "seq").alias("u")
    )
    table = (
        t.service_type.join(updates, "st_id", "left")
        .withColumn("st_code", F.coalesce("u.st_code", "st_code"))
        .withColumn("st_name", F.coalesce("u.st_name", "st_name"))
        .withColumn("st_description", F.when(F.col("u").isNotNull(), F.col("u.st_description")).otherwise(F.col("st_description")))
        .withColumn("st_is_active", F.when(F.col("u").isNotNull(), F.coalesce("u.st_is_active", "st_is_active")).otherwise(F.col("st_is_active")))
        .withColumn("st_updated_at", F.when(F.col("u").isNotNull(), stamp).otherwise(F.col("st_updated_at")))
        .select(*t.service_type.columns)
    )
    inserted = ok.filter(~is_update).select(
        "st_id", "st_code", "st_name", "st_description", F.coalesce("st_is_active", F.lit(True)).alias("st_is_active"),
        stamp.alias("st_created_at"), stamp.alias("st_updated_at"),
    )
    return {"report": report, "service_type": table.unionByName(inserted)}


PRIORITIES = ("normal", "moderate", "urgent")
PRICE_TYPES = ("free_install", "with_install")

# Columns a partial update may change, per table.
EDITABLE = {
    "user_account": ["ua_first_name", "ua_last_name", "ua_address", "ua_phone_number", "ua_role_id", "ua_is_active",
                     "ua_profile_url"],
    "technician": ["te_is_available"],
    "service_booking": ["sb_preferred_date", "sb_preferred_time", "sb_address", "sb_description", "sb_status",
                        "sb_priority", "sb_estimated_cost"],
    "product_booking": ["pb_preferred_date", "pb_preferred_time", "pb_address", "pb_description", "pb_status",
                        "pb_quantity", "pb_price_type"],
    "product": ["prod_name", "prod_description", "prod_image"],
    "product_variant": ["var_capacity", "var_srp_price", "var_discount_free_install_pct", "var_discount_with_install_pct",
                        "var_installation_fee", "var_power_consumption"],
    "warehouse": ["whouse_name", "whouse_location", "whouse_storage_capacity", "whouse_restock_threshold"],
    "inventory": ["inve_type", "quantity"],
}
# Columns a patch may set back to null (listed in its ``clear`` array).
CLEARABLE = {"whouse_storage_capacity", "whouse_restock_threshold", "var_discount_free_install_pct",
             "var_discount_with_install_pct", "var_installation_fee", "var_power_consumption"}
# Tables whose soft-deleted rows may still be edited.
EDIT_DELETED = {"user_account", "technician"}
UPDATED_AT = {
    "user_account": "ua_updated_at", "technician": "te_updated_at", "service_booking": "sb_updated_at",
    "product_booking": "pb_updated_at", "product": "prod_updated_at", "product_variant": "var_updated_at",
    "warehouse": "whouse_updated_at", "inventory": "inve_updated_at",
}
DELETED_AT = {
    "user_account": "ua_deleted_at",
    "service_booking": "sb_deleted_at", "product_booking": "pb_deleted_at", "product": "prod_deleted_at",
    "product_variant": "var_deleted_at", "warehouse": "whouse_deleted_at", "inventory": "inve_deleted_at",
}


def _patch_rule(table: str, as_of) -> Column | None:
    """A reason to refuse a patch row whose values break a domain rule."""
    if table in ("service_booking", "product_booking"):
        p = "sb" if table == "service_booking" else "pb"
        # A new date without a time keeps the stored time.
        slot = F.expr(f"timestampadd(SECOND, coalesce({p}_preferred_time, _stored_time, 0), CAST({p}_preferred_date AS TIMESTAMP_NTZ))")
        bad = ~F.col("sb_priority").isin(*PRIORITIES) if p == "sb" else (F.col("pb_quantity") <= 0) | ~F.col("pb_price_type").isin(*PRICE_TYPES)
        return (
            F.when(F.col(f"{p}_status").isNotNull() & ~F.col(f"{p}_status").isin(*BOOKING_STATUSES), "bad_status")
            .when(F.col(f"{p}_preferred_date").isNotNull() & (slot < ts(as_datetime(as_of))), "past_slot")
            .when(bad, "bad_value")
        )
    if table == "user_account":
        return F.when(F.col("ua_role_id").isNotNull() & ~F.col("ua_role_id").isin(1, 2, 3), "bad_role")
    if table in ("warehouse", "inventory"):
        col = "quantity" if table == "inventory" else "whouse_storage_capacity"
        negative = F.when(F.col(col) < 0, "negative")
        return negative.when(~F.col("inve_type").isin(*STOCK_TYPES), "bad_value") if table == "inventory" else negative
    return None


def patch_rows(t, table: str, patches: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """Partial updates by key: per column the last set value wins; ``clear`` nulls clearable columns.

    ``patches`` has the table's key, ``seq``, any editable columns (null means
    leave alone) and optionally ``clear`` (array of column names).  Patches of
    missing rows, or of soft-deleted rows where that is not allowed, and rows
    that break a rule are refused.  Touched rows get ``updated_at = as_of``;
    variant prices are recomputed for patched variants.
    """
    base = t.table(table)
    key = base.columns[0]
    editable = EDITABLE[table]
    for c in editable:
        if c not in patches.columns:
            patches = patches.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    if "clear" not in patches.columns:
        patches = patches.withColumn("clear", F.array().cast("array<string>"))
    live = base
    if table not in EDIT_DELETED and table in DELETED_AT:
        live = base.filter(is_live(DELETED_AT[table]))
    stored_time = next((F.col(c) for c in base.columns if c.endswith("_preferred_time")), F.lit(None))
    present = live.select(F.col(key).alias("_k"), F.lit(True).alias("_found"), stored_time.cast("int").alias("_stored_time"))
    rule = _patch_rule(table, as_of)
    checked = patches.join(present, F.col(key) == F.col("_k"), "left").withColumn(
        "reason",
        F.when(F.col("_found").isNull(), "not_found").otherwise(rule if rule is not None else F.lit(None).cast("string")),
    )
    report = checked.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "seq",
                            F.col("reason").isNull().alias("applied"), "reason")
    ok = checked.filter(F.col("reason").isNull())
    aggs = []
    for c in editable:
        set_seq = F.max(F.when(F.col(c).isNotNull(), F.col("seq")))
        clear_seq = F.max(F.when(F.array_contains("clear", c) & F.lit(c in CLEARABLE), F.col("seq")))
        aggs += [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_v_{c}"),
                 set_seq.alias(f"_s_{c}"), clear_seq.alias(f"_c_{c}")]
    merged = ok.groupBy(key).agg(F.lit(True).alias("_hit"), *aggs)
    out = base.join(merged, key, "left")
    for c in editable:
        cleared = F.col(f"_c_{c}").isNotNull() & (F.col(f"_s_{c}").isNull() | (F.col(f"_c_{c}") > F.col(f"_s_{c}")))
        out = out.withColumn(
            c,
            F.when(cleared, F.lit(None)).when(F.col(f"_s_{c}").isNotNull(), F.col(f"_v_{c}")).otherwise(F.col(c)).cast(base.schema[c].dataType),
        )
    out = out.withColumn(UPDATED_AT[table], F.when(F.col("_hit"), ts(as_datetime(as_of))).otherwise(F.col(UPDATED_AT[table])))
    result = {"report": report, table: out.select(*base.columns)}
    if table == "product_variant":
        result["variant_prices"] = out.filter("_hit").select(
            key, price_free_install().alias("price_free_install"), price_with_install().alias("price_with_install")
        )
    return result


def union_reports(reports: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def listing_order(table: str) -> list[Column]:
    """Listing order of a table's live rows: newest first for products and users,
    by name for warehouses, latest slot first for service bookings, else by key."""
    orders = {
        "product": [F.desc_nulls_last("prod_created_at"), F.asc("prod_id")],
        "user_account": [F.desc_nulls_last("ua_created_at"), F.asc("ua_id")],
        "warehouse": [F.asc_nulls_last("whouse_name"), F.asc("whouse_id")],
        "service_booking": [F.desc_nulls_last("sb_preferred_date"), F.desc_nulls_last("sb_preferred_time"), F.asc("sb_id")],
    }
    return orders.get(table, [])


def live_rows(t, table: str) -> DataFrame:
    """Rows of ``table`` that are not soft-deleted, in the table's listing order."""
    base = t.table(table)
    deleted = "ua_deleted_at" if table == "user_account" else DELETED_AT.get(table)
    live = base.filter(is_live(deleted)) if deleted else base
    order = listing_order(table) or [F.asc(base.columns[0])]
    return live.orderBy(*order)


def lookup_by_keys(t, table: str, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``table`` whose ``on`` column matches a key in ``keys`` (column ``on``).

    Live rows only, except accounts, which are found even when deleted.
    """
    base = t.table(table)
    if table != "user_account" and table in DELETED_AT:
        base = base.filter(is_live(DELETED_AT[table]))
    return base.join(keys.select(on).distinct(), on, "left_semi")


def append_rows(t, table: str, rows: DataFrame, as_of=AS_OF, order: str = "seq") -> DataFrame:
    """Rows appended with fresh ids (table maximum plus rank in ``order``) and
    created/updated times; missing columns take null.  Returns the new rows.

    Ranks come from a distributed row numbering, so no single task sees the batch.
    """
    from coolcrew.functions.ranking import with_position

    base = t.table(table)
    key = base.columns[0]
    stamp = ts(as_datetime(as_of))
    top = base.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    ranked = with_position(rows, [F.asc(order)], "_rank")
    out = ranked.withColumn(key, top + F.col("_rank"))
    for field in base.schema.fields:
        if field.name in out.columns:
            continue
        if field.name.endswith("_created_at") or field.name.endswith("_updated_at"):
            out = out.withColumn(field.name, stamp)
        else:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in base.schema.fields])


def soft_delete(t, table: str, keys: DataFrame, as_of=AS_OF, on: str | None = None) -> dict[str, DataFrame]:
    """Stamp ``deleted_at`` on live rows whose ``on`` column (default the key, or a
    parent key such as ``prod_id``) is in ``keys``.  Nothing cascades."""
    base = t.table(table)
    on = on or base.columns[0]
    deleted = DELETED_AT[table]
    hit = keys.select(on).distinct().withColumn("_hit", F.lit(True))
    marked = base.join(hit, on, "left").withColumn("_hit", F.coalesce("_hit", F.lit(False)) & is_live(deleted))
    stamp = ts(as_datetime(as_of))
    table_out = (
        marked.withColumn(deleted, F.when(F.col("_hit"), stamp).otherwise(F.col(deleted)))
        .withColumn(UPDATED_AT[table], F.when(F.col("_hit"), stamp).otherwise(F.col(UPDATED_AT[table])))
        .select(*base.columns)
    )
    report = marked.filter("_hit").select(F.col(base.columns[0]).alias("row_key"))
    return {"report": report, table: table_out}


USER_ACTIONS = ("activate", "deactivate", "delete")


def bulk_user_action(t, actions: DataFrame, as_of=AS_OF) -> dict[str, DataFrame]:
    """Activate, deactivate or soft-delete lists of accounts.

    ``actions`` has ``seq``, ``action`` and ``ua_id``; the last action per
    account wins.  The report counts, per action, the ids asked for and the
    accounts matched (existing, not deleted).
    """
    stamp = ts(as_datetime(as_of))
    valid = actions.filter(F.col("action").isin(*USER_ACTIONS))
    live = t.user_account.filter(is_live("ua_deleted_at")).select("ua_id", F.lit(True).alias("_live"))
    matched = valid.join(live, "ua_id", "left")
    report = matched.groupBy("action").agg(
        F.count(F.lit(1)).alias("requested"), F.count_if(F.col("_live").isNotNull()).alias("matched")
    )
    last = matched.filter(F.col("_live").isNotNull()).groupBy("ua_id").agg(F.max_by("action", "seq").alias("_a"))
    a = F.col("_a")
    table = (
        t.user_account.join(last, "ua_id", "left")
        .withColumn("ua_is_active", F.when(a == "activate", True).when(a == "deactivate", False).otherwise(F.col("ua_is_active")))
        .withColumn("ua_deleted_at", F.when(a == "delete", stamp).otherwise(F.col("ua_deleted_at")))
        .withColumn("ua_updated_at", F.when(a.isNotNull(), stamp).otherwise(F.col("ua_updated_at")))
        .select(*t.user_account.columns)
    )
    return {"report": report, "user_account": table}
