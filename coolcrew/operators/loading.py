"""Splitting a snapshot into rows that a relational database takes and rows that it would refuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.prices import order_total, price_free_install, price_with_install
from coolcrew.operators.quality import UNIQUE, check_rules
from coolcrew.session import checkpointed

# Longest texts, in characters.
LONGEST = {
    20: ["ua_phone_number", "var_capacity", "var_power_consumption"],
    50: ["st_code"],
    100: ["st_name", "prod_name", "whouse_name", "feature_name", "spec_name", "spec_value"],
    255: ["ua_profile_url", "ua_first_name", "ua_last_name", "ua_email", "ua_hashed_password", "ua_remember_token"],
}
# References of each table as (column, parent), parents first.
PARENTS = {
    "user_account": [],
    "technician": [("te_account_id", "user_account")],
    "service_type": [],
    "service_booking": [("sb_customer_id", "user_account"), ("sb_service_type_id", "service_type")],
    "booking_assignment": [("ba_booking_id", "service_booking"), ("ba_technician_id", "technician")],
    "product": [],
    "product_feature": [("prod_id", "product")],
    "product_spec": [("prod_id", "product")],
    "product_variant": [("prod_id", "product")],
    "product_booking": [("pb_customer_id", "user_account"), ("pb_variant_id", "product_variant")],
    "product_assignment": [("pa_order_id", "product_booking"), ("pa_technician_id", "technician")],
    "warehouse": [],
    "inventory": [("var_id", "product_variant"), ("whouse_id", "warehouse")],
}
CUSTOMER_ROLE = 1


def _too_large(table: str) -> list[Column]:
    """Amounts that don't fit ten digits with two decimals: their parts are known, but they are null."""
    if table == "product_variant":
        known = F.col("var_srp_price").isNotNull()
        free = known & F.col("var_discount_free_install_pct").isNotNull() & price_free_install().isNull()
        return [free, known & F.col("var_discount_with_install_pct").isNotNull() & F.col("var_installation_fee").isNotNull() & price_with_install().isNull()]
    if table == "product_booking":
        return [F.col("pb_quantity").isNotNull() & F.col("pb_unit_price").isNotNull() & order_total(F.col("pb_quantity"), F.col("pb_unit_price")).isNull()]
    return []


def _any(rules: list[Column]) -> Column:
    found = F.lit(False)
    for rule in rules:
        found |= F.coalesce(rule, F.lit(False))
    return found


def _judged(rows: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_reason``, the first rule that each breaks."""
    long = _any([F.length(c) > n for n, columns in LONGEST.items() for c in columns if c in rows.columns])
    wrong = _any([~holds for _, holds in check_rules().get(table, [])] + _too_large(table))
    key = rows.columns[0]
    rows = rows.withColumn("_reason", F.when(long, "too_long").when(wrong, "bad_value"))
    for columns in UNIQUE.get(table, []):
        named = rows.filter(F.col("_reason").isNull()).dropna(subset=columns)
        first = named.groupBy(*columns).agg(F.min(key).alias("_first"))
        rows = rows.join(first, columns, "left").withColumn(
            "_reason", F.coalesce("_reason", F.when(F.col(key) > F.col("_first"), "not_unique"))).drop("_first")
    for column, parent in PARENTS[table]:
        known = accepted[parent]
        if column.endswith("_customer_id"):
            known = known.filter(F.col("_role") == CUSTOMER_ROLE)
        rows = rows.join(known.select(F.col("_id").alias(column), F.lit(True).alias("_known")), column, "left").withColumn(
            "_reason", F.coalesce("_reason", F.when(F.col(column).isNotNull() & F.col("_known").isNull(), "no_parent"))).drop("_known")
    return rows


def prepare_database_load(t) -> dict[str, DataFrame]:
    """Accepted rows of every table, and the rejected ones with the first reason that applies.

    Reasons are too_long (a text beyond its column), bad_value (a role, status, type, quantity or amount that the
    schema doesn't take), not_unique (an earlier row, free of these faults, has the same email, code or pair) and
    no_parent (a reference to a row that is missing or rejected; customers have to be accounts with that role).
    Nulls break no rule.  The result holds the report (table_name, row_id, reason), each table's accepted rows
    under its name, and its rejected ones under ``quarantine_`` and its name.
    """
    accepted, out, report = {}, {}, None
    for name in PARENTS:
        table = t.table(name)
        key = table.columns[0]
        role = F.col("ua_role_id") if name == "user_account" else F.lit(None).cast("long")
        verdicts = checkpointed(_judged(table, name, accepted).select(F.col(key).alias("_id"), role.alias("_role"), F.col("_reason").alias("reason")))
        accepted[name] = verdicts.filter("reason IS NULL")
        rejected = verdicts.filter("reason IS NOT NULL")
        part = rejected.select(F.lit(name).alias("table_name"), F.col("_id").alias("row_id"), "reason")
        report = part if report is None else report.unionByName(part)
        bad = rejected.select(F.col("_id").alias(key), "reason")
        out[name] = table.join(bad, key, "left_anti")
        out[f"quarantine_{name}"] = table.join(bad, key)
    return {"report": report} | out
