"""Retention: hard deletes along references, and what a clean-up changed.

A deleted row takes its dependants with it, and can't go while a row that stays still needs it or one of
them.  Both kinds of reference are declared once, for all tables.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.columns import as_datetime, ts
from coolcrew.operators import accounts, merging, stock
from coolcrew.session import checkpointed
from coolcrew.sources.tables import DELETED_AT, TABLE_SCHEMAS

AS_OF = "2026-01-01 00:00:00"
KEPT_DAYS = 365
LOGS = ("api_request", "order_edit")
TABLES = tuple(name for name in TABLE_SCHEMAS if name not in LOGS)

# Rows of the first table go with the row of the last one that their column names.
DEPENDANTS = [
    ("technician", "te_account_id", "user_account"),
    ("booking_assignment", "ba_booking_id", "service_booking"),
    ("product_assignment", "pa_order_id", "product_booking"),
    ("product_feature", "prod_id", "product"),
    ("product_spec", "prod_id", "product"),
    ("product_variant", "prod_id", "product"),
    ("inventory", "var_id", "product_variant"),
    ("inventory", "whouse_id", "warehouse"),
]
# Rows of the last table can't go while a row of the first one names them.
NEEDS = [
    ("service_booking", "sb_customer_id", "user_account"),
    ("product_booking", "pb_customer_id", "user_account"),
    ("booking_assignment", "ba_technician_id", "technician"),
    ("product_assignment", "pa_technician_id", "technician"),
    ("service_booking", "sb_service_type_id", "service_type"),
    ("product_booking", "pb_variant_id", "product_variant"),
]


def _key(t, table: str) -> str:
    return t.table(table).columns[0]


def _references(t, declared: list[tuple[str, str, str]]) -> DataFrame:
    """table_name and row_id of each referring row, with _table and _row, the row that it names."""
    return reduce(DataFrame.union, [
        t.table(table).filter(F.col(column).isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(_key(t, table)).alias("row_id"), F.lit(named).alias("_table"), F.col(column).alias("_row"))
        for table, column, named in declared])


def _levels() -> int:
    """The longest chain of dependants."""
    def depth(table: str) -> int:
        return max((1 + depth(child) for child, _, parent in DEPENDANTS if parent == table), default=0)

    return max(depth(parent) for _, _, parent in DEPENDANTS)


def deletion_candidates(t, as_of=AS_OF) -> DataFrame:
    """_table and _row of rows deleted more than a year before ``as_of``, and of inactive service types."""
    before = ts(as_datetime(as_of) - _dt.timedelta(days=KEPT_DAYS))
    rules = {table: F.col(column) < before for table, column in DELETED_AT.items() if column} | {"service_type": ~F.col("st_is_active")}
    return reduce(DataFrame.union, [t.table(n).filter(rule).select(F.lit(n).alias("_table"), F.col(_key(t, n)).alias("_row")) for n, rule in rules.items()])


def purge_deleted_rows(t, as_of=AS_OF) -> dict[str, DataFrame]:
    """Hard-delete rows that were soft-deleted over a year ago, with their dependants at all levels.

    A candidate goes with all its dependants or stays, and the largest set goes that leaves no row without
    one that it needs; so an order and its variant can go together.  It is found from above: all candidates
    go at first, and those that a remaining row needs are taken back until nothing is needed any more.

    The report has table_name, row_id, purged, rows_removed (the row and its dependants; 0 if it stays) and
    blockers (how many remaining rows need any of these; 0 if it goes).
    """
    candidate, member = ["_table", "_row"], ["table_name", "row_id"]
    candidates = deletion_candidates(t, as_of)
    level = candidates.select(*candidate, F.col("_table").alias("table_name"), F.col("_row").alias("row_id"))
    dependants = _references(t, DEPENDANTS).toDF("_child", "_child_row", *member)
    members = level
    for _ in range(_levels()):
        level = level.join(dependants, member).select(*candidate, F.col("_child").alias("table_name"), F.col("_child_row").alias("row_id"))
        members = members.union(level)
    # A lot belongs to at most four candidates, so this table grows with the rows alone.
    members = checkpointed(members.distinct())
    needs = checkpointed(_references(t, NEEDS).toDF("_needer", "_needer_row", *member).join(members.select(*member).distinct(), member, "left_semi"))

    stays = checkpointed(candidates.limit(0))
    while True:
        removed = members.join(stays, candidate, "left_anti").select(*member).distinct()
        open_needs = needs.join(removed.toDF("_needer", "_needer_row"), ["_needer", "_needer_row"], "left_anti")
        needed = members.join(open_needs.select(*member).distinct(), member, "left_semi").select(*candidate).distinct()
        more = needed.join(stays, candidate, "left_anti")
        grown = checkpointed(stays.union(more))
        if grown.count() == stays.count():
            break
        stays = grown

    removed = checkpointed(removed)
    sizes = members.groupBy(*candidate).agg(F.count(F.lit(1)).alias("_size"))
    blockers = members.join(stays, candidate, "left_semi").join(open_needs, member).groupBy(*candidate).agg(
        F.count_distinct("_needer", "_needer_row").alias("_blockers"))
    judged = sizes.join(stays.withColumn("_stays", F.lit(True)), candidate, "left").join(blockers, candidate, "left")
    purged = F.col("_stays").isNull()
    report = judged.select(
        F.col("_table").alias("table_name"), F.col("_row").alias("row_id"), purged.alias("purged"),
        F.when(purged, F.col("_size")).otherwise(F.lit(0)).alias("rows_removed"), F.coalesce("_blockers", F.lit(0)).alias("blockers"))
    left = {}
    for name in TABLES:
        key = _key(t, name)
        left[name] = t.table(name).join(removed.filter(F.col("table_name") == name).select(F.col("row_id").alias(key)), key, "left_anti")
    return {"report": report} | left


def changed_rows(before, after) -> DataFrame:
    """One row for each row of ``before`` that ``after`` lacks or holds with other values.

    Columns are table_name, row_id, change (removed or updated), columns (those that differ, in binary order),
    and old_values and new_values, their values as text.  Update times aren't compared.
    """
    parts = []
    for name in TABLES:
        key, *others = before.table(name).columns
        compared = sorted(c for c in others if not c.endswith("_updated_at"))
        old = before.table(name).select(F.col(key).alias("row_id"), F.struct(*compared).alias("old"))
        new = after.table(name).select(F.col(key).alias("row_id"), F.struct(*compared).alias("new"))
        both = old.join(new, "row_id", "left").filter(~F.col("old").eqNullSafe(F.col("new")))
        gone = F.col("new").isNull()
        differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]), lambda c: c.isNotNull())

        def values(side: str, compared=tuple(compared)) -> F.Column:
            entries = F.map_from_arrays(F.array(*[F.lit(c) for c in compared]), F.array(*[F.col(f"{side}.{c}").cast("string") for c in compared]))
            return F.map_filter(entries, lambda c, _: F.col("new").isNull() | F.array_contains(F.col("_differing"), c))

        parts.append(both.withColumn("_differing", differing).select(
            F.lit(name).alias("table_name"), "row_id", F.when(gone, "removed").otherwise("updated").alias("change"),
            F.when(gone, F.array().cast("array<string>")).otherwise(F.col("_differing")).alias("columns"),
            values("old").alias("old_values"), F.when(~gone, values("new")).alias("new_values")))
    return reduce(DataFrame.unionByName, parts)


def nightly_housekeeping(t, as_of=AS_OF):
    """The tables after all retention and clean-up jobs, each run on what the one before left.

    Tokens expire, dormant accounts are deactivated, customers with several accounts are merged, empty
    warehouses are retired, and rows deleted over a year ago are purged.
    """
    def absorbed(tables):
        return merging.absorb_customers(tables, checkpointed(merging.duplicate_customers(tables)), as_of)

    def retired(tables):
        return {"warehouse": stock.retired_warehouse_table(tables, stock.retire_warehouses(tables), as_of)}

    steps = [lambda tables: accounts.expire_tokens(tables, as_of), lambda tables: accounts.deactivate_dormant_users(tables, as_of), absorbed, retired,
             lambda tables: purge_deleted_rows(tables, as_of)]
    for step in steps:
        t = t.replace(**{name: checkpointed(df) for name, df in step(t).items() if name in TABLE_SCHEMAS})
    return t
