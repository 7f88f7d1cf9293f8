"""Hard deletes against a plain fixpoint, and the changes that a clean-up publishes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coolcrew.operators import retention
from coolcrew.plans import writes
from coolcrew.sources.tables import DELETED_AT, load_tables
from tests.conftest import data_dir
from tests.rows import rows

CUTOFF = dt.datetime(2025, 1, 1)


def plain_purge(tables):
    """table, row -> purged, rows removed, blockers; by taking back one candidate after the other."""
    key = {n: next(iter(r[0])) if r else None for n, r in tables.items()}
    children = {}
    for table, column, parent in retention.DEPENDANTS:
        for r in tables[table]:
            children.setdefault((parent, r[column]), set()).add((table, r[key[table]]))
    needs = [((table, r[key[table]]), (named, r[column])) for table, column, named in retention.NEEDS for r in tables[table]]

    def closure(row):
        return {row}.union(*(closure(c) for c in children.get(row, ())))

    old = {(n, r[key[n]]) for n, col in DELETED_AT.items() if col and n in tables for r in tables[n] if r[col] is not None and r[col] < CUTOFF}
    old |= {("service_type", r["st_id"]) for r in tables["service_type"] if r["st_is_active"] is False}
    groups = {c: closure(c) for c in old}
    going = set(old)
    while True:
        removed = set().union(*(groups[c] for c in going)) if going else set()
        needed = {to for by, to in needs if by not in removed}
        stay = {c for c in going if groups[c] & needed}
        if not stay:
            break
        going -= stay
    report = {(*c, c in going, len(groups[c]) if c in going else 0,
               0 if c in going else len({by for by, to in needs if by not in removed and to in groups[c]})) for c in old}
    return report, removed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purge_equals_a_plain_fixpoint(spark, out_dir, scale):
    tables = {n: rows(scale, n) for n in retention.TABLES}
    want, removed = plain_purge(tables)
    got = [tuple(r) for r in writes.purge_deleted_rows(spark, data_dir(scale), output=f"{out_dir}/purge").collect()]
    assert set(got) == want and len(got) == len(want) and {r[2] for r in want} == {True, False}
    left = load_tables(spark, f"{out_dir}/purge")
    for name, before in tables.items():
        key = next(iter(before[0]))
        assert {r[0] for r in left.table(name).select(key).collect()} == {r[key] for r in before} - {i for n, i in removed if n == name}


def test_chains_of_three_tables(spark):
    """Made-up rows: one order needs a variant, whose product is to go with all its variants and lots."""
    t = load_tables(spark, data_dir("sf0.01"))
    old, new = dt.datetime(2020, 1, 1), None

    def table(name, columns, *values):
        frame = spark.createDataFrame([tuple(v) for v in values], columns)
        return frame.select(*[(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in t.table(name).schema])

    def judged(order_deleted):
        empty = {n: t.table(n).limit(0) for n in retention.TABLES}
        made = empty | {
            "product": table("product", "prod_id long, prod_deleted_at timestamp_ntz", (1, old), (2, old)),
            "product_variant": table("product_variant", "var_id long, prod_id long", (10, 1), (11, 1), (20, 2)),
            "inventory": table("inventory", "inve_id long, var_id long, whouse_id long", (100, 10, 5), (101, 11, 5), (102, 20, 5)),
            "product_booking": table("product_booking", "pb_id long, pb_variant_id long, pb_customer_id long, pb_deleted_at timestamp_ntz", (7, 11, 3, order_deleted)),
            "product_assignment": table("product_assignment", "pa_id long, pa_order_id long, pa_technician_id long", (70, 7, 4))}
        return {tuple(r) for r in retention.purge_deleted_rows(t.replace(**made))["report"].collect()}

    assert judged(new) == {("product", 1, False, 0, 1), ("product", 2, True, 3, 0)}
    assert judged(old) == {("product", 1, True, 5, 0), ("product", 2, True, 3, 0), ("product_booking", 7, True, 2, 0)}


def test_housekeeping_publishes_all_changes(spark, out_dir):
    """The opening snapshot with the published changes applied is the closing one, update times aside."""
    location = data_dir("sf0.01")
    report = writes.nightly_housekeeping(spark, location, output=f"{out_dir}/night")
    assert report.columns == ["table_name", "row_id", "change", "columns"]
    changes = {(r.table_name, r.row_id): r for r in spark.read.parquet(f"{out_dir}/night/report.parquet").collect()}
    assert len(changes) == report.count() and {r.change for r in changes.values()} == {"removed", "updated"}
    assert {"ua_deleted_at", "ua_is_active", "ua_remember_token"} <= {c for r in changes.values() for c in r["columns"]}

    def text(t, name):
        found = t.table(name)
        key = found.columns[0]
        kept = [c for c in found.columns[1:] if not c.endswith("_updated_at")]
        return {r[0]: dict(zip(kept, r[1:], strict=True)) for r in found.select(key, *[F.col(c).cast("string") for c in kept]).collect()}

    before, after = load_tables(spark, location), load_tables(spark, f"{out_dir}/night")
    for name in retention.TABLES:
        opening, closing = text(before, name), text(after, name)
        for (table, row), change in changes.items():
            if table == name:
                old = opening.pop(row)
                assert change.old_values == ({c: old[c] for c in change["columns"]} if change.change == "updated" else old)
                if change.change == "updated":
                    assert change["columns"] == sorted(change["columns"]) and change["columns"]
                    opening[row] = old | change.new_values
        assert opening == closing
