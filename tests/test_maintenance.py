import datetime as dt

import pytest

from coolcrew.operators import maintenance
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir


def _types(spark):
    return spark.createDataFrame(
        [(1, "repair", "Repair", "Fix units", True), (2, "clean", "Cleaning", None, False)],
        "st_id long, st_code string, st_name string, st_description string, st_is_active boolean",
    ).selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS st_created_at", "timestamp_ntz'2024-01-01 00:00:00' AS st_updated_at")


def test_upsert_service_types_cases(spark):
    t = load_tables(spark, None).replace(service_type=_types(spark))
    rows = spark.createDataFrame(
        [
            (1, 1, "repair", "Repair & check", "x", True),   # update by id
            (2, None, "survey", "Survey", None, None),       # insert a new code
            (3, None, "survey", "Survey again", None, None), # same code later in the batch
            (4, None, "clean", "Cleaning 2", None, None),    # code already stored
            (5, 2, "repair", "Clean", None, True),           # update onto another type's code
            (6, None, "duct", "", None, None),               # missing name
            (7, 1, "repair", "Repair v3", None, False),      # later update of the same id wins
        ],
        "seq long, st_id long, st_code string, st_name string, st_description string, st_is_active boolean",
    )
    out = maintenance.upsert_service_types(t, rows)
    got = {r.seq: (r.action, r.reason) for r in out["report"].collect()}
    assert got == {
        1: ("updated", None), 2: ("inserted", None), 3: ("rejected", "code_taken"), 4: ("rejected", "code_taken"),
        5: ("rejected", "code_taken"), 6: ("rejected", "missing_field"), 7: ("updated", None),
    }
    table = {r.st_code: (r.st_name, r.st_is_active) for r in out["service_type"].collect()}
    assert table == {"repair": ("Repair v3", False), "clean": ("Cleaning", False), "survey": ("Survey", True)}
    assert len({r.st_id for r in out["service_type"].collect()}) == 3


def test_patch_rows_last_value_and_clear(spark):
    wh = spark.createDataFrame(
        [(1, "Main", "Brgy 1", 100, 10, None), (2, "Old", "Brgy 2", 50, 5, dt.datetime(2024, 1, 1))],
        "whouse_id long, whouse_name string, whouse_location string, whouse_storage_capacity int, "
        "whouse_restock_threshold int, whouse_deleted_at timestamp_ntz",
    ).selectExpr("whouse_id", "whouse_name", "whouse_location", "whouse_storage_capacity", "whouse_restock_threshold",
                 "timestamp_ntz'2024-01-01 00:00:00' AS whouse_created_at", "timestamp_ntz'2024-01-01 00:00:00' AS whouse_updated_at",
                 "whouse_deleted_at")
    t = load_tables(spark, None).replace(warehouse=wh)
    patches = spark.createDataFrame(
        [
            (1, 1, 120, None, []),
            (1, 2, 150, None, []),
            (1, 3, None, None, ["whouse_restock_threshold"]),
            (2, 4, 70, None, []),
            (9, 5, 10, None, []),
        ],
        "whouse_id long, seq long, whouse_storage_capacity int, whouse_restock_threshold int, clear array<string>",
    )
    out = maintenance.patch_rows(t, "warehouse", patches)
    got = {r.seq: (r.applied, r.reason) for r in out["report"].collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (True, None), 4: (False, "not_found"), 5: (False, "not_found")}
    rows = {r.whouse_id: r for r in out["warehouse"].collect()}
    assert rows[1].whouse_storage_capacity == 150 and rows[1].whouse_restock_threshold is None
    assert rows[1].whouse_updated_at == dt.datetime(2026, 1, 1)
    assert rows[2].whouse_storage_capacity == 50


def test_patch_rows_refuses_past_reschedule(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    sb = t.service_booking.filter("sb_deleted_at IS NULL").limit(2).collect()
    patches = spark.createDataFrame(
        [(sb[0].sb_id, 1, dt.date(2020, 1, 1), "urgent"), (sb[1].sb_id, 2, dt.date(2030, 1, 1), "urgent")],
        "sb_id long, seq long, sb_preferred_date date, sb_priority string",
    )
    got = {r.seq: r.reason for r in maintenance.patch_rows(t, "service_booking", patches)["report"].collect()}
    assert got == {1: "past_slot", 2: None}


def test_one_type_per_new_code(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    a, b = (r.st_id for r in t.service_type.orderBy("st_id").limit(2).collect())
    rows = [(1, None, "new-1", None), (2, a, "new-1", "A"), (3, b, "new-1", "B"), (4, None, "new-1", "C"), (5, None, "new-2", "D"), (6, b, "new-2", "E"), (7, a, "new-1", "F")]
    batch = spark.createDataFrame(rows, "seq long, st_id long, st_code string, st_name string").selectExpr(
        "*", "CAST(NULL AS string) AS st_description", "true AS st_is_active")
    out = maintenance.upsert_service_types(t, batch)
    assert {r.seq: r.reason for r in out["report"].collect()} == {
        1: "missing_field", 2: None, 3: "code_taken", 4: "code_taken", 5: None, 6: "code_taken", 7: None}
    codes = [r.st_code for r in out["service_type"].collect()]
    assert len(codes) == len(set(codes))


@pytest.mark.parametrize("table,column,bad", [
    ("service_booking", "sb_priority", "whenever"), ("product_booking", "pb_quantity", 0),
    ("product_booking", "pb_price_type", "free"), ("inventory", "inve_type", "Lost"),
])
def test_patches_keep_values_valid(spark, table, column, bad):
    t = load_tables(spark, data_dir("sf0.01"))
    base = t.table(table)
    key, deleted = base.columns[0], base.columns[-1]
    row = base.filter(f"{deleted} IS NULL").select(key).first()[0]
    kind = base.schema[column].dataType.simpleString()
    patches = spark.createDataFrame([(row, 1, bad)], f"{key} bigint, seq bigint, {column} {kind}")
    assert maintenance.patch_rows(t, table, patches)["report"].first()["reason"] == "bad_value"
