import datetime as dt
import tempfile

from pyspark.sql import functions as F

from coolcrew.operators import maintenance
from coolcrew.sources import snapshot
from coolcrew.sources.tables import load_tables, table_schema
from tests.conftest import data_dir
from tests.rows import rows


def _accounts(spark):
    # Made-up accounts for the test, with awkward text for CSV quoting.
    data = [
        (1, 'Ana "Jo"', "de la Cruz, Jr.", "ana@x.example", 1, True, dt.datetime(2024, 3, 7, 9, 5), None, None),
        (2, "Line\nBreak", "Lee", "lee@x.example", 2, None, dt.datetime(2023, 1, 1), dt.datetime(2025, 12, 30, 14, 59), None),
        (3, "Gone", "User", "gone@x.example", 3, False, dt.datetime(2022, 5, 5), None, dt.datetime(2024, 1, 1)),
        (4, "No", "Role", "norole@x.example", 9, True, dt.datetime(2022, 5, 5), None, None),
    ]
    df = spark.createDataFrame(
        data, "ua_id long, ua_first_name string, ua_last_name string, ua_email string, ua_role_id long, "
              "ua_is_active boolean, ua_created_at timestamp_ntz, ua_last_login timestamp_ntz, ua_deleted_at timestamp_ntz")
    for f in table_schema("user_account").fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.select(*table_schema("user_account").fieldNames())


def test_users_csv_round_trip(spark):
    t = load_tables(spark, None).replace(user_account=_accounts(spark))
    path = tempfile.mkdtemp(prefix="csv-") + "/users"
    snapshot.export_users_csv(t, path)
    back = {r["ID"]: tuple(r) for r in snapshot.read_users_csv(spark, path).collect()}
    assert set(back) == {"1", "2", "3"}
    assert back["1"] == ("1", 'Ana "Jo"', "de la Cruz, Jr.", "ana@x.example", "customer", "Active", "2024-03-07", "Never")
    assert back["2"][1] == "Line\nBreak" and back["2"][5:] == ("Inactive", "2023-01-01", "2025-12-30 14:59")
    assert back["3"][4:6] == ("admin", "Inactive")


def test_soft_delete_and_lookup(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    live = [r["prod_id"] for r in rows("sf0.001", "product") if r["prod_deleted_at"] is None]
    keys = spark.createDataFrame([(live[0],), (live[0],)], "prod_id long")
    out = maintenance.soft_delete(t, "product", keys, "2026-01-01 00:00:00")
    assert [r.row_key for r in out["report"].collect()] == [live[0]]
    t2 = t.replace(product=out["product"])
    assert maintenance.lookup_by_keys(t2, "product", keys, "prod_id").count() == 0
    assert maintenance.lookup_by_keys(t, "product", keys, "prod_id").count() == 1
    by_parent = maintenance.soft_delete(t, "product_variant", keys, on="prod_id")
    expected = sum(1 for v in rows("sf0.001", "product_variant") if v["prod_id"] == live[0] and v["var_deleted_at"] is None)
    assert by_parent["report"].count() == expected


def test_append_rows_fresh_ids_and_defaults(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    new = spark.createDataFrame([(2, "B", "Somewhere"), (1, "A", None)], "seq long, whouse_name string, whouse_location string")
    out = maintenance.append_rows(t, "warehouse", new, "2026-01-01 00:00:00").collect()
    top = max(r["whouse_id"] for r in rows("sf0.001", "warehouse"))
    assert sorted((r.whouse_id, r.whouse_name) for r in out) == [(top + 1, "A"), (top + 2, "B")]
    assert all(r.whouse_created_at == dt.datetime(2026, 1, 1) and r.whouse_deleted_at is None for r in out)


def test_live_rows_order(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    got = [r.whouse_id for r in maintenance.live_rows(t, "warehouse").collect()]
    want = [w["whouse_id"] for w in sorted(
        (w for w in rows("sf0.01", "warehouse") if w["whouse_deleted_at"] is None),
        key=lambda w: (w["whouse_name"] is None, (w["whouse_name"] or "").encode(), w["whouse_id"]))]
    assert got == want


def test_bulk_user_action_last_action_wins(spark):
    t = load_tables(spark, None).replace(user_account=_accounts(spark))
    actions = spark.createDataFrame(
        [(1, "deactivate", 1), (2, "activate", 1), (3, "delete", 2), (4, "activate", 3), (5, "activate", 99), (6, "nuke", 1)],
        "seq long, action string, ua_id long",
    )
    out = maintenance.bulk_user_action(t, actions)
    report = {r.action: (r.requested, r.matched) for r in out["report"].collect()}
    assert report == {"deactivate": (1, 1), "activate": (3, 1), "delete": (1, 1)}
    table = {r.ua_id: r for r in out["user_account"].collect()}
    assert table[1].ua_is_active is True and table[2].ua_deleted_at is not None and table[3].ua_is_active is False


def test_users_csv_matches_sql(spark):
    from tests.oracle import assert_same

    path = tempfile.mkdtemp(prefix="csv-") + "/users"
    snapshot.export_users_csv(load_tables(spark, data_dir("odd")), path)
    assert_same(snapshot.read_users_csv(spark, path), data_dir("odd"), snapshot.EXPORT_USERS_CSV_SQL)
