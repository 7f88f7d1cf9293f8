import datetime as dt

import pytest

from coolcrew.operators import followup, merging, sheets
from coolcrew.plans.writes import merge_duplicate_customers
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (followup.service_turnaround, followup.SERVICE_TURNAROUND_SQL),
    (followup.maintenance_reminders, followup.MAINTENANCE_REMINDERS_SQL),
    (sheets.order_documents, sheets.ORDER_DOCUMENTS_SQL),
    (sheets.stock_sheets, sheets.STOCK_SHEETS_SQL),
    (merging.duplicate_customers, merging.DUPLICATE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(load_tables(spark, data_dir(scale))), data_dir(scale), sql)


def test_missing_days_run_over(spark):
    dates = spark.createDataFrame([(dt.date(2024, 2, 29), 12), (dt.date(2025, 3, 31), -1)], "d date, n int")
    got = [r[0] for n in (12, -1) for r in dates.filter(f"n = {n}").select(followup._months_later(dates.d, n)).collect()]
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 3)]


def test_merging_again_absorbs_nobody(spark, out_dir):
    t = load_tables(spark, data_dir("sf0.01"))
    report = merge_duplicate_customers(spark, data_dir("sf0.01"), output=f"{out_dir}/merged")
    merged = t.replace(**{n: spark.read.parquet(f"{out_dir}/merged/{n}.parquet") for n in ("user_account", "service_booking", "product_booking")})
    assert merging.duplicate_customers(merged).count() == 0
    assert merged.service_booking.count() == t.service_booking.count()
    assert merged.user_account.filter("ua_deleted_at IS NOT NULL").count() == t.user_account.filter("ua_deleted_at IS NOT NULL").count() + report.count()


def test_branch_stock_keeps_its_references(spark):
    t = load_tables(spark, data_dir("odd"))
    out = merging.import_branch_stock(t, t)
    rows = out["report"].collect()
    new = {(r.table_name, r.source_id): r.new_id for r in rows}
    variants = {r.var_id: r.prod_id for r in t.product_variant.collect()}
    lots = {r.inve_id: r for r in t.inventory.collect()}
    for r in rows:
        if r.table_name == "product_variant":
            assert r.parent_id == new["product", variants[r.source_id]]
        if r.table_name == "inventory":
            lot = lots[r.source_id]
            assert (r.parent_id, r.whouse_id) == (new["product_variant", lot.var_id], new["warehouse", lot.whouse_id])
    for table, key in (("product", "prod_id"), ("product_variant", "var_id"), ("warehouse", "whouse_id"), ("inventory", "inve_id")):
        assert out[table].count() == t.table(table).count() + sum(r.table_name == table for r in rows)
        assert out[table].select(key).distinct().count() == t.table(table).select(key).distinct().count() + sum(r.table_name == table for r in rows)
