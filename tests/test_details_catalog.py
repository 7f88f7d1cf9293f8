import pytest

from coolcrew.operators import catalog, details
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (details.user_profiles, details.USER_PROFILES_SQL),
    (details.service_booking_detail, details.SERVICE_BOOKING_DETAIL_SQL),
    (details.product_booking_detail, details.PRODUCT_BOOKING_DETAIL_SQL),
    (details.inventory_detail, details.INVENTORY_DETAIL_SQL),
    (details.sellable_lots, details.SELLABLE_LOTS_SQL),
    (details.low_stock, details.LOW_STOCK_SQL),
    (details.restock_plan, details.RESTOCK_PLAN_SQL),
    (details.booking_crew, details.BOOKING_CREW_SQL),
    (details.technician_assignments, details.TECHNICIAN_ASSIGNMENTS_SQL),
    (details.technician_queue, details.TECHNICIAN_QUEUE_SQL),
    (details.unassigned_bookings, details.UNASSIGNED_BOOKINGS_SQL),
    (details.technician_schedule, details.TECHNICIAN_SCHEDULE_SQL),
    (details.product_documents, details.PRODUCT_DOCUMENTS_SQL),
    (catalog.variant_prices, catalog.VARIANT_PRICES_SQL),
    (lambda t: catalog.price_bookings(t).select("pb_id", "unit_price", "total_amount"), catalog.PRICE_BOOKINGS_SQL),
    (catalog.catalog_availability, catalog.CATALOG_AVAILABILITY_SQL),
    (catalog.product_price_range, catalog.PRODUCT_PRICE_RANGE_SQL),
    (catalog.filter_catalog, catalog.FILTER_CATALOG_SQL),
    (catalog.sort_catalog, catalog.SORT_CATALOG_SQL),
    (catalog.catalog_page, catalog.CATALOG_PAGE_SQL),
    (catalog.warehouse_stock, catalog.WAREHOUSE_STOCK_SQL),
    (catalog.warehouse_utilization, catalog.WAREHOUSE_UTILIZATION_SQL),
    (catalog.warehouses_with_space, catalog.WAREHOUSES_WITH_SPACE_SQL),
    (catalog.inventory_summary, catalog.INVENTORY_SUMMARY_SQL),
    (details.technician_day_load, details.TECHNICIAN_DAY_LOAD_SQL),
]
IDS = [
    "user_profiles", "service_booking_detail", "product_booking_detail", "inventory_detail", "sellable_lots",
    "low_stock", "restock_plan", "booking_crew", "technician_assignments", "technician_queue",
    "unassigned_bookings", "technician_schedule", "product_documents", "variant_prices", "price_bookings",
    "catalog_availability", "product_price_range", "filter_catalog", "sort_catalog", "catalog_page",
    "warehouse_stock", "warehouse_utilization", "warehouses_with_space", "inventory_summary", "technician_day_load",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", CASES, ids=IDS)
def test_view_matches_sql(spark, scale, op, sql):
    location = data_dir(scale)
    assert_same(op(load_tables(spark, location)), location, sql)


def test_price_rounding_halves_away_from_zero(spark):
    rows = spark.createDataFrame(
        [(1, "10.05", "50", "0", "0"), (2, "25000.00", "15", "25", "3500.00"), (3, "99.99", None, "0", "1")],
        "var_id long, var_srp_price string, var_discount_free_install_pct string, "
        "var_discount_with_install_pct string, var_installation_fee string",
    ).selectExpr(
        "var_id", "cast(var_srp_price as decimal(10,2)) var_srp_price",
        "cast(var_discount_free_install_pct as decimal(5,2)) var_discount_free_install_pct",
        "cast(var_discount_with_install_pct as decimal(5,2)) var_discount_with_install_pct",
        "cast(var_installation_fee as decimal(10,2)) var_installation_fee",
    )
    t = load_tables(spark, None).replace(product_variant=rows)
    got = {r.var_id: (r.price_free_install, r.price_with_install) for r in catalog.variant_prices(t).collect()}
    assert str(got[1][0]) == "5.03"
    assert (str(got[2][0]), str(got[2][1])) == ("21250.00", "22250.00")
    assert got[3][0] is None and str(got[3][1]) == "100.99"
