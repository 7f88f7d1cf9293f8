"""Merging products that the catalogue holds twice."""

import pytest
from pyspark.sql import functions as F

from coolcrew.operators import merging
from coolcrew.plans import writes
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same

TABLES = ("product", "product_variant", "product_booking", "inventory")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merging_products_moves_all_that_belongs_to_them(spark, out_dir, scale):
    location = data_dir(scale)
    report = writes.merge_duplicate_products(spark, location, output=f"{out_dir}/merged")
    assert_same(report, location, merging.DUPLICATE_PRODUCTS_SQL)
    before = load_tables(spark, location)
    check(before, load_tables(spark, f"{out_dir}/merged"), report)


def test_products_with_the_same_names(spark, out_dir):
    """The stored products under made-up names, so that most of them are copies."""
    t = load_tables(spark, data_dir("sf0.01"))
    names = F.concat(F.lit(" Model "), F.when(F.col("prod_id") % 2 == 0, "A").otherwise("a"), (F.col("prod_id") % 5 % 3).cast("string"))
    t = t.replace(product=t.product.withColumn("prod_name", F.when(F.col("prod_id") % 11 > 0, names).otherwise(" ")))
    report = merging.duplicate_products(t).cache()
    assert {r.table_name for r in report.collect()} == {"product", "product_variant"} and report.agg(F.sum("variants")).first()[0] > 0
    kept = {r.row_id: r.kept_id for r in report.filter("table_name = 'product'").collect()}
    names = {r.prod_id: r.prod_name.strip().lower() for r in t.product.filter("prod_deleted_at IS NULL").collect()}
    assert kept == {i: min(j for j in names if names[j] == n) for i, n in names.items() if n and min(j for j in names if names[j] == n) != i}
    check(t, t.replace(**merging.absorb_products(t, report)), report)


def check(before, after, report):
    absorbed = {(r.table_name, r.row_id): r for r in report.collect()}
    after = before.replace(**{n: after.table(n) for n in TABLES})
    gone = {i for n, i in absorbed if n == "product_variant"}
    assert gone and not gone & {r.pb_variant_id for r in after.product_booking.collect()} and not gone & {r.var_id for r in after.inventory.collect()}
    homes = {r.var_id: r.prod_id for r in after.product_variant.filter("var_deleted_at IS NULL").collect()}
    assert not gone & homes.keys() and not {i for n, i in absorbed if n == "product"} & set(homes.values())
    for name in TABLES:
        assert after.table(name).count() == before.table(name).count()
    assert merging.duplicate_products(after).count() == 0
