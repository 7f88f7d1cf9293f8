"""Planned transfers against SQL that tries all pairs of warehouses."""

import pytest
from pyspark.sql import functions as F

from coolcrew.operators import rebalancing
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, norm


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfers_match_sql(spark, scale):
    assert_same(rebalancing.rebalance_stock(load_tables(spark, data_dir(scale))), data_dir(scale), rebalancing.REBALANCE_STOCK_SQL)


def test_many_needs_and_little_room(spark):
    """The same lots over twenty made-up warehouses of various thresholds, some of them nearly full."""
    t = load_tables(spark, data_dir("sf0.01"))
    houses = spark.range(20).select(
        *[(F.col("id") if f.name == "whouse_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in t.warehouse.schema])
    houses = houses.withColumns({"whouse_restock_threshold": F.expr("int(whouse_id % 7) * 5"), "whouse_storage_capacity": F.expr("if(whouse_id % 3 = 0, null, int(500 + 40 * whouse_id))")})
    lots = t.inventory.withColumns({"whouse_id": F.col("inve_id") % 20, "inve_type": F.lit("Regular")})
    got = sorted(tuple(norm(x) for x in r) for r in rebalancing.rebalance_stock(t.replace(warehouse=houses, inventory=lots)).collect())
    con = duck(data_dir("sf0.01"))
    frames = {"warehouse": houses.toArrow(), "inventory": lots.toArrow()}
    for name, frame in frames.items():
        con.execute(f"DROP VIEW {name}")
        con.register(name, frame)
    assert got == sorted(tuple(norm(x) for x in r) for r in con.execute(rebalancing.REBALANCE_STOCK_SQL).fetchall()) and len(got) > 50
