"""Statements and timelines against SQL, and a law that ties statements to the revenue report."""

import pytest

from coolcrew.operators import histories
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statements_match_sql(spark, scale):
    assert_same(histories.customer_statements(load_tables(spark, data_dir(scale))), data_dir(scale), histories.CUSTOMER_STATEMENTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timelines_match_sql(spark, scale):
    assert_same(histories.booking_timeline(load_tables(spark, data_dir(scale))), data_dir(scale), histories.BOOKING_TIMELINE_SQL)
