"""Property checks of the parallel building blocks against plain Python."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from coolcrew.functions.ranking import with_position

SETTINGS = settings(max_examples=12, deadline=None)

requests = st.lists(
    st.tuples(st.integers(0, 3), st.integers(1, 9)), min_size=0, max_size=40
)
rooms = st.lists(st.one_of(st.none(), st.integers(-5, 40)), min_size=4, max_size=4)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=60), st.sampled_from([1, 4, 16]))
def test_positions_equal_row_number(spark, values, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, a int, b int")
    got = {r.id: r.position for r in with_position(df, [F.desc("a"), F.asc("b"), F.asc("id")]).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
