import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coolcrew.sources import snapshot
from coolcrew.sources.tables import TABLE_NAMES, SchemaMismatch, load_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_reads_back_row_for_row(spark, scale):
    out = tempfile.mkdtemp(prefix="snap-") + "/s"
    counts = {r.table_name: r for r in snapshot.load_domain_tables(spark, data_dir(scale), out).collect()}
    assert set(counts) == set(TABLE_NAMES)
    raw, snap = load_tables(spark, data_dir(scale)), load_tables(spark, out)
    for name in TABLE_NAMES:
        a, b = raw.table(name), snap.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        assert counts[name].rows == a.count()
        assert counts[name].distinct_keys == a.select(a.columns[0]).dropna().distinct().count()


def test_snapshot_refuses_a_changed_type(spark):
    src = tempfile.mkdtemp(prefix="bad-")
    for name in TABLE_NAMES:
        if name != "warehouse":
            pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")), os.path.join(src, f"{name}.parquet"))
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "warehouse.parquet"))
    changed = table.set_column(table.schema.get_field_index("whouse_storage_capacity"), "whouse_storage_capacity",
                               table.column("whouse_storage_capacity").cast(pa.float64()))
    pq.write_table(changed, os.path.join(src, "warehouse.parquet"))
    with pytest.raises(SchemaMismatch):
        snapshot.load_domain_tables(spark, src, tempfile.mkdtemp(prefix="snap-") + "/s")


def test_parsed_log_split_by_kind_with_quarantine(spark):
    out = tempfile.mkdtemp(prefix="log-")
    t = load_tables(spark, data_dir("odd"))
    good, bad = snapshot.write_parsed_requests(t.api_request, out)
    kinds = {d.split("=", 1)[1] for d in os.listdir(good) if d.startswith("kind=")}
    assert kinds == {r.kind for r in t.api_request.select("kind").distinct().collect()}
    quarantine = spark.read.parquet(bad)
    assert quarantine.filter("is_json").count() == 0
    raw = {(r.request_id, r.body) for r in t.api_request.select("request_id", "body").collect()}
    assert all((r.request_id, r.body) in raw for r in quarantine.select("request_id", "body").collect())
    report = snapshot.read_parsed_requests(spark, good, bad)
    assert report.count() == report.select("request_id").distinct().count() == t.api_request.select("request_id").distinct().count()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_file_extracts_round_trip(spark, fmt):
    from coolcrew.sources.tables import export_tables

    src = load_tables(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix=f"{fmt}-") + "/x"
    export_tables(src, out, fmt)
    back = load_tables(spark, out, fmt)
    for name in TABLE_NAMES:
        a, b = src.table(name), back.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_counts_and_parsed_log_match_sql(spark, scale):
    from coolcrew.sources.requests import PARSED_COLUMNS, parse_request_log
    from tests.oracle import assert_same

    location = data_dir(scale)
    out = tempfile.mkdtemp(prefix="snap-") + "/s"
    assert_same(snapshot.load_domain_tables(spark, location, out), location, snapshot.LOAD_DOMAIN_TABLES_SQL)
    parsed = parse_request_log(load_tables(spark, location).api_request).select(*PARSED_COLUMNS)
    assert_same(parsed, location, snapshot.PARSE_REQUEST_LOG_SQL)
