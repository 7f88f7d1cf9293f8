"""Many search terms at once against one search per term."""

import json

import pytest

from coolcrew.operators import listing, matching
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_signups_match_sql(spark, scale):
    location = data_dir(scale)
    assert_same(matching.match_signups_to_accounts(load_tables(spark, location)), location, matching.MATCH_SIGNUPS_SQL)


def test_each_term_finds_what_its_own_search_finds(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    terms = ["mar", "m", "ma", "ñ", "de la", "_", "%", "m%r", "a_a", "%a%e%", "__", "@example", "zzzz", "a%zq", " ", "."]
    got = {term: set() for term in terms}
    for r in matching.find_accounts(t, spark.createDataFrame([(x,) for x in terms], "term string")).collect():
        assert r.ua_id not in got[r.term]
        got[r.term].add(r.ua_id)
    for term in terms:
        assert got[term] == {r.ua_id for r in listing.search_users(t, term).collect()}, term
    assert got["m"] > got["ma"] >= got["mar"] and got["mar"]


def test_names_of_made_up_signups(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    names = [("MAR", "a"), ("mar", "A"), ("", "a"), ("mar", None), (5, "a"), ("\\", "a"), ("zqz%", "_")]
    bodies = [json.dumps({"first_name": f, "last_name": last}) for f, last in names] + ["[1]", '{"first_name": "mar"', "{}"]
    log = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "request_id long, body string").selectExpr(
        "request_id", "timestamp_ntz'2025-01-01 10:00:00' AS received_at", "CAST(NULL AS timestamp_ntz) AS client_sent_at", "1L AS actor_id", "'signup' AS kind", "body")
    got = {r.request_id: tuple(r)[1:] for r in matching.match_signups_to_accounts(t.replace(api_request=log)).collect()}
    assert got.keys() == {0, 1, 5, 6} and got[0] == got[1] and got[0][2] > 0 and got[5][0] == got[6][0] == 0 < got[5][1]
    assert matching.match_signups_to_accounts(t.replace(api_request=log.limit(0))).count() == 0
