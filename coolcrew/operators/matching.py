"""Many search terms over all accounts at once.

One scan per term would read the accounts as often as there are terms.  Instead, accounts are indexed by
pieces of up to three letters.  A field can hold a term only if it holds every piece of it, so each term
looks up its rarest piece, and only the accounts found there are compared with the whole term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.columns import is_live
from coolcrew.functions.json_fields import get
from coolcrew.session import checkpointed
from coolcrew.sources.requests import requests_of_kind

PIECE = 3
SEARCHED = ("ua_first_name", "ua_last_name", "ua_email")


def _pieces(text: Column, size: int) -> Column:
    """All runs of ``size`` letters of a text; of size 0, one empty run."""
    if size == 0:
        return F.array(F.lit(""))
    count = F.length(text) - size + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: text.substr(i, F.lit(size)))).otherwise(
        F.array().cast("array<string>"))


def _term_pieces(term: Column) -> Column:
    """Pieces of the longest part of a term between wildcards."""
    parts = F.transform(F.split(term, "[%_]"), lambda p: F.struct(F.length(p).alias("n"), p.alias("part")))
    longest = F.array_max(parts)["part"]
    found = F.when(longest == "", _pieces(longest, 0))
    for size in range(1, PIECE):
        found = found.when(F.length(longest) == size, _pieces(longest, size))
    return found.otherwise(_pieces(longest, PIECE))


def find_accounts(t, terms: DataFrame) -> DataFrame:
    """term and ua_id for every live account in which a term occurs, as :func:`search_users` would find it.

    ``terms`` has one lower-case ``term`` a row.  % stands for any run of characters and _ for any one; a
    backslash is a letter like others.
    """
    fields = F.array_compact(F.array(*[F.lower(c) for c in SEARCHED]))
    people = t.user_account.filter(is_live("ua_deleted_at")).select("ua_id", fields.alias("fields"))
    wanted = checkpointed(terms.select("term").distinct().select("term", F.explode(F.array_distinct(_term_pieces(F.col("term")))).alias("piece")))
    sizes = [r.n for r in wanted.select(F.length("piece").alias("n")).distinct().collect()]  # four at most
    held = F.array_distinct(F.flatten(F.transform("fields", lambda f: F.concat(*[_pieces(f, n) for n in sizes] or [F.array(F.lit(""))]))))
    index = people.select("ua_id", F.explode(held).alias("piece")).join(wanted.select("piece").distinct(), "piece", "left_semi")
    index = checkpointed(index)
    common = index.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    # A piece that no account holds is the rarest one, and then nothing is found.
    rarest = wanted.join(common, "piece", "left").groupBy("term").agg(F.min_by("piece", F.coalesce("n", F.lit(0))).alias("piece"))
    pattern = F.concat(F.lit("%"), F.replace("term", F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    near = rarest.join(index, "piece").select("term", "ua_id").join(people, "ua_id")
    return near.withColumn("_pattern", pattern).filter(F.exists("fields", lambda f: F.like(f, F.col("_pattern")))).select("term", "ua_id")


def match_signups_to_accounts(t) -> DataFrame:
    """How many accounts the names in each sign-up request find, so that staff see who may have one already.

    One row per request with a first and a last name: request_id, first_found, last_found, matches (accounts
    that both names find) and first_match, the lowest ua_id among them.
    """
    f = F.col("fields")
    body = F.try_parse_json("body")

    def name(key: str) -> Column:
        is_text = F.schema_of_variant(F.variant_get(body, f"$.{key}", "variant")) == "STRING"
        return F.when(is_text & (get(f, key) != ""), F.lower(get(f, key)))

    requests = requests_of_kind(t.api_request, "signup").filter("is_json").select(
        "request_id", name("first_name").alias("first"), name("last_name").alias("last")).filter("first IS NOT NULL AND last IS NOT NULL")
    requests = checkpointed(requests)
    found = checkpointed(find_accounts(t, requests.select(F.explode(F.array("first", "last")).alias("term"))))
    counts = found.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    pairs = requests.select("first", "last").distinct()
    for side in ("first", "last"):
        pairs = pairs.join(counts.select(F.col("term").alias(side), F.col("n").alias(f"{side}_found")), side, "left").fillna(0, [f"{side}_found"])
    # Start from the name that finds fewer accounts.
    fewer = F.col("first_found") <= F.col("last_found")
    ordered = pairs.withColumn("term", F.when(fewer, F.col("first")).otherwise(F.col("last"))).withColumn(
        "_other", F.when(fewer, F.col("last")).otherwise(F.col("first")))
    both = ordered.join(found, "term").join(found.select(F.col("term").alias("_other"), "ua_id"), ["_other", "ua_id"])
    matches = both.groupBy("first", "last").agg(F.count(F.lit(1)).alias("matches"), F.min("ua_id").alias("first_match"))
    return requests.join(pairs.join(matches, ["first", "last"], "left"), ["first", "last"]).select(
        "request_id", "first_found", "last_found", F.coalesce("matches", F.lit(0)).alias("matches"), "first_match")


MATCH_SIGNUPS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, body FROM api_request WHERE kind = 'signup' AND json_valid(body) AND regexp_matches(body, '\}\s*$')),
s AS (SELECT request_id, lower(json_extract_string(body, '$.first_name')) AS f, lower(json_extract_string(body, '$.last_name')) AS l FROM r
      WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.first_name') = 'VARCHAR' AND json_type(body, '$.last_name') = 'VARCHAR'),
n AS (SELECT * FROM s WHERE f <> '' AND l <> ''),
a AS (SELECT ua_id, lower(ua_first_name) AS x, lower(ua_last_name) AS y, lower(ua_email) AS z FROM user_account WHERE ua_deleted_at IS NULL),
m AS (SELECT request_id, ua_id, COALESCE(x LIKE '%' || f || '%', false) OR COALESCE(y LIKE '%' || f || '%', false) OR COALESCE(z LIKE '%' || f || '%', false) AS by_f,
             COALESCE(x LIKE '%' || l || '%', false) OR COALESCE(y LIKE '%' || l || '%', false) OR COALESCE(z LIKE '%' || l || '%', false) AS by_l FROM n, a)
SELECT request_id, count(*) FILTER (WHERE by_f), count(*) FILTER (WHERE by_l), count(*) FILTER (WHERE by_f AND by_l),
       min(ua_id) FILTER (WHERE by_f AND by_l)
FROM m GROUP BY request_id
"""
