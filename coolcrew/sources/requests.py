"""The raw request log: de-duplication, strictness checks and typed fields.

The log is at-least-once: a request can be delivered twice as identical rows
with the same ``request_id``.  Every job that consumes it starts from
:func:`parse_request_log`, which keeps one row per id, so results never change
when copies are added or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coolcrew.functions.json_fields import parse_object

LATE_AFTER = "INTERVAL 1 HOUR"

PARSED_COLUMNS = ["request_id", "kind", "actor_id", "received_at", "is_json", "late"]


def parse_request_log(api_request: DataFrame) -> DataFrame:
    """One row per distinct request with ``is_json``, ``late`` and parsed ``fields``.

    ``fields`` is the body as ``map<string,string>`` (null when the body is not
    a strict JSON object).  ``late`` marks requests whose device clock is more
    than an hour behind their arrival.
    """
    fields = parse_object(F.col("body"))
    late = F.col("client_sent_at").isNotNull() & (
        F.col("client_sent_at") < F.col("received_at") - F.expr(LATE_AFTER)
    )
    return (
        api_request.dropDuplicates(["request_id"])
        .withColumn("fields", fields)
        .withColumn("is_json", F.col("fields").isNotNull())
        .withColumn("late", late)
    )


def requests_of_kind(api_request: DataFrame, kind: str) -> DataFrame:
    """Distinct parsed requests of one kind (filter pushed into the scan)."""
    return parse_request_log(api_request.filter(F.col("kind") == F.lit(kind)))
