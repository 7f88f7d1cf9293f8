"""Plain-Python views of the test tables for brute-force checks."""

import json
import os

import pyarrow.parquet as pq

from tests.conftest import data_dir


def rows(scale, table):
    return pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet")).to_pylist()


def obj(body):
    try:
        v = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def requests(scale, kind):
    seen = {}
    for r in rows(scale, "api_request"):
        if r["kind"] == kind:
            seen[r["request_id"]] = r
    return [seen[k] for k in sorted(seen)]


def as_id(v):
    s = text(v)
    try:
        return int(s) if s is not None and s.lstrip("-").isdigit() else None
    except ValueError:
        return None


def positive(v):
    s = text(v)
    if s is None or not s.isdigit() or not s.isascii():
        return None
    n = int(s)
    return n if 0 < n < 2**31 else None
