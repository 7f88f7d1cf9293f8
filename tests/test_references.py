import pytest

from coolcrew.operators.references import BOOKINGS, FIELDS, resolve_references
from coolcrew.sources.tables import DELETED_AT, load_tables
from tests.conftest import data_dir
from tests.rows import as_id, obj, rows, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_references_equal_brute_force(spark, scale):
    live = {}
    for table, key in [*FIELDS.values(), *BOOKINGS.items()]:
        gone = DELETED_AT[table]
        live[table] = {r[key]: gone is None or r[gone] is None for r in rows(scale, table)}

    def state(table, key):
        return {None: "missing", True: "live", False: "deleted"}[live[table].get(key)]

    want = {}
    for r in rows(scale, "api_request"):
        body = obj(r["body"])
        if body is None:
            continue
        for field, value in body.items():
            table, key = FIELDS.get(field, (None, None))
            if field == "email" and r["kind"] != "login":
                continue
            if field == "booking_id":
                table = {"booking_cancel": "service_booking", "order_status": "product_booking"}.get(
                    r["kind"], {"service": "service_booking", "product": "product_booking"}.get(body.get("channel")))
            if table and value is not None:
                found = text(value) if key in ("ua_email", "st_code") else as_id(value)
                want[r["request_id"], field, 1] = (text(value), state(table, found))
        for i, member in enumerate(body.get("technicians") or [], start=1):
            if isinstance(member, dict) and member.get("id") is not None:
                want[r["request_id"], "technicians", i] = (text(member["id"]), state("technician", as_id(member["id"])))
    got = resolve_references(load_tables(spark, data_dir(scale))).collect()
    assert {(r.request_id, r.field, r.position): (r.value, r.state) for r in got} == want
    assert len(got) == len(want)
