"""The replayed stock logs against one loop over all requests in plain Python."""

import datetime as dt

import pytest
from coolcrew.plans import writes
from coolcrew.sources.tables import load_tables
from tests.conftest import data_dir
from tests.rows import as_id, obj, positive, requests, rows

STATUSES = {"pending", "confirmed", "in-progress", "completed", "cancelled"}
TYPES = {"Regular", "Display", "Reserve", "Damaged", "Returned", "Quarantine"}


class Loop:
    """All lots, warehouses and orders in one place, changed by one request after the other."""

    def __init__(self, tables):
        self.lots = [dict(r, quantity=r["quantity"] or 0, new=False) for r in tables["inventory"] if r["inve_deleted_at"] is None]
        self.houses = {r["whouse_id"]: r for r in tables["warehouse"] if r["whouse_deleted_at"] is None}
        self.orders = {r["pb_id"]: dict(r) for r in tables["product_booking"] if r["pb_deleted_at"] is None}
        named = [(r["whouse_name"].encode(), k) for k, r in self.houses.items() if r["whouse_name"] is not None]
        self.first = min(named)[1] if named else None
        self.ledger, self.by_id = [], {r["inve_id"]: r for r in self.lots}

    def change(self, req, lot, units, movement):
        lot["quantity"] += units
        lot["inve_updated_at"] = req["at"]
        assert lot["quantity"] >= 0
        self.ledger.append((req["source"], req["id"], movement, None if lot["new"] else lot["inve_id"], lot["var_id"], lot["whouse_id"], lot["inve_type"], units, lot["quantity"]))

    def fits(self, house, units):
        limit = self.houses[house]["whouse_storage_capacity"] or 0
        return limit <= 0 or sum(r["quantity"] for r in self.lots if r["whouse_id"] == house) + units <= limit

    def put(self, req, var, house, kind, units, movement):
        same = [r for r in self.lots if (r["var_id"], r["whouse_id"], r["inve_type"]) == (var, house, kind)]
        if not same:
            same = [{"inve_id": 10**15 + len(self.lots), "var_id": var, "whouse_id": house, "inve_type": kind, "quantity": 0, "new": True}]
            self.lots += same
        self.change(req, min(same, key=lambda r: r["inve_id"]), units, movement)

    def draw(self, req, var, units):
        lots = [r for r in self.lots if r["var_id"] == var and r["inve_type"] == "Regular" and r["quantity"] > 0]
        if sum(r["quantity"] for r in lots) < units:
            return False
        for lot in sorted(lots, key=lambda r: (r["inve_updated_at"] or dt.datetime.min, r["inve_id"])):
            taken = min(units, lot["quantity"])
            if taken:
                self.change(req, lot, -taken, "draw")
            units -= taken
        return True

    def order(self, req, order_id, status, quantity, delete=False, wrong=False):
        order = self.orders.get(order_id)
        if order is None:
            return "not_found"
        if wrong:
            return "bad_value"
        if delete:
            if order["pb_status"] == "confirmed" and self.first is not None:
                if not self.fits(self.first, order["pb_quantity"]):
                    return "no_room"
                self.put(req, order["pb_variant_id"], self.first, "Regular", order["pb_quantity"], "return")
            del self.orders[order_id]
            return None
        confirms = status == "confirmed" and order["pb_status"] != "confirmed"
        if confirms and quantity is not None and quantity <= 0:
            return "bad_value"
        wanted = quantity if quantity is not None and quantity > 0 else order["pb_quantity"]
        need = wanted if confirms else max(wanted - order["pb_quantity"], 0) if order["pb_status"] == "confirmed" else 0
        if not self.draw(req, order["pb_variant_id"], need):
            return "short_stock"
        order.update(pb_status=status or order["pb_status"], pb_quantity=wanted)
        return None

    def edit(self, e):
        req = {"source": "order_edit", "id": e["oe_id"], "at": e["oe_received_at"]}
        update = e["oe_action"] == "update"
        wrong = e["oe_action"] not in ("update", "delete") or update and (
            e["oe_status"] not in STATUSES | {None} or e["oe_price_type"] not in ("free_install", "with_install", None))
        before, old = len(self.ledger), dict(self.orders.get(e["oe_order_id"], {}))
        reason = self.order(req, e["oe_order_id"], e["oe_status"], e["oe_quantity"], not update, wrong)
        now = self.orders.get(e["oe_order_id"], old)
        moved = {m: sum(abs(r[7]) for r in self.ledger[before:] if r[2] == m) for m in ("draw", "return")}
        return e["oe_id"], reason is None, reason, now.get("pb_status"), now.get("pb_quantity"), moved["draw"], moved["return"]


def extract(scale):
    return {n: rows(scale, n) for n in ("inventory", "warehouse", "product_booking", "product", "product_variant", "order_edit")}


def lots_of(found):
    return sorted((r["var_id"] or 0, r["whouse_id"] or 0, r["inve_type"] or "", r["quantity"] or 0, str(r["inve_updated_at"])) for r in found if r.get("inve_deleted_at") is None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_edits_equal_a_loop(spark, out_dir, scale):
    tables = extract(scale)
    loop = Loop(tables)
    want = [loop.edit(e) for e in sorted(tables["order_edit"], key=lambda e: e["oe_id"])]
    got = writes.apply_order_edits(spark, data_dir(scale), f"{out_dir}/edits")
    assert sorted(map(tuple, got.collect())) == want and {"no_room", "not_found", "bad_value", "short_stock", None} <= {r[2] for r in want}
    closing = load_tables(spark, f"{out_dir}/edits")
    lots = [r.asDict() for r in closing.inventory.collect()]
    assert lots_of(lots) == lots_of(loop.lots) and len({r["inve_id"] for r in lots}) == len(lots)
    live = {r.pb_id: (r.pb_status, r.pb_quantity) for r in closing.product_booking.filter("pb_deleted_at IS NULL").collect()}
    assert live == {k: (r["pb_status"], r["pb_quantity"]) for k, r in loop.orders.items()}


def both_logs(scale, tables, in_order=lambda e: e[:3]):
    """All requests and order edits, by received time or another order."""
    loop = Loop(tables)
    live = {r["prod_id"] for r in tables["product"] if r["prod_deleted_at"] is None}
    variants = {r["var_id"] for r in tables["product_variant"] if r["var_deleted_at"] is None and r["prod_id"] in live}
    events = [(r["received_at"], 0, r["request_id"], r) for k in ("stock_receipt", "stock_transfer", "order_status") for r in requests(scale, k)]
    events += [(e["oe_received_at"], 1, e["oe_id"], e) for e in tables["order_edit"]]
    for at, source, request_id, r in sorted(events, key=in_order):
        if source:
            loop.edit(r)
            continue
        req, body = {"source": "api_request", "id": request_id, "at": at}, obj(r["body"])
        if body is None:
            continue
        units = positive(body.get("quantity"))
        if r["kind"] == "order_status":
            if body.get("status") in STATUSES:
                loop.order(req, as_id(body.get("booking_id")), body["status"], None)
        elif r["kind"] == "stock_receipt":
            house, var, kind = as_id(body.get("warehouse_id")), as_id(body.get("variant_id")), body.get("stock_type")
            if units and (kind is None or kind in TYPES) and var in variants and house in loop.houses and loop.fits(house, units):
                loop.put(req, var, house, kind or "Regular", units, "receipt")
        else:
            lot, house = loop.by_id.get(as_id(body.get("inventory_id"))), as_id(body.get("target_warehouse_id"))
            if units and lot and lot["var_id"] is not None and house in loop.houses and house != lot["whouse_id"] and lot["quantity"] >= units and loop.fits(house, units):
                loop.change(req, lot, -units, "transfer_out")
                loop.put(req, lot["var_id"], house, lot["inve_type"], units, "transfer_in")
    return loop


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_equals_a_loop(spark, out_dir, scale):
    loop = both_logs(scale, extract(scale))
    got = [tuple(r) for r in writes.stock_movement_ledger(spark, data_dir(scale), f"{out_dir}/ledger").collect()]
    assert got and sorted(got, key=str) == sorted(loop.ledger, key=str)
    assert lots_of(r.asDict() for r in load_tables(spark, f"{out_dir}/ledger").inventory.collect()) == lots_of(loop.lots)
