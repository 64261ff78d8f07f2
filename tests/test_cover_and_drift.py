"""Stock cover and supplier cost drift against hand-built rows and a plain
Python recount over the loaded tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from stockbook.operators import inventory
from stockbook.plans.warehouse import Warehouse

D = dt.date
LEDGER = "sku string, warehouse_id string, movement_date date, movement_type string, quantity long"


def test_stock_cover_hand_built(spark):
    rows = [
        ("A", "W1", D(2026, 1, 1), "receipt", 100),
        ("A", "W1", D(2026, 1, 20), "sale_out", -2),
        ("A", "W1", D(2026, 2, 1), "sale_out", -5),
        ("A", "W2", D(2026, 1, 2), "receipt", 10),  # never sold: cover unknown
        ("B", "W1", D(2026, 1, 1), "receipt", 5),
        ("B", "W1", D(2026, 1, 4), "sale_out", -1),  # 28 days before the end: outside the window
        ("B", "W1", D(2026, 1, 30), "adjustment", -1),  # not a sale
        ("B", "W1", D(2026, 2, 1), "sale_out", -3),
        ("C", "W1", D(2026, 1, 31), "sale_out", -4),  # sold with no receipt: negative stock
    ]
    out = inventory.stock_cover(spark.createDataFrame(rows, LEDGER))
    got = {(r.sku, r.warehouse_id): (r.as_of, r.on_hand, r.units_out, r.cover_days) for r in out.collect()}
    end = D(2026, 2, 1)
    assert got == {
        ("A", "W1"): (end, 93, 7, Decimal("372.0")),
        ("A", "W2"): (end, 10, 0, None),
        ("B", "W1"): (end, 0, 3, Decimal("0.0")),
        ("C", "W1"): (end, -4, 4, Decimal("-28.0")),
    }
    early = {(r.sku, r.warehouse_id): (r.on_hand, r.units_out) for r in inventory.stock_cover(spark.createDataFrame(rows, LEDGER), D(2026, 1, 20)).collect()}
    assert early == {("A", "W1"): (98, 2), ("A", "W2"): (10, 0), ("B", "W1"): (4, 1)}


def test_stock_cover_equals_recount(spark, data_dir):
    ledger = Warehouse.from_dir(spark, data_dir).ledger
    rows = ledger.select("sku", "warehouse_id", "movement_date", "movement_type", "quantity").collect()
    end = max(r.movement_date for r in rows)
    on_hand, out = defaultdict(int), defaultdict(int)
    for r in rows:
        on_hand[(r.sku, r.warehouse_id)] += r.quantity
        if r.movement_type == "sale_out" and (end - r.movement_date).days < 28:
            out[(r.sku, r.warehouse_id)] -= r.quantity
    got = {(r.sku, r.warehouse_id): (r.on_hand, r.units_out, r.cover_days) for r in inventory.stock_cover(ledger).collect()}
    want = {p: (q, out[p], _cover(q, out[p])) for p, q in on_hand.items()}
    assert got == want


def _cover(on_hand: int, units_out: int) -> Decimal | None:
    if units_out == 0:
        return None
    return (Decimal(on_hand * 28) / Decimal(units_out)).quantize(Decimal("0.1"), ROUND_HALF_UP)


COSTS = "cost_key long, sku string, unit_cost decimal(12,4), supplier_id string, effective_from date"
