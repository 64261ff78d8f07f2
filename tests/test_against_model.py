"""The set-based Spark plans against a drop-by-drop brute-force model."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import model
import pytest

from stockbook.plans import queries as q
from stockbook.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def world(spark, data_dir):
    return data_dir, model.run(data_dir), Warehouse.from_dir(spark, data_dir)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_clean_transactions(world):
    _, m, w = world
    got = {(r["drop_date"], r["line_no"]): r for r in rows(w.clean_sales)}
    want = {(r["drop_date"], r["line_no"]): r for r in m["clean_sales"]}
    assert got.keys() == want.keys()
    for k, r in want.items():
        g = got[k]
        for c in ("transaction_date", "sku", "quantity", "unit_price", "total_amount", "is_return", "store_id"):
            assert g[c] == r[c], (k, c, g[c], r[c])


def test_clean_movements(world):
    _, m, w = world
    got = {(r["drop_date"], r["line_no"]): r for r in rows(w.clean_moves)}
    want = {(r["drop_date"], r["line_no"]): r for r in m["clean_moves"]}
    assert got.keys() == want.keys()
    for k, r in want.items():
        for c in ("movement_date", "sku", "quantity", "sign_ok", "movement_type"):
            assert got[k][c] == r[c], (k, c)


def test_cost_dimension(world):
    _, m, w = world
    got = {r["cost_key"]: r for r in rows(w.cost_dimension)}
    want = m["dim"].rows
    assert got.keys() == want.keys()
    for k, r in want.items():
        for c in ("sku", "unit_cost", "supplier_id", "currency", "uom", "effective_from", "effective_to", "is_current"):
            assert got[k][c] == r[c], (k, c, got[k][c], r[c])


def test_merge_counts_and_classes(world):
    _, m, w = world
    got = {r["snapshot_date"]: {k: v for k, v in r.items() if k != "snapshot_date"} for r in rows(w.history.counts)}
    assert got == m["dim"].counts
    classes = {(r["snapshot_date"], r["sku"], r["change_class"]) for r in rows(w.history.changes)}
    want = {(s, k, "new" if c == "new" else c) for s, k, c in m["dim"].classes}
    assert classes == want


def _attrs(js):
    if js is None:
        return None
    out = json.loads(js)
    return {k: (Decimal(str(v)) if k == "unit_cost" and v is not None else v) for k, v in out.items()}


def test_change_log(world):
    _, m, w = world
    got = {(r["snapshot_date"], r["sku"]): r for r in rows(w.history.log)}
    want = {(r["snapshot_date"], r["sku"]): r for r in m["dim"].log}
    assert got.keys() == want.keys()
    for k, r in want.items():
        g = got[k]
        for c in ("change_type", "closed_cost_key", "new_cost_key", "notes"):
            assert g[c] == r[c], (k, c, g[c], r[c])
        assert _attrs(g["old_attributes"]) == r["old_attributes"], k
        assert _attrs(g["new_attributes"]) == r["new_attributes"], k


def test_fact_sales_and_rejects(world):
    _, m, w = world
    got = {r["transaction_id"]: r for r in rows(w.fact_sales)}
    want = m["fact"]
    assert got.keys() == want.keys()
    for k, r in want.items():
        for c in ("sale_date", "sku", "store_id", "cost_key", "quantity", "unit_price", "total_amount", "is_orphan_cost", "drop_date", "unit_cost"):
            assert got[k][c] == r[c], (k, c, got[k][c], r[c])
    rej = {(r["drop_date"], r["line_no"]): r["reason"] for r in rows(w.sales_load.rejects)}
    assert rej == m["rejects"]


def test_ledger_and_rejects(world):
    _, m, w = world
    got = {r["movement_id"]: r for r in rows(w.ledger)}
    assert got.keys() == m["ledger"].keys()
    for k, r in m["ledger"].items():
        for c in ("movement_date", "sku", "warehouse_id", "quantity", "drop_date"):
            assert got[k][c] == r[c]
    rej = {(r["drop_date"], r["line_no"]): r["reason"] for r in rows(w.movement_load.rejects)}
    assert rej == m["move_rejects"]


def test_scope_and_retirements(world):
    _, m, w = world
    scope, retired = model.scope_by_drop(m["ledger"], m["drops"])
    got = {(r["sku"], r["warehouse_id"]): r for r in rows(w.scope)}
    assert got.keys() == scope.keys()
    for p, s in scope.items():
        assert got[p]["is_in_scope"] == s["is_in_scope"], p
        assert got[p]["added_at"] == s["added_at"], p
        assert got[p]["removed_at"] == s["removed_at"], p
    from stockbook.operators.inventory import scope_retirements

    got_ret = {(r["sku"], r["warehouse_id"], r["run_date"], r["removed_at"], r["last_movement"]) for r in rows(scope_retirements(w.scope_events))}
    assert got_ret == set(retired)


def test_dense_balance_window(world):
    _, m, w = world
    start, end = dt.date(2026, 4, 20), dt.date(2026, 4, 30)
    pairs = {(r["sku"], r["warehouse_id"]) for r in rows(w.effective_scope(start))}
    want = model.dense(m["ledger"], pairs, start, end)
    got = {(r["balance_date"], r["sku"], r["warehouse_id"]): r["derived_qty"] for r in rows(w.dense_balance(start, end))}
    assert got == want


def test_reconciliation_matches_dense_and_counts(world):
    _, m, w = world
    start, end = dt.date(2026, 4, 25), dt.date(2026, 4, 30)
    recon = {(r["reconciliation_date"], r["sku"], r["warehouse_id"]): r for r in rows(w.reconciliation(start, end))}
    dense = {(r["balance_date"], r["sku"], r["warehouse_id"]): r["derived_qty"] for r in rows(w.dense_balance(start, end))}
    assert {k: r["derived_qty"] for k, r in recon.items()} == dense
    latest = {(r["snapshot_date"], r["sku"], r["warehouse_id"]): r for r in rows(w.latest_snapshot(start, end))}
    for k, r in recon.items():
        snap = latest.get(k)
        if snap is None:
            assert r["alert_reason"] == "no_erp_snapshot" and r["abs_variance"] == 0 and r["pct_variance"] is None
        else:
            assert r["reported_qty"] == snap["reported_qty"]
            assert r["abs_variance"] == abs(r["derived_qty"] - snap["reported_qty"])


def test_margin_mart_totals_match_fact(world):
    data_dir, m, w = world
    mart = rows(w.margin_mart)
    revenue = sum((r["net_revenue"] for r in mart), Decimal(0))
    want = sum((r["total_amount"] for r in m["fact"].values() if r["total_amount"] is not None and r["store_id"] in m["stores"]), Decimal(0))
    assert revenue == want
    orphans = sum(r["orphan_txn_count"] for r in mart)
    assert orphans == sum(1 for r in m["fact"].values() if r["is_orphan_cost"])
