"""Independent routes to the same answers."""

from __future__ import annotations

import datetime as dt

from stockbook.operators import facts, inventory
from stockbook.plans.warehouse import Warehouse
from stockbook.sources.sql import run_query


def test_dense_balance_equals_scaffold_and_forward_fill(spark, data_dir):
    w = Warehouse.from_dir(spark, data_dir)
    start, end = dt.date(2026, 3, 20), dt.date(2026, 4, 30)
    pairs = w.effective_scope(start)
    fused = w.dense_balance(start, end)
    balances = inventory.running_balance(inventory.daily_net_movement(w.ledger))
    composed = inventory.asof_forward_fill(inventory.date_scaffold(pairs, start, end), balances)
    assert sorted(map(tuple, fused.select("balance_date", "sku", "warehouse_id", "derived_qty").collect())) == sorted(
        map(tuple, composed.select("balance_date", "sku", "warehouse_id", "derived_qty").collect())
    )


def test_last_day_equals_stock_on_hand(spark, data_dir):
    w = Warehouse.from_dir(spark, data_dir)
    day = dt.date(2026, 4, 30)
    dense = {(r.sku, r.warehouse_id): r.derived_qty for r in w.dense_balance(day, day).collect()}
    on_hand = {(r.sku, r.warehouse_id): r.qty for r in inventory.stock_on_hand(w.ledger, day).collect()}
    assert dense and all(on_hand.get(p, 0) == q for p, q in dense.items())


def test_run_query_binds_parameters(spark, data_dir):
    w = Warehouse.from_dir(spark, data_dir)
    got = run_query(
        spark, "SELECT count(*) AS n FROM fact WHERE sale_date >= :since", {"fact": w.fact_sales}, since=dt.date(2026, 4, 1)
    ).first().n
    assert got == w.fact_sales.where("sale_date >= date'2026-04-01'").count()


def test_resolve_dimension_keys_splits_rejects(spark):
    rows = spark.createDataFrame([("A", "S1"), ("B", "S1"), ("A", "S9")], "sku string, store_id string")
    products = spark.createDataFrame([("A", 1)], "sku string, product_key long")
    stores = spark.createDataFrame([("S1", 7)], "store_id string, store_key long")
    out = facts.resolve_dimension_keys(rows, [(products, "sku", "sku", "product_key"), (stores, "store_id", "store_id", "store_key")])
    assert [(r.sku, r.product_key, r.store_key) for r in out.loaded.collect()] == [("A", 1, 7)]
    assert sorted((r.sku, r.store_id, r.reason) for r in out.rejects.collect()) == [("A", "S9", "unknown_store_id"), ("B", "S1", "unknown_sku")]
