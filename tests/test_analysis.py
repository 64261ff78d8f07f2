"""Stockouts, sales against stock, and margin analyses on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as C

from stockbook.operators import analysis, quality

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stockouts_span_days_without_movements(spark):
    moves = [
        ("A", "W1", D(2026, 1, 1), "receipt", 5),
        ("A", "W1", D(2026, 1, 3), "sale_out", -5),
        ("A", "W1", D(2026, 1, 6), "sale_out", -2),  # still out of stock: same run
        ("A", "W1", D(2026, 1, 8), "receipt", 3),
        ("A", "W1", D(2026, 1, 9), "adjustment", -1),
        ("B", "W1", D(2026, 1, 9), "receipt", 4),
        ("B", "W1", D(2026, 1, 9), "sale_out", -1),
    ]
    ledger = spark.createDataFrame(moves, "sku string, warehouse_id string, movement_date date, movement_type string, quantity int")
    assert rows(analysis.stockout_periods(ledger, D(2026, 1, 10))) == [
        ("A", "W1", D(2026, 1, 3), D(2026, 1, 7), 5, -2, 7, False),
        ("A", "W1", D(2026, 1, 9), D(2026, 1, 10), 2, 0, 0, True),
    ]


def test_sales_and_movements_match_in_both_directions(spark):
    sales = spark.createDataFrame([("TXN1", "A", 2), ("TXN2", "A", 1), ("TXN3", "A", 1), ("TXN4", "B", -1)], "transaction_id string, sku string, quantity int")
    moves = [("sale_out", "TXN1", "A", -2), ("sale_out", "TXN2", "A", -1), ("sale_out", "TXN2", "A", -1), ("sale_out", "TXN3", "B", -1),
             ("receipt", "TXN4", "B", 1), ("receipt", "PO1", "A", 9), ("adjustment", "TXN1", "A", 5), ("receipt", None, "A", 5)]
    ledger = spark.createDataFrame(moves, "movement_type string, reference_id string, sku string, quantity int")
    assert rows(analysis.sales_stock_differences(sales, ledger)) == [
        ("TXN2", "A", 1, 2, 2, "quantity_differs"),
        ("TXN3", "A", 1, 0, 0, "no_movement"),
        ("TXN3", "B", 0, 1, 1, "no_sale"),
    ]


def test_margin_effects_add_up(spark):
    sales = [
        ("A", D(2026, 1, 5), 10, C("100"), C("60")),
        ("A", D(2026, 2, 5), 20, C("220"), C("100")),
        ("B", D(2026, 2, 7), 1, C("9"), None),  # new in February, without a cost
        ("Z", D(2026, 1, 7), 1, C("5"), C("2")),  # no category
    ]
    facts = spark.createDataFrame(sales, "sku string, sale_date date, quantity int, total_amount decimal(12,2), line_cost decimal(18,4)")
    products = spark.createDataFrame([("A", "food"), ("B", "food"), ("Z", None)], "sku string, category string")
    assert rows(analysis.margin_bridge(facts, products)) == [
        (D(2026, 2, 1), "food", C("40.0000"), 40.0, 20.0, 20.0, 9.0, C("129.0000")),
        (D(2026, 2, 1), None, C("3.0000"), 0.0, 0.0, 0.0, -3.0, C("0.0000")),
    ]


def test_missing_costs_come_from_the_nearest_version(spark):
    mart = spark.createDataFrame([(D(2026, 1, 5), "food", C("50")), (D(2026, 1, 6), "food", C("10")), (D(2026, 1, 6), None, C("7"))], "summary_date date, category string, gross_margin decimal(18,4)")
    sales = [("A", D(2026, 1, 5), 2, True), ("A", D(2026, 1, 6), 1, False), ("B", D(2026, 1, 5), -1, True), ("N", D(2026, 1, 5), 1, True)]
    facts = spark.createDataFrame(sales, "sku string, sale_date date, quantity int, is_orphan_cost boolean")
    products = spark.createDataFrame([("A", "food"), ("B", "food"), ("N", None)], "sku string, category string")
    costs = [("A", C("1"), D(2025, 1, 1), D(2025, 6, 1)), ("A", C("3"), D(2025, 6, 1), D(2026, 1, 5)), ("A", C("9"), D(2026, 1, 6), D(9999, 12, 31)),
             ("B", C("4"), D(2026, 2, 1), D(2026, 3, 1)), ("B", C("8"), D(2026, 3, 1), D(9999, 12, 31))]
    versions = spark.createDataFrame(costs, "sku string, unit_cost decimal(10,4), effective_from date, effective_to date")
    assert rows(analysis.margin_with_estimated_costs(mart, facts, products, versions)) == [
        (D(2026, 1, 1), "food", C("60.0000"), 2, 2, C("2.0000"), C("58.0000")),
        (D(2026, 1, 1), None, C("7.0000"), 1, 0, C("0.0000"), C("7.0000")),
    ]


def test_log_rows_of_failed_and_skipped_steps(spark):
    gate = spark.createDataFrame([(D(2026, 1, 1), True), (D(2026, 1, 2), False), (D(2026, 1, 3), True)], "drop_date date, passed boolean")
    counts = spark.createDataFrame([(D(2026, 1, 1), 5, 4, None), (D(2026, 1, 2), 3, 3, 3)], "drop_date date, rows_in long, rows_out long, rows_changed long")
    start, end = dt.datetime(2026, 1, 4, 1), dt.datetime(2026, 1, 4, 1, 0, 2)
    got = rows(quality.run_log_rows(gate, "sales_load", counts, start, end))
    assert [r[2:6] for r in got] == [("SUCCESS", 5, 4, 0), ("SKIPPED", None, None, None), ("SKIPPED", None, None, None)]
    assert [r[8] for r in got] == [C("2.00"), C("0.00"), C("0.00")]
    assert [r[2] for r in rows(quality.run_log_rows(gate, "gate", counts, start, end))] == ["SUCCESS", "FAILED", "SUCCESS"]
