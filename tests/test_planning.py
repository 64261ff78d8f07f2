"""FIFO cost, causes of stock differences and the demand forecast on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as C

import pytest
from pyspark.sql import functions as F

from stockbook.operators import fifo, variance_causes
from stockbook.operators.forecast import demand_forecast

D = dt.date
LEDGER = "sku string, warehouse_id string, movement_date date, movement_id string, movement_type string, quantity int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_units_leave_in_the_order_they_came(spark):
    moves = [
        ("A", "W1", D(2026, 1, 1), "M1", "receipt", 2),
        ("A", "W1", D(2026, 1, 5), "M2", "receipt", 3),
        ("A", "W1", D(2026, 1, 6), "M3", "sale_out", -1),
        ("A", "W1", D(2026, 1, 6), "M4", "transfer_out", -2),  # takes one unit of each receipt
        ("A", "W1", D(2026, 1, 6), "M5", "sale_out", -1),
        ("A", "W1", D(2026, 2, 1), "M6", "sale_out", -3),  # one unit in stock, one that comes later, one that never comes
        ("A", "W1", D(2026, 2, 9), "M7", "receipt", 1),
        ("B", "W1", D(2026, 2, 1), "M8", "sale_out", -1),
    ]
    ledger = spark.createDataFrame(moves, LEDGER)
    assert rows(fifo.fifo_layers(ledger)) == [
        ("A", "W1", D(2026, 1, 6), D(2026, 1, 1), 1),
        ("A", "W1", D(2026, 1, 6), D(2026, 1, 5), 1),
        ("A", "W1", D(2026, 2, 1), None, 1),
        ("A", "W1", D(2026, 2, 1), D(2026, 1, 5), 1),
        ("A", "W1", D(2026, 2, 1), D(2026, 2, 9), 1),
        ("B", "W1", D(2026, 2, 1), None, 1),
    ]
    costs = spark.createDataFrame(
        [("A", D(2026, 1, 1), D(2026, 1, 5), C("2")), ("A", D(2026, 1, 5), D(2026, 2, 1), C("3"))],
        "sku string, effective_from date, effective_to date, unit_cost decimal(10,4)",
    )
    products = spark.createDataFrame([("A", "Cables")], "sku string, category string")
    assert rows(fifo.fifo_cost_of_sales(ledger, products, costs)) == [
        (D(2026, 1, 1), "Cables", 2, 0, C("5"), C("6")),
        (D(2026, 2, 1), "Cables", 3, 2, C("3"), C("0")),
        (D(2026, 2, 1), None, 1, 1, C("0"), C("0")),
    ]


def test_single_movements_are_only_put_in_order_where_sales_meet_other_issues(spark, monkeypatch):
    draw, kinds = random.Random(5), {"receipt": 1, "sale_out": -1, "transfer_out": -1}
    moves = [("A", "W1", D(2026, 1, 1 + i // 3), f"M{i:03}", kind, kinds[kind] * draw.randint(1, 4)) for i in range(60) for kind in [draw.choice([*kinds])]]
    came = [day for _, _, day, _, _, n in moves for _ in range(n)]
    gone = [(day, kind) for _, _, day, _, kind, n in moves for _ in range(-n)]
    units = Counter((day, came[i] if i < len(came) else None) for i, (day, kind) in enumerate(gone) if kind == "sale_out")
    ordered, join = [], fifo.join_dimension
    monkeypatch.setattr(fifo, "join_dimension", lambda *args: ordered.append(join(*args)) or ordered[-1])
    assert rows(fifo.fifo_layers(spark.createDataFrame(moves, LEDGER))) == sorted((("A", "W1", *days, n) for days, n in units.items()), key=str)
    issues = {}
    for day, kind in gone:
        issues.setdefault(day, set()).add(kind)
    assert {r.day for r in ordered[0].collect()} == {day for day, found in issues.items() if len(found) == 2}


def test_causes_add_up_to_the_difference(spark):
    raw = spark.createDataFrame(
        [
            ("M1", "2026-01-01", " a ", "W1", "receipt", "9", None, D(2026, 1, 1), 1),
            ("M2", "2026-01-02", "A", "W1", "odd", "-4", "T1", D(2026, 1, 2), 1),  # not loaded
            ("M2", "2026-01-02", "A", "W1", "odd", "-7", None, D(2026, 1, 3), 1),  # sent again
            ("M3", "no date", "A", "W1", "receipt", "1", None, D(2026, 1, 4), 1),  # counts on the day of its drop
            ("M4", "2026-01-02", "A", None, "receipt", "5", None, D(2026, 1, 4), 2),
        ],
        "movement_id string, movement_date string, sku string, warehouse_id string, movement_type string, quantity string, reference_id string, drop_date date, line_no long",
    ).withColumn("notes", F.lit(None).cast("string"))
    ledger = spark.createDataFrame([("M1",)], "movement_id string")
    rejected = variance_causes.rejected_units(raw, ledger)
    assert rows(rejected) == [("A", "W1", D(2026, 1, 2), -4), ("A", "W1", D(2026, 1, 4), 1)]

    sales = spark.createDataFrame(
        [("T1", "S1", "A", D(2026, 1, 2), 4), ("T2", "S1", "A", D(2026, 1, 3), 2), ("T3", "S2", "A", D(2026, 1, 3), 1)],
        "transaction_id string, store_id string, sku string, sale_date date, quantity int",
    )
    stores = spark.createDataFrame([("S1", "W2"), ("S1", "W1"), ("S2", None)], "store_id string, home_warehouse_id string")
    unbooked = variance_causes.unbooked_units(sales, raw, stores)
    assert rows(unbooked) == [("A", "W1", D(2026, 1, 3), -2)]

    mart = spark.createDataFrame(
        [(D(2026, 1, 2), "A", "W1", 9, 5, 4), (D(2026, 1, 3), "A", "W1", 9, 9, 0), (D(2026, 1, 5), "A", "W1", 9, 3, 6), (D(2026, 1, 6), "A", "W1", 9, None, None),
         (D(2026, 1, 1), "B", "W1", 0, 1, 1)],
        "reconciliation_date date, sku string, warehouse_id string, derived_qty long, reported_qty int, abs_variance long",
    )
    assert rows(variance_causes.variance_causes(mart, rejected, unbooked)) == [
        (D(2026, 1, 1), "B", "W1", 1, 0, 0, 1),
        (D(2026, 1, 2), "A", "W1", -4, -4, 0, 0),
        (D(2026, 1, 5), "A", "W1", -6, -3, -2, -1),
    ]


def test_forecast_follows_rate_and_weekday_and_ignores_what_came_later(spark):
    cutoff = D(2026, 3, 29)  # a Sunday
    days = [cutoff - dt.timedelta(days=i) for i in range(56)]
    sold = [("A", d, d, 20 if d.weekday() == 5 else 10, False) for d in days]
    sold += [("B", days[50], days[50], 1, False), ("A", days[0], days[0], -5, True)]
    later = [("A", days[3], cutoff + dt.timedelta(days=1), 900, False), ("C", cutoff + dt.timedelta(days=2), cutoff + dt.timedelta(days=2), 7, False)]
    schema = "sku string, sale_date date, drop_date date, quantity int, is_return boolean"
    known = rows(demand_forecast(spark.createDataFrame(sold, schema), cutoff))
    assert rows(demand_forecast(spark.createDataFrame(sold + later, schema), cutoff)) == known
    assert len(known) == 2 * 28 and {d for _, d, _ in known} == {cutoff + dt.timedelta(days=i) for i in range(1, 29)}
    by_key = {(sku, day): units for sku, day, units in known}
    assert by_key["A", D(2026, 4, 4)] == pytest.approx(20, rel=0.02)
    assert by_key["A", D(2026, 3, 30)] == pytest.approx(10, rel=0.02)
    assert 0 < by_key["B", D(2026, 3, 30)] < 1 / 28
