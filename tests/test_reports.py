"""Reports and quality checks by value, each on a few rows made up for the test."""

import datetime as dt
import json
from decimal import Decimal as D

from stockbook.operators import quality
from stockbook.operators.margin import daily_margin_summary

DAY, NEXT = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def rows(df):
    return [tuple(r) for r in df.collect()]


def margin_mart(spark):
    sales = spark.createDataFrame(
        [
            (DAY, "S1", "A", 1, 4, D("40.00"), False, False),
            (DAY, "S1", "A", 1, -1, D("-10.00"), True, False),
            (DAY, "S1", "B", -1, 2, D("9.99"), False, True),
            (DAY, "S2", "X", -1, 1, None, False, True),
            (NEXT, "S2", "A", 2, 3, D("30.00"), False, False),
            (NEXT, "gone", "A", 2, 3, D("30.00"), False, False),
        ],
        "sale_date date, store_id string, sku string, cost_key long, quantity int, total_amount decimal(12,2), is_return boolean, is_orphan_cost boolean",
    )
    stores = spark.createDataFrame([("S1", "North", "mall"), ("S2", None, "online")], "store_id string, region string, store_type string")
    products = spark.createDataFrame([("A", "Laptops"), ("B", "Laptops")], "sku string, category string")
    costs = spark.createDataFrame([(-1, D("0")), (1, D("6.1234")), (2, D("12.5"))], "cost_key long, unit_cost decimal(10,4)")
    return daily_margin_summary(sales, stores, products, costs)


def reconciled(spark):
    return spark.createDataFrame(
        [
            (DAY, "A", "W1", 10, 4, 6, D("1.5"), True, "units", "count"),
            (DAY, "B", "W1", 10, 1, 9, D("9"), True, "units", "count"),
            (DAY, "C", "W2", 3, None, 0, None, False, None, None),
            (NEXT, "A", "W9", 5, 5, 0, D("0"), False, None, "count"),
        ],
        "reconciliation_date date, sku string, warehouse_id string, derived_qty long, reported_qty long, abs_variance long, pct_variance decimal(18,4), alert_flag boolean, alert_reason string, snapshot_source string",
    )


def test_variance_alert_names_the_first_positions(spark):
    (alert,) = quality.variance_alert(reconciled(spark), sample_size=1).collect()
    assert (alert.alert_severity, alert.alert_type, alert.affected_rows) == ("WARNING", "stock_reconciliation_variance", 2)
    assert [(p["sku"], p["reconciliation_date"]) for p in json.loads(alert.sample_values)["sample_alerts"]] == [("A", "2026-01-05")]
    assert quality.variance_alert(reconciled(spark).where("not alert_flag")).count() == 0


def cleaned(spark):
    sales = spark.createDataFrame([(DAY, "T1", "A", "S1"), (NEXT, "T1", "A", "S1"), (NEXT, "T2", "Z", "S9"), (DAY, "T3", "A", "S1")], "drop_date date, transaction_id string, sku string, store_id string")
    moves = spark.createDataFrame(
        [
            (DAY, "M1", "A", "W1", "sale_out", 2, "T1"),
            (DAY, "M2", "A", "W1", "receipt", -1, None),
            (DAY, "M3", "A", "W8", "transfer_in", 0, "T3"),
            (DAY, "M4", "A", "W1", "adjustment", -5, "T2"),
            (DAY, "M5", "A", "W1", "SALE_OUT", 5, None),
        ],
        "drop_date date, movement_id string, sku string, warehouse_id string, movement_type string, quantity int, reference_id string",
    )
    return sales, moves


def test_checks_of_cleaned_rows(spark):
    sales, moves = cleaned(spark)
    assert sorted(r.movement_id for r in quality.sign_violations(moves).collect()) == ["M1", "M2"]
    unmoved = quality.sales_without_movement(sales, moves)
    assert sorted((r.transaction_id, r.drop_date) for r in unmoved.collect()) == [("T2", NEXT), ("T3", DAY)]

    products = spark.createDataFrame([("A",)], "sku string")
    stores = spark.createDataFrame([("S1",), ("W1",)], "store_id string")
    counts = spark.createDataFrame([("A", "W1"), ("Q", None)], "sku string, warehouse_id string")
    assert sorted(rows(quality.foreign_keys(sales, moves, counts, products, stores))) == [
        ("clean_inv_movements", "warehouse_id", "W8", 1),
        ("clean_inventory_snapshot", "sku", "Q", 1),
        ("clean_transactions", "sku", "Z", 1),
        ("clean_transactions", "store_id", "S9", 1),
    ]


def test_audit_of_each_drop(spark):
    sales, moves = cleaned(spark)
    costs = spark.createDataFrame([(DAY, 1, "A", "1.5"), (DAY, 2, " a ", "2"), (NEXT, 1, "A", "0"), (NEXT, 2, "Z", "x")], "snapshot_date date, line_no int, sku string, unit_cost string")
    stores = spark.createDataFrame([("W1", True), ("W8", False)], "store_id string, is_warehouse boolean")
    got = {(r.drop_date, r.check_name): (r.failures, r.passed) for r in quality.extract_audit(sales, moves, costs, sales, moves, stores).collect()}
    failed = {(DAY, "known_warehouses"): 1, (DAY, "unique_cost_skus"): 1, (DAY, "movement_signs"): 2, (NEXT, "positive_costs"): 2}
    assert {k: n for k, (n, passed) in got.items() if not passed} == failed
    assert len(got) == 12 and got[DAY, "sales_have_movements"] == (1, True)


def test_announced_cost_changes(spark):
    side = "snapshot_date date, sku string, unit_cost decimal(10,4), supplier_id string, uom string"
    costs = spark.createDataFrame([(DAY, "A", D("1"), "S", "EA"), (DAY, "B", D("1"), "S", "EA"), (NEXT, "A", D("2"), "T", "BX"), (NEXT, "C", D("3"), "S", "EA")], side)
    notices = [
        (1, "A", "unit_cost", D("1"), D("2"), None, None, None, None),
        (2, "A", "unit_cost", D("1"), D("3"), None, None, None, None),
        (3, "A", "both", D("1"), D("2"), "S", "T", None, None),
        (4, "A", "uom", None, None, None, None, "EA", "BX"),
        (5, "B", "discontinued", None, None, None, None, None, None),
        (6, "A", "discontinued", None, None, None, None, None, None),
        (7, "C", "new", None, D("3"), None, None, None, None),
        (8, "A", "supplier", None, None, "S", "S", None, None),
    ]
    fields = "notice_id int, sku string, change_type string, old_cost decimal(10,4), new_cost decimal(10,4), old_supplier string, new_supplier string, old_uom string, new_uom string"
    announced = spark.createDataFrame(notices, fields).selectExpr("*", "date'2026-01-06' as effective_date")
    assert {r.notice_id for r in quality.change_manifest(announced, costs).collect() if r.holds} == {1, 3, 4, 5, 7}
