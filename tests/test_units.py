"""Small hand-built cases for the operators, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockbook.functions import normalise_sku, parse_mixed_dates, read_decimal, read_int, read_timestamp
from stockbook.operators import dimensions, inventory, keys, quality, scd2
from stockbook.operators.cleaning import clean_cost_master, cleaning_report

D = dt.date


def col_values(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_mixed_dates(spark):
    got = col_values(spark, ["2026-3-5", "2026-03-05", "5/3/2026", "05/03/2026", "2026-13-45", "2026-02-30", " 2026-01-01", "20260-1-1", "1/1/26", None], parse_mixed_dates)
    assert got == [D(2026, 3, 5), D(2026, 3, 5), D(2026, 3, 5), D(2026, 3, 5), None, None, None, None, None, None]


def test_normalise_sku_is_idempotent_and_strips_unicode_space(spark):
    raw = ["  sku00000007\t", "　Sku1 ", "a b", None]
    once = col_values(spark, raw, normalise_sku)
    assert once == ["SKU00000007", "SKU1", "A B", None]
    assert col_values(spark, once, normalise_sku) == once


def test_read_int_and_decimal(spark):
    assert col_values(spark, ["1.0", " 2", "two", "-3", "1.5", "99999999999", None], lambda c: read_int(c, True)) == [1, 2, None, -3, None, None, None]
    assert col_values(spark, ["1.0"], read_int) == [None]
    assert col_values(spark, ["12.345", "-0.005", "n/a", "", "1e3", "12.34449"], lambda c: read_decimal(c, 10, 2)) == [
        Decimal("12.35"), Decimal("-0.01"), None, None, None, Decimal("12.34"),
    ]


def test_read_timestamp(spark):
    got = col_values(spark, ["2026-04-30 23:45:00", "pending", "2026-02-30 01:00:00", None], read_timestamp)
    assert got == [dt.datetime(2026, 4, 30, 23, 45), None, None, None]


def test_calendar(spark):
    cal = dimensions.dim_date(spark, D(2026, 4, 1), D(2026, 4, 30))
    rows = cal.collect()
    assert len(rows) == 30
    first = rows[0]
    assert first.date_key == 20260401 and first.day_of_week == 3 and first.day_name == "Wednesday" and first.month_name == "April"
    assert [r.full_date for r in rows if r.is_holiday] == [D(2026, 4, 25)]
    assert sum(r.is_weekend for r in rows) == 8
    with pytest.raises(ValueError):
        dimensions.dim_date(spark, D(2026, 2, 1), D(2026, 1, 1))


def test_store_flags_and_duplicates(spark):
    stores = spark.createDataFrame(
        [("WH1", "A", "R", "Physical", "TRUE", None, "2020-01-31"), ("S1", "B", "R", "Physical", "no", "WH1", "31/01/2020"),
         ("S2", "C", None, "Online", None, None, None), ("S1", "B2", "R", "Physical", "no", "WH1", None)],
        "store_id string, store_name string, region string, store_type string, is_warehouse string, home_warehouse_id string, open_date string",
    )
    dim = {r.store_id: r for r in dimensions.dim_store(stores).collect()}
    assert set(dim) == {"WH1", "S1", "S2"}
    assert dim["WH1"].is_warehouse and not dim["S1"].is_warehouse and not dim["S2"].is_warehouse
    assert dim["WH1"].open_date == D(2020, 1, 31)


def test_surrogate_keys_are_stable(spark):
    first = keys.assign_surrogate_keys(spark.createDataFrame([("b",), ("a",)], "k string"), "k")
    assert {r.k: r.surrogate_key for r in first.collect()} == {"a": 1, "b": 2}
    more = keys.assign_surrogate_keys(spark.createDataFrame([("c",), ("a",), ("0",)], "k string"), "k", first)
    assert {r.k: r.surrogate_key for r in more.collect()} == {"a": 1, "b": 2, "0": 3, "c": 4}


def test_upsert_type1_overwrites_with_null_and_keeps_keys(spark):
    target = spark.createDataFrame([(1, "x", "old"), (2, "y", "keep")], "key long, sku string, name string")
    source = spark.createDataFrame([("x", None), ("z", "new")], "sku string, name string")
    out = {r.sku: (r.key, r.name) for r in dimensions.upsert_type1(target, source, "sku", "key").collect()}
    assert out == {"x": (1, None), "y": (2, "keep"), "z": (3, "new")}


COST_SCHEMA = "snapshot_date date, sku string, supplier_id string, unit_cost string, currency string, uom string, extracted_at string, line_no long"


def _costs(spark, rows):
    return spark.createDataFrame(rows, COST_SCHEMA)


def test_scd2_five_classes(spark):
    d1, d2 = D(2026, 1, 1), D(2026, 2, 1)
    base = ("SUP001", "100", "NZD", "each")
    raw = _costs(spark, [
        (d1, "UNCH", *base, "2026-01-01 02:00:00", 1),
        (d1, "T2", *base, None, 2),
        (d1, "T1", *base, None, 3),
        (d1, "GONE", *base, None, 4),
        (d2, "UNCH", *base, "2026-02-01 03:00:00", 1),
        (d2, "T2", "SUP001", "110", "NZD", "each", None, 2),
        (d2, "T1", "SUP001", "100", "NZD", "carton", None, 3),
        (d2, "NEW", "SUP002", "75", "NZD", "each", None, 4),
    ])
    h = scd2.build_history(clean_cost_master(raw), raw.select("snapshot_date"))
    classes = {(r.snapshot_date, r.sku): r.change_class for r in h.changes.collect()}
    assert {k: v for (s, k), v in classes.items() if s == d2} == {
        "UNCH": "unchanged", "T2": "type2_change", "T1": "type1_update", "GONE": "discontinued", "NEW": "new",
    }
    counts = {r.snapshot_date: r.asDict() for r in h.counts.collect()}
    assert counts[d2]["audit_logged"] == 4 and counts[d2]["closed"] == 1 and counts[d2]["opened"] == 1
    dim = {(r.sku, r.effective_from): r for r in h.dimension.collect()}
    assert dim[("T2", D(2000, 1, 1))].effective_to == d2 and not dim[("T2", D(2000, 1, 1))].is_current
    assert dim[("T2", d2)].unit_cost == Decimal("110.0000") and dim[("T2", d2)].is_current
    assert dim[("T1", D(2000, 1, 1))].uom == "carton"
    assert dim[("NEW", d2)].cost_key == 5 and dim[("T2", d2)].cost_key == 6
    assert dim[("__UNKNOWN__", D(2000, 1, 1))].cost_key == -1
    log = {(r.snapshot_date, r.sku): r for r in h.log.collect()}
    assert log[(d2, "T2")].notes == "unit_cost: 100.0000 → 110.0000"
    assert log[(d2, "T1")].notes == "uom: 'each' → 'carton'"
    assert json.loads(log[(d2, "T1")].old_attributes) == {"currency": "NZD", "uom": "each"}
    assert log[(d2, "GONE")].new_attributes is None and log[(d2, "GONE")].notes == "SKU disappeared from source"
    assert log[(d1, "UNCH")].notes == "first-load bulk insert" and log[(d2, "NEW")].notes == "new SKU"
    assert scd2.invariant_violations(h.dimension).count() == 0


def test_scd2_replay_changes_nothing_and_fifth_decimal(spark):
    d1, d2 = D(2026, 1, 1), D(2026, 2, 1)
    raw = _costs(spark, [
        (d1, "A", "S", "10.12344", "NZD", " each", None, 1),
        (d2, "A", "S ", "10.1234", "NZD", "each", None, 1),
    ])
    h = scd2.build_history(clean_cost_master(raw), raw.select("snapshot_date"))
    counts = {r.snapshot_date: r for r in h.counts.collect()}
    assert counts[d2].unchanged == 1 and counts[d2].audit_logged == 0
    merged = scd2.merge_snapshot(h.dimension, clean_cost_master(raw.where(F.col("snapshot_date") == d2)), d2)
    assert merged.counts.first().unchanged == 1
    assert merged.dimension.count() == h.dimension.count()


def test_scd2_sku_returns_after_gap(spark):
    d1, d2, d3 = D(2026, 1, 1), D(2026, 2, 1), D(2026, 3, 1)
    raw = _costs(spark, [(d1, "A", "S", "1", "NZD", "each", None, 1), (d1, "B", "S", "1", "NZD", "each", None, 2),
                         (d2, "B", "S", "1", "NZD", "each", None, 1), (d3, "A", "S", "1", "NZD", "each", None, 1)])
    h = scd2.build_history(clean_cost_master(raw), raw.select("snapshot_date"))
    a = sorted((r.effective_from, r.effective_to, r.is_current) for r in h.dimension.where("sku = 'A'").collect())
    assert a == [(D(2000, 1, 1), d2, False), (d3, D(9999, 12, 31), True)]
    assert {(r.snapshot_date, r.change_class) for r in h.changes.where("sku = 'B'").collect()} == {(d1, "new"), (d2, "unchanged"), (d3, "discontinued")}


def test_invariant_probes(spark):
    schema = "cost_key long, sku string, unit_cost decimal(10,4), supplier_id string, currency string, uom string, effective_from date, effective_to date, is_current boolean"
    top = D(9999, 12, 31)
    rows = [
        (-1, "__UNKNOWN__", Decimal(0), "__UNKNOWN__", "NZD", "each", D(2000, 1, 1), top, False),
        (1, "OK", Decimal(1), "S", None, None, D(2000, 1, 1), D(2026, 1, 1), False),
        (2, "OK", Decimal(2), "S", None, None, D(2026, 1, 1), D(2026, 2, 1), False),
        (3, "OK", Decimal(3), "S", None, None, D(2026, 2, 1), top, True),
        (4, "TWO", Decimal(1), "S", None, None, D(2000, 1, 1), top, True),
        (5, "TWO", Decimal(1), "S", None, None, D(2026, 1, 1), top, True),
        (6, "SAME", Decimal(1), "S", None, None, D(2026, 1, 1), D(2026, 1, 1), False),
        (7, "SHUT", Decimal(1), "S", None, None, D(2026, 1, 1), D(2026, 3, 1), True),
    ]
    v = {(r.rule, r.sku, r.cost_key) for r in scd2.invariant_violations(spark.createDataFrame(rows, schema)).collect()}
    assert v == {("two_current", "TWO", None), ("overlap", "TWO", 5), ("range", "SAME", 6), ("current_not_open", "SHUT", 7)}
    missing = scd2.invariant_violations(spark.createDataFrame(rows[1:4], schema)).collect()
    assert [(r.rule, r.sku) for r in missing] == [("no_unknown_member", None)]


def test_check_constraint_probes(spark):
    sales = spark.createDataFrame([("T1", 0, D(2026, 1, 1)), ("T2", 1, D(2026, 1, 1)), ("T3", None, D(2026, 1, 1))], "transaction_id string, quantity int, drop_date date")
    moves = spark.createDataFrame(
        [("M1", "sale_out", 5), ("M2", "receipt", -3), ("M3", "adjustment", -2), ("M4", "adjustment", 5), ("M5", "write_off", 1), ("M6", "sale_out", -1)],
        "movement_id string, movement_type string, quantity int",
    ).withColumn("drop_date", F.lit(D(2026, 1, 1)))
    stores = spark.createDataFrame([("S1", "Physical"), ("S2", "Kiosk"), ("S3", None)], "store_id string, store_type string")
    v = {(r.rule, r.row_id) for r in quality.check_constraints(sales, moves, stores).collect()}
    assert v == {
        ("sale_quantity_nonzero", "T1"), ("movement_sign", "M1"), ("movement_sign", "M2"), ("movement_type_allowed", "M5"),
        ("movement_sign", "M5"), ("store_type_allowed", "S2"),
    }


RECON = [
    (100, 100, 0, 0.0, "reconciled"),
    (100, 80, 20, 0.25, "variance_above_threshold"),
    (50, None, 0, None, "no_erp_snapshot"),
    (15, 10, 5, 0.5, "reconciled"),
    (206, 200, 6, 0.03, "reconciled"),
    (205, 199, 6, 0.0302, "variance_above_threshold"),
    (100, 0, 100, None, "reconciled"),
    (0, -10, 10, 1.0, "variance_above_threshold"),
    (33, 32, 1, 0.0312, "reconciled"),
]


def test_reconcile_stock_edges(spark):
    day = D(2026, 4, 30)
    derived = spark.createDataFrame([(day, f"S{i}", "W", d) for i, (d, *_r) in enumerate(RECON)], "reconciliation_date date, sku string, warehouse_id string, derived_qty long")
    reported = spark.createDataFrame(
        [(day, f"S{i}", "W", r, "ERP") for i, (_d, r, *_x) in enumerate(RECON) if r is not None],
        "reconciliation_date date, sku string, warehouse_id string, reported_qty int, snapshot_source string",
    )
    got = {r.sku: r for r in inventory.reconcile_stock(derived, reported).collect()}
    for i, (_d, _r, abs_v, pct, reason) in enumerate(RECON):
        g = got[f"S{i}"]
        assert (g.abs_variance, g.pct_variance, g.alert_reason) == (abs_v, pct, reason), i
    with pytest.raises(ValueError):
        inventory.reconcile_stock(derived.drop("derived_qty"), reported)
    assert inventory.reconcile_stock(derived.limit(0), reported).count() == 0


def test_orphan_skus_not_hidden_by_null_cost_sku(spark):
    sales = spark.createDataFrame([(D(2026, 1, 2), f" sku{i} ") for i in range(15)], "drop_date date, sku string")
    costs = spark.createDataFrame([(D(2026, 1, 1), None), (D(2026, 1, 1), "SKU0")], "snapshot_date date, sku string")
    alert = quality.orphan_skus(sales, costs).first()
    assert alert.affected_rows == 14
    assert json.loads(alert.sample_values) == {"sample_orphan_skus": sorted(f"SKU{i}" for i in range(1, 15))[:10]}


def test_cleaning_report_law(spark, data_dir):
    from stockbook.plans.warehouse import Warehouse

    w = Warehouse.from_dir(spark, data_dir)
    rep = cleaning_report(w.sales_raw, w.moves_raw, w.cost_raw, w.counts_raw).collect()
    assert all(r.rows_in == r.repeats + r.missing + r.invalid + r.rows_out for r in rep)
    assert sum(r.rows_in for r in rep if r.table_name == "sale_extract") == w.sales_raw.count()
