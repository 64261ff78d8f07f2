"""Late drops, late cost snapshots, corrections, stock value and raw files, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as C
from types import SimpleNamespace

from pyspark.sql import functions as F

from stockbook.operators import quality, restatement, scd2, valuation
from stockbook.plans import queries
from stockbook.sources import landing
from stockbook.sources.extracts import COST_EXTRACT, SALE_EXTRACT, STOCK_COUNTS, read_csv_extract

D, OPEN = dt.date, dt.date(9999, 12, 31)
VERSIONS = "sku string, unit_cost decimal(10,4), supplier_id string, effective_from date, effective_to date"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _snapshots(spark, taken):
    held = [(day, sku, "S1", C(cost), "NZD", "each", None) for day, costs in taken.items() for sku, cost in costs.items()]
    return spark.createDataFrame(held, "snapshot_date date, sku string, supplier_id string, unit_cost decimal(10,4), currency string, uom string, extracted_at timestamp_ntz")


def test_snapshots_in_any_order_give_the_same_versions_and_keep_their_keys(spark):
    taken = {D(2026, 1, 1): {"A": 1, "B": 5}, D(2026, 2, 1): {"A": 2, "B": 5, "C": 7}, D(2026, 3, 1): {"A": 2, "C": 7}, D(2026, 4, 1): {"A": 1, "B": 5, "C": 8}}
    clean = _snapshots(spark, taken)
    whole = scd2.build_history(clean, clean.select("snapshot_date"))
    values = ["sku", "unit_cost", "effective_from", "effective_to"]
    stored, merged = None, []
    for day in (D(2026, 3, 1), D(2026, 1, 1), D(2026, 4, 1), D(2026, 2, 1)):
        merged.append(day)
        part = clean.where(F.col("snapshot_date").isin(*merged))
        versions = scd2.build_history(part, part.select("snapshot_date"), stored=stored).versions
        found = versions.select("cost_key", "unit_cost", "sku", "start_snapshot").collect()
        assert len({r.cost_key for r in found}) == len(found)
        if stored is not None:
            costs = {r.cost_key: (r.sku, r.unit_cost) for r in found}
            assert all(costs[r.cost_key] == (r.sku, r.unit_cost) for r in before)
        before, stored = found, spark.createDataFrame(found, versions.select("cost_key", "unit_cost", "sku", "start_snapshot").schema)
    assert rows(versions.select(*values)) == rows(whole.versions.select(*values))


def test_cost_restatement_lists_runs_of_days_that_differ(spark):
    before = [("A", C(1), "S", D(2000, 1, 1), D(2026, 4, 1)), ("A", C(3), "S", D(2026, 4, 1), OPEN), ("B", C(4), " T ", D(2026, 1, 1), OPEN)]
    after = [("A", C(1), "S", D(2000, 1, 1), D(2026, 3, 1)), ("A", C(2), "S", D(2026, 3, 1), D(2026, 4, 1)), ("A", C(3), "S", D(2026, 4, 1), OPEN),
             ("B", C(4), "T", D(2026, 1, 1), D(2026, 3, 1))]
    sold = [("A", D(2026, 3, 1), 2), ("A", D(2026, 3, 31), -1), ("A", D(2026, 4, 1), 9), ("B", D(2026, 5, 1), 3)]
    sales = spark.createDataFrame(sold, "sku string, sale_date date, quantity int")
    found = restatement.cost_restatement(*(spark.createDataFrame(v, VERSIONS) for v in (before, after)), sales)
    assert rows(found) == [
        ("A", D(2026, 3, 1), D(2026, 4, 1), C(1), C(2), "S", "S", 2, C(-1)),
        ("B", D(2026, 3, 1), OPEN, C(4), None, "T", None, 1, C(12)),
    ]


def test_ignored_corrections_compare_the_last_copy(spark):
    day = D(2026, 1, 5)

    def sent(i, drop, line, quantity="1", price="2.00", customer=None):
        return (i, "2026-01-05", "S1", "A", quantity, price, None, customer, "card", drop, line)

    raw = [sent("T1", day, 1), sent("T1", day, 2, "9"), sent("T1", D(2026, 1, 6), 1), sent("T2", day, 3), sent("T2", D(2026, 1, 7), 1, "two", customer="C"), sent("T3", day, 4)]
    fact = [(i, day, "S1", "A", 1, C("2.00"), C("2.00"), None, "card", day) for i in ("T1", "T2", "T3")]
    sales = spark.createDataFrame(fact, "transaction_id string, sale_date date, store_id string, sku string, quantity int, unit_price decimal(10,2), "
                                  "total_amount decimal(12,2), customer_id string, payment_method string, drop_date date")
    found = restatement.ignored_corrections(sales, spark.createDataFrame(raw, SALE_EXTRACT))
    assert rows(found) == [("T2", "quantity,customer_id", day, D(2026, 1, 7), C("2.00"), None)]


def test_only_sales_sent_more_than_once_are_searched_for_corrections(spark, monkeypatch):
    day = D(2026, 1, 5)
    sent = [(i, "2026-01-05", "S1", "A", "1", "2.00", None, None, "card", day, line) for line, i in enumerate(["T1", "T2", "T1", "T3"])]
    tables = SimpleNamespace(fact_sales=None, sales_raw=spark.createDataFrame(sent, SALE_EXTRACT))
    monkeypatch.setattr(queries, "_read_once", lambda *_: tables)
    monkeypatch.setattr(queries.restatement, "ignored_corrections", lambda _, raw: raw)
    assert sorted(r.line_no for r in queries.corrections_ignored(spark, "").collect()) == [0, 2]


def test_stock_value_matches_every_position_on_every_day(spark):
    rng, start = random.Random(2), D(2026, 1, 1)
    days = [start + dt.timedelta(i) for i in range(12)]
    moves = [(rng.choice("ABCD"), rng.choice(["W1", "W2"]), rng.choice(days), rng.randint(-4, 6)) for _ in range(30)]
    versions = [("A", C(2), "S", D(2000, 1, 1), days[4]), ("A", C(3), "S", days[4], OPEN), ("B", C("1.5"), "S", days[2], days[6]), ("B", C(9), "S", days[8], OPEN), ("C", C(1), "S", D(2000, 1, 1), OPEN)]
    counts = [(d, s, w, rng.randint(0, 9)) for d in (days[3], days[11]) for s in "ABCD" for w in ("W1", "W2")]
    category = {"A": "x", "B": "x", "C": None, "D": None}
    want = {}
    for day in days:
        for sku, place in {m[:2] for m in moves if m[2] <= day}:
            units = sum(m[3] for m in moves if m[:2] == (sku, place) and m[2] <= day)
            cost = next((v[1] for v in versions if v[0] == sku and v[3] <= day < v[4]), None)
            held = want.setdefault((day, place, category[sku]), [0, 0, C(0), 0, C(0)])
            held[0] += units
            held[1] += units if cost is None else 0
            held[2] += units * (cost or 0)
            for _, _, _, reported in (c for c in counts if c[:3] == (day, sku, place)):
                held[3] += 1
                held[4] += (reported - units) * (cost or 0)
    ledger = spark.createDataFrame(moves, "sku string, warehouse_id string, movement_date date, quantity int")
    reported = spark.createDataFrame(counts, "snapshot_date date, sku string, warehouse_id string, reported_qty int")
    products = spark.createDataFrame([*category.items()], "sku string, category string")
    found = valuation.stock_valuation(ledger, spark.createDataFrame(versions, VERSIONS), reported, products, days[0], days[-1])
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == want


def test_files_with_different_headers_land_by_name_in_order(spark, tmp_path):
    (tmp_path / "2026-01-01.csv").write_text('sku,unit_cost,supplier_id\nB,1.5," S,""1""\nx "\nA,,\n')
    (tmp_path / "2026-02-01.csv").write_text("unit_cost,extra,sku\nNA,?,A\n")
    (tmp_path / "2026-03-01.csv").write_text("")
    found = read_csv_extract(spark, str(tmp_path), COST_EXTRACT, "snapshot_date").orderBy("line_no").collect()
    assert [(r.snapshot_date, r.sku, r.unit_cost, r.supplier_id) for r in found] == [
        (D(2026, 1, 1), "B", "1.5", ' S,"1"\nx '), (D(2026, 1, 1), "A", None, None), (D(2026, 2, 1), "A", "NA", None),
    ]
    profile = {tuple(r)[1:3]: tuple(r)[3:] for r in landing.profile_columns(read_csv_extract(spark, str(tmp_path), COST_EXTRACT, "snapshot_date"), "c", "snapshot_date").collect()}
    assert profile["2026-01-01", "sku"] == (2, 2, 2, 1)
    assert profile["2026-01-01", "supplier_id"] == (2, 1, 1, 9)
    assert profile["2026-02-01", "supplier_id"] == (1, 0, 0, None)
    nothing = read_csv_extract(spark, str(tmp_path / "none"), COST_EXTRACT, "snapshot_date")
    assert nothing.collect() == []


def test_a_large_file_is_read_in_parts_and_keeps_its_order(spark, tmp_path):
    lines = [f'S{i},"a, ""{i}""",{i}' for i in range(400)]
    (tmp_path / "2026-01-01.csv").write_text("\n".join(["sku,supplier_id,unit_cost", *lines]) + "\n")
    (tmp_path / "2026-02-01.csv").write_bytes(b"supplier_id,sku\r\nx,A\r\n,B\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_csv_extract(spark, str(tmp_path), COST_EXTRACT, "snapshot_date").withColumn("task", F.spark_partition_id()).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(f"S{i}", f'a, "{i}"', str(i)) for i in range(400)] + [("A", "x", None), ("B", None, None)]
    assert [(r.sku, r.supplier_id, r.unit_cost) for r in found] == want
    assert len({r.line_no for r in found}) == len(found)
    assert len({r.task for r in found[:400]}) > 5


def test_values_that_do_not_fit_are_listed_and_lose_no_row(spark):
    counts = [("2026-01-01", "A", "W", "x", "ERP", ""), ("1/2/2026", "A", "W", " 3 ", "ERP", "later"), (None, "A", "W", None, None, "2026-01-01 10:00:00")]
    landed = landing.land_typed(spark.createDataFrame(counts, STOCK_COUNTS), "stock_counts")
    assert [r.reported_qty for r in landed.collect()] == [None, 3, None]
    assert rows(landing.type_errors(landed, "stock_counts", None)) == [
        ("stock_counts", None, None, "reported_qty", "x"), ("stock_counts", None, None, "snapshot_taken_at", "later"),
    ]


def test_movements_without_quantity_change_break_a_rule(spark):
    none = spark.createDataFrame([], "transaction_id string, quantity int, drop_date date")
    stores = spark.createDataFrame([], "store_id string, store_type string")
    moves = spark.createDataFrame([("M1", "adjustment", 0, D(2026, 1, 1)), ("M2", "receipt", 1, D(2026, 1, 1))], "movement_id string, movement_type string, quantity int, drop_date date")
    assert rows(quality.check_constraints(none, moves, stores)) == [("clean_inv_movements", "movement_quantity_nonzero", "M1", D(2026, 1, 1))]
