import datetime as dt

from stockbook.operators import facts
from stockbook.operators.cleaning import clean_inv_movements
from stockbook.operators.facts import load_movements
from stockbook.sources.extracts import STOCK_MOVES

DAY, NEXT = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def _moves(spark):
    """Movements made up for this test: one id sent once, one twice in a drop, one again after a bad first row."""

    def row(name, quantity, drop, line):
        return (name, "2026-01-05", "A1", "W1", "receipt", quantity, None, None, drop, line)

    rows = [row("once", "1", DAY, 1), row("twice", "2", DAY, 2), row("twice", "3", DAY, 3), row("mended", "0", DAY, 4), row("mended", "5", NEXT, 1), row("mended", "6", NEXT, 2)]
    return spark.createDataFrame(rows, STOCK_MOVES)


def test_only_rows_of_repeated_ids_are_compared(spark):
    products, stores = spark.createDataFrame([("A1",)], "sku string"), spark.createDataFrame([("W1",)], "store_id string")
    load = load_movements(_moves(spark), products, stores)
    assert sorted((r.movement_id, r.quantity) for r in load.loaded.collect()) == [("mended", 5), ("once", 1), ("twice", 2)]
    assert sorted((r.movement_id, r.drop_date, r.line_no, r.reason) for r in load.rejects.collect()) == [
        ("mended", DAY, 4, "bad_sign"), ("mended", NEXT, 2, "duplicate"), ("twice", DAY, 3, "duplicate"),
    ]


def test_cleaning_leaves_rows_where_they_are(spark):
    clean = clean_inv_movements(_moves(spark))
    assert sorted((r.movement_id, r.quantity) for r in clean.collect()) == [("mended", 0), ("mended", 5), ("once", 1), ("twice", 2)]
    assert "REPARTITION_BY_COL" not in clean._jdf.queryExecution().executedPlan().toString()


def test_loaded_ids_are_not_loaded_again(spark):
    products, stores = spark.createDataFrame([("A1",)], "sku string"), spark.createDataFrame([("W1",)], "store_id string")
    load = load_movements(_moves(spark), products, stores, loaded_ids=spark.createDataFrame([("once",)], "movement_id string"))
    assert sorted((r.movement_id, r.quantity) for r in load.loaded.collect()) == [("mended", 5), ("twice", 2)]
    assert ("once", "duplicate") in [(r.movement_id, r.reason) for r in load.rejects.collect()]


def test_new_ids_sent_once_are_not_compared_with_loaded_ones(spark, monkeypatch):
    compared, compare = [], facts._with_copies
    monkeypatch.setattr(facts, "_with_copies", lambda rows, *rest: compared.append(rows) or compare(rows, *rest))
    products, stores = spark.createDataFrame([("A1",)], "sku string"), spark.createDataFrame([("W1",)], "store_id string")
    load = load_movements(_moves(spark), products, stores, loaded_ids=spark.createDataFrame([("mended",), ("older",)], "movement_id string"))
    assert {r.movement_id for r in compared[0].collect()} == {"twice", "mended"}
    assert sorted((r.movement_id, r.quantity) for r in load.loaded.collect()) == [("once", 1), ("twice", 2)]
