"""A streamed load gives the same fact however a drop is cut into batches."""

import datetime as dt

from stockbook.sources.extracts import STOCK_MOVES
from stockbook.streaming import IngestPaths, ingest_movements
from stockbook.streaming.ingest import read_batches

DROP = dt.date(2026, 1, 2)


def _move(movement_id, quantity, line):
    values = {"movement_id": movement_id, "movement_date": "2026-01-02", "sku": "A", "warehouse_id": "W", "movement_type": "receipt", "quantity": quantity, "drop_date": DROP, "line_no": line}
    return tuple(values.get(name) for name in STOCK_MOVES.names)


def test_a_copy_after_a_rejected_one_is_a_duplicate(spark, tmp_path):
    paths = IngestPaths(*(str(tmp_path / name) for name in ("source", "output", "rejects", "checkpoint")))
    products, stores = spark.createDataFrame([("A",)], "sku string"), spark.createDataFrame([("W",)], "store_id string")
    for rows in ([_move("m1", "0", 1), _move("m2", "5", 2), _move(None, "5", 3)], [_move("m1", "7", 4), _move("m2", "5", 5), _move("m3", "1", 6), _move(None, "5", 7)]):
        spark.createDataFrame(rows, STOCK_MOVES).write.mode("append").parquet(paths.source)
        ingest_movements(spark, paths, products, stores)
    assert sorted(r.movement_id for r in read_batches(spark, paths.output).collect()) == ["m2", "m3"]
    rejects = {r.line_no: r.reason for r in read_batches(spark, paths.rejects).collect()}
    assert rejects == {1: "bad_sign", 3: "missing_field", 4: "duplicate", 5: "duplicate", 7: "duplicate"}


def test_a_drop_that_the_gate_stops_loads_nothing(spark, tmp_path):
    paths = IngestPaths(*(str(tmp_path / name) for name in ("source", "output", "rejects", "checkpoint")))
    products, stores = spark.createDataFrame([("A",)], "sku string"), spark.createDataFrame([("W",)], "store_id string")
    spark.createDataFrame([_move("m1", "5", 1)], STOCK_MOVES).write.parquet(paths.source)
    ingest_movements(spark, paths, products, stores, gate=spark.createDataFrame([(DROP, False)], "drop_date date, passed boolean"))
    assert read_batches(spark, paths.output).collect() == []
    assert [(r.line_no, r.reason) for r in read_batches(spark, paths.rejects).collect()] == [(1, "drop_stopped")]
