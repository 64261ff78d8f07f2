"""Surrogate keys at volume, and raw rows of drops that the gate stops."""

import datetime as dt

from pyspark.sql import functions as F
from stockbook.operators.keys import global_position
from stockbook.plans.warehouse import Warehouse


def test_positions_are_distinct_with_further_columns(spark):
    n = 3_000_000
    rows = spark.range(n).select(F.xxhash64("id").alias("key"), F.md5(F.col("id").cast("string")).alias("more"))
    got = global_position(rows, ["key"]).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (n, 1, n)


def test_rows_of_a_stopped_drop_are_rejected_not_lost(spark, data_dir):
    w = Warehouse.from_dir(spark, data_dir)
    day = w.moves_raw.agg(F.max("drop_date")).first()[0]
    assert isinstance(day, dt.date)
    w.moves_raw = w.moves_raw.where(F.col("drop_date") != day)
    loaded, rejects = w.fact_sales.count(), w.sales_load.rejects
    assert loaded + rejects.count() == w.sales_raw.count()
    stopped = rejects.where("reason = 'drop_stopped'")
    assert stopped.count() == w.sales_raw.where(F.col("drop_date") == day).count() > 0
