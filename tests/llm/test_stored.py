"""Stored tables leave no shuffle files behind."""

import time

from pyspark.sql import functions as F

from stockbook.llm.shared import DELETE_SHUFFLES, Replaced, stored


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting = spark.conf.get(DELETE_SHUFFLES)
    before = _shuffle_files(spark)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    assert stored(counts).count() == 100
    version = Replaced(spark)
    assert version.store(version.store(counts).groupBy("count").agg(F.sum("k").alias("k"))).first().k == 4950
    for _ in range(50):  # they are deleted in the background
        left = {name for name in _shuffle_files(spark) - before if name.endswith(".data")}
        if len(left) <= 1:
            break
        time.sleep(0.2)
    assert len(left) <= 1  # that of the count, which wrote nothing
    assert spark.conf.get(DELETE_SHUFFLES) == setting
