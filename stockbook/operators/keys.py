"""Stable, distributed surrogate keys.

A global ``row_number()`` without a partition runs in one task, and
``monotonically_increasing_id()`` changes with the partitioning.  Instead,
rows are range-partitioned on the ordering key and sorted within each
partition; a row's position is its partition's offset (a cumulative count
over one small row per partition) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def global_position(df: DataFrame, order: list[str | Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order`` (which must be a total order).

    Work is spread over ``partitions`` range partitions (default: the
    session's shuffle partitions); only the per-partition counts, one row
    per partition, are combined in a single window.

    The ranged rows are persisted: counts and rows must come from one and the
    same partitioning, as Spark samples new range bounds for every plan.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright(F.col("__mid"), _ROW_BITS))
        .persist()
    )
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + F.col("__mid").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("long"))
        .drop("__mid", "__pid", "__offset")
    )


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    existing: DataFrame | None = None,
    key_column: str = "surrogate_key",
) -> DataFrame:
    """Give every member of ``members`` a stable integer key.

    ``existing`` holds ``(natural_key, key_column)`` of members keyed before;
    they keep their keys.  New members get keys above every existing one
    (at least 1), numbered in natural-key order.  Returns
    ``(natural_key, key_column)`` for existing and new members.
    """
    distinct = members.select(natural_key).where(F.col(natural_key).isNotNull()).distinct()
    if existing is None:
        spark = members.sparkSession
        existing = spark.createDataFrame([], f"{natural_key} string, {key_column} long")
    existing = existing.select(natural_key, key_column)
    fresh = distinct.join(existing.select(natural_key), natural_key, "left_anti")
    base = existing.agg(F.coalesce(F.max(key_column), F.lit(0)).alias("__base"))
    numbered = global_position(fresh, [natural_key], "__pos").crossJoin(F.broadcast(base))
    added = numbered.select(natural_key, (F.col("__base") + F.col("__pos")).alias(key_column))
    return existing.unionByName(added)
