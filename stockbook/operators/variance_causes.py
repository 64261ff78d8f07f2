"""Why counted stock differs from derived stock: movements never loaded, and sales never booked as movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockbook.operators.cleaning import parse_inv_movements
from stockbook.operators.inventory import PAIR
from stockbook.operators.joins import join_dimension


def rejected_units(raw_moves: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units per position and day of movements that the ledger doesn't hold.

    An id sent several times counts once, by the first row sent.  Movements
    without a readable date count on the day of their drop.
    """
    missing = parse_inv_movements(raw_moves).join(ledger.select("movement_id"), "movement_id", "left_anti")
    day = F.coalesce("movement_date", "drop_date").alias("day")
    first = missing.groupBy("movement_id").agg(F.min_by(F.struct(*PAIR, day, "quantity"), F.struct("drop_date", "line_no")).alias("row"))
    return first.select("row.*").dropna(subset=[*PAIR, "quantity"]).groupBy(*PAIR, "day").agg(F.sum("quantity").alias("rejected"))


def unbooked_units(sales: DataFrame, raw_moves: DataFrame, raw_stores: DataFrame) -> DataFrame:
    """Units per position and day, negative for sales, of sales that no movement sent refers to.

    They left the home warehouse of their store; a store without one is left out.
    """
    booked = raw_moves.where(F.col("reference_id").isNotNull()).select(F.col("reference_id").alias("transaction_id")).distinct()
    unbooked = sales.join(booked, "transaction_id", "left_anti").groupBy("store_id", "sku", F.col("sale_date").alias("day")).agg(F.sum("quantity").alias("sold"))
    homes = raw_stores.groupBy("store_id").agg(F.min("home_warehouse_id").alias("warehouse_id")).where(F.col("warehouse_id").isNotNull())
    return join_dimension(unbooked, homes, "store_id", "inner").groupBy(*PAIR, "day").agg((-F.sum("sold")).alias("unbooked"))


def variance_causes(mart: DataFrame, rejected: DataFrame, unbooked: DataFrame) -> DataFrame:
    """Each difference of the reconciliation mart, split into its causes up to that day.

    Causes and differences meet as dated events of their position, so one
    running sum serves all days of it.
    """
    found = mart.where(F.col("reported_qty").isNotNull() & (F.col("abs_variance") > 0)).select(
        *PAIR, F.col("reconciliation_date").alias("day"), (F.col("reported_qty") - F.col("derived_qty")).alias("difference")
    )
    events = found.unionByName(rejected, allowMissingColumns=True).unionByName(unbooked, allowMissingColumns=True)
    events = events.groupBy(*PAIR, "day").agg(*(F.sum(c).alias(c) for c in ("difference", "rejected", "unbooked")))
    so_far = Window.partitionBy(*PAIR).orderBy("day")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(f"{name}_units")

    causes = events.select(F.col("day").alias("reconciliation_date"), *PAIR, F.col("difference").cast("long").alias("difference"), total("rejected"), total("unbooked"))
    return causes.where(F.col("difference").isNotNull()).withColumn(
        "unexplained_units", F.col("difference") - F.col("rejected_units") - F.col("unbooked_units")
    )
