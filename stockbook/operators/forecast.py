"""Units that each SKU is likely to sell on the next days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECENT_DAYS, HISTORY_DAYS = 28, 112
# Sales, in units, that recent weeks must bring to weigh as much as the longer history.
HISTORY_WEIGHT = 40


def demand_forecast(sales: DataFrame, cutoff: dt.date, days: int = 28) -> DataFrame:
    """Per SKU sold so far and day after ``cutoff``: the units expected to be sold.

    Only sales that happened and arrived by ``cutoff`` count, returns don't.
    A SKU's daily rate is its recent one, drawn towards its longer history:
    strongly for slow sellers, whose recent weeks say little (the mean of a
    gamma-Poisson model).  The weekday pattern of all sales is laid over it.
    """
    last = F.lit(cutoff)
    known = sales.where(~F.col("is_return") & (F.col("drop_date") <= last) & (F.col("sale_date") <= last))

    def sold_within(n: int) -> Column:
        return F.sum(F.when(F.col("sale_date") > F.date_sub(last, n), F.col("quantity")).otherwise(0))

    skus = known.groupBy("sku").agg(
        sold_within(RECENT_DAYS).alias("recent"), sold_within(HISTORY_DAYS).alias("longer"), F.datediff(last, F.min("sale_date")).alias("age")
    )
    usual = F.col("longer") / F.greatest(F.lit(RECENT_DAYS), F.least(F.lit(HISTORY_DAYS), F.col("age") + 1))
    rate = usual * (F.col("recent") + HISTORY_WEIGHT) / (RECENT_DAYS * usual + HISTORY_WEIGHT)

    by_day = known.where(F.col("sale_date") > F.date_sub(last, HISTORY_DAYS)).groupBy("sale_date").agg(F.sum("quantity").alias("units"))
    weekdays = by_day.groupBy(F.weekday("sale_date").alias("weekday")).agg(F.avg("units").alias("units"))
    weekdays = weekdays.select("weekday", (F.col("units") / F.avg("units").over(Window.partitionBy(F.lit(0)))).alias("factor"))

    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days)))
    daily = skus.select("sku", rate.alias("rate"), ahead.alias("forecast_date")).withColumn("weekday", F.weekday("forecast_date"))
    return daily.join(F.broadcast(weekdays), "weekday", "left").select(
        "sku", "forecast_date", (F.col("rate") * F.coalesce("factor", F.lit(1.0))).cast("double").alias("forecast_units")
    )
