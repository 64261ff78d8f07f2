"""What the stock is worth, day by day, without a row per position and day.

Stock and cost change on few days.  Each change of a position is a dated step
of its value; steps are added up per warehouse and category, and only the
sums are carried over the days between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.operators.inventory import PAIR
from stockbook.operators.joins import join_dimension
from stockbook.operators.restatement import version_steps

GROUP = ["warehouse_id", "category"]


def stock_valuation(ledger: DataFrame, versions: DataFrame, counts: DataFrame, products: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Units and value of the stock on every day from ``start`` to ``end``, per warehouse and category.

    ``versions`` is the cost history without the unknown member, ``counts`` has
    one reported figure per position and day.  Units may be negative; units
    without a valid cost count as ``uncosted_units`` and add no value.
    ``variance_value`` is what reported stock is worth more than derived stock.
    A position counts from its first movement on.
    """
    costs = version_steps(versions, "version").select("sku", F.greatest("day", F.lit(start)).alias("day"), F.col("day").alias("since"), "version.cost")
    costs = costs.where(F.col("day") <= F.lit(end)).groupBy("sku", "day").agg(F.max_by(F.struct("cost"), "since").alias("cost"))
    moves = ledger.where(F.col("movement_date") <= F.lit(end)).groupBy(*PAIR, F.greatest("movement_date", F.lit(start)).alias("day")).agg(F.sum("quantity").alias("net"))
    pairs = moves.select(*PAIR).distinct()
    changes = join_dimension(pairs, costs, "sku", "inner").select(*PAIR, "day", "cost")
    reported = counts.select(*PAIR, F.col("snapshot_date").alias("day"), F.col("reported_qty").alias("reported"))
    steps = moves.unionByName(changes, allowMissingColumns=True).unionByName(reported, allowMissingColumns=True)
    steps = steps.groupBy(*PAIR, "day").agg(F.sum("net").alias("net"), F.max("cost").alias("cost"), F.max("reported").alias("reported"))

    by_day = Window.partitionBy(*PAIR).orderBy("day")
    steps = steps.select(*PAIR, "day", "reported", F.sum("net").over(by_day).alias("units"), F.last("cost", ignorenulls=True).over(by_day)["cost"].alias("cost"))
    steps = steps.where(F.col("units").isNotNull())
    held = {"units": F.col("units"), "uncosted": F.when(F.col("cost").isNull(), F.col("units")).otherwise(0), "value": F.coalesce(F.col("units") * F.col("cost"), F.lit(0))}
    for name, amount in held.items():
        steps = steps.withColumn(f"{name}_held", amount.cast("decimal(28,4)"))
    rises = [(F.col(f"{n}_held") - F.coalesce(F.lag(f"{n}_held").over(by_day), F.lit(0))).alias(n) for n in held]
    variance = F.coalesce((F.col("reported") - F.col("units")) * F.col("cost"), F.lit(0))
    steps = steps.select(*PAIR, "day", F.col("reported").isNotNull().alias("counted"), variance.alias("variance"), *rises)

    grouped = join_dimension(steps, products.select("sku", "category"), "sku", "left").groupBy(*GROUP, "day").agg(
        *(F.sum(n).alias(n) for n in held), F.count_if("counted").alias("counted"), F.sum(F.when(F.col("counted"), F.col("variance"))).alias("variance")
    )
    by_day = Window.partitionBy(*GROUP).orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(end))
    totals = grouped.select(*GROUP, "day", until.alias("until"), "counted", "variance", *(F.sum(n).over(by_day).alias(n) for n in held))
    daily = totals.select("*", F.explode(F.sequence("day", "until")).alias("valuation_date"))
    same = F.col("valuation_date") == F.col("day")
    return daily.select(
        "valuation_date", *GROUP,
        F.col("units").cast("long").alias("units"),
        F.col("uncosted").cast("long").alias("uncosted_units"),
        F.col("value").cast("decimal(24,4)").alias("stock_value"),
        F.when(same, F.col("counted")).otherwise(0).cast("long").alias("counted_pairs"),
        F.coalesce(F.when(same, F.col("variance")), F.lit(0)).cast("decimal(24,4)").alias("variance_value"),
    )
