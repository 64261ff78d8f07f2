"""What the units sold cost when they came into stock, first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockbook.operators.inventory import PAIR
from stockbook.operators.joins import join_dimension


def fifo_layers(ledger: DataFrame) -> DataFrame:
    """Which day's receipts each sold unit came from: sku, warehouse_id, went, came and units.

    Units in and out of a position are numbered by date and movement id, and
    the n-th unit out is the n-th unit in, also if that came later.  ``came``
    is NULL for units that nothing came in for.

    Receipts and issues are matched as whole days.  Only on days with sales
    and other issues are single movements put in order, so most movements are
    summed where they lie and a position with very many is spread over its days.
    """
    units = F.col("quantity").cast("long")
    moves = ledger.select(*PAIR, F.col("movement_date").alias("day"), "movement_id", "movement_type", units.alias("quantity"))
    issued = F.greatest(-F.col("quantity"), F.lit(0))
    by_day = moves.groupBy(*PAIR, "day").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("units_in"), F.sum(issued).alias("units_out"),
        F.sum(F.when(F.col("movement_type") == "sale_out", issued).otherwise(0)).alias("units_sold"),
    )
    is_mixed = (F.col("units_sold") > 0) & (F.col("units_sold") < F.col("units_out"))
    so_far = Window.partitionBy(*PAIR).orderBy("day")
    totals = by_day.select(
        *PAIR, "day", "units_in", "units_out", F.when(is_mixed, "mixed").when(F.col("units_sold") > 0, "sold").otherwise("other").alias("kind"),
        F.sum("units_in").over(so_far).alias("last_in"), F.sum("units_out").over(so_far).alias("last_out"),
    )
    came = F.when(F.col("units_in") > 0, F.struct(F.col("last_in").alias("upto"), F.col("day").alias("came"), F.lit(None).cast("struct<day:date,kind:string>").alias("went")))
    went = F.when(F.col("units_out") > 0, F.struct(F.col("last_out").alias("upto"), F.lit(None).cast("date").alias("came"), F.struct("day", "kind").alias("went")))
    cuts = totals.select(*PAIR, F.inline(F.array_compact(F.array(came, went))))

    # Read backwards, the last day seen is the first one whose units reach this far; days that reach equally far see each other.
    back = Window.partitionBy(*PAIR).orderBy(F.desc("upto"))
    layers = cuts.select(
        *PAIR, F.coalesce(F.lead("upto").over(back), F.lit(0)).alias("after"), "upto",
        F.last("came", ignorenulls=True).over(back).alias("came"), F.last("went", ignorenulls=True).over(back).alias("went"),
    ).where("after < upto").select(*PAIR, "after", "upto", "came", F.col("went.day").alias("went"), F.col("went.kind").alias("kind"))
    whole = layers.where("kind = 'sold'").select(*PAIR, "went", "came", (F.col("upto") - F.col("after")).alias("units"))
    days = layers.where("kind = 'mixed'").groupBy(*PAIR, "went").agg(F.min("after").alias("begin"), F.collect_list(F.struct("after", "upto", "came")).alias("layers"))

    in_day = Window.partitionBy(*PAIR, "day").orderBy("movement_id").rowsBetween(Window.unboundedPreceding, 0)
    out = join_dimension(moves.where("quantity < 0"), by_day.where(is_mixed).select(*PAIR, "day"), [*PAIR, "day"], "left_semi")
    out = out.select(*PAIR, F.col("day").alias("went"), "movement_type", (-F.col("quantity")).alias("n"), F.sum(-F.col("quantity")).over(in_day).alias("last"))
    sold = out.where("movement_type = 'sale_out'").join(days, [*PAIR, "went"])
    last, first = F.col("begin") + F.col("last"), F.col("begin") + F.col("last") - F.col("n")
    met = F.filter("layers", lambda x: (x["upto"] > first) & (x["after"] < last))
    taken = F.transform(met, lambda x: F.struct(x["came"].alias("came"), (F.least(x["upto"], last) - F.greatest(x["after"], first)).alias("units")))
    return whole.unionByName(sold.select(*PAIR, "went", F.inline(taken)).groupBy(*PAIR, "went", "came").agg(F.sum("units").alias("units")))


def fifo_cost_of_sales(ledger: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Per month and category: units sold, what they cost when they came in, and on the day of sale.

    Units without a receipt, or without a cost on its day, count as
    ``uncosted_units`` and are in neither sum.  A SKU has one cost version per
    change, so its versions travel as one small array.
    """
    versions = costs.groupBy("sku").agg(F.collect_list(F.struct("effective_from", "effective_to", "unit_cost")).alias("versions"))
    layers = fifo_layers(ledger).groupBy("sku", "went", "came").agg(F.sum("units").alias("units"))
    layers = join_dimension(join_dimension(layers, versions, "sku"), products.select("sku", "category"), "sku")

    def cost_on(day: str) -> Column:
        valid = F.filter("versions", lambda v: (v["effective_from"] <= F.col(day)) & (F.col(day) < v["effective_to"]))
        return F.get(valid, F.lit(0))["unit_cost"]

    def total(cost: str) -> Column:
        spent = F.when(F.col("came_cost").isNotNull(), F.col("units") * F.col(cost))
        return F.coalesce(F.sum(spent), F.lit(0)).cast("decimal(18,4)")

    costed = layers.withColumn("came_cost", cost_on("came")).withColumn("went_cost", cost_on("went"))
    return costed.groupBy(F.trunc("went", "month").alias("month"), "category").agg(
        F.sum("units").alias("sold_units"),
        F.sum(F.when(F.col("came_cost").isNull(), F.col("units")).otherwise(0)).alias("uncosted_units"),
        total("came_cost").alias("fifo_cost"),
        total("went_cost").alias("sale_day_cost"),
    )
