"""Analyses over the loaded facts: stockouts, sales against stock movements, and what moves the margin.

Each one aggregates its fact before it shuffles, so hot SKUs and
warehouses cost one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockbook.operators.inventory import PAIR
from stockbook.operators.joins import join_dimension


def stockout_periods(ledger: DataFrame, end: dt.date | None) -> DataFrame:
    """Per pair: each longest run of days up to ``end`` with stock of 0 or less.

    Stock only changes on days with movements, so runs are found among those
    days and the days in between are never listed one by one.
    """
    out = F.when(F.col("movement_type") == "sale_out", -F.col("quantity")).otherwise(0)
    daily = ledger.groupBy(*PAIR, F.col("movement_date").alias("day")).agg(F.sum("quantity").alias("net"), F.sum(out).alias("sold"))
    days = Window.partitionBy(*PAIR).orderBy("day")
    last = F.lit(end).cast("date")
    levels = daily.withColumn("qty", F.sum("net").over(days)).withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(days), 1), last))
    # Days with stock seen so far tell the runs of a pair apart.
    runs = levels.withColumn("run", F.count_if(F.col("qty") > 0).over(days)).where("qty <= 0").groupBy(*PAIR, "run")
    found = runs.agg(F.min("day").alias("first_day"), F.max("until").alias("last_day"), F.min("qty").alias("lowest"), F.sum("sold").alias("sold"))
    return found.select(
        *PAIR, "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"),
        F.col("lowest").cast("long").alias("lowest_qty"), F.col("sold").cast("long").alias("sold_units"), (F.col("last_day") == last).alias("ongoing"),
    )


def sales_stock_differences(sales: DataFrame, ledger: DataFrame, id_prefix: str = "TXN") -> DataFrame:
    """Sales and stock movements per transaction and SKU that do not match.

    Movements refer to a sale by ``reference_id``; several of one sale are summed.
    """
    sale_moves = F.col("movement_type").isin("sale_out", "receipt") & F.col("reference_id").startswith(id_prefix)
    moved = ledger.where(sale_moves).groupBy(F.col("reference_id").alias("transaction_id"), "sku").agg(
        (-F.sum("quantity")).alias("moved"), F.count(F.lit(1)).alias("movements")
    )
    sold = sales.select("transaction_id", "sku", F.col("quantity").alias("sold"), F.lit(True).alias("is_sold"))
    both = sold.join(moved, ["transaction_id", "sku"], "full_outer")
    finding = F.when(F.col("movements").isNull(), "no_movement").when(F.col("is_sold").isNull(), "no_sale").when(~F.col("sold").eqNullSafe(F.col("moved")), "quantity_differs")

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return both.select(
        "transaction_id", "sku", count("sold").alias("sold_units"), count("moved").alias("moved_units"), count("movements").alias("movements"), finding.alias("finding")
    ).where(F.col("finding").isNotNull())


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def margin_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and category: the change in margin since the month before, by cause.

    A SKU sold in both months changes the margin by volume (more units at the
    old margin), price and cost; any other SKU by its whole margin (range).
    Every month of a SKU is read twice, as itself and as the month before the
    next one, so no join of months is needed.
    """
    measures = {"q": F.sum("quantity"), "r": F.sum("total_amount"), "c": F.sum("line_cost")}
    months = sales.groupBy("sku", _month("sale_date").alias("month")).agg(*[F.coalesce(m, F.lit(0)).alias(n) for n, m in measures.items()])
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    sides = months.withColumn("now", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "month", F.when(F.col("now"), F.col("month")).otherwise(F.add_months("month", 1))
    )
    sides = sides.join(F.broadcast(span), (F.col("month") > F.col("first")) & (F.col("month") <= F.col("last")))

    def side(name: str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(name))), F.lit(0)).alias(f"{name}{int(now)}")

    skus = sides.groupBy("sku", "month").agg(*[side(n, now) for n in measures for now in (False, True)])
    q0, r0, c0, q1, r1, c1 = (F.col(n + i).cast("double") for i in "01" for n in "qrc")
    stays = (F.col("q0") > 0) & (F.col("q1") > 0)
    effects = {"volume": (q1 - q0) * (r0 - c0) / q0, "price": r1 - q1 * r0 / q0, "cost": q1 * c0 / q0 - c1}
    before, after = F.col("r0") - F.col("c0"), F.col("r1") - F.col("c1")
    split = join_dimension(skus, products.select("sku", "category"), "sku").select(
        "month", "category", before.alias("before"), after.alias("after"),
        *[F.when(stays, e).otherwise(0.0).alias(n) for n, e in effects.items()], F.when(stays, 0.0).otherwise((after - before).cast("double")).alias("range"),
    )
    return split.groupBy("month", "category").agg(
        F.sum("before").cast("decimal(18,4)").alias("margin_before"),
        *[F.sum(n).alias(f"{n}_effect") for n in (*effects, "range")],
        F.sum("after").cast("decimal(18,4)").alias("margin_after"),
    )


def margin_with_estimated_costs(mart: DataFrame, sales: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly margin per category, less an estimated cost of sales that had none.

    The estimate is the SKU's last cost before the sale, else its first one
    after it.  A SKU has one cost version per change, so its versions travel
    as one small array.
    """
    versions = costs.groupBy("sku").agg(F.collect_list(F.struct("effective_from", "effective_to", "unit_cost")).alias("versions"))
    orphans = sales.where("is_orphan_cost").groupBy("sku", "sale_date").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))
    orphans = join_dimension(join_dimension(orphans, products.select("sku", "category"), "sku"), versions, "sku")
    day = F.col("sale_date")
    ended = F.transform(F.filter("versions", lambda v: v["effective_to"] <= day), lambda v: F.struct(v["effective_to"], v["unit_cost"].alias("cost")))
    later = F.transform(F.filter("versions", lambda v: v["effective_from"] > day), lambda v: F.struct(v["effective_from"], v["unit_cost"].alias("cost")))
    cost = F.coalesce(F.array_max(ended)["cost"], F.array_min(later)["cost"])
    known = orphans.withColumn("cost", cost).select(
        _month("sale_date").alias("month"), "category", F.lit(0).cast("decimal(18,4)").alias("gross_margin"), "n",
        F.when(F.col("cost").isNotNull(), F.col("n")).otherwise(0).alias("estimated"), (F.col("units") * F.col("cost")).cast("decimal(18,4)").alias("spent"),
    )
    zero = F.lit(0).cast("long")
    margins = mart.select(
        _month("summary_date").alias("month"), "category", "gross_margin", zero.alias("n"), zero.alias("estimated"), F.lit(None).cast("decimal(18,4)").alias("spent")
    )
    total = margins.unionByName(known).groupBy("month", "category").agg(
        F.sum("gross_margin").cast("decimal(18,4)").alias("gross_margin"), F.sum("n").alias("orphan_rows"), F.sum("estimated").alias("estimated_rows"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(18,4)").alias("estimated_cost"),
    )
    return total.withColumn("corrected_margin", (F.col("gross_margin") - F.col("estimated_cost")).cast("decimal(18,4)"))
