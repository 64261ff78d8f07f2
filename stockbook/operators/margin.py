"""The daily margin mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.operators.joins import join_dimension

MART_KEY = ["summary_date", "region", "store_type", "category"]


def ratio(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero, NULL on a
    zero denominator.  Inputs should be DECIMAL(18, s): wider sums would
    keep only 6 places in the quotient and round twice."""
    return F.when(denominator != 0, F.round(numerator / denominator, places)).cast(f"decimal(18,{places})")


def daily_margin_summary(sales: DataFrame, stores: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Margin per day, region, store type and category from loaded sales.

    Costs come from the stored ``cost_key`` (``unit_cost`` 0 for the
    unknown member), so a sale is never re-costed.  Returns are rows with
    ``is_return``; ``total_cost`` leaves them out while ``gross_margin``
    includes ``return_cost``; orphan sales cost 0.  Currency and unit are
    never converted.  Empty sums are 0; a NULL region or category is its
    own group.
    """
    s = join_dimension(sales, stores.select("store_id", "region", "store_type"), "store_id", "inner")
    s = join_dimension(s, products.select("sku", "category"), "sku", "left")
    s = join_dimension(s, costs.select("cost_key", F.col("unit_cost").alias("__cost")), "cost_key", "left")
    ret = F.col("is_return")
    sale = ~ret
    line_cost = F.col("quantity") * F.coalesce(F.col("__cost"), F.lit(0).cast("decimal(10,4)"))
    amount = F.col("total_amount")

    def total(c: Column, when: Column, t: str) -> Column:
        return F.coalesce(F.sum(F.when(when, c)), F.lit(0)).cast(t)

    agg = s.groupBy(F.col("sale_date").alias("summary_date"), "region", "store_type", "category").agg(
        F.count_if(sale).alias("transaction_count"),
        total(F.col("quantity"), sale, "long").alias("units_sold"),
        F.count_if(ret).alias("return_count"),
        total(amount, sale, "decimal(18,2)").alias("gross_revenue"),
        total(amount, ret, "decimal(18,2)").alias("return_value"),
        total(amount, F.lit(True), "decimal(18,2)").alias("net_revenue"),
        total(line_cost, sale, "decimal(18,4)").alias("total_cost"),
        total(line_cost, ret, "decimal(18,4)").alias("return_cost"),
        F.count_if(F.col("is_orphan_cost")).alias("orphan_txn_count"),
        total(amount, F.col("is_orphan_cost"), "decimal(18,2)").alias("orphan_value"),
    )
    margin = (F.col("net_revenue") - (F.col("total_cost") + F.col("return_cost"))).cast("decimal(18,4)")
    return agg.select(
        *MART_KEY,
        F.col("transaction_count").cast("long").alias("transaction_count"),
        "units_sold",
        F.col("return_count").cast("long").alias("return_count"),
        "gross_revenue",
        "return_value",
        "net_revenue",
        "total_cost",
        "return_cost",
        margin.alias("gross_margin"),
        ratio(margin, F.col("net_revenue")).alias("margin_pct"),
        F.col("orphan_txn_count").cast("long").alias("orphan_txn_count"),
        "orphan_value",
    )
