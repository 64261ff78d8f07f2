"""What data that arrives late changes: a missed drop, a late cost snapshot, corrections that came after loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions.parsing import strip_space
from stockbook.operators.cleaning import parse_transactions
from stockbook.operators.joins import join_dimension
from stockbook.operators.margin import daily_margin_summary

OPEN_END = "9999-12-31"
COMPARED = ("transaction_date", "store_id", "sku", "quantity", "unit_price", "customer_id", "payment_method")


def backfill_effects(sales: DataFrame, added_sales: DataFrame, added_moves: DataFrame, stores: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Per day that a late drop adds to: the rows added, and the day's revenue and margin before and after.

    ``sales`` is the fact without the drop, ``added_sales`` and
    ``added_moves`` are what the drop appends.  Days' sums add up exactly, so
    only the days concerned are summed again.
    """

    def counted(rows: DataFrame, day: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(day).alias("restated_date")).agg(F.count(F.lit(1)).alias(name))

    def summed(rows: DataFrame, suffix: str) -> DataFrame:
        mart = daily_margin_summary(rows, stores, products, costs).groupBy(F.col("summary_date").alias("restated_date"))
        return mart.agg(F.sum("net_revenue").alias(f"revenue_{suffix}"), F.sum("gross_margin").alias(f"margin_{suffix}"))

    days = counted(added_sales, "sale_date", "sales_added").join(counted(added_moves, "movement_date", "movements_added"), "restated_date", "full")
    earlier = join_dimension(sales, days.select(F.col("restated_date").alias("sale_date")), "sale_date", "left_semi")
    found = days.join(summed(earlier, "before"), "restated_date", "left").join(summed(added_sales, "added"), "restated_date", "left").na.fill(0)

    def after(name: str) -> Column:
        return F.col(f"{name}_before") + F.col(f"{name}_added")

    return found.select(
        "restated_date",
        "sales_added",
        "movements_added",
        F.col("revenue_before").cast("decimal(18,2)").alias("net_revenue_before"),
        after("revenue").cast("decimal(18,2)").alias("net_revenue_after"),
        F.col("margin_before").cast("decimal(18,4)").alias("gross_margin_before"),
        after("margin").cast("decimal(18,4)").alias("gross_margin_after"),
    )


def version_steps(versions: DataFrame, name: str) -> DataFrame:
    """Per SKU and day on which its valid version changes: the cost and supplier from then on (NULLs when none is valid)."""
    starts = versions.select("sku", F.col("effective_from").alias("day"), F.lit(1).alias("opens"), "unit_cost", strip_space(F.col("supplier_id")).alias("supplier_id"))
    ends = versions.where(F.col("effective_to") < F.lit(OPEN_END).cast("date")).select("sku", F.col("effective_to").alias("day"), F.lit(0).alias("opens"))
    steps = starts.unionByName(ends, allowMissingColumns=True)
    # A version that starts on the day another one ends takes its place.
    return steps.groupBy("sku", "day").agg(F.max_by(F.struct(F.col("unit_cost").alias("cost"), F.col("supplier_id").alias("supplier")), "opens").alias(name))


def cost_restatement(before: DataFrame, after: DataFrame, sales: DataFrame) -> DataFrame:
    """Per SKU, the runs of days whose cost or supplier differs between two histories, and what that does to the margin of sales.

    Both histories are versions without the unknown member.  ``margin_change``
    is what the margin would gain if the sales of those days were costed by
    ``after`` instead of ``before``; the sales themselves stay as they are.
    """
    steps = version_steps(before, "before").join(version_steps(after, "after"), ["sku", "day"], "full")
    by_day = Window.partitionBy("sku").orderBy("day")
    steps = steps.select("sku", "day", *(F.last(c, ignorenulls=True).over(by_day).alias(c) for c in ("before", "after")))
    values = F.struct(*(F.col(f"{c}.{v}").alias(f"{v}_{c}") for v in ("cost", "supplier") for c in ("before", "after")))
    steps = steps.select("sku", "day", values.alias("values")).withColumn("earlier", F.lag("values").over(by_day))
    runs = steps.where(~F.col("values").eqNullSafe(F.col("earlier"))).withColumn("valid_to", F.coalesce(F.lead("day").over(by_day), F.lit(OPEN_END).cast("date")))
    runs = runs.select("sku", F.col("day").alias("valid_from"), "valid_to", "values.*")
    runs = runs.where(~(F.col("cost_before").eqNullSafe(F.col("cost_after")) & F.col("supplier_before").eqNullSafe(F.col("supplier_after"))))

    daily = sales.groupBy(F.col("sku").alias("sold"), "sale_date").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"))
    during = (F.col("sku") == F.col("sold")) & (F.col("valid_from") <= F.col("sale_date")) & (F.col("sale_date") < F.col("valid_to"))
    found = join_dimension(daily, runs.select("sku", "valid_from", "valid_to"), during, "inner").groupBy("sku", "valid_from")
    gain = F.col("units") * (F.coalesce("cost_before", F.lit(0)) - F.coalesce("cost_after", F.lit(0)))
    return runs.join(found.agg(F.sum("n").alias("sales_rows"), F.sum("units").alias("units")), ["sku", "valid_from"], "left").select(
        "sku", "valid_from", "valid_to", "cost_before", "cost_after", "supplier_before", "supplier_after",
        F.coalesce("sales_rows", F.lit(0)).cast("long").alias("sales_rows"),
        F.coalesce(gain, F.lit(0)).cast("decimal(18,4)").alias("margin_change"),
    )


def ignored_corrections(sales: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded sales whose last copy sent says something else; the fact keeps the first version.

    The last copy is the one with the latest drop, then the highest line.
    """
    others = [c for c in raw.columns if c != "transaction_id"]
    last = raw.groupBy("transaction_id").agg(F.max_by(F.struct(*others), F.struct("drop_date", "line_no")).alias("last"))
    sent = parse_transactions(last.select("transaction_id", "last.*"))
    sent = sent.select("transaction_id", F.struct(*COMPARED, "drop_date", "total_amount").alias("sent"))
    loaded = sales.withColumnRenamed("sale_date", "transaction_date").join(sent, "transaction_id")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"sent.{c}")), F.lit(c)) for c in COMPARED]
    return loaded.withColumn("changed_columns", F.concat_ws(",", *differs)).where("changed_columns <> ''").select(
        "transaction_id", "changed_columns", F.col("drop_date").alias("loaded_drop"), F.col("sent.drop_date").alias("resent_drop"),
        F.col("total_amount").alias("loaded_amount"), F.col("sent.total_amount").alias("resent_amount"),
    )
