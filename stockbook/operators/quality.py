"""Data-quality checks, alerts and the run log.

Checks return violating rows or counts as DataFrames; the caller decides
whether to raise or to log an alert.  Samples in alerts are bounded: the
k smallest values are found per hash bucket first and then per group, so
no group ever gathers all of its values in one task.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions import normalise_sku, read_decimal
from stockbook.operators.facts import MOVEMENT_TYPES
from stockbook.operators.joins import join_dimension

SAMPLE_SIZE = 10
SALES_WITHOUT_MOVEMENT_TOLERANCE = 10
STORE_TYPES = ("Physical", "Online")


class QualityGateError(RuntimeError):
    """Raised when a hard data-quality gate fails."""


def smallest_k(df: DataFrame, group: list[str], order: list[Column], value: Column, k: int, buckets: int = 64) -> DataFrame:
    """Per group, an array of ``value`` for the ``k`` first rows in ``order``.

    Two bounded steps: the first k per (group, hash bucket), then the
    first k per group of those (at most ``k * buckets`` rows).
    """
    b = (F.abs(F.xxhash64(*[o for o in order])) % buckets).alias("__bucket")
    staged = df.select(*group, b, *[o.alias(f"__o{i}") for i, o in enumerate(order)], value.alias("__v"))
    ocols = [F.col(f"__o{i}") for i in range(len(order))]
    w1 = Window.partitionBy(*group, "__bucket").orderBy(*ocols)
    first = staged.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1")
    w2 = Window.partitionBy(*group).orderBy(*ocols)
    top = first.withColumn("__rank", F.row_number().over(w2)).where(F.col("__rank") <= k)
    return top.groupBy(*group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("__rank"), F.col("__v")))), lambda x: x["__v"]
        ).alias("sample")
    )


def cost_file_in_effect(drops: DataFrame, cost_raw: DataFrame) -> DataFrame:
    """For each drop: the latest cost snapshot dated on or before it.

    Both sides have one row per day, so the range join is small."""
    snaps = cost_raw.select("snapshot_date").distinct()
    pairs = drops.select("drop_date").distinct().join(F.broadcast(snaps), F.col("snapshot_date") <= F.col("drop_date"), "left")
    return pairs.groupBy("drop_date").agg(F.max("snapshot_date").alias("snapshot_date"))


def row_count_gate(sales_raw: DataFrame, moves_raw: DataFrame, cost_raw: DataFrame) -> DataFrame:
    """Per drop: raw sales, movement and in-effect cost rows; ``passed``
    when all three are above zero.  Stock counts are not checked."""
    s = sales_raw.groupBy("drop_date").agg(F.count(F.lit(1)).alias("sales_rows"))
    m = moves_raw.groupBy("drop_date").agg(F.count(F.lit(1)).alias("movement_rows"))
    drops = s.select("drop_date").unionByName(m.select("drop_date")).distinct()
    c = cost_raw.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("cost_rows"))
    eff = cost_file_in_effect(drops, cost_raw).join(F.broadcast(c), "snapshot_date", "left")
    out = drops.join(s, "drop_date", "left").join(m, "drop_date", "left").join(eff, "drop_date", "left")
    cols = ["sales_rows", "movement_rows", "cost_rows"]
    out = out.select("drop_date", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in cols])
    return out.withColumn("passed", (F.col("sales_rows") > 0) & (F.col("movement_rows") > 0) & (F.col("cost_rows") > 0))


def assert_gate(gate: DataFrame) -> None:
    """Raise :class:`QualityGateError` when any drop failed the gate.
    Only the failing drop dates (at most one row per drop) reach the driver."""
    failed = [r.drop_date for r in gate.where(~F.col("passed")).select("drop_date").collect()]
    if failed:
        raise QualityGateError(f"empty sales, movement or cost extract for drops {failed}")


def orphan_skus(sales_raw: DataFrame, cost_raw: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Per drop: sold SKUs (normalised, non-NULL) absent from the cost file
    in effect, as one warning with the count and the smallest SKUs.

    A NULL SKU in the cost file hides nothing (anti join on non-NULL keys).
    """
    sold = sales_raw.select("drop_date", normalise_sku("sku").alias("sku")).where(F.col("sku").isNotNull()).distinct()
    eff = cost_file_in_effect(sold.select("drop_date"), cost_raw)
    costed = cost_raw.select("snapshot_date", normalise_sku("sku").alias("sku")).where(F.col("sku").isNotNull()).distinct()
    missing = sold.join(F.broadcast(eff), "drop_date").join(costed, ["snapshot_date", "sku"], "left_anti")
    counts = missing.groupBy("drop_date").agg(F.count(F.lit(1)).alias("affected_rows"))
    sample = smallest_k(missing, ["drop_date"], [F.col("sku")], F.col("sku"), sample_size)
    return counts.join(sample, "drop_date").select(
        "drop_date",
        F.lit("WARNING").alias("alert_severity"),
        F.lit("orphan_skus_in_transactions").alias("alert_type"),
        F.lit("staging.transactions").alias("affected_table"),
        F.col("affected_rows").cast("long").alias("affected_rows"),
        F.to_json(F.struct(F.col("sample").alias("sample_orphan_skus"))).alias("sample_values"),
    )


def sign_violations(clean_moves: DataFrame) -> DataFrame:
    """Cleaned movements whose sign contradicts their type (exact type)."""
    t, q = F.col("movement_type"), F.col("quantity")
    bad = (t.isin("sale_out", "transfer_out") & (q > 0)) | (t.isin("receipt", "transfer_in") & (q < 0))
    return clean_moves.where(bad).select("drop_date", "movement_id", "movement_type", "quantity")


def _violations(df: DataFrame, table: str, rule: str, check: Column, row_id: str, drop_date: Column) -> DataFrame:
    """Rows where a CHECK rule is false; a NULL result passes."""
    return df.where(F.coalesce(~check, F.lit(False))).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(row_id).alias("row_id"), drop_date.alias("drop_date")
    )


def check_constraints(clean_sales: DataFrame, clean_moves: DataFrame, stores: DataFrame) -> DataFrame:
    """The warehouse CHECK rules on cleaned sales, movements and stores."""
    t, q = F.col("movement_type"), F.col("quantity")
    sign = (t.isin("receipt", "transfer_in") & (q > 0)) | (t.isin("sale_out", "transfer_out") & (q < 0)) | (t == "adjustment")
    return (
        _violations(clean_sales, "clean_transactions", "sale_quantity_nonzero", F.col("quantity") != 0, "transaction_id", F.col("drop_date"))
        .unionByName(_violations(clean_moves, "clean_inv_movements", "movement_type_allowed", t.isin(*MOVEMENT_TYPES), "movement_id", F.col("drop_date")))
        .unionByName(_violations(clean_moves, "clean_inv_movements", "movement_quantity_nonzero", q != 0, "movement_id", F.col("drop_date")))
        .unionByName(_violations(clean_moves, "clean_inv_movements", "movement_sign", sign, "movement_id", F.col("drop_date")))
        .unionByName(
            _violations(stores, "dim_store", "store_type_allowed", F.col("store_type").isin(*STORE_TYPES), "store_id", F.lit(None).cast("date"))
        )
    )


def unique_keys(sales_raw: DataFrame, moves_raw: DataFrame, cost_raw: DataFrame) -> DataFrame:
    """Key values carried by more than one raw row."""

    def dupes(df: DataFrame, table: str, key: Column, scope: Column) -> DataFrame:
        return (
            df.select(scope.alias("scope"), key.alias("key_value"))
            .where(F.col("key_value").isNotNull())
            .groupBy("scope", "key_value")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), "scope", "key_value", "copies")
        )

    none = F.lit(None).cast("string")
    return (
        dupes(sales_raw, "sale_extract", F.col("transaction_id"), none)
        .unionByName(dupes(moves_raw, "stock_moves", F.col("movement_id"), none))
        .unionByName(dupes(cost_raw, "cost_extract", normalise_sku("sku"), F.date_format("snapshot_date", "yyyy-MM-dd")))
    )


def foreign_keys(clean_sales: DataFrame, clean_moves: DataFrame, clean_counts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Cleaned fact values with no dimension member, with row counts."""
    prod = products.select(F.col("sku").alias("__k")).distinct()
    store = stores.select(F.col("store_id").alias("__k")).distinct()

    def missing(df: DataFrame, table: str, column: str, dim: DataFrame) -> DataFrame:
        vals = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__k")).agg(F.count(F.lit(1)).alias("rows"))
        return join_dimension(vals, dim, "__k", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("__k").alias("missing_value"), "rows"
        )

    return (
        missing(clean_sales, "clean_transactions", "sku", prod)
        .unionByName(missing(clean_sales, "clean_transactions", "store_id", store))
        .unionByName(missing(clean_moves, "clean_inv_movements", "sku", prod))
        .unionByName(missing(clean_moves, "clean_inv_movements", "warehouse_id", store))
        .unionByName(missing(clean_counts, "clean_inventory_snapshot", "sku", prod))
        .unionByName(missing(clean_counts, "clean_inventory_snapshot", "warehouse_id", store))
    )


def sales_without_movement(clean_sales: DataFrame, clean_moves: DataFrame) -> DataFrame:
    """Sales no ``sale_out`` or ``receipt`` refers to, with the earliest
    drop each appears in."""
    refs = clean_moves.where(F.col("movement_type").isin("sale_out", "receipt")).select(
        F.col("reference_id").alias("transaction_id")
    ).where(F.col("transaction_id").isNotNull()).distinct()
    sales = clean_sales.groupBy("transaction_id").agg(F.min("drop_date").alias("drop_date"))
    return sales.join(refs, "transaction_id", "left_anti")


def extract_audit(
    sales_raw: DataFrame,
    moves_raw: DataFrame,
    cost_raw: DataFrame,
    clean_sales: DataFrame,
    clean_moves: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Pass/fail table of consistency checks per sales drop."""
    drops = sales_raw.select("drop_date").distinct()
    eff = cost_file_in_effect(drops, cost_raw)
    orphan = orphan_skus(sales_raw, cost_raw).select("drop_date", F.col("affected_rows").alias("n"))
    warehouses = stores.where("is_warehouse").select(F.col("store_id").alias("warehouse_id")).distinct()
    unknown_wh = (
        clean_moves.select("drop_date", "warehouse_id").distinct()
        .join(F.broadcast(warehouses), "warehouse_id", "left_anti")
        .groupBy("drop_date").agg(F.count(F.lit(1)).alias("n"))
    )
    cost = cost_raw.select("snapshot_date", read_decimal("unit_cost", 10, 4).alias("c"), normalise_sku("sku").alias("sku"))
    bad_cost = cost.groupBy("snapshot_date").agg(F.count_if(F.col("c").isNull() | (F.col("c") <= 0)).alias("n"))
    repeated = (
        cost.where(F.col("sku").isNotNull()).groupBy("snapshot_date", "sku").agg(F.count(F.lit(1)).alias("k"))
        .where("k > 1").groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"))
    )
    signs = sign_violations(clean_moves).groupBy("drop_date").agg(F.count(F.lit(1)).alias("n"))
    unmoved = sales_without_movement(clean_sales, clean_moves).groupBy("drop_date").agg(F.count(F.lit(1)).alias("n"))

    def per_drop(name: str, counts: DataFrame) -> DataFrame:
        return drops.join(counts, "drop_date", "left").select(
            "drop_date", F.lit(name).alias("check_name"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failures")
        )

    def per_cost_file(name: str, counts: DataFrame) -> DataFrame:
        return per_drop(name, eff.join(counts, "snapshot_date", "left").select("drop_date", "n"))

    checks = (
        per_drop("uncosted_skus", orphan)
        .unionByName(per_drop("known_warehouses", unknown_wh))
        .unionByName(per_cost_file("positive_costs", bad_cost))
        .unionByName(per_cost_file("unique_cost_skus", repeated))
        .unionByName(per_drop("movement_signs", signs))
        .unionByName(per_drop("sales_have_movements", unmoved))
    )
    limit = F.when(F.col("check_name") == "sales_have_movements", F.lit(SALES_WITHOUT_MOVEMENT_TOLERANCE)).otherwise(F.lit(0))
    return checks.withColumn("passed", F.col("failures") <= limit)


def change_manifest(notices: DataFrame, clean_costs: DataFrame) -> DataFrame:
    """Does each announced cost change show between the snapshot before
    its effective date and the snapshot dated on it?"""
    snaps = clean_costs.select("snapshot_date").distinct()
    prev = (
        notices.select("notice_id", "effective_date")
        .join(F.broadcast(snaps), F.col("snapshot_date") < F.col("effective_date"), "left")
        .groupBy("notice_id").agg(F.max("snapshot_date").alias("__before_date"))
    )
    side = clean_costs.select("snapshot_date", "sku", "unit_cost", "supplier_id", "uom")
    before = side.select(
        F.col("snapshot_date").alias("__before_date"), "sku",
        *[F.col(c).alias(f"b_{c}") for c in ("unit_cost", "supplier_id", "uom")], F.lit(True).alias("b_exists"),
    )
    after = side.select(
        F.col("snapshot_date").alias("effective_date"), "sku",
        *[F.col(c).alias(f"a_{c}") for c in ("unit_cost", "supplier_id", "uom")], F.lit(True).alias("a_exists"),
    )
    j = notices.join(prev, "notice_id", "left").join(before, ["__before_date", "sku"], "left").join(after, ["effective_date", "sku"], "left")

    def eq(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) == F.col(b), F.lit(False))

    cost_ok = eq("old_cost", "b_unit_cost") & eq("new_cost", "a_unit_cost")
    supp_ok = eq("old_supplier", "b_supplier_id") & eq("new_supplier", "a_supplier_id")
    uom_ok = eq("old_uom", "b_uom") & eq("new_uom", "a_uom")
    b_exists = F.coalesce(F.col("b_exists"), F.lit(False))
    a_exists = F.coalesce(F.col("a_exists"), F.lit(False))
    t = F.col("change_type")
    holds = (
        F.when(t == "unit_cost", cost_ok)
        .when(t == "supplier", supp_ok)
        .when(t == "both", cost_ok & supp_ok)
        .when(t == "uom", uom_ok)
        .when(t == "discontinued", b_exists & ~a_exists)
        .when(t == "new", ~b_exists & eq("new_cost", "a_unit_cost"))
        .otherwise(F.lit(False))
    )
    return j.select("notice_id", "sku", "change_type", holds.alias("holds"))


def variance_alert(recon: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """One warning when any position is flagged: the count and the first
    flagged positions by day, SKU and warehouse.  No rows otherwise."""
    flagged = recon.where("alert_flag").withColumn("__all", F.lit(1))
    count = flagged.groupBy("__all").agg(F.count(F.lit(1)).alias("affected_rows"))
    item = F.struct(
        F.date_format("reconciliation_date", "yyyy-MM-dd").alias("reconciliation_date"),
        "sku", "warehouse_id", "derived_qty", "reported_qty", "abs_variance", "pct_variance",
    )
    sample = smallest_k(
        flagged, ["__all"], [F.col("reconciliation_date"), F.col("sku"), F.col("warehouse_id")], item, sample_size
    )
    return count.join(sample, "__all").select(
        F.lit("WARNING").alias("alert_severity"),
        F.lit("stock_reconciliation_variance").alias("alert_type"),
        F.lit("mart.stock_reconciliation").alias("affected_table"),
        F.col("affected_rows").cast("long").alias("affected_rows"),
        F.to_json(F.struct(F.col("sample").alias("sample_alerts"))).alias("sample_values"),
    )


ALERT_COLUMNS = [
    "run_date", "alert_severity", "alert_type", "affected_table", "affected_rows", "sample_values", "detected_at",
    "description", "resolved_at",
]
ALERT_KEY = ["run_date", "alert_type", "affected_table"]


def as_alerts(alerts: DataFrame, run_date: Column, detected_at: Column, description: Column) -> DataFrame:
    """Shape check output into alert-log rows (unresolved)."""
    return alerts.select(
        run_date.alias("run_date"), "alert_severity", "alert_type", "affected_table", "affected_rows", "sample_values",
        detected_at.alias("detected_at"), description.alias("description"), F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
    )


def append_alerts(log: DataFrame | None, new: DataFrame) -> DataFrame:
    """Alerts to append: one per run, type and table; a replayed run adds
    no second alert for the same key."""
    new = new.dropDuplicates(ALERT_KEY)
    if log is None:
        return new
    return new.join(log.select(*ALERT_KEY), ALERT_KEY, "left_anti")


def run_log_rows(gate: DataFrame, step: str, counts: DataFrame, started: dt.datetime, finished: dt.datetime) -> DataFrame:
    """Log rows of one load step, one per drop of the gate.

    ``counts`` holds rows_in, rows_out and rows_changed per drop.  The gate
    itself fails where it did not pass; the drop's other steps are then
    skipped, as is a step without rows to read.
    """
    begin, end = (F.lit(t).cast("timestamp_ntz") for t in (started, finished))
    if step == "gate":
        status = F.when(F.col("passed"), "SUCCESS").otherwise("FAILED")
    else:
        status = F.when(F.col("passed") & F.col("rows_in").isNotNull(), "SUCCESS").otherwise("SKIPPED")
    ran = F.col("status") != "SKIPPED"
    seconds = F.lit((finished - started).total_seconds()).cast("decimal(10,2)")
    rows = [F.when(ran, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in ("rows_in", "rows_out", "rows_changed")]
    return gate.select("drop_date", "passed").join(counts, "drop_date", "left").withColumn("status", status).select(
        "drop_date", F.lit(step).alias("step"), "status", *rows, begin.alias("started_at"), F.when(ran, end).otherwise(begin).alias("finished_at"),
        F.when(ran, seconds).otherwise(0).cast("decimal(10,2)").alias("duration_seconds"),
        F.when(F.col("status") == "FAILED", "an extract of this drop is empty").alias("error_message"),
    )
