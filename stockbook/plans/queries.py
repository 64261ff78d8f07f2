"""Named queries over a folder of raw extract tables.

Each function takes a SparkSession and the folder holding the raw extract
tables (``sale_extract``, ``stock_moves``, ``cost_extract``,
``product_catalog``, ``store_master``, ``stock_counts``, ``cost_notices``)
and returns a lazy DataFrame with the query's columns.  They are thin
projections over :class:`~stockbook.plans.warehouse.Warehouse`, so each
one runs over the whole tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.functions import normalise_sku as normalise_sku_col
from stockbook.functions import parse_mixed_dates as parse_mixed_dates_col
from stockbook.operators import analysis, cleaning, facts, fifo, forecast, inventory, keys, quality, restatement, scd2, valuation, variance_causes
from stockbook.operators.joins import join_dimension
from stockbook.operators.quality import run_log_rows
from stockbook.plans.warehouse import Warehouse
from stockbook.sources import landing
from stockbook.sources.extracts import BATCH_COLUMN, read_extract
from stockbook.sources.staging import Staging, scratch_folder

RECONCILE_WINDOW = (dt.date(2026, 4, 28), dt.date(2026, 4, 30))
STOCK_ON_HAND_DATE = dt.date(2026, 4, 30)


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


def _read_once(spark: SparkSession, data_dir: str) -> Warehouse:
    """For queries that read each fact once or twice: nothing fact-sized is kept, so only the columns they use are read."""
    return Warehouse.from_dir(spark, data_dir, persist_facts=False)


# -- staging and cleaning -----------------------------------------------------


def staged_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every extract in new staging tables and count their rows per batch (drop or snapshot)."""
    out, staging = None, Staging(spark, scratch_folder(spark))
    for name in ("sale_extract", "stock_moves", "cost_extract", "stock_counts", "product_catalog", "store_master"):
        batch_col = BATCH_COLUMN.get(name)
        staging.land(name, read_extract(spark, data_dir, name), dt.datetime.now(), batch_col)
        staged = staging.read(name, batch_col)
        batch = F.date_format(batch_col, "yyyy-MM-dd") if batch_col else F.lit(None).cast("string")
        counts = staged.groupBy(batch.alias("batch")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "batch", "rows"
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def mixed_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale date text and the date it reads as."""
    raw = read_extract(spark, data_dir, "sale_extract").select(F.col("transaction_date").alias("raw")).where("raw is not null").distinct()
    return raw.select("raw", parse_mixed_dates_col("raw").alias("parsed"))


def sku_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale SKU text and its normalised spelling."""
    raw = read_extract(spark, data_dir, "sale_extract").select(F.col("sku").alias("raw")).where("raw is not null").distinct()
    return raw.select("raw", normalise_sku_col("raw").alias("normalised"))


def sale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop and transaction id: the kept line and the number of copies."""
    raw = read_extract(spark, data_dir, "sale_extract")
    return cleaning.dedup_summary(raw, ["drop_date", "transaction_id"], "line_no")


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).clean_sales


def cleaned_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).clean_moves


def cleaned_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).clean_costs


def cleaned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).clean_counts


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return cleaning.cleaning_report(w.sales_raw, w.moves_raw, w.cost_raw, w.counts_raw)


# -- dimensions -----------------------------------------------------------------


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).products


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).stores


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable integer keys for products and stores."""
    w = _wh(spark, data_dir)
    p = keys.assign_surrogate_keys(w.products, "sku", None, "surrogate_key").select(
        F.lit("product").alias("kind"), F.col("sku").alias("natural_key"), "surrogate_key"
    )
    s = keys.assign_surrogate_keys(w.stores, "store_id", None, "surrogate_key").select(
        F.lit("store").alias("kind"), F.col("store_id").alias("natural_key"), "surrogate_key"
    )
    return p.unionByName(s)


# -- versioned cost dimension ----------------------------------------------------


def cost_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).cost_dimension


def cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).history.changes


def cost_effective_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return scd2.effective_dates(w.cost_raw.select("snapshot_date"), w.clean_costs)


def cost_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).history.counts


def cost_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).history.log.drop("logged_at")


def current_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.current_rows(_wh(spark, data_dir).cost_dimension).drop("effective_to", "is_current")


def cost_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.invariant_violations(_wh(spark, data_dir).cost_dimension)


# -- facts ------------------------------------------------------------------------------


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    from stockbook.operators.facts import SALE_COLUMNS

    return _read_once(spark, data_dir).fact_sales.select(*SALE_COLUMNS)


def sale_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).sales_load.rejects


def sale_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_once(spark, data_dir).fact_sales.select(
        "transaction_id", "sku", "sale_date", "cost_key", "unit_cost", "line_cost", "is_orphan_cost"
    )


def movement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_once(spark, data_dir).ledger


def movement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).movement_load.rejects


def count_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fact_counts


# -- margin -------------------------------------------------------------------------------


def margin_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_once(spark, data_dir).margin_mart


# -- stock ----------------------------------------------------------------------------------


def net_movement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.daily_net_movement(_read_once(spark, data_dir).ledger)


def balance_after_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.running_balance(inventory.daily_net_movement(_read_once(spark, data_dir).ledger))


def on_hand(spark: SparkSession, data_dir: str, as_of: dt.date = STOCK_ON_HAND_DATE) -> DataFrame:
    return inventory.stock_on_hand(_read_once(spark, data_dir).ledger, as_of)


def cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock left per SKU and warehouse at the latest movement day,
    from the derived stock and the average daily sales of the last 28 days."""
    return inventory.stock_cover(_read_once(spark, data_dir).ledger)


def scope_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).scope


def scope_retirement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.scope_retirements(_wh(spark, data_dir).scope_events)


def ledger_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).bounds_frame


def pairs_to_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).effective_scope()


def dense_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dense_balance()


def latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).latest_snapshot()


def reconciliation_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).reconciliation()


def reconcile_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison step alone over the last three count days."""
    w = _wh(spark, data_dir)
    start, end = RECONCILE_WINDOW
    derived = w.dense_balance(start, end).withColumnRenamed("balance_date", "reconciliation_date")
    reported = w.latest_snapshot(start, end).withColumnRenamed("snapshot_date", "reconciliation_date").drop("snapshot_source")
    return inventory.reconcile_stock(derived, reported)


# -- quality --------------------------------------------------------------------------------


def drop_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).gate


def uncosted_sku_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.orphan_skus(w.sales_raw, w.cost_raw)


def wrong_sign_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sign_violations(_wh(spark, data_dir).clean_moves)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.check_constraints(w.clean_sales, w.clean_moves, w.stores)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.unique_keys(w.sales_raw, w.moves_raw, w.cost_raw)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.foreign_keys(w.clean_sales, w.clean_moves, w.clean_counts, w.products, w.stores)


def unmoved_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.sales_without_movement(w.clean_sales, w.clean_moves)


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.extract_audit(w.sales_raw, w.moves_raw, w.cost_raw, w.clean_sales, w.clean_moves, w.stores)


def announced_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return quality.change_manifest(w.notices, w.clean_costs)


def stock_variance_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.variance_alert(_wh(spark, data_dir).reconciliation())


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).alert_log()


# -- the nightly load, all drops -------------------------------------------------------------


def nightly_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop: rows read, loaded, orphaned and rejected by the nightly
    load, and whether a cost snapshot was merged that day."""
    w = _wh(spark, data_dir)
    drops = w.gate.select("drop_date")

    def per_drop(df: DataFrame, name: str, cond=None) -> DataFrame:
        rows = df if cond is None else df.where(cond)
        return rows.groupBy("drop_date").agg(F.count(F.lit(1)).alias(name))

    snaps = w.cost_raw.select(F.col("snapshot_date").alias("drop_date")).distinct().withColumn("cost_merged", F.lit(True))
    out = (
        drops.join(per_drop(w.sales_raw, "sales_read"), "drop_date", "left")
        .join(per_drop(w.fact_sales, "sales_inserted"), "drop_date", "left")
        .join(per_drop(w.fact_sales, "orphans_inserted", F.col("is_orphan_cost")), "drop_date", "left")
        .join(per_drop(w.sales_load.rejects, "sales_rejected"), "drop_date", "left")
        .join(per_drop(w.moves_raw, "movements_read"), "drop_date", "left")
        .join(per_drop(w.ledger, "movements_inserted"), "drop_date", "left")
        .join(per_drop(w.movement_load.rejects, "movements_rejected"), "drop_date", "left")
        .join(F.broadcast(snaps), "drop_date", "left")
    )
    counts = ["sales_read", "sales_inserted", "orphans_inserted", "sales_rejected", "movements_read", "movements_inserted", "movements_rejected"]
    return out.select(
        "drop_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("cost_merged"), F.lit(False)).alias("cost_merged"),
    )


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop and step of the load: its status, rows in, out and changed,
    and when it ran.  All drops are loaded in one run, so the times of a step
    are those of that run; a skipped step ends as it starts."""
    w = _wh(spark, data_dir)

    def per_drop(df: DataFrame, name: str, day: str = "drop_date") -> DataFrame:
        return df.groupBy(F.col(day).alias("drop_date")).agg(F.count(F.lit(1)).alias(name))

    def gate_step() -> DataFrame:
        rows = F.col("sales_rows") + F.col("movement_rows") + F.col("cost_rows")
        return w.gate.select("drop_date", rows.alias("rows_in"), F.when(F.col("passed"), rows).otherwise(0).alias("rows_out"), F.lit(0).alias("rows_changed"))

    def cost_step() -> DataFrame:
        logged = w.history.counts.select(F.col("snapshot_date").alias("drop_date"), F.col("audit_logged").alias("rows_changed"))
        raw, clean = per_drop(w.cost_raw, "rows_in", "snapshot_date"), per_drop(w.clean_costs, "rows_out", "snapshot_date")
        return raw.join(clean, "drop_date", "left").join(logged, "drop_date", "left")

    def load_step(raw: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
        return per_drop(raw, "rows_in").join(per_drop(clean, "rows_out"), "drop_date", "left").join(per_drop(fact, "rows_changed"), "drop_date", "left")

    steps = {
        "gate": gate_step,
        "cost_merge": cost_step,
        "sales_load": lambda: load_step(w.sales_raw, w.clean_sales, w.fact_sales),
        "movement_load": lambda: load_step(w.moves_raw, w.clean_moves, w.ledger),
    }
    log = None
    for name, step in steps.items():
        started = dt.datetime.now()
        counts = step().persist()
        counts.count()
        rows = run_log_rows(w.gate, name, counts, started, dt.datetime.now())
        log = rows if log is None else log.unionByName(rows)
    return log


# -- analyses over the loaded tables ----------------------------------------------------------


def out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analysis.stockout_periods(w.ledger, w.bounds[1])


def sales_against_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _read_once(spark, data_dir)
    return analysis.sales_stock_differences(w.fact_sales, w.ledger)


def margin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analysis.margin_bridge(w.fact_sales, w.products)


def margin_with_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return analysis.margin_with_estimated_costs(w.margin_mart, w.fact_sales, w.products, w.cost_dimension)


def value_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    start, end = w.bounds
    return valuation.stock_valuation(w.ledger, w.history.versions, w.latest_snapshot(), w.products, start, end)


def fifo_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wh(spark, data_dir)
    return fifo.fifo_cost_of_sales(w.ledger, w.products, w.cost_dimension)


def causes_of_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock differences, with what rejected movements and unbooked sales explain of each."""
    w = _wh(spark, data_dir)
    rejected = variance_causes.rejected_units(w.moves_raw, w.ledger)
    unbooked = variance_causes.unbooked_units(w.fact_sales, w.moves_raw, w.stores_raw)
    return variance_causes.variance_causes(w.reconciliation(), rejected, unbooked)


def forecast_of_demand(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 4, 2)) -> DataFrame:
    return forecast.demand_forecast(_wh(spark, data_dir).fact_sales, cutoff)


# -- data that arrives late -------------------------------------------------------------------


def missed_drop(spark: SparkSession, data_dir: str, missed: dt.date = dt.date(2026, 3, 10)) -> DataFrame:
    """Load one drop after all others, and report how it restates each day it adds to."""
    full = _wh(spark, data_dir)
    late = F.col("drop_date") == F.lit(missed)
    others = Warehouse(
        full.sales_raw.where(~late), full.moves_raw.where(~late), full.cost_raw, full.catalog, full.stores_raw, full.counts_raw, persist_facts=False
    )
    passed, others_passed = (F.broadcast(w.gate.where("passed").select("drop_date")) for w in (full, others))
    costs, dimensions = others.cost_dimension, (others.products, others.stores)

    def load(raw: DataFrame, loader: Callable[..., facts.LoadResult], id_column: str, *known: DataFrame) -> facts.LoadResult:
        """Load the late drop; of the others, only rows with one of its ids decide which of them are loaded already.

        Both are one drop's size and are stored, so that the report does not plan the load again.
        """
        rows = raw.where(late).join(passed, "drop_date", "left_semi")
        same = join_dimension(raw.where(~late).join(others_passed, "drop_date", "left_semi"), rows.select(id_column).distinct(), id_column, "left_semi")
        loaded = loader(same, *dimensions, *known, keep_repeated=lambda df: df.persist()).loaded.select(id_column).checkpoint()
        return loader(rows, *dimensions, *known, loaded_ids=loaded, keep=lambda df: df.checkpoint(), keep_repeated=lambda df: df.persist())

    added = load(full.sales_raw, facts.load_sales, "transaction_id", costs)
    added_moves = load(full.moves_raw, facts.load_movements, "movement_id")
    return restatement.backfill_effects(
        others.fact_sales.select(*facts.SALE_COLUMNS), added.loaded.select(*facts.SALE_COLUMNS), added_moves.loaded, others.stores, others.products, costs
    )


def late_snapshot(spark: SparkSession, data_dir: str, late: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Merge one cost snapshot after all others, and report the costs that it corrects."""
    w = _read_once(spark, data_dir)
    others = F.col("snapshot_date") != F.lit(late)
    before = scd2.build_history(w.clean_costs.where(others), w.cost_raw.select("snapshot_date").where(others), persist=True)
    return restatement.cost_restatement(before.versions, w.history.versions, w.fact_sales)


def corrections_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections among the sales sent more than once; a sale sent once is loaded as it was sent."""
    w = _read_once(spark, data_dir)
    _, again = cleaning.once_and_again(w.sales_raw, "transaction_id")
    return restatement.ignored_corrections(w.fact_sales, again)


def values_of_wrong_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value that doesn't fit the type of its column."""
    out = None
    for name in landing.READERS:
        errors = landing.type_errors(landing.land_typed(read_extract(spark, data_dir, name), name), name, BATCH_COLUMN.get(name))
        out = errors if out is None else out.unionByName(errors)
    return out


# -- the same answers in plain SQL (DuckDB dialect), over views named like the tables ---------

STAGED_ROW_COUNTS_SQL = """
SELECT 'sale_extract' AS table_name, strftime(drop_date, '%Y-%m-%d') AS batch, count(*) AS rows FROM sale_extract GROUP BY 2
UNION ALL SELECT 'stock_moves', strftime(drop_date, '%Y-%m-%d'), count(*) FROM stock_moves GROUP BY 2
UNION ALL SELECT 'cost_extract', strftime(snapshot_date, '%Y-%m-%d'), count(*) FROM cost_extract GROUP BY 2
UNION ALL SELECT 'stock_counts', NULL, count(*) FROM stock_counts
UNION ALL SELECT 'product_catalog', NULL, count(*) FROM product_catalog
UNION ALL SELECT 'store_master', NULL, count(*) FROM store_master
"""

SALE_COPIES_SQL = """
SELECT drop_date, transaction_id, min(line_no) AS kept_line_no, count(*) AS copies
FROM sale_extract GROUP BY drop_date, transaction_id
"""

MIXED_DATE_READINGS_SQL = """
SELECT raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try(make_date(CAST(split_part(raw, '-', 1) AS INT), CAST(split_part(raw, '-', 2) AS INT), CAST(split_part(raw, '-', 3) AS INT)))
            WHEN regexp_full_match(raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try(make_date(CAST(split_part(raw, '/', 3) AS INT), CAST(split_part(raw, '/', 2) AS INT), CAST(split_part(raw, '/', 1) AS INT)))
       END AS parsed
FROM (SELECT DISTINCT transaction_date AS raw FROM sale_extract WHERE transaction_date IS NOT NULL)
"""

SKU_SPELLINGS_SQL = """
SELECT raw,
       upper(regexp_replace(regexp_replace(raw,
             '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ''),
             '[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '')) AS normalised
FROM (SELECT DISTINCT sku AS raw FROM sale_extract WHERE sku IS NOT NULL)
"""

REPEATED_KEYS_SQL = """
SELECT 'sale_extract' AS table_name, CAST(NULL AS VARCHAR) AS scope, transaction_id AS key_value, count(*) AS copies
FROM sale_extract WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'stock_moves', NULL, movement_id, count(*) FROM stock_moves WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING count(*) > 1
UNION ALL
SELECT 'cost_extract', strftime(snapshot_date, '%Y-%m-%d'), k, count(*)
FROM (SELECT snapshot_date,
             upper(regexp_replace(regexp_replace(sku, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ''),
                   '[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '')) AS k
      FROM cost_extract)
WHERE k IS NOT NULL GROUP BY snapshot_date, k HAVING count(*) > 1
"""

DROP_GATE_SQL = """
WITH drops AS (SELECT drop_date FROM sale_extract UNION SELECT drop_date FROM stock_moves),
     s AS (SELECT drop_date, count(*) AS n FROM sale_extract GROUP BY 1),
     m AS (SELECT drop_date, count(*) AS n FROM stock_moves GROUP BY 1),
     c AS (SELECT snapshot_date, count(*) AS n FROM cost_extract GROUP BY 1),
     eff AS (SELECT d.drop_date, max(c.snapshot_date) AS snapshot_date FROM drops d LEFT JOIN c ON c.snapshot_date <= d.drop_date GROUP BY 1)
SELECT d.drop_date, coalesce(s.n, 0) AS sales_rows, coalesce(m.n, 0) AS movement_rows, coalesce(c.n, 0) AS cost_rows,
       coalesce(s.n, 0) > 0 AND coalesce(m.n, 0) > 0 AND coalesce(c.n, 0) > 0 AS passed
FROM drops d LEFT JOIN s USING (drop_date) LEFT JOIN m USING (drop_date)
     LEFT JOIN eff USING (drop_date) LEFT JOIN c ON c.snapshot_date = eff.snapshot_date
"""
