"""The whole warehouse as one lazy, set-based build over all drops.

:class:`Warehouse` derives every table from the raw extracts without
writing anything: dimensions, the versioned cost dimension and its change
log, the three facts with their rejects, the margin and reconciliation
marts, the reconciliation scope and the alerts.  Each property is a lazy
DataFrame, built once per instance.  Loading every drop in one pass gives
the same tables as the drop-by-drop nightly job (see ``facts`` and
``scd2`` for why), so this is both the backfill path and the reference
the incremental paths are tested against.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.operators import cleaning, dimensions, facts, inventory, margin, quality, scd2
from stockbook.operators.dimensions import CALENDAR_END, CALENDAR_START
from stockbook.sources.extracts import read_extract


class Warehouse:
    """Tables of the warehouse, derived from raw extract DataFrames."""

    def __init__(
        self,
        sales_raw: DataFrame,
        moves_raw: DataFrame,
        cost_raw: DataFrame,
        catalog: DataFrame,
        stores_raw: DataFrame,
        counts_raw: DataFrame,
        notices: DataFrame | None = None,
        calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
        config: scd2.SCD2Config = scd2.SCD2Config(),
        lookback_days: int = inventory.LOOKBACK_DAYS,
        persist_small: bool = True,
        persist_facts: bool = True,
    ) -> None:
        self.spark: SparkSession = sales_raw.sparkSession
        self.sales_raw = sales_raw
        self.moves_raw = moves_raw
        self.cost_raw = cost_raw
        self.catalog = catalog
        self.stores_raw = stores_raw
        self.counts_raw = counts_raw
        self.notices = notices
        self.calendar = calendar
        self.config = config
        self.lookback_days = lookback_days
        self.persist_small = persist_small
        self.persist_facts = persist_facts

    def _small(self, df: DataFrame) -> DataFrame:
        """Keep a table sized by the catalog (SKUs, stores, snapshots), not
        by sales volume, in executor storage: many plans read it."""
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist_small else df

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kwargs) -> "Warehouse":
        """Read the raw extract tables of ``data_dir`` (Parquet, one per table)."""
        def r(name: str) -> DataFrame:
            return read_extract(spark, data_dir, name)

        return cls(
            r("sale_extract"), r("stock_moves"), r("cost_extract"), r("product_catalog"), r("store_master"),
            r("stock_counts"), r("cost_notices"), **kwargs,
        )

    def _large(self, df: DataFrame) -> DataFrame:
        """Keep a fact-sized intermediate that several marts read; spills to
        disk and is recomputed from its lineage if an executor is lost."""
        return df.persist(StorageLevel.MEMORY_AND_DISK) if self.persist_facts else df

    # -- cleaning -----------------------------------------------------------
    @cached_property
    def clean_sales(self) -> DataFrame:
        return cleaning.clean_transactions(self.sales_raw)

    @cached_property
    def clean_moves(self) -> DataFrame:
        return cleaning.clean_inv_movements(self.moves_raw)

    @cached_property
    def clean_costs(self) -> DataFrame:
        return self._small(cleaning.clean_cost_master(self.cost_raw))

    @cached_property
    def clean_counts(self) -> DataFrame:
        return cleaning.clean_inventory_snapshot(self.counts_raw)

    # -- dimensions ---------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return self._small(dimensions.dim_product(self.catalog))

    @cached_property
    def stores(self) -> DataFrame:
        return self._small(dimensions.dim_store(self.stores_raw))

    @cached_property
    def dates(self) -> DataFrame:
        return dimensions.dim_date(self.spark, *self.calendar)

    @cached_property
    def history(self) -> scd2.VersionedHistory:
        return scd2.build_history(
            self.clean_costs, self.cost_raw.select("snapshot_date"), self.config, persist=self.persist_small
        )

    @property
    def cost_dimension(self) -> DataFrame:
        return self.history.dimension

    # -- gate -----------------------------------------------------------------
    @cached_property
    def gate(self) -> DataFrame:
        return self._small(quality.row_count_gate(self.sales_raw, self.moves_raw, self.cost_raw))

    def _passing(self, raw: DataFrame) -> DataFrame:
        ok = self.gate.where("passed").select("drop_date")
        return raw.join(F.broadcast(ok), "drop_date", "left_semi")

    def _with_stopped(self, load: facts.LoadResult, raw: DataFrame, id_column: str) -> facts.LoadResult:
        """Add the rows of drops that the gate stopped to a load's rejects, so that no raw row is lost."""
        stopped = self.gate.where("not passed").select("drop_date")
        rows = raw.join(F.broadcast(stopped), "drop_date", "left_semi")
        return facts.LoadResult(
            load.loaded, load.rejects.unionByName(rows.select("drop_date", "line_no", id_column, F.lit("drop_stopped").alias("reason")))
        )

    # -- facts ----------------------------------------------------------------
    @cached_property
    def sales_load(self) -> facts.LoadResult:
        load = facts.load_sales(
            self._passing(self.sales_raw), self.products, self.stores, self.history.versions,
            calendar=self.calendar, keep=self._large, keep_repeated=self._small,
        )
        return self._with_stopped(load, self.sales_raw, "transaction_id")

    @property
    def fact_sales(self) -> DataFrame:
        return self.sales_load.loaded

    @cached_property
    def movement_load(self) -> facts.LoadResult:
        load = facts.load_movements(
            self._passing(self.moves_raw), self.products, self.stores, calendar=self.calendar, keep=self._large, keep_repeated=self._small,
        )
        return self._with_stopped(load, self.moves_raw, "movement_id")

    @property
    def ledger(self) -> DataFrame:
        return self.movement_load.loaded

    @cached_property
    def fact_counts(self) -> DataFrame:
        return self._large(facts.load_counts(self.counts_raw, self.products, self.stores, self.calendar))

    # -- marts ----------------------------------------------------------------
    @cached_property
    def margin_mart(self) -> DataFrame:
        return margin.daily_margin_summary(self.fact_sales, self.stores, self.products, self.cost_dimension)

    @cached_property
    def scope_events(self) -> DataFrame:
        return self._large(inventory.scope_events(self.ledger, self.lookback_days))

    @cached_property
    def scope(self) -> DataFrame:
        return inventory.reconciliation_scope(self.scope_events)

    @cached_property
    def bounds_frame(self) -> DataFrame:
        return inventory.reconciliation_bounds(self.ledger, self.fact_counts)

    @cached_property
    def bounds(self) -> tuple[dt.date | None, dt.date | None]:
        """(start, end) over loaded movements and counts; two scalars."""
        row = self.bounds_frame.first()
        return (row.start_date, row.end_date) if row else (None, None)

    def effective_scope(self, start: dt.date | None = None) -> DataFrame:
        start = start or self.bounds[0]
        return inventory.effective_scope(self.scope, self.ledger, start)

    def dense_balance(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        b_start, b_end = self.bounds
        start, end = start or b_start, end or b_end
        if start is None or end is None:
            return self._empty_dense()
        return inventory.dense_stock_balance(self.ledger, self.effective_scope(start), start, end)

    def _empty_dense(self) -> DataFrame:
        return self.spark.createDataFrame([], "balance_date date, sku string, warehouse_id string, derived_qty bigint")

    def latest_snapshot(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        b_start, b_end = self.bounds
        return inventory.latest_snapshot(self.fact_counts, start or b_start, end or b_end)

    def reconciliation(
        self,
        start: dt.date | None = None,
        end: dt.date | None = None,
        abs_threshold: float = inventory.ABS_THRESHOLD,
        pct_threshold: float = inventory.PCT_THRESHOLD,
    ) -> DataFrame:
        """The stock reconciliation mart; empty when there are no dates."""
        b_start, b_end = self.bounds
        start, end = start or b_start, end or b_end
        if start is None or end is None:
            return self.spark.createDataFrame(
                [],
                "reconciliation_date date, sku string, warehouse_id string, derived_qty bigint, reported_qty int, "
                "snapshot_source string, abs_variance bigint, pct_variance double, alert_flag boolean, alert_reason string",
            )
        return inventory.stock_reconciliation(
            self.ledger, self.effective_scope(start), self.fact_counts, start, end, abs_threshold, pct_threshold
        )

    # -- alerts -------------------------------------------------------------
    def alert_log(self, detected_at: dt.datetime | None = None) -> DataFrame:
        """Alerts of every run: orphan SKUs per drop and the variance alert
        of the last drop.  ``detected_at`` defaults to each run's date."""
        orphan = quality.orphan_skus(self.sales_raw, self.cost_raw)

        def stamp(run):
            return F.lit(detected_at).cast("timestamp_ntz") if detected_at else F.to_timestamp_ntz(run.cast("string"))

        a = quality.as_alerts(
            orphan, F.col("drop_date"), stamp(F.col("drop_date")),
            F.concat(F.col("affected_rows").cast("string"), F.lit(" sold SKUs have no cost in the cost file in effect")),
        )
        last_drop = self.gate.agg(F.max("drop_date").alias("__last"))
        variance = quality.variance_alert(self.reconciliation()).crossJoin(F.broadcast(last_drop))
        b = quality.as_alerts(
            variance, F.col("__last"), stamp(F.col("__last")),
            F.concat(F.col("affected_rows").cast("string"), F.lit(" stock positions exceed variance thresholds")),
        )
        return quality.append_alerts(None, a.unionByName(b))
