"""Stock from the movement ledger, reconciliation scope and reconciliation.

Plans are shaped for a large ledger: movements are aggregated per
(SKU, warehouse, day) before anything is shuffled, so a hot SKU with a
third of the rows costs one partial aggregate per task rather than one
huge group.  The dense day-by-day grid is produced by exploding each
balance over the days until the pair's next movement, after a window
partitioned by pair; reported stock is attached per pair as a small map
keyed by day, so the grid itself is never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockbook.operators.joins import join_dimension
from stockbook.operators.margin import ratio

PAIR = ["sku", "warehouse_id"]

LOOKBACK_DAYS = 90
NOTE_SCOPED = "Automatically scoped from movement activity in the last 90 days"
NOTE_RETIRED = "Automatically removed: no movement activity in the last 90 days"

ABS_THRESHOLD = 5
PCT_THRESHOLD = 0.03


def daily_net_movement(ledger: DataFrame) -> DataFrame:
    """Net quantity and movement count per SKU, warehouse and day."""
    return ledger.groupBy(*PAIR, "movement_date").agg(
        F.sum("quantity").cast("long").alias("net_qty"), F.count(F.lit(1)).alias("movement_count")
    )


def running_balance(daily: DataFrame) -> DataFrame:
    """Balance per pair after each day with movements (cumulative sum)."""
    w = Window.partitionBy(*PAIR).orderBy("movement_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*PAIR, "movement_date", F.sum("net_qty").over(w).cast("long").alias("balance"))


def stock_on_hand(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Stock per pair at ``as_of``, summed straight from the ledger."""
    return (
        ledger.where(F.col("movement_date") <= F.lit(as_of))
        .groupBy(*PAIR)
        .agg(F.sum("quantity").cast("long").alias("qty"))
    )


COVER_WINDOW_DAYS = 28


def stock_cover(ledger: DataFrame, as_of: dt.date | Column | None = None, days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Days of stock left per pair: stock on hand at ``as_of`` over the
    average daily ``sale_out`` units of the ``days`` days ending on it.

    ``as_of`` defaults to the latest movement date in the ledger (a scalar
    subquery).  Stock and sales come from one conditional aggregate over
    the ledger, so a pair with many movements is combined map-side before
    the shuffle.  Cover is NULL when nothing sold in the window; pairs that
    never moved by ``as_of`` are absent.
    """
    if as_of is None:
        as_of = ledger.agg(F.max("movement_date")).scalar()
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    upto = ledger.where(F.col("movement_date") <= day)
    in_window = (F.col("movement_date") > F.date_sub(day, days)) & (F.col("movement_type") == "sale_out")
    agg = upto.groupBy(*PAIR).agg(
        F.sum("quantity").cast("long").alias("on_hand"),
        F.coalesce(F.sum(F.when(in_window, -F.col("quantity"))), F.lit(0)).cast("long").alias("units_out"),
    )
    dec = "decimal(18,0)"
    units, stock = F.col("units_out").cast(dec), F.col("on_hand").cast(dec)
    return agg.select(
        *PAIR,
        day.alias("as_of"),
        "on_hand",
        "units_out",
        ratio(units, F.lit(days).cast(dec)).alias("avg_daily_out"),
        ratio(stock * F.lit(days).cast(dec), units, 1).alias("cover_days"),
    )


# ---------------------------------------------------------------------------
# Reconciliation scope
# ---------------------------------------------------------------------------


def _as_of_by_drop(ledger: DataFrame) -> DataFrame:
    """``as_of`` after each drop: the latest movement date loaded so far.
    One row per drop, so the ordered window is small."""
    per_drop = ledger.groupBy("drop_date").agg(F.max("movement_date").alias("__drop_max"))
    w = Window.orderBy("drop_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_drop.select("drop_date", F.max("__drop_max").over(w).alias("as_of"))


def _first_drop_beyond(as_of: DataFrame, lookback: int) -> DataFrame:
    """For every threshold day ``x``: the first drop whose ``as_of`` is
    after ``x`` (as_of never decreases).  One row per calendar day in the
    range, built from the per-drop table: sized by the calendar, not data."""
    span = as_of.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"))
    days = span.select(
        F.explode(F.sequence(F.date_sub("lo", lookback + 1), F.col("hi"))).alias("threshold")
    )
    pairs = days.join(F.broadcast(as_of), F.col("as_of") > F.col("threshold"))
    return pairs.groupBy("threshold").agg(F.min("drop_date").alias("beyond_drop"))


def scope_events(ledger: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Per pair and drop that loaded movements of it: the state of the pair
    in the scope refreshes from that drop until its next one.

    Columns: pair, ``drop_date``, ``as_of``, ``last_movement`` (latest
    movement date of the pair loaded so far), ``in_scope`` (moved within the
    look-back at that refresh), ``retire_drop``/``retire_as_of`` (a later
    refresh, before the pair's next movement drop, that retires it) and
    ``retired_here`` (in scope just before this drop and retired by it).
    """
    as_of = _as_of_by_drop(ledger)
    beyond = _first_drop_beyond(as_of, lookback)
    events = ledger.groupBy(*PAIR, "drop_date").agg(F.max("movement_date").alias("__m"))
    w = Window.partitionBy(*PAIR).orderBy("drop_date")
    events = (
        events.withColumn("last_movement", F.max("__m").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_drop", F.lead("drop_date").over(w))
        .join(F.broadcast(as_of), "drop_date")
        .withColumn("in_scope", F.col("last_movement") >= F.date_sub("as_of", lookback))
        .withColumn("threshold", F.date_add("last_movement", lookback))
        .join(F.broadcast(beyond), "threshold", "left")
        .join(
            F.broadcast(as_of.select(F.col("drop_date").alias("beyond_drop"), F.col("as_of").alias("beyond_as_of"))),
            "beyond_drop",
            "left",
        )
    )
    retires_between = (
        F.col("in_scope")
        & F.col("beyond_drop").isNotNull()
        & (F.col("next_drop").isNull() | (F.col("beyond_drop") < F.col("next_drop")))
    )
    stays = F.col("in_scope") & (F.col("beyond_drop").isNull() | (F.col("beyond_drop") >= F.col("next_drop")))
    events = events.withColumn("__stays", stays).withColumn(
        "retired_here", F.coalesce(F.lag("__stays").over(w), F.lit(False)) & ~F.col("in_scope")
    )
    return events.select(
        *PAIR,
        "drop_date",
        "as_of",
        "last_movement",
        "in_scope",
        F.when(retires_between, F.col("beyond_drop")).alias("retire_drop"),
        F.when(retires_between, F.col("beyond_as_of")).alias("retire_as_of"),
        "retired_here",
    )


def scope_retirements(events: DataFrame) -> DataFrame:
    """Each refresh that moved a pair from in scope to retired."""
    between = events.where(F.col("retire_drop").isNotNull()).select(
        *PAIR,
        F.col("retire_drop").alias("run_date"),
        F.col("retire_as_of").alias("removed_at"),
        "last_movement",
    )
    here = events.where("retired_here").select(
        *PAIR, F.col("drop_date").alias("run_date"), F.col("as_of").alias("removed_at"), "last_movement"
    )
    return between.unionByName(here)


def reconciliation_scope(events: DataFrame) -> DataFrame:
    """The scope after the last refresh, one row per pair ever added.

    A pair is added (``added_at`` = as_of) the first time it moved within
    the look-back, keeps ``added_at`` afterwards, is retired (``removed_at``
    = as_of) when idle for longer, and comes back when it moves again.
    """
    per_pair = events.groupBy(*PAIR).agg(
        F.min(F.when(F.col("in_scope"), F.col("as_of"))).alias("added_at"),
        F.max_by(F.struct("in_scope", "retire_drop"), F.col("drop_date")).alias("__last"),
        F.max(F.when(F.col("retire_drop").isNotNull(), F.struct("retire_drop", "retire_as_of"))).alias("__ret1"),
        F.max(F.when(F.col("retired_here"), F.struct(F.col("drop_date").alias("retire_drop"), F.col("as_of").alias("retire_as_of")))).alias("__ret2"),
    ).where(F.col("added_at").isNotNull())
    in_scope = F.col("__last.in_scope") & F.col("__last.retire_drop").isNull()
    last_retire = F.greatest(F.col("__ret1"), F.col("__ret2"))
    return per_pair.select(
        *PAIR,
        in_scope.alias("is_in_scope"),
        "added_at",
        F.when(~in_scope, last_retire.getField("retire_as_of")).alias("removed_at"),
        F.when(in_scope, F.lit(NOTE_SCOPED)).otherwise(F.lit(NOTE_RETIRED)).alias("notes"),
    )


def reconciliation_bounds(ledger: DataFrame, counts: DataFrame) -> DataFrame:
    """One row: earliest and latest date over movements and stock counts."""
    dates = ledger.select(F.col("movement_date").alias("d")).unionByName(counts.select(F.col("snapshot_date").alias("d")))
    return dates.agg(F.min("d").alias("start_date"), F.max("d").alias("end_date"))


def effective_scope(scope: DataFrame, ledger: DataFrame, start: dt.date | Column) -> DataFrame:
    """Pairs to reconcile from ``start``: in scope, or removed on or after
    ``start``; when there are none, every pair that ever moved.

    Whether the first set is empty is one scalar (a ``limit(1)`` probe), so
    the fallback scan of the ledger only runs when it is needed.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    active = scope.where(F.col("is_in_scope") | (F.col("removed_at") >= start_col)).select(*PAIR)
    if active.limit(1).count() > 0:
        return active
    return ledger.select(*PAIR).distinct()


def _balance_intervals(ledger: DataFrame, pairs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per pair: each day on which its balance changes within
    [start, end] (movements before ``start`` fold into ``start``), the
    balance from then on, and the last day it holds.

    The ledger is aggregated per pair and day first (map-side combined);
    every pair also gets a zero seed on ``start`` so it has a row even when
    all its movements are later.  Where a seed and a real row share a day,
    only the day's last row (holding the full running sum) is kept.
    """
    s, e = F.lit(start), F.lit(end)
    daily = (
        ledger.where(F.col("movement_date") <= e)
        .groupBy(*PAIR, F.greatest(F.col("movement_date"), s).alias("day"))
        .agg(F.sum("quantity").cast("long").alias("net"))
    )
    scoped = join_dimension(daily, pairs, PAIR, "left_semi")
    seeds = pairs.select(*PAIR, s.alias("day"), F.lit(0).cast("long").alias("net"))
    w = Window.partitionBy(*PAIR).orderBy("day", "net")
    rows = scoped.unionByName(seeds).withColumn(
        "balance", F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("__next", F.lead("day").over(w))
    last_of_day = rows.where(F.col("__next").isNull() | (F.col("__next") != F.col("day")))
    w2 = Window.partitionBy(*PAIR).orderBy("day")
    return last_of_day.select(
        *PAIR, "day", F.coalesce(F.date_sub(F.lead("day").over(w2), 1), e).alias("until"), "balance"
    )


def date_scaffold(pairs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every pair on every calendar day from ``start`` to ``end``.

    The day list is sized by the calendar, so it is broadcast; the pairs
    are never shuffled.
    """
    check_range(start, end)
    spark = pairs.sparkSession
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("balance_date"))
    return pairs.select(*PAIR).crossJoin(F.broadcast(days))


def asof_forward_fill(scaffold: DataFrame, balances: DataFrame) -> DataFrame:
    """The latest balance on or before each scaffold day, else 0.

    Balances (``movement_date``, ``balance``) and scaffold rows are unioned
    and ordered by day with balances first; ``last(..., ignorenulls)`` over
    the pair's window carries the balance forward, and only scaffold rows
    are kept.  General as-of join without a per-row correlated lookup.
    """
    b = balances.select(*PAIR, F.col("movement_date").alias("balance_date"), F.col("balance"), F.lit(0).alias("__side"))
    s = scaffold.select(*PAIR, "balance_date", F.lit(None).cast("long").alias("balance"), F.lit(1).alias("__side"))
    w = Window.partitionBy(*PAIR).orderBy("balance_date", "__side").rowsBetween(Window.unboundedPreceding, 0)
    filled = b.unionByName(s).withColumn("__carried", F.last("balance", ignorenulls=True).over(w))
    return filled.where(F.col("__side") == 1).select(
        "balance_date", *PAIR, F.coalesce(F.col("__carried"), F.lit(0)).cast("long").alias("derived_qty")
    )


def check_range(start: dt.date | None, end: dt.date | None) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")


def dense_stock_balance(ledger: DataFrame, pairs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Derived stock for every pair on every day from ``start`` to ``end``,
    carrying the last balance forward; 0 before a pair's first movement."""
    check_range(start, end)
    iv = _balance_intervals(ledger, pairs, start, end)
    return iv.select(
        F.explode(F.sequence("day", "until")).alias("balance_date"), *PAIR, F.col("balance").alias("derived_qty")
    )


def latest_snapshot(counts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One reported figure per (day, SKU, warehouse) in the range: latest
    ``snapshot_taken_at`` (NULL as earliest), then greatest source name.
    An aggregate, combined map-side, rather than a window."""
    rows = counts.where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
    t = F.col("snapshot_taken_at")
    order = F.struct(t.isNotNull().alias("a"), t.alias("b"), F.col("snapshot_source").alias("c"))
    best = rows.groupBy("snapshot_date", *PAIR).agg(
        F.max_by(F.struct("reported_qty", "snapshot_source", "snapshot_taken_at"), order).alias("__best")
    )
    return best.select(
        "snapshot_date", *PAIR, F.col("__best.reported_qty").alias("reported_qty"),
        F.col("__best.snapshot_source").alias("snapshot_source"), F.col("__best.snapshot_taken_at").alias("snapshot_taken_at"),
    )


def _variance_columns(derived: Column, reported: Column, has_snapshot: Column, abs_threshold: float, pct_threshold: float) -> list[Column]:
    abs_var = F.when(has_snapshot, F.abs(derived - reported)).otherwise(F.lit(0)).cast("long")
    ratio = abs_var.cast("double") / F.abs(reported).cast("double")
    pct = F.when(has_snapshot & (reported != 0), F.rint(ratio * F.lit(10000.0)) / F.lit(10000.0))
    flag = F.coalesce((abs_var > F.lit(abs_threshold)) & (pct > F.lit(pct_threshold)), F.lit(False))
    reason = (
        F.when(~has_snapshot, F.lit("no_erp_snapshot"))
        .when(flag, F.lit("variance_above_threshold"))
        .otherwise(F.lit("reconciled"))
    )
    return [abs_var.alias("abs_variance"), pct.alias("pct_variance"), flag.alias("alert_flag"), reason.alias("alert_reason")]


DERIVED_COLUMNS = ("reconciliation_date", "sku", "warehouse_id", "derived_qty")
REPORTED_COLUMNS = ("reconciliation_date", "sku", "warehouse_id", "reported_qty")


def reconcile_stock(
    derived: DataFrame,
    reported: DataFrame,
    abs_threshold: float = ABS_THRESHOLD,
    pct_threshold: float = PCT_THRESHOLD,
) -> DataFrame:
    """Compare derived with reported stock per day and pair.

    ``abs_variance`` is ``|derived - reported|``, 0 with no snapshot.
    ``pct_variance`` is that over ``|reported|`` rounded half to even at 4
    places in floating point (1/32 -> 0.0312), NULL when reported is
    missing or 0 -- so a reported 0 is always ``reconciled``, however large
    the gap.  A position is flagged when both variances exceed their
    thresholds (the rounded ratio is tested).  Snapshots with no derived
    row are dropped.
    """
    for name, df, cols in (("derived", derived, DERIVED_COLUMNS), ("reported", reported, REPORTED_COLUMNS)):
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"{name} input lacks columns {missing}")
    rep = reported.select(
        *REPORTED_COLUMNS,
        *(["snapshot_source"] if "snapshot_source" in reported.columns else []),
        F.lit(True).alias("__has"),
    )
    joined = derived.select(*DERIVED_COLUMNS).join(rep, ["reconciliation_date", *PAIR], "left")
    has = F.coalesce(F.col("__has"), F.lit(False))
    out = joined.select(
        *DERIVED_COLUMNS,
        F.col("reported_qty").cast("int").alias("reported_qty"),
        *(["snapshot_source"] if "snapshot_source" in reported.columns else []),
        *_variance_columns(F.col("derived_qty"), F.col("reported_qty"), has, abs_threshold, pct_threshold),
    )
    return out.withColumn("derived_qty", F.col("derived_qty").cast("long"))


def stock_reconciliation(
    ledger: DataFrame,
    pairs: DataFrame,
    counts: DataFrame,
    start: dt.date,
    end: dt.date,
    abs_threshold: float = ABS_THRESHOLD,
    pct_threshold: float = PCT_THRESHOLD,
) -> DataFrame:
    """The reconciliation mart: every scoped pair and day of the range with
    its derived stock, the day's reported figure and the verdict.

    Reported figures are grouped per pair into a map keyed by day (at most
    one entry per day of the range) and joined to the per-pair balance
    intervals on the pair, the same key the balance window is partitioned
    on, so the dense grid comes out of an explode and is never shuffled.
    """
    check_range(start, end)
    iv = _balance_intervals(ledger, pairs, start, end)
    latest = latest_snapshot(counts, start, end)
    per_pair = latest.groupBy(*PAIR).agg(
        F.map_from_entries(
            F.collect_list(F.struct("snapshot_date", F.struct("reported_qty", "snapshot_source")))
        ).alias("__reported")
    )
    dense = iv.join(per_pair, PAIR, "left").select(
        F.explode(F.sequence("day", "until")).alias("reconciliation_date"),
        *PAIR,
        F.col("balance").alias("derived_qty"),
        "__reported",
    )
    hit = F.try_element_at(F.col("__reported"), F.col("reconciliation_date"))
    withrep = dense.select(
        "reconciliation_date", *PAIR, "derived_qty",
        hit.getField("reported_qty").alias("reported_qty"),
        hit.getField("snapshot_source").alias("snapshot_source"),
        hit.isNotNull().alias("__has"),
    )
    return withrep.select(
        "reconciliation_date", *PAIR, F.col("derived_qty").cast("long").alias("derived_qty"), "reported_qty", "snapshot_source",
        *_variance_columns(F.col("derived_qty"), F.col("reported_qty"), F.col("__has"), abs_threshold, pct_threshold),
    )


def refresh_scope(
    scope: DataFrame | None,
    ledger: DataFrame,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """One scope refresh after a drop's ledger load.

    ``as_of`` is the latest movement date loaded; pairs that moved on or
    after ``as_of - lookback`` are recent.  In-scope pairs that are not
    recent are retired (``removed_at = as_of``); recent pairs are upserted:
    new ones get ``added_at = as_of``, known ones keep it and come back
    into scope.  The result holds every pair ever added.
    """
    last = ledger.groupBy(*PAIR).agg(F.max("movement_date").alias("__last"))
    as_of = ledger.agg(F.max("movement_date").alias("__as_of"))
    recent = last.crossJoin(F.broadcast(as_of)).where(F.col("__last") >= F.date_sub("__as_of", lookback)).select(
        *PAIR, F.lit(True).alias("__recent")
    )
    if scope is None:
        spark = ledger.sparkSession
        scope = spark.createDataFrame([], "sku string, warehouse_id string, is_in_scope boolean, added_at date, removed_at date, notes string")
    merged = scope.join(recent, PAIR, "full_outer").crossJoin(F.broadcast(as_of))
    is_recent = F.coalesce(F.col("__recent"), F.lit(False))
    known = F.col("added_at").isNotNull()
    retire = known & F.coalesce(F.col("is_in_scope"), F.lit(False)) & ~is_recent
    return merged.select(
        *PAIR,
        (is_recent | (known & F.col("is_in_scope") & ~retire)).alias("is_in_scope"),
        F.when(known, F.col("added_at")).otherwise(F.col("__as_of")).alias("added_at"),
        F.when(is_recent, F.lit(None).cast("date")).when(retire, F.col("__as_of")).otherwise(F.col("removed_at")).alias("removed_at"),
        F.when(is_recent, F.lit(NOTE_SCOPED)).when(retire, F.lit(NOTE_RETIRED)).otherwise(F.col("notes")).alias("notes"),
    )
