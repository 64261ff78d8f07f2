"""Idempotent fact loads: sales, stock movements and stock counts.

A raw row is loaded when it is the first row of its id in its drop, passes
every check, and its id was not loaded from an earlier drop.  Whether a
row passes depends on the row alone (the dimensions come from the latest
catalog and store master), so loading drops one at a time and loading many
drops at once give the same fact: for each id the earliest drop with a
passing first row wins.  That is what lets one function serve the nightly
job, the streaming ingest (any batch boundaries) and a full rebuild.

Every raw row not loaded comes back as a reject with the first reason that
applies, so raw rows = loaded rows + rejected rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockbook.functions import date_key
from stockbook.operators.cleaning import (
    MOVEMENT_REQUIRED,
    SALE_REQUIRED,
    attach_first,
    flag_inventory_snapshot,
    once_and_again,
    parse_inv_movements,
    parse_transactions,
)
from stockbook.operators.dimensions import CALENDAR_END, CALENDAR_START
from stockbook.operators.joins import join_dimension

MOVEMENT_TYPES = ("receipt", "sale_out", "transfer_in", "transfer_out", "adjustment")

SALE_COLUMNS = [
    "transaction_id", "sale_date", "date_key", "sku", "store_id", "cost_key", "quantity",
    "unit_price", "total_amount", "is_return", "is_orphan_cost", "customer_id", "payment_method", "drop_date",
]
MOVEMENT_COLUMNS = [
    "movement_id", "movement_date", "date_key", "sku", "warehouse_id", "movement_type", "quantity",
    "reference_id", "notes", "drop_date",
]
COUNT_COLUMNS = [
    "snapshot_date", "date_key", "sku", "warehouse_id", "snapshot_source", "reported_qty", "snapshot_taken_at",
]


@dataclass
class LoadResult:
    """Rows to append to a fact, and the raw rows quarantined instead."""

    loaded: DataFrame
    rejects: DataFrame


def _present(dim: DataFrame, key: str, alias: str) -> DataFrame:
    """Membership test columns for a dimension (unique by ``key``)."""
    return dim.select(F.col(key).alias(alias), F.lit(True).alias(f"{alias}__ok"))


def _classify(
    raw: DataFrame,
    id_col: str,
    checked: Callable[[DataFrame], DataFrame],
    loaded_ids: DataFrame | None,
    keep_repeated: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Every raw row, parsed, with the load decision.

    ``checked`` parses raw rows and gives each its first failing check as
    ``__check`` (NULL when it passes).  That alone decides on a row whose id
    is sent once and not loaded yet; only the rows of other ids are compared.  ``__reason``
    is ``duplicate`` for a row that is not first in its drop, for an id
    already in the fact, and for every row of a drop after the one the id
    loads from.
    """
    once, again = once_and_again(raw, id_col, keep_repeated, loaded_ids)
    single = checked(once).withColumn("__copy", F.col("line_no").isNull())
    out = single.unionByName(_with_copies(checked(again), id_col, loaded_ids))
    return out.withColumn("__reason", F.when(F.col("__copy"), F.lit("duplicate")).otherwise(F.col("__check"))).drop("__check", "__copy")


def _with_copies(rows: DataFrame, id_col: str, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Add ``__copy``: does another row of the id, loaded or sent, take this one's place?

    Per drop and id, an aggregate (combined map-side) finds the first row
    and whether it passes; per id, a window over that small table finds the
    earliest drop whose first row passes, which is where the id loads.  The
    per-(drop, id) table has at most one row per drop for any id, so a hot
    id never gathers its raw rows in one task.  The result is joined back on
    (drop, id, ordinal).
    """
    per_drop = rows.groupBy("drop_date", id_col).agg(
        F.min("line_no").alias("__kept"),
        F.min_by(F.col("__check").isNull(), F.col("line_no")).alias("__first_ok"),
    )
    kept = per_drop.withColumn(
        "__load_drop", F.min(F.when(F.col("__first_ok"), F.col("drop_date"))).over(Window.partitionBy(id_col))
    )
    if loaded_ids is not None:
        # The ids at hand are few in most loads; only those are looked for among the loaded ones.
        seen = join_dimension(loaded_ids.select(id_col), per_drop.select(id_col).distinct(), id_col, "left_semi").distinct().withColumn("__seen", F.lit(True))
        kept = kept.join(seen, id_col, "left")
    else:
        kept = kept.withColumn("__seen", F.lit(None).cast("boolean"))
    out = attach_first(rows, ["drop_date", id_col], kept=kept.drop("__first_ok"))
    replaced = F.coalesce(F.col("__seen"), F.lit(False)) | F.coalesce(F.col("drop_date") > F.col("__load_drop"), F.lit(False))
    return out.withColumn("__copy", ~F.col("__first") | replaced).drop("__first", "__seen", "__load_drop")


def resolve_dimension_keys(
    rows: DataFrame,
    lookups: list[tuple[DataFrame, str, str, str]],
) -> LoadResult:
    """Swap natural keys for surrogate keys.

    ``lookups`` holds ``(dimension, natural key in rows, natural key in the
    dimension, surrogate key column)``.  Each lookup is a left join, so no
    row vanishes: rows that found every key are ``loaded``; the others come
    back in ``rejects`` with ``reason`` naming the first key not found.
    """
    out = rows
    reason = None
    for dim, row_key, dim_key, key_col in lookups:
        side = dim.select(F.col(dim_key).alias(f"__{key_col}_nk"), F.col(key_col))
        out = join_dimension(out, side, F.col(row_key) == F.col(f"__{key_col}_nk"), "left").drop(f"__{key_col}_nk")
        miss = F.when(F.col(key_col).isNull(), F.lit(f"unknown_{row_key}"))
        reason = miss if reason is None else F.coalesce(reason, miss)
    out = out.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))
    return LoadResult(out.where(F.col("reason").isNull()).drop("reason"), out.where(F.col("reason").isNotNull()))


def classify_sales(
    raw: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    loaded_ids: DataFrame | None = None,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    keep_repeated: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every raw sale row, cleaned, with ``__reason`` (NULL when it loads).

    Reasons, first that applies: ``duplicate``, ``missing_field``,
    ``outside_calendar``, ``unknown_product``, ``unknown_store``,
    ``bad_quantity`` (NULL, unreadable or zero), ``missing_price``.
    """
    start, end = calendar
    d = F.col("transaction_date")
    missing = F.lit(False)
    for c in SALE_REQUIRED:
        missing = missing | F.col(c).isNull()
    check = (
        F.when(missing, F.lit("missing_field"))
        .when(~d.between(F.lit(start), F.lit(end)), F.lit("outside_calendar"))
        .when(F.col("__p__ok").isNull(), F.lit("unknown_product"))
        .when(F.col("__s__ok").isNull(), F.lit("unknown_store"))
        .when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit("bad_quantity"))
        .when(F.col("unit_price").isNull(), F.lit("missing_price"))
    )

    def checked(rows: DataFrame) -> DataFrame:
        parsed = parse_transactions(rows)
        parsed = join_dimension(parsed, _present(products, "sku", "__p"), F.col("sku") == F.col("__p"), "left")
        parsed = join_dimension(parsed, _present(stores, "store_id", "__s"), F.col("store_id") == F.col("__s"), "left")
        return parsed.withColumn("__check", check).drop("__p", "__p__ok", "__s", "__s__ok")

    return _classify(raw, "transaction_id", checked, loaded_ids, keep_repeated)


def stamp_cost(sales: DataFrame, versions: DataFrame, unknown_key: int = -1) -> DataFrame:
    """Point-in-time cost: the version of the same SKU valid on the sale
    date, as the dimension stood when the sale's drop loaded.

    When ``versions`` carries ``start_snapshot`` and ``close_snapshot`` (the
    snapshots that opened and closed each version, as a full history build
    gives), a version opened by a later snapshot is invisible and one closed
    later counts as still open.  A stored dimension without them is taken
    as it stands, which is right when it holds exactly the snapshots merged
    up to the drop.
    With no version: ``cost_key`` -1, ``unit_cost`` 0, ``is_orphan_cost``.
    """
    as_of_drop = "start_snapshot" in versions.columns
    v = versions.select(
        F.col("sku").alias("__v_sku"),
        F.col("cost_key").alias("__v_key"),
        F.col("unit_cost").alias("__v_cost"),
        F.col("effective_from").alias("__v_from"),
        F.col("effective_to").alias("__v_to"),
        *([F.col("start_snapshot").alias("__v_open"), F.col("close_snapshot").alias("__v_close")] if as_of_drop else []),
    )
    if "cost_key" in versions.columns:
        v = v.where(F.col("__v_key") != unknown_key)
    sale_date = F.col("sale_date")
    if as_of_drop:
        to_as_of_drop = F.when(
            F.col("__v_close").isNull() | (F.col("__v_close") > F.col("drop_date")), F.lit(dt.date(9999, 12, 31))
        ).otherwise(F.col("__v_to"))
        cond = (
            (F.col("sku") == F.col("__v_sku"))
            & (F.col("__v_open") <= F.col("drop_date"))
            & (F.col("__v_from") <= sale_date)
            & (sale_date < to_as_of_drop)
        )
    else:
        cond = (F.col("sku") == F.col("__v_sku")) & (F.col("__v_from") <= sale_date) & (sale_date < F.col("__v_to"))
    joined = join_dimension(sales, v, cond, "left")
    orphan = F.col("__v_key").isNull()
    return joined.select(
        *[c for c in sales.columns],
        F.coalesce(F.col("__v_key"), F.lit(unknown_key)).cast("long").alias("cost_key"),
        F.coalesce(F.col("__v_cost"), F.lit(0)).cast("decimal(10,4)").alias("unit_cost"),
        orphan.alias("is_orphan_cost"),
    ).withColumn(
        "line_cost", (F.col("quantity") * F.col("unit_cost")).try_cast("decimal(14,4)")
    )


def load_sales(
    raw: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    versions: DataFrame,
    loaded_ids: DataFrame | None = None,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    keep: Callable[[DataFrame], DataFrame] | None = None,
    keep_repeated: Callable[[DataFrame], DataFrame] | None = None,
) -> LoadResult:
    """Sales fact rows to append (with ``unit_cost`` and ``line_cost`` of
    the stamped version) and the raw rows rejected, with reasons.

    ``keep`` may persist the classified rows, which both outputs read, and
    ``keep_repeated`` the raw rows of repeated ids.
    """
    classed = classify_sales(raw, products, stores, loaded_ids, calendar, keep_repeated)
    if keep is not None:
        classed = keep(classed)
    ok = classed.where(F.col("__reason").isNull()).select(
        "transaction_id",
        F.col("transaction_date").alias("sale_date"),
        date_key("transaction_date").alias("date_key"),
        "sku", "store_id", "quantity", "unit_price", "total_amount", "is_return",
        "customer_id", "payment_method", "drop_date",
    )
    stamped = stamp_cost(ok, versions)
    loaded = stamped.select(*SALE_COLUMNS, "unit_cost", "line_cost")
    rejects = classed.where(F.col("__reason").isNotNull()).select(
        "drop_date", "line_no", "transaction_id", F.col("__reason").alias("reason")
    )
    return LoadResult(loaded, rejects)


def classify_movements(
    raw: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    loaded_ids: DataFrame | None = None,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    movement_types: tuple[str, ...] = MOVEMENT_TYPES,
    keep_repeated: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every raw movement row, cleaned, with ``__reason`` (NULL when it loads).

    Reasons, first that applies: ``duplicate``, ``missing_field``,
    ``outside_calendar``, ``unknown_product``, ``unknown_warehouse``,
    ``bad_type`` (not exactly one of the ledger types), ``bad_sign`` (zero,
    or a sign that contradicts the type).
    """
    start, end = calendar
    missing = F.lit(False)
    for c in MOVEMENT_REQUIRED:
        missing = missing | F.col(c).isNull()
    check = (
        F.when(missing, F.lit("missing_field"))
        .when(~F.col("movement_date").between(F.lit(start), F.lit(end)), F.lit("outside_calendar"))
        .when(F.col("__p__ok").isNull(), F.lit("unknown_product"))
        .when(F.col("__s__ok").isNull(), F.lit("unknown_warehouse"))
        .when(~F.col("movement_type").isin(*movement_types), F.lit("bad_type"))
        .when((F.col("quantity") == 0) | ~F.col("sign_ok"), F.lit("bad_sign"))
    )

    def checked(rows: DataFrame) -> DataFrame:
        parsed = parse_inv_movements(rows)
        parsed = join_dimension(parsed, _present(products, "sku", "__p"), F.col("sku") == F.col("__p"), "left")
        parsed = join_dimension(parsed, _present(stores, "store_id", "__s"), F.col("warehouse_id") == F.col("__s"), "left")
        return parsed.withColumn("__check", check).drop("__p", "__p__ok", "__s", "__s__ok")

    return _classify(raw, "movement_id", checked, loaded_ids, keep_repeated)


def load_movements(
    raw: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    loaded_ids: DataFrame | None = None,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    keep: Callable[[DataFrame], DataFrame] | None = None,
    keep_repeated: Callable[[DataFrame], DataFrame] | None = None,
) -> LoadResult:
    """Ledger rows to append and the raw rows quarantined, with reasons."""
    classed = classify_movements(raw, products, stores, loaded_ids, calendar, keep_repeated=keep_repeated)
    if keep is not None:
        classed = keep(classed)
    loaded = classed.where(F.col("__reason").isNull()).select(
        "movement_id", "movement_date", date_key("movement_date").alias("date_key"), "sku", "warehouse_id",
        "movement_type", "quantity", "reference_id", "notes", "drop_date",
    )
    rejects = classed.where(F.col("__reason").isNotNull()).select(
        "drop_date", "line_no", "movement_id", F.col("__reason").alias("reason")
    )
    return LoadResult(loaded, rejects)


def count_rows(
    raw: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    default_source: str = "ERP",
) -> DataFrame:
    """Cleaned stock counts that may enter the snapshot fact (before the
    one-per-key choice): dated in the calendar, known SKU and warehouse."""
    clean = flag_inventory_snapshot(raw).where(F.col("drop_reason").isNull()).drop("drop_reason")
    start, end = calendar
    clean = clean.where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
    clean = join_dimension(clean, products.select("sku"), "sku", "left_semi")
    clean = join_dimension(clean, stores.select(F.col("store_id").alias("warehouse_id")), "warehouse_id", "left_semi")
    return clean.select(
        "snapshot_date",
        date_key("snapshot_date").alias("date_key"),
        "sku",
        "warehouse_id",
        F.coalesce(F.col("snapshot_source"), F.lit(default_source)).alias("snapshot_source"),
        "reported_qty",
        "snapshot_taken_at",
    )


def pick_counts(rows: DataFrame) -> DataFrame:
    """One row per (date, SKU, warehouse, source): latest time, NULL as
    earliest, then the greatest quantity.

    An aggregate (``max_by`` over an explicit ordering), combined map-side,
    so many repeated counts of one position never meet in one task.
    """
    key = ["snapshot_date", "sku", "warehouse_id", "snapshot_source"]
    t = F.col("snapshot_taken_at")
    order = F.struct(t.isNotNull().alias("a"), t.alias("b"), F.col("reported_qty").alias("c"))
    best = rows.groupBy(*key).agg(F.max_by(F.struct("reported_qty", "snapshot_taken_at", "date_key"), order).alias("__best"))
    return best.select(
        "snapshot_date", F.col("__best.date_key").alias("date_key"), "sku", "warehouse_id", "snapshot_source",
        F.col("__best.reported_qty").alias("reported_qty"), F.col("__best.snapshot_taken_at").alias("snapshot_taken_at"),
    )


def load_counts(
    raw: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """Snapshot fact rows from stock counts."""
    return pick_counts(count_rows(raw, products, stores, calendar))
