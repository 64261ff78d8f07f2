"""Cleaning of the raw daily extracts.

Each cleaner returns the raw rows *flagged*: parsed columns plus
``drop_reason`` (NULL for a kept row, else ``repeat``, ``missing`` or
``invalid``).  Keeping the flags in one frame means the cleaned rows, the
rejects and the per-reason counts all come from one scan.

Order matters and is kept on purpose: the first row per key (by
``line_no``, i.e. file order) is chosen *before* any validation, so a bad
first copy hides a good later one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.functions import (
    normalise_sku,
    parse_mixed_dates,
    read_decimal,
    read_int,
    read_timestamp,
)
from stockbook.operators.joins import fits_broadcast

REPEAT, MISSING, INVALID = "repeat", "missing", "invalid"


def attach_first(parsed: DataFrame, keys: list[str], order: str = "line_no", kept: DataFrame | None = None) -> DataFrame:
    """Add ``__first``: true for the first row of each key group in ``order``.

    The first ordinal per group comes from an aggregate, which is combined
    map-side, so even a group of copies holding a third of all rows costs one
    small partial result per task.  It is joined back on the keys *and* the
    ordinal, so the rows of a hot group spread over partitions by ordinal
    instead of meeting in one task.  ``kept`` may carry the per-group
    table (``keys`` plus ``__kept``) with extra columns to attach.
    """
    if kept is None:
        kept = parsed.groupBy(*keys).agg(F.min(order).alias("__kept"))
    renamed = kept.select(*[F.col(k).alias(f"__g_{k}") for k in keys], *[c for c in kept.columns if c not in keys])
    # Plain equality keeps the join on the columns the rows are partitioned
    # by; rows with a NULL key take a separate null-safe join against the
    # groups with a NULL key, one per value of the other keys (batch dates
    # in every use here), which is small enough to broadcast.
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    plain = [F.col(k) == F.col(f"__g_{k}") for k in keys] + [F.col(order) == F.col("__kept")]
    safe = [F.col(k).eqNullSafe(F.col(f"__g_{k}")) for k in keys] + [F.col(order) == F.col("__kept")]
    main = parsed.where(~has_null).join(renamed, _all(plain), "left")
    odd = parsed.where(has_null).join(F.broadcast(renamed.where(_any_null([F.col(f"__g_{k}") for k in keys]))), _all(safe), "left")
    joined = main.unionByName(odd)
    return joined.withColumn("__first", F.col("__kept").isNotNull()).drop(*[f"__g_{k}" for k in keys], "__kept")


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def once_and_again(
    raw: DataFrame, key: str, keep: Callable[[DataFrame], DataFrame] | None = None, known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` no other row has, in ``raw`` or among the ``known`` keys, and all others.

    Only the keys' hashes are shuffled.  Those that repeat are few in most
    extracts and broadcast then, so the rows themselves stay where they are.
    A key whose hash meets another's counts as repeated.  ``keep`` may
    persist the hashes and the rows that share one; each is read several times.
    """
    keys = raw.select(F.xxhash64(key).alias("__hash"), F.lit(True).alias("__sent"))
    if known is not None:
        keys = keys.unionByName(known.select(F.xxhash64(key).alias("__hash"), F.lit(False).alias("__sent")))
    repeated = keys.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n"), F.max("__sent").alias("__sent")).where("__n > 1 and __sent").select("__hash")
    if keep is not None:
        repeated = keep(repeated)
    side = F.broadcast(repeated) if fits_broadcast(repeated) else repeated
    same = F.xxhash64(key) == F.col("__hash")
    once, again = raw.join(side, same, "left_anti"), raw.join(side, same, "left_semi")
    return once, again if keep is None else keep(again)


def _with_first(raw: DataFrame, parse: Callable[[DataFrame], DataFrame], key: str) -> DataFrame:
    """Parsed rows with ``__first``: is it the first row of its key in its drop?"""
    once, again = once_and_again(raw, key)
    return parse(once).withColumn("__first", F.col("line_no").isNotNull()).unionByName(attach_first(parse(again), ["drop_date", key]))


def dedup_keep_first(df: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """Keep the first row per key in file order; the other copies are dropped."""
    return attach_first(df, keys, order).where("__first").drop("__first")


def dedup_summary(df: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """Per key: the ordinal of the kept row and how many copies arrived.

    A plain aggregate (map-side combined), so a key repeated many times
    never gathers its rows in one task.
    """
    return df.groupBy(*keys).agg(
        F.min(order).alias(f"kept_{order}"), F.count(F.lit(1)).alias("copies")
    )


def _any_null(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c.isNull()
    return out


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Sale lines with every column read; no rows dropped."""
    sku = normalise_sku("sku")
    qty = read_int("quantity", allow_point_zero=True)
    price = read_decimal("unit_price", 10, 2)
    return raw.select(
        "drop_date",
        "line_no",
        "transaction_id",
        parse_mixed_dates("transaction_date").alias("transaction_date"),
        "store_id",
        sku.alias("sku"),
        qty.alias("quantity"),
        price.alias("unit_price"),
        (qty * price).try_cast("decimal(12,2)").alias("total_amount"),
        "customer_id",
        "payment_method",
        (qty < 0).alias("is_return"),
    )


SALE_REQUIRED = ("transaction_id", "store_id", "sku", "transaction_date")


def flag_transactions(raw: DataFrame) -> DataFrame:
    """Sale lines, parsed, with ``drop_reason``; see :func:`clean_transactions`."""
    parsed = _with_first(raw, parse_transactions, "transaction_id")
    reason = F.when(~F.col("__first"), F.lit(REPEAT)).when(_any_null([F.col(c) for c in SALE_REQUIRED]), F.lit(MISSING))
    return parsed.withColumn("drop_reason", reason).drop("__first")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Clean each sales drop on its own.

    Within a drop the first row per ``transaction_id`` (lowest ``line_no``)
    is kept before any other check; then rows missing the id, store,
    normalised SKU or a readable date are dropped.  Quantity reads an
    optionally signed integer (``1.0`` too), else NULL and the row stays;
    unit price rounds half away from zero to 2 places; the line total is
    recomputed as quantity x price, ignoring the sent total.
    """
    return flag_transactions(raw).where(F.col("drop_reason").isNull()).drop("drop_reason")


SIGN_RULES = {
    "sale_out": -1,
    "transfer_out": -1,
    "receipt": 1,
    "transfer_in": 1,
}


def sign_ok(movement_type: Column, quantity: Column) -> Column:
    """False when a ``sale_out``/``transfer_out`` is positive or a
    ``receipt``/``transfer_in`` negative (type compared exactly); else true."""
    outbound = movement_type.isin("sale_out", "transfer_out") & (quantity > 0)
    inbound = movement_type.isin("receipt", "transfer_in") & (quantity < 0)
    return ~F.coalesce(outbound | inbound, F.lit(False))


def parse_inv_movements(raw: DataFrame) -> DataFrame:
    """Movement rows with every column read and ``sign_ok``; no rows dropped."""
    parsed = raw.select(
        "drop_date",
        "line_no",
        "movement_id",
        parse_mixed_dates("movement_date").alias("movement_date"),
        normalise_sku("sku").alias("sku"),
        "warehouse_id",
        "movement_type",
        read_int("quantity").alias("quantity"),
        "reference_id",
        "notes",
    )
    return parsed.withColumn("sign_ok", sign_ok(F.col("movement_type"), F.col("quantity")))


MOVEMENT_REQUIRED = ("movement_id", "sku", "warehouse_id", "movement_type", "quantity", "movement_date")


def flag_inv_movements(raw: DataFrame) -> DataFrame:
    """Movement rows, parsed, with ``drop_reason``; see :func:`clean_inv_movements`."""
    parsed = _with_first(raw, parse_inv_movements, "movement_id")
    reason = F.when(~F.col("__first"), F.lit(REPEAT)).when(_any_null([F.col(c) for c in MOVEMENT_REQUIRED]), F.lit(MISSING))
    return parsed.withColumn("drop_reason", reason).drop("__first")


def clean_inv_movements(raw: DataFrame) -> DataFrame:
    """Clean each movement drop on its own.

    First row per ``movement_id`` within a drop, then rows missing the id,
    SKU, warehouse, type, a readable quantity or date are dropped.  Rows
    with a sign that contradicts their type are kept with ``sign_ok`` false.
    """
    return flag_inv_movements(raw).where(F.col("drop_reason").isNull()).drop("drop_reason")


def flag_cost_master(raw: DataFrame) -> DataFrame:
    """Cost rows, parsed, with ``drop_reason``; see :func:`clean_cost_master`."""
    parsed = raw.select(
        "snapshot_date",
        "line_no",
        normalise_sku("sku").alias("sku"),
        "supplier_id",
        read_decimal("unit_cost", 10, 4).alias("unit_cost"),
        "currency",
        "uom",
        read_timestamp("extracted_at").alias("extracted_at"),
    )
    parsed = attach_first(parsed, ["snapshot_date", "sku"])
    reason = (
        F.when(~F.col("__first"), F.lit(REPEAT))
        .when(_any_null([F.col("sku"), F.col("supplier_id"), F.col("unit_cost")]), F.lit(MISSING))
        .when(F.col("unit_cost") <= 0, F.lit(INVALID))
    )
    return parsed.withColumn("drop_reason", reason).drop("__first")


def clean_cost_master(raw: DataFrame) -> DataFrame:
    """Clean each cost snapshot on its own.

    SKUs are normalised, the first row per normalised SKU (by ``line_no``)
    is kept, then rows without SKU, supplier or a readable cost and rows
    with a cost of zero or less are dropped.  Costs round half away from
    zero to 4 places, so a fifth decimal never looks like a change.
    """
    return (
        flag_cost_master(raw)
        .where(F.col("drop_reason").isNull())
        .select("snapshot_date", "sku", "supplier_id", "unit_cost", "currency", "uom", "extracted_at")
    )


def flag_inventory_snapshot(raw: DataFrame) -> DataFrame:
    """Stock-count rows, parsed, with ``drop_reason``; never de-duplicated."""
    parsed = raw.select(
        parse_mixed_dates("snapshot_date").alias("snapshot_date"),
        normalise_sku("sku").alias("sku"),
        "warehouse_id",
        read_int("reported_qty").alias("reported_qty"),
        "snapshot_source",
        read_timestamp("snapshot_taken_at").alias("snapshot_taken_at"),
    )
    reason = F.when(
        _any_null([F.col(c) for c in ("snapshot_date", "sku", "warehouse_id", "reported_qty")]),
        F.lit(MISSING),
    )
    return parsed.withColumn("drop_reason", reason)


def clean_inventory_snapshot(raw: DataFrame) -> DataFrame:
    """Clean reported stock counts: rows need a date, SKU, warehouse and a
    readable quantity.  Repeated rows, zero and negative stock all stay."""
    return flag_inventory_snapshot(raw).where(F.col("drop_reason").isNull()).drop("drop_reason")


def _report(flagged: DataFrame, table_name: str, batch: Column) -> DataFrame:
    reason = F.col("drop_reason")
    return flagged.groupBy(F.date_format(batch, "yyyy-MM-dd").alias("batch")).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(reason == REPEAT).alias("repeats"),
        F.count_if(reason == MISSING).alias("missing"),
        F.count_if(reason == INVALID).alias("invalid"),
        F.count_if(reason.isNull()).alias("rows_out"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def cleaning_report(
    sales: DataFrame, movements: DataFrame, costs: DataFrame, counts: DataFrame
) -> DataFrame:
    """Rows read, dropped as repeats, missing or invalid, and kept, per
    extract and batch.  ``rows_in = repeats + missing + invalid + rows_out``."""
    return (
        _report(flag_transactions(sales), "sale_extract", F.col("drop_date"))
        .unionByName(_report(flag_inv_movements(movements), "stock_moves", F.col("drop_date")))
        .unionByName(_report(flag_cost_master(costs), "cost_extract", F.col("snapshot_date")))
        .unionByName(_report(flag_inventory_snapshot(counts), "stock_counts", F.col("snapshot_date")))
    )
