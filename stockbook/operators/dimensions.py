"""Overwrite (Type 1) dimensions: calendar, product, store.

Builders are pure DataFrame functions.  :func:`upsert_type1` and
:func:`insert_if_absent` express the keyed writes (update-or-insert and
insert-only) as joins, since Parquet tables have no MERGE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.functions import date_key, normalise_sku, parse_mixed_dates, read_flag
from stockbook.operators.keys import assign_surrogate_keys

# Fixed-date public holidays flagged in the calendar, as (month, day):
# New Year's Day, the day after, Waitangi Day, ANZAC Day, Christmas, Boxing Day.
FIXED_HOLIDAYS = ((1, 1), (1, 2), (2, 6), (4, 25), (12, 25), (12, 26))

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def dim_date(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    holidays: tuple[tuple[int, int], ...] = FIXED_HOLIDAYS,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``day_of_week`` runs Monday = 1 to Sunday = 7; names are English.
    """
    days = (end - start).days + 1
    if days < 1:
        raise ValueError(f"calendar start {start} is after end {end}")
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("full_date"))
    md = F.month("full_date") * 100 + F.dayofmonth("full_date")
    dow = F.weekday("full_date") + 1
    return base.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
        md.isin(*[m * 100 + day for m, day in holidays]).alias("is_holiday"),
    )


def _one_row_per(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep one row per key: the least by ``order`` (NULLs last), so reruns
    agree.  An aggregate, combined map-side, so many copies of one key
    never gather in one task."""
    others = [c for c in df.columns if c != key]
    rank = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in order])
    best = df.groupBy(key).agg(F.min_by(F.struct(*others), rank).alias("__row"))
    return best.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def dim_product(catalog: DataFrame) -> DataFrame:
    """Product dimension from the catalog, one row per normalised SKU.

    Rows whose SKU normalises to NULL are dropped.  When several catalog
    rows share a normalised SKU, all attributes come from one of them.
    ``list_price`` is rounded to 2 places; ``is_active`` is ``active``.
    """
    rows = catalog.select(
        normalise_sku("sku").alias("sku"),
        F.col("sku").alias("__raw_sku"),
        "product_name",
        "brand",
        "category",
        F.round(F.col("list_price"), 2).try_cast("decimal(10,2)").alias("list_price"),
        F.col("active").alias("is_active"),
    ).where(F.col("sku").isNotNull())
    return _one_row_per(rows, "sku", ["__raw_sku", "product_name", "brand", "category"]).drop("__raw_sku")


def dim_store(stores: DataFrame) -> DataFrame:
    """Store and warehouse dimension, one row per ``store_id``.

    ``is_warehouse`` is true for ``true``, ``1`` or ``yes`` in any case and
    false otherwise (NULL too); ``open_date`` reads year-month-day, else
    day/month/year.  A store listed twice keeps one of its rows.
    """
    rows = stores.where(F.col("store_id").isNotNull()).select(
        "store_id",
        "store_name",
        "region",
        "store_type",
        read_flag("is_warehouse").alias("is_warehouse"),
        "home_warehouse_id",
        parse_mixed_dates("open_date").alias("open_date"),
    )
    return _one_row_per(rows, "store_id", ["store_name", "region", "store_type", "home_warehouse_id"])


def upsert_type1(target: DataFrame | None, source: DataFrame, key: str, key_column: str) -> DataFrame:
    """Update-or-insert by natural ``key``, keeping surrogate keys.

    Known keys take every attribute from ``source`` (a NULL overwrites
    too); new keys get fresh surrogate keys above the current maximum; keys
    only in ``target`` stay.  Nothing is deleted.
    """
    attrs = [c for c in source.columns if c != key]
    if target is None:
        keys = assign_surrogate_keys(source, key, None, key_column)
        return source.join(keys, key).select(key_column, key, *attrs)
    keys = assign_surrogate_keys(source, key, target.select(key, key_column), key_column)
    src = source.withColumn("__in_source", F.lit(True))
    tgt = target.select(key, *attrs)
    merged = src.join(tgt.select(key, *[F.col(a).alias(f"__old_{a}") for a in attrs]), key, "full_outer")
    chosen = merged.select(
        key,
        *[
            F.when(F.col("__in_source"), F.col(a)).otherwise(F.col(f"__old_{a}")).alias(a)
            for a in attrs
        ],
    )
    return chosen.join(keys, key).select(key_column, key, *attrs)


def insert_if_absent(target_keys: DataFrame, rows: DataFrame, keys: list[str], order: str | None = None) -> DataFrame:
    """Rows to append: one per key (the first in ``order`` when given),
    only for keys the target does not hold.  The first write wins."""
    if order is not None:
        others = [c for c in rows.columns if c not in keys]
        best = rows.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("__row"))
        rows = best.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])
    else:
        rows = rows.dropDuplicates(keys)
    return rows.join(target_keys.select(*keys), keys, "left_anti")
