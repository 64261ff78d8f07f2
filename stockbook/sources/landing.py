"""What raw extracts hold before they are loaded: a profile of every column, and values that don't fit their type."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockbook.functions import parse_mixed_dates, read_decimal, read_int, read_timestamp

#: How each typed column of an extract is read; other columns are text.
READERS: dict[str, dict[str, Callable[[str], Column]]] = {
    "sale_extract": {
        "transaction_date": parse_mixed_dates,
        "quantity": partial(read_int, allow_point_zero=True),
        "unit_price": partial(read_decimal, precision=10, scale=2),
        "total_amount": partial(read_decimal, precision=12, scale=2),
    },
    "stock_moves": {"movement_date": parse_mixed_dates, "quantity": read_int},
    "cost_extract": {"unit_cost": partial(read_decimal, precision=10, scale=4), "extracted_at": read_timestamp},
    "stock_counts": {"snapshot_date": parse_mixed_dates, "reported_qty": read_int, "snapshot_taken_at": read_timestamp},
    "store_master": {"open_date": parse_mixed_dates},
}


def land_typed(raw: DataFrame, name: str) -> DataFrame:
    """Every raw row with typed columns, NULL where a value doesn't fit, and ``unfit``: those values with their columns.

    NULL and empty text are missing values and always fit.  No row is lost.
    """
    readers = READERS[name]
    typed = [readers[c](c).alias(c) if c in readers else F.col(c) for c in raw.columns]
    wrong = [
        F.when(F.col(c).isNotNull() & (F.col(c) != "") & read(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, read in readers.items()
    ]
    return raw.select(*typed, F.array_compact(F.array(*wrong)).alias("unfit"))


def type_errors(landed: DataFrame, name: str, batch_column: str | None) -> DataFrame:
    """One row per value that didn't fit, with its place in the extract."""
    batch = F.date_format(batch_column, "yyyy-MM-dd") if batch_column else F.lit(None).cast("string")
    line = F.col("line_no") if "line_no" in landed.columns else F.lit(None).cast("long")
    errors = landed.select(batch.alias("batch"), line.alias("line_no"), F.explode("unfit").alias("value"))
    return errors.select(F.lit(name).alias("table_name"), "batch", "line_no", "value.column_name", "value.raw_value")


def profile_columns(raw: DataFrame, name: str, batch_column: str | None = None) -> DataFrame:
    """Per batch and column: rows, filled values, exact distinct values and the longest text.

    Every value goes to one count per column and content, combined before the
    shuffle, so all columns take one scan.  Empty text is a missing value.
    ``line_no`` and the batch column are no columns of the files.
    """
    columns = [f for f in raw.schema.fields if f.name not in (batch_column, "line_no")]
    batch = F.date_format(batch_column, "yyyy-MM-dd") if batch_column else F.lit(None).cast("string")
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"), F.col(f.name).cast("string").alias("value"))
        for f in columns
    ]
    values = raw.select(batch.alias("batch"), F.explode(F.array(*entries)).alias("entry")).select("batch", "entry.*")
    contents = values.withColumn("value", F.nullif("value", F.lit(""))).groupBy("batch", "column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value").isNotNull()
    return contents.groupBy("batch", "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.length("value"))).cast("int").alias("longest"),
    ).select(F.lit(name).alias("table_name"), "batch", "column_name", "rows", "filled", "distinct_values", "longest")
