"""Declared schemas and readers for the raw daily extracts.

Nothing is inferred.  Extract columns that come from CSV files are text,
exactly as sent; only an empty field is NULL.  Columns are matched by name,
never by position, so a file with reordered or extra columns still lands
right, and a missing column arrives as NULL.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


SALE_EXTRACT = T.StructType(
    _strings(
        "transaction_id", "transaction_date", "store_id", "sku", "quantity",
        "unit_price", "total_amount", "customer_id", "payment_method",
    )
    + [T.StructField("drop_date", T.DateType(), True), T.StructField("line_no", T.LongType(), True)]
)

STOCK_MOVES = T.StructType(
    _strings(
        "movement_id", "movement_date", "sku", "warehouse_id", "movement_type",
        "quantity", "reference_id", "notes",
    )
    + [T.StructField("drop_date", T.DateType(), True), T.StructField("line_no", T.LongType(), True)]
)

COST_EXTRACT = T.StructType(
    _strings("sku", "supplier_id", "unit_cost", "currency", "uom", "extracted_at")
    + [T.StructField("snapshot_date", T.DateType(), True), T.StructField("line_no", T.LongType(), True)]
)

PRODUCT_CATALOG = T.StructType(
    _strings("sku", "product_name", "brand", "category")
    + [T.StructField("list_price", T.DoubleType(), True)]
    + _strings("supplier_id")
    + [T.StructField("active", T.BooleanType(), True)]
)

STORE_MASTER = T.StructType(
    _strings(
        "store_id", "store_name", "region", "store_type", "is_warehouse",
        "home_warehouse_id", "open_date",
    )
)

STOCK_COUNTS = T.StructType(
    _strings(
        "snapshot_date", "sku", "warehouse_id", "reported_qty", "snapshot_source",
        "snapshot_taken_at",
    )
)

COST_NOTICES = T.StructType(
    [
        T.StructField("notice_id", T.StringType(), True),
        T.StructField("effective_date", T.DateType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("change_type", T.StringType(), True),
        T.StructField("old_cost", T.DecimalType(12, 4), True),
        T.StructField("new_cost", T.DecimalType(12, 4), True),
    ]
    + _strings("old_supplier", "new_supplier", "old_uom", "new_uom")
)

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "sale_extract": SALE_EXTRACT,
    "stock_moves": STOCK_MOVES,
    "cost_extract": COST_EXTRACT,
    "product_catalog": PRODUCT_CATALOG,
    "store_master": STORE_MASTER,
    "stock_counts": STOCK_COUNTS,
    "cost_notices": COST_NOTICES,
}

# The column naming the batch (daily drop or cost snapshot) of each extract.
BATCH_COLUMN = {
    "sale_extract": "drop_date",
    "stock_moves": "drop_date",
    "cost_extract": "snapshot_date",
}


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types.

    A column absent from ``df`` is filled from ``defaults`` or NULL.  Extra
    columns are dropped.  Casts are strict: a value that does not fit fails,
    so callers convert dirty text with the lenient readers first.
    """
    defaults = defaults or {}
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is not None:
            cols.append(F.col(f"`{name}`").cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract table (Parquet) with its declared schema."""
    schema = EXTRACT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Every file below a path, grouped by its first line; only these lines are read here."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, list[str]] = {}
    for root in fs.globStatus(pattern) or []:
        files = fs.listFiles(root.getPath(), True)
        while files.hasNext():
            file = files.next().getPath()
            if file.getName().startswith(("_", ".")):
                continue
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
            header = reader.readLine()
            reader.close()
            if header is not None:
                found.setdefault(header, []).append(file.toString())
    return found


def _one_row_a_line(spark: SparkSession, files: list[str]) -> bool:
    """Is every line of these CSV files a row of its own, so that large files can be read in parts?

    A quoted value that goes on in the next line leaves an odd number of
    quotes.  Carriage returns within a line, and lines of white space only, are
    read differently in parts, so they count as doubtful.
    """
    line = F.col("value")
    odd = F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1
    return spark.read.text(files, lineSep="\n").where(odd | line.rlike(r"(?s)\r.") | line.rlike(r"^[\x00-\x20]+$")).isEmpty()


def read_csv_extract(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    batch_column: str | None = None,
    batch_value: str | None = None,
) -> DataFrame:
    """Read CSV extract files, every column as text, matched by header name.

    Each file has its own header: files with the same one are read together,
    so the order of columns may differ from file to file.  Values may hold
    commas, quotes and line breaks.  Large files are read in parts unless a value
    in a file with their header holds a line break.  ``line_no`` keeps the order
    of rows, files in name order.  ``batch_column`` gets ``batch_value``, else
    the date in the file's path, when the files carry no such column.  An empty
    file has no rows; with no files there is nothing to read and the result is
    empty.
    """
    text = T.StructType([f if f.name in (batch_column, "line_no") else T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    groups = _files_by_header(spark, path)
    places = {name: i for i, name in enumerate(sorted(f for files in groups.values() for f in files))}
    order = F.broadcast(spark.createDataFrame([*places.items()], "__path string, __place long"))
    out = spark.createDataFrame([], text)
    for header, files in groups.items():
        names = next(csv.reader([header.lstrip("\ufeff")]))
        held = spark.read.schema(T.StructType([T.StructField(n, T.StringType(), True) for n in names]))
        # A part has fewer rows than bytes, so its first byte plus the row's number in its task keeps the order.
        row = F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        rows = held.csv(files, header=True, multiLine=not _one_row_a_line(spark, files), escape='"', enforceSchema=True).select(
            "*", F.col("_metadata.file_path").alias("__file"), row.alias("__row")
        )
        # Spark and the file system spell the scheme of a local path differently.
        rows = rows.join(order, F.regexp_replace("__file", "^file:/+", "file:/") == F.regexp_replace("__path", "^file:/+", "file:/"))
        defaults: dict[str, Column] = {"line_no": F.shiftleft("__place", 40) + F.col("__row")}
        if batch_column is not None:
            dated = F.regexp_extract("__file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^0-9]", 1)
            defaults[batch_column] = (F.lit(batch_value) if batch_value is not None else dated).try_cast("date")
        out = out.unionByName(conform_to_schema(rows, text, defaults))
    return out


def read_json_catalog(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the product catalog: one JSON array (or JSON Lines when large)."""
    return spark.read.schema(PRODUCT_CATALOG).option("multiLine", multi_line).json(path)
