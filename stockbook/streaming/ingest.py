"""Exactly-once loading of arriving extract files.

Each ingest reads new files with a declared schema as a file stream and
hands every micro-batch to ``foreachBatch``.  A batch writes its output
to its own folder (``batch=<id>``), overwriting an earlier attempt, and
checks ids against every *other* batch folder.  Spark replays an
uncommitted batch after a restart with the same files, so a replay
rewrites the same rows and nothing is lost or doubled, whatever the batch
boundaries.  Progress lives in the checkpoint folder.

Drops, and the files of one drop, must arrive in order (a later one's batch
never runs before an earlier one's); within a batch any number of drops is handled by the same
set-based load the one-pass build uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockbook.operators import facts
from stockbook.operators.joins import join_dimension
from stockbook.sources.extracts import SALE_EXTRACT, STOCK_COUNTS, STOCK_MOVES


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingest reads from and writes to."""

    source: str
    output: str
    rejects: str
    checkpoint: str


def read_batches(spark: SparkSession, path: str, exclude_batch: int | None = None) -> DataFrame | None:
    """All rows written so far under ``path`` (one folder per batch),
    optionally leaving out one batch; None before the first batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    parts = [s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("batch=")]
    keep = [f"{path}/{n}" for n in parts if exclude_batch is None or n != f"batch={exclude_batch}"]
    if not keep:
        return None
    return spark.read.parquet(*keep)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _load_once(batch: DataFrame, batch_id: int, paths: IngestPaths, id_column: str, load: Callable[..., facts.LoadResult], gate: DataFrame | None = None) -> None:
    """Load a batch's rows, but for ids already in the fact or rejected from the same drop by an earlier batch.

    Only the first copy of an id in a drop can load, so a copy that follows a
    rejected one in a later batch is a duplicate, as it is when both arrive together.
    The checked rows are kept while the batch is written, as both outputs read them.
    """
    spark = batch.sparkSession
    kept: list[DataFrame] = []

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]

    loaded = read_batches(spark, paths.output, exclude_batch=batch_id)
    rejected = read_batches(spark, paths.rejects, exclude_batch=batch_id)
    again = None
    if rejected is not None:
        seen = rejected.select(F.col("drop_date").alias("_drop"), F.col(id_column).alias("_id")).distinct()
        same = F.col("drop_date").eqNullSafe(F.col("_drop")) & F.col(id_column).eqNullSafe(F.col("_id"))
        again = join_dimension(batch, seen, same, "left_semi").select("drop_date", "line_no", id_column, F.lit("duplicate").alias("reason"))
        batch = join_dimension(batch, seen, same, "left_anti")
    stopped = None
    if gate is not None:
        failed = F.broadcast(gate.where(~F.col("passed")).select("drop_date"))
        stopped = batch.join(failed, "drop_date", "left_semi").select("drop_date", "line_no", id_column, F.lit("drop_stopped").alias("reason"))
        batch = batch.join(failed, "drop_date", "left_anti")
    result = load(batch, loaded_ids=None if loaded is None else loaded.select(id_column), keep=keep, keep_repeated=keep)
    _write_batch(result.loaded, paths.output, batch_id)
    rejects = result.rejects
    for more in (again, stopped):
        rejects = rejects if more is None else rejects.unionByName(more)
    _write_batch(rejects, paths.rejects, batch_id)
    for rows in kept:
        rows.unpersist()


def _stream(spark: SparkSession, paths: IngestPaths, schema: T.StructType, fmt: str, handler: Callable[[DataFrame, int], None], options: dict | None):
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    query = (
        reader.load(paths.source)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_sales(
    spark: SparkSession,
    paths: IngestPaths,
    products: DataFrame,
    stores: DataFrame,
    versions: DataFrame,
    fmt: str = "parquet",
    options: dict | None = None,
    gate: DataFrame | None = None,
):
    """Load every arrived sales file once into the sales fact.

    ``gate`` (drop_date, passed) names drops that must not load; their rows
    go to the rejects.

    ``versions`` is the cost dimension to stamp with; with the bookkeeping
    columns of a full history build, each sale sees the versions merged up
    to its drop.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        def load(rows: DataFrame, **options) -> facts.LoadResult:
            result = facts.load_sales(rows, products, stores, versions, **options)
            return facts.LoadResult(result.loaded.select(*facts.SALE_COLUMNS), result.rejects)

        _load_once(batch, batch_id, paths, "transaction_id", load, gate)

    return _stream(spark, paths, SALE_EXTRACT, fmt, handle, options)


def ingest_movements(
    spark: SparkSession,
    paths: IngestPaths,
    products: DataFrame,
    stores: DataFrame,
    fmt: str = "parquet",
    options: dict | None = None,
    gate: DataFrame | None = None,
):
    """Load every arrived movement file once into the ledger; rows that
    break ledger rules, and rows of drops that ``gate`` stops, go to the
    rejects with a reason."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _load_once(batch, batch_id, paths, "movement_id", lambda rows, **options: facts.load_movements(rows, products, stores, **options), gate)

    return _stream(spark, paths, STOCK_MOVES, fmt, handle, options)


def ingest_counts(
    spark: SparkSession,
    paths: IngestPaths,
    products: DataFrame,
    stores: DataFrame,
    fmt: str = "parquet",
    options: dict | None = None,
):
    """Land every arrived stock-count file once.  Each batch keeps its best
    row per position; :func:`count_fact` applies the tie rule across
    batches, so a later, better count replaces an earlier one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = facts.pick_counts(facts.count_rows(batch, products, stores))
        _write_batch(rows, paths.output, batch_id)

    return _stream(spark, paths, STOCK_COUNTS, fmt, handle, options)


def count_fact(spark: SparkSession, output: str) -> DataFrame | None:
    """The snapshot fact: one row per position over all batches."""
    rows = read_batches(spark, output)
    return None if rows is None else facts.pick_counts(rows.drop("batch"))


def fact_rows(spark: SparkSession, output: str, columns: list[str]) -> DataFrame | None:
    rows = read_batches(spark, output)
    return None if rows is None else rows.select(*columns)


__all__ = ["IngestPaths", "count_fact", "fact_rows", "ingest_counts", "ingest_movements", "ingest_sales", "read_batches"]
