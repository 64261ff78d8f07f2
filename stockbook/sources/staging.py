"""Staging: raw extracts landed as they arrived, stamped with a load time and replaced batch by batch."""

from __future__ import annotations

import datetime as dt
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockbook.operators.joins import join_dimension


def stage_extract(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The raw rows with ``loaded_at``; nothing else changes."""
    return raw.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))


def scratch_folder(spark: SparkSession) -> str:
    """A new path that driver and executors share, below ``spark.checkpoint.dir``; local sessions may leave that unset."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        base = tempfile.mkdtemp(prefix="staging-")
    return f"{base}/{uuid4().hex}"


class Staging:
    """Staged extracts below one folder.

    A landing adds its rows first and then the list of batches it replaces;
    readers take each batch from its latest landing.  So a landing that
    fails half-way changes nothing, readers are never disturbed, and a batch
    that arrives empty is cleared by naming it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def land(self, name: str, raw: DataFrame, loaded_at: dt.datetime, batch_column: str | None = None, batches: list[dt.date] | None = None) -> None:
        """Replace the given batches of an extract, by default those that ``raw`` has rows of.

        Without a batch column the whole extract is replaced.  Rows of other
        batches than the given ones are an error of the caller's and stay
        unseen.
        """
        landing = f"landing-{uuid4().hex}"
        rows = f"{self.folder}/rows/{name}/landing={landing}"
        stage_extract(raw, loaded_at).write.parquet(rows)
        if batch_column is None:
            replaced = self.spark.range(1).select(F.lit(None).cast("date").alias("batch"))
        elif batches is None:
            replaced = self.spark.read.schema(raw.schema).parquet(rows).select(F.col(batch_column).cast("date").alias("batch")).distinct()
        else:
            replaced = self.spark.createDataFrame([(b,) for b in batches], "batch date")
        stamped = replaced.select("batch", F.lit(landing).alias("landing"), F.lit(loaded_at).cast("timestamp_ntz").alias("landed_at"))
        stamped.coalesce(1).write.mode("append").parquet(f"{self.folder}/batches/{name}")

    def read(self, name: str, batch_column: str | None = None) -> DataFrame:
        """The rows of every batch as last landed, with ``loaded_at``."""
        batches = self.spark.read.parquet(f"{self.folder}/batches/{name}")
        latest = batches.groupBy("batch").agg(F.max(F.struct("landed_at", "landing"))["landing"].alias("__landing"))
        rows = self.spark.read.parquet(f"{self.folder}/rows/{name}")
        batch = F.col(batch_column).cast("date") if batch_column else F.lit(None).cast("date")
        current = (F.col("landing") == F.col("__landing")) & F.col("__batch").eqNullSafe(F.col("batch"))
        return join_dimension(rows.withColumn("__batch", batch), latest, current, "left_semi").drop("__batch", "landing")
