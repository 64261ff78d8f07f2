"""Tables written to the folder that all executors share, so no lost executor takes results with it."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession) -> str:
    """A fresh path below the session's checkpoint folder (`spark.checkpoint.dir`).

    A local session without that setting gets a temporary folder; a cluster
    must name one that its machines share.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/{uuid4().hex}"


def _write(df: DataFrame, folder: str) -> None:
    """Write a table and delete the shuffle files that only this write used.

    Spark would keep them until the driver's next garbage collection, so a
    job of many steps could fill the executors' disks with them.
    """
    conf = df.sparkSession.conf
    before = conf.get(DELETE_SHUFFLES)
    conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(DELETE_SHUFFLES, before)


def stored(df: DataFrame) -> DataFrame:
    """Write a result once and read it from there: later steps neither repeat its work nor depend on executors' disks."""
    folder = new_folder(df.sparkSession)
    _write(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Replaced:
    """A table that every round of a loop replaces; what this object wrote before is deleted then."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder = spark, None

    def store(self, df: DataFrame) -> DataFrame:
        """Write the next version, which may read the last one, and return it as read from there."""
        before, self.folder = self.folder, new_folder(self.spark)
        _write(df, self.folder)
        if before:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self.spark.read.schema(df.schema).parquet(self.folder)
