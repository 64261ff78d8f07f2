"""Parameterised SQL over warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, text: str, tables: dict[str, DataFrame], **params) -> DataFrame:
    """Run ``text`` with named parameters (``:name``) over ``tables``.

    Each table is registered as a temporary view under its key; parameters
    are bound by Spark, never spliced into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or None)
