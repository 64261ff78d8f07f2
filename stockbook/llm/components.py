"""Connected components of a link table, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.llm.shared import Replaced


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Per node a: the smallest node among its neighbours b and itself."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest member) for every node that has a link.

    `links` has the long columns a and b, in any direction.  Each round ties
    every node's larger neighbours, then its smaller ones, to the smallest of
    them, until all links lead straight to the smallest member.  Rows with a
    null or with a = b link nothing.  Only aggregates and joins on a node are
    used: a node with very many links is reduced before it is shuffled, and
    its join can be split.
    """
    version = Replaced(links.sparkSession)
    held = version.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = held.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while state[0]:
        both = held.union(held.select("b", "a"))
        large = both.join(_least_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.join(_least_neighbours(large), "a")
        tied = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        held = version.store(tied.where("a <> b").distinct())
        before, state = state, held.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return held.select(F.col("a").alias("node"), F.col("b").alias("component")).union(held.select("b", "b").distinct())
