"""Joins against dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped to every task; larger ones
# are joined by shuffle (adaptive execution splits skewed keys there).
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counted where they lie; none are moved)."""
    return df.count() <= limit


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a (possibly large) fact to a dimension.

    The dimension is broadcast when its row count is proven to be at most
    ``limit``; otherwise the join shuffles and relies on adaptive execution
    to split hot keys.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, limit) else dim
    return fact.join(side, on, how)
