"""Null-safe value comparison used by change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from stockbook.functions.parsing import strip_space

# Numbers closer than this are equal.
NUMERIC_TOLERANCE = 1e-6


def values_equal(a: Column, b: Column, data_type: DataType) -> Column:
    """Two NULLs are equal, a NULL and a value differ; never NULL itself.

    Text compares after removing surrounding white space (case-sensitive);
    numbers compare within ``NUMERIC_TOLERANCE``; anything else exactly.
    """
    if isinstance(data_type, StringType):
        return strip_space(a).eqNullSafe(strip_space(b))
    if isinstance(data_type, NumericType):
        both_null = a.isNull() & b.isNull()
        close = F.abs(a - b) < F.lit(NUMERIC_TOLERANCE)
        return both_null | F.coalesce(close, F.lit(False))
    return a.eqNullSafe(b)


def values_differ(a: Column, b: Column, data_type: DataType) -> Column:
    return ~values_equal(a, b, data_type)
