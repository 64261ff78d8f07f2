"""Column expressions shared by the operators (parsing, normalising, comparing)."""

from stockbook.functions.parsing import (
    normalise_sku,
    parse_mixed_dates,
    read_decimal,
    read_int,
    read_timestamp,
    read_flag,
    strip_space,
    date_key,
)
from stockbook.functions.compare import values_equal, values_differ

__all__ = [
    "normalise_sku",
    "parse_mixed_dates",
    "read_decimal",
    "read_int",
    "read_timestamp",
    "read_flag",
    "strip_space",
    "date_key",
    "values_equal",
    "values_differ",
]
