"""stockbook: a Spark-native sales and stock warehouse.

The package cleans daily retail extracts, keeps overwrite and versioned
(SCD Type 2) dimensions with a change log, loads facts idempotently at the
cost valid on the day of sale, builds margin and stock-reconciliation marts,
and runs data-quality checks and reports.  Every operator is a function from
DataFrames to DataFrames; only ``sources`` and ``plans`` write.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
