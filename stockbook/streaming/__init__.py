"""Incremental ingest of arriving extract files with Structured Streaming."""

from stockbook.streaming.ingest import (
    IngestPaths,
    count_fact,
    ingest_counts,
    ingest_movements,
    ingest_sales,
    read_batches,
)

__all__ = ["IngestPaths", "count_fact", "ingest_counts", "ingest_movements", "ingest_sales", "read_batches"]
