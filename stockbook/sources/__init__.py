"""Reading raw extracts and writing warehouse tables."""

from stockbook.sources.extracts import (
    EXTRACT_SCHEMAS,
    read_extract,
    read_csv_extract,
    read_json_catalog,
    conform_to_schema,
)

__all__ = [
    "EXTRACT_SCHEMAS",
    "read_extract",
    "read_csv_extract",
    "read_json_catalog",
    "conform_to_schema",
]
