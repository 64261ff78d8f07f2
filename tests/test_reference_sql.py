"""Queries against their plain-SQL statements, run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from stockbook.plans import queries as q

TABLES = ["sale_extract", "stock_moves", "cost_extract", "product_catalog", "store_master", "stock_counts", "cost_notices"]

CASES = [
    (q.staged_row_counts, q.STAGED_ROW_COUNTS_SQL),
    (q.sale_copies, q.SALE_COPIES_SQL),
    (q.mixed_date_readings, q.MIXED_DATE_READINGS_SQL),
    (q.sku_spellings, q.SKU_SPELLINGS_SQL),
    (q.repeated_keys, q.REPEATED_KEYS_SQL),
    (q.drop_gate, q.DROP_GATE_SQL),
]


def _norm(v):
    return v if v is not None else "\\N"


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, data_dir, query, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = sorted(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    got = sorted(tuple(_norm(v) for v in row) for row in query(spark, data_dir).collect())
    assert got == want
