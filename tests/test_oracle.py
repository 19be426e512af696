"""Every query with a DuckDB statement returns the same multiset of rows,
on the regular tables and on the small copy with nulls and repeats."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from oracle_pairs import PAIRS


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    query, sql = PAIRS[name]
    rows = [tuple(r) for r in query(spark, tables).collect()]
    _, expected = duckdb_rows(tables, sql)
    assert diff(rows, expected) == ""
