"""Every query that has a DuckDB statement returns what the statement returns.

Both run over the same Parquet tables: the regular sf0.01 tables and the small
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from readerscope.operators.sql import available, load_sql
from readerscope.plans import jobs, lasting, loading, models, weekly
from tests.oracle import compare, duckdb_connection


def job(name: str):
    for module in (jobs, loading, models, weekly, lasting):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(available()) - {"catch_up_weeks"}))  # many small loads: tested on fewer rows
def test_query_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    con = duckdb_connection(root)
    problems = compare(job(name)(spark, root), con, load_sql(name))
    assert not problems, problems
