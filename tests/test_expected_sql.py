"""Each query with expected-result SQL returns the same multiset of rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from conftest import DATA_ROOT
from lakeforge.expected_sql import expected_sql
from queries_by_name import job

SQL = expected_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, name, scale):
    folder = f"{DATA_ROOT}/{scale}"
    columns, expected = duckdb_rows(folder, SQL[name])
    df = job(name)(spark, folder)
    assert df.columns == columns
    problem = diff(df.collect(), expected)
    assert not problem, problem
