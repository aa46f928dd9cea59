"""Each query with reference SQL returns what that SQL returns, on two table sets."""

from __future__ import annotations

import pytest

from fxspark import jobs
from fxspark.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
