"""Each query with a DuckDB statement of its result agrees with it."""

from __future__ import annotations

import pytest

from barlake.operators import reference_sql
from barlake.plans import jobs
from compare import differences, duckdb_rows

STATEMENTS = reference_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(spark, data_dir, name, tables):
    folder = str(data_dir / tables)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, STATEMENTS[name])
    assert df.columns == cols
    only_spark, only_sql = differences(df.collect(), expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)
