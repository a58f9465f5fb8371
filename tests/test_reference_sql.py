"""Each query with reference SQL returns exactly what DuckDB returns for that SQL on the same tables."""

import pytest

from cuadra.plans import jobs
from cuadra.plans.sql import reference_sql
from tests.sqlcompare import data_dir, diff, duck, rows_of_spark, rows_of_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(n for n in SQL if hasattr(jobs, n)))
@pytest.mark.parametrize("scale", ["sf0.001"])
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(folder), SQL[name], df.columns)
    assert got == want, diff(got, want)
