"""Every job that has a plain-SQL statement of its result must agree with
that SQL, run by DuckDB over the same stored tables."""

import pytest

import frames
from meteoloom import sql_statements
from meteoloom.plans import jobs

STATEMENTS = sql_statements.statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, scale):
    root = frames.data_dir(scale)
    cols, actual = frames.spark_rows(getattr(jobs, name)(spark, root))
    sql_cols, expected = frames.duckdb_rows(root, STATEMENTS[name])
    assert [c.lower() for c in cols] == [c.lower() for c in sql_cols]
    assert frames.diff(expected, actual) == ""
