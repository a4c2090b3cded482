"""Every report that has reference SQL returns the same rows in Spark and in DuckDB."""

import pytest

from cardrecon import jobs
from cardrecon.plans.reference import reference_sql
from tests.compare import diff, duckdb_rows, spark_rows
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(SQL[name], folder)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name}: only in Spark {only_spark}; only in SQL {only_sql}"
