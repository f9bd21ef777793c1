"""Every job against its DuckDB statement, on the smallest tables and on the
copy with nulls, repeated rows and repeated keys."""

import pytest

from shelfscope.plans import jobs
from shelfscope.plans.duckdb_sql import duckdb_queries
from tests.compare import compare_rows, duckdb_over

BATCH_JOBS = sorted(n for n in duckdb_queries() if hasattr(jobs, f"run_{n}"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    got = getattr(jobs, f"run_{name}")(spark, folder).collect()
    want = con.sql(duckdb_queries()[name]).fetchall()
    problems = compare_rows(got, want)
    assert not problems, "\n".join(problems)
