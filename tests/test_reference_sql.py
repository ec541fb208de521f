"""Each job with an exact result equals its DuckDB statement, on regular and odd tables."""

import pytest

from tests.helpers import duckdb_rows, spark_rows
from wayfarer.plans import jobs

NAMES = sorted(jobs.REFERENCE_SQL)
FUNCTIONS = {"message_envelope": jobs.message_envelope_job}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    fn = FUNCTIONS.get(name) or getattr(jobs, name)
    got = spark_rows(fn(spark, tables))
    want = duckdb_rows(jobs.REFERENCE_SQL[name], tables)
    assert len(got) == len(want)
    assert got == want
