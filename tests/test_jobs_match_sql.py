"""Every job with stated SQL returns the same rows as that SQL, on the regular
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from filingstat import jobs
from filingstat.expected_sql import all_expected_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

JOB_FOR = {"fact_value_join": jobs.fact_value_join_job}

CASES = sorted(all_expected_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    job = JOB_FOR.get(name) or getattr(jobs, name)
    df = job(spark, base)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(base, all_expected_sql()[name])
    assert_same_rows(df.columns, rows, cols, expected, name)
