"""Test that every job with an exact result matches its reference SQL query."""

import pytest
from stayscope.jobs import JOBS
from tests.helpers import assert_same_rows, records, run_sql, get_job_sql

EXACT_JOBS = [name for name in JOBS if get_job_sql(name)]


def assert_job_matches_sql(spark, data_dir, name):
    assert_same_rows(
        records(JOBS[name](spark, data_dir)), run_sql(data_dir, get_job_sql(name))
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_job_matches_sql(spark, medium_dir, name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_job_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, empty_dir, name)
