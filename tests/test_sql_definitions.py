"""Check that every job with an SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from shelfprice.cli import discover_jobs
from shelfprice.sql_definitions import sql_definitions
from tests.support import assert_same_rows, run_sql

DEFINITIONS = sql_definitions()


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_rows(
        discover_jobs()[name](spark, data_dir).toArrow(),
        run_sql(DEFINITIONS[name], data_dir),
    )


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_on_sample_tables(spark, tiny_dir, name):
    assert_job_matches_sql(spark, name, tiny_dir)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, as_if_large, name):
    assert_job_matches_sql(spark, name, odd_dir)
