"""Tests that every job with an exact result matches its reference SQL run in DuckDB."""

from pathlib import Path

import pytest

import riskframe
from riskframe.cli import find_jobs
from tests.comparison import assert_tables_equal, run_sql, get_sql_path

EXACT_JOBS = {
    name: job for name, job in find_jobs().items() if get_sql_path(job).exists()
}


def test_every_sql_file_belongs_to_a_job():
    """SQL files in the optional ``llm`` subpackage are excluded because it has its own tests."""
    package_dir = Path(riskframe.__file__).parent
    sql_files = set(package_dir.rglob("*.sql")) - set(package_dir.glob("llm/*.sql"))
    assert sql_files == {get_sql_path(job) for job in EXACT_JOBS.values()}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_sample_data(spark, small_dir, name):
    job = EXACT_JOBS[name]
    expected = run_sql(get_sql_path(job).read_text(), small_dir)
    assert_tables_equal(job(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_case_data_with_nan_as_null(
    spark, odd_dir, odd_dir_with_nans, name
):
    job = EXACT_JOBS[name]
    expected = run_sql(get_sql_path(job).read_text(), odd_dir)
    assert_tables_equal(job(spark, odd_dir_with_nans).toArrow(), expected)
