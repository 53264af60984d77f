"""Check that every job with a SQL definition returns the same rows as that query."""

import pytest

from outyears.cli import find_jobs
from outyears.definitions import has_sql_definition
from tests.compare import assert_matches_reference_sql

JOBS = {name: job for name, job in find_jobs().items() if has_sql_definition(name)}


@pytest.mark.usefixtures("spread_inputs")
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_sample_data(spark, tiny_dir, name):
    assert_matches_reference_sql(JOBS[name](spark, tiny_dir), name, tiny_dir)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_edge_cases_without_broadcast_joins(
    spark, odd_dir, name
):
    assert_matches_reference_sql(JOBS[name](spark, odd_dir), name, odd_dir)
