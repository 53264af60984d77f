"""Tests for invariants shared by all jobs and for the CLI that runs them."""

import pytest

from outyears.cli import find_jobs, main
from outyears.plans.revisions import totals_as_known_monthly
from outyears.streaming.monitors import stream_delivery_sessions
from tests import brute_force
from tests.builders import make_lines_table, make_edge_case_files, write_tables
from tests.compare import assert_matches_reference_sql

JOBS = find_jobs()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory with lookups and deflators but no ledger lines or release files."""
    tables = {
        name: rows[:0] if name.startswith("ledger") else rows
        for name, rows in make_edge_case_files().items()
    }
    data_dir = tmp_path_factory.mktemp("empty")
    return write_tables(data_dir, [], reorganised_lines=make_lines_table([]), **tables)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_ledger_data_for_empty_ledger(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir).toArrow()
    assert len(result) == 0 or not {"amount", "account_code", "line_id"} & set(
        result.column_names
    )


@pytest.mark.parametrize("job", [totals_as_known_monthly, stream_delivery_sessions])
def test_results_are_independent_of_session_time_zone(spark, odd_dir, job):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_matches_reference_sql(job(spark, odd_dir), job.__name__, odd_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cli_lists_jobs(capsys):
    main([])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.usefixtures("spark")
def test_cli_forwards_options_to_job(odd_dir, tmp_path):
    main(
        [
            "export_real_gdp",
            "--data-dir",
            odd_dir,
            "--to-year",
            "2019",
            "--export-dir",
            str(tmp_path),
        ]
    )
    assert len(list(tmp_path.glob("GDP.as.of.FY2019_Updated.*.csv"))) == 1
    main(
        [
            "request_top_movers",
            "--data-dir",
            odd_dir,
            "--set",
            "places=1",
            "--result",
            f"{tmp_path}/top",
        ]
    )
    assert {
        row["move_rank"] for row in brute_force.read_parquet_rows(tmp_path / "top")
    } == {1}


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job --data-dir d",
        "tidy_ledger",
        "category_cube --data-dir d --to-year 2019",
        "tidy_ledger --data-dir d --to-year 2001",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
