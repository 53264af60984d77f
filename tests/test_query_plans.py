"""Tests for the physical plan properties that the jobs need at scale."""

import re

import pytest
from pyspark.sql import functions as F

from outyears import ExportOptions
from outyears.cli import find_jobs
from outyears.plans.inputs import make_repartitioner
from outyears.sources import tables
from outyears.sources.deliveries import get_current_files, read_workbooks

JOBS = find_jobs()


@pytest.fixture
def plan(spark, tiny_dir, capsys, monkeypatch):
    """Return a function that captures a job's physical plan, treating its input as large."""
    monkeypatch.setattr(tables, "BYTES_TO_BUSY_A_CORE", 0)

    def explain(name: str, **options) -> str:
        JOBS[name](spark, tiny_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_years(plan: str) -> list[int]:
    schemas = "".join(re.findall("ReadSchema: .*", plan))
    return sorted({int(year) for year in re.findall(r"x([0-9]{4}):", schemas)})


@pytest.mark.parametrize("name", ["edition_facts", "tidy_ledger", "classify_lines"])
def test_compilation_avoids_shuffles_and_python_udfs(plan, name):
    assert not re.search(r"\bExchange|Python|Arrow|Cartesian|NestedLoop", plan(name))


def test_current_release_filter_is_pushed_down(plan):
    pushed_filters = "".join(
        re.findall(
            "PushedFilters: .*",
            plan("export_current_vintage", export=ExportOptions(enabled=False)),
        )
    )
    assert (
        "EqualTo(base_year,2022)" in pushed_filters
        and "EqualTo(budget_type,outlays)" in pushed_filters
    )


def test_unused_year_columns_are_pruned(plan):
    assert get_scanned_years(plan("totals_as_known_monthly")) == [2015]
    assert get_scanned_years(plan("cap_category_totals"))[0] == 2006
    assert (
        get_scanned_years(
            plan("export_defense_projections", export=ExportOptions(enabled=False))
        )[0]
        == 2006
    )
    assert get_scanned_years(plan("account_turnover")) == []


@pytest.mark.parametrize("name", ["top_accounts_by_function", "request_top_movers"])
def test_rankings_apply_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan(name))


@pytest.mark.parametrize("by_release", [False, True])
def test_single_vintage_is_repartitioned_across_all_cores(
    spark, small_dir, spread_inputs, by_release
):
    latest_lines = tables.read_lines(spark, small_dir).filter("base_year = 2022")
    lines = make_repartitioner(small_dir, by_release=by_release)(latest_lines)
    partition_sizes = [
        row["count"] for row in lines.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= min(spark.sparkContext.defaultParallelism, 32)
    assert sum(partition_sizes) == latest_lines.count()


def test_discretionary_line_subquery_does_not_shuffle(
    spark, tiny_dir, spread_inputs, capsys
):
    JOBS["edition_facts"](spark, tiny_dir).explain("formatted")
    main_plan, subquery_plan = capsys.readouterr().out.split("===== Subqueries =====")
    assert re.search(r"\bExchange", main_plan) and "Exchange" not in subquery_plan


def test_get_current_files_does_not_shuffle_content(
    spark, tiny_dir, many_partitions, capsys
):
    get_current_files(read_workbooks(spark, tiny_dir)).explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)


def test_each_cell_is_parsed_once(plan):
    assert plan("edition_facts").count("regexp_extract(concat(cell") == 1
