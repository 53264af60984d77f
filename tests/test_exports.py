"""Tests for CSV exports and the annual run."""

import csv
from datetime import datetime, timedelta
from itertools import count

import duckdb
import pyarrow as pa
import pytest

from outyears import Edition, ExportOptions
from outyears.plans.annual_run import (
    annual_run_from_files,
    archive_annual_run,
    compile_ledger_from_workbooks,
    run_annual,
)
from outyears.plans.exports import (
    export_current_vintage,
    export_deflator_history,
    export_real_gdp,
)
from outyears.schema import AUTHORITY, BUDGET_TYPES, RELEASE_KEY
from outyears.sources.exports import read_export
from outyears.sources.versions import VersionedTable
from tests import brute_force
from tests.builders import line, make_edge_case_files, make_workbook, write_tables
from tests.compare import assert_same_rows, collect_rows

STARTED_AT = datetime(2021, 6, 3, 9, 5)
EXPORT_SUFFIX = "_Updated.2021-06-03.0905.csv"

EDGE_CASE_NAMES = [
    'a, "b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    " padded ",
    "#1",
    "É ",
    '"',
    None,
]


def options(folder, **kwargs) -> ExportOptions:
    return ExportOptions(str(folder), clock=lambda: STARTED_AT, **kwargs)


def list_exported_files(folder) -> list[str]:
    return sorted(path.name for path in folder.glob("*.csv"))


def test_csv_export_round_trips(spark, tmp_path):
    lines = [
        line(account_name=name, x2020="1.0005", x2027="-98200000")
        for name in EDGE_CASE_NAMES
    ]
    facts = export_current_vintage(
        spark, write_tables(tmp_path, lines), export=options(tmp_path)
    )
    path = tmp_path / f"omb.outlays.FY2022{EXPORT_SUFFIX}"
    assert set(collect_rows(read_export(spark, str(path), facts.schema))) == set(
        collect_rows(facts)
    )

    records = []
    for part_path in path.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    assert list(records[0]) == facts.columns
    assert sorted(r["account_name"] for r in records) == sorted(
        2 * [name or "NA" for name in EDGE_CASE_NAMES]
    )
    assert {record["agency_code"] for record in records} == {"010"}


def test_small_exports_are_single_sorted_files_with_configurable_headers(
    spark, odd_dir, tmp_path
):
    export_real_gdp(spark, odd_dir, export=options(tmp_path, dotted_headers=True))
    header, *records = (
        (tmp_path / f"GDP.as.of.FY2022{EXPORT_SUFFIX}").read_text().splitlines()
    )
    assert header.split(",")[:3] == ["FY", "amount.gdp", "deflator.index.gdp.2012"]
    assert records == sorted(records) and records[1].startswith("1997,NA,")

    export_deflator_history(spark, odd_dir, export=options(tmp_path))
    history_path = (
        tmp_path / f"omb.tbl.10.1.historical.deflators_FY2008.to.2022{EXPORT_SUFFIX}"
    )
    assert history_path.read_text().startswith(
        "table_base_year,fy,index,index_base_year\n"
    )


@pytest.mark.parametrize("job", [export_current_vintage, export_real_gdp])
def test_existing_export_is_never_overwritten(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, export=options(tmp_path))
    with pytest.raises(FileExistsError):
        job(spark, odd_dir, export=options(tmp_path))


@pytest.mark.parametrize(
    "job", [export_current_vintage, export_real_gdp, annual_run_from_files]
)
def test_disabled_export_returns_same_rows_without_writing(
    spark, odd_dir, tmp_path, job
):
    dry_run_df = job(spark, odd_dir, export=options(tmp_path, enabled=False))
    assert_same_rows(collect_rows(dry_run_df), collect_rows(job(spark, odd_dir)))
    assert list(tmp_path.iterdir()) == []


def test_annual_run_uses_one_timestamp_and_reports_missing_or_unreadable_files(
    spark, odd_dir, tmp_path, caplog
):
    minutes = count()
    export_options = ExportOptions(
        str(tmp_path), clock=lambda: STARTED_AT + timedelta(minutes=next(minutes))
    )
    run = run_annual(
        spark, odd_dir, edition=Edition(from_year=2017), export=export_options
    )
    export_names = [
        "GDP.as.of.FY2022",
        "fydp.defense.compilation.as.of.FY2022",
        "omb.outlays.FY2022",
        "omb.tbl.10.1.deflators.2022",
    ]
    assert list_exported_files(tmp_path) == [
        name + EXPORT_SUFFIX for name in export_names
    ]
    assert run.missing_vintages == [2017, 2018]
    assert sorted(collect_rows(run.unreadable_files, "file_id")) == [(7,), (13,)]
    assert (
        "outlays 2018: no workbook" in caplog.text
        and "outlays 2020: 1 unreadable" in caplog.text
    )


def test_annual_run_respects_edition_settings(spark, odd_dir, tmp_path):
    edition = Edition(AUTHORITY, to_year=2021, index_base_year=2017)
    facts, _, deflators, _ = run_annual(
        spark, odd_dir, edition=edition, export=options(tmp_path)
    ).products
    assert f"omb.budget.authority.FY2021{EXPORT_SUFFIX}" in list_exported_files(
        tmp_path
    )
    assert facts.rows.columns[-2:] == [
        "amount_deflated_gdp_2017",
        "amount_deflated_gdp_2021",
    ]
    assert set(collect_rows(deflators.rows, "table_base_year", "index_base_year")) == {
        (2021, 2017)
    }


def test_annual_run_decodes_each_file_once_and_persists_tables(
    spark, odd_dir, tmp_path, decodes
):
    run = run_annual(spark, odd_dir, out_dir=str(tmp_path))
    for df in (
        run.facts,
        run.unreadable_files,
        *(product.rows for product in run.products),
    ):
        df.collect()
    assert decodes.value == sum(
        "outlays" in f["release"] for f in brute_force.workbooks(odd_dir)
    )
    assert (
        len(brute_force.read_parquet_rows(tmp_path / "facts")) == run.facts.count() > 0
    )
    assert len(brute_force.read_parquet_rows(tmp_path / "rejected_files")) == 2


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_archive_contains_both_budget_types_and_matches_exports(
    spark, request, folder, tmp_path, decodes
):
    data_dir = request.getfixturevalue(folder)
    out_dir = str(tmp_path)
    result = collect_rows(
        archive_annual_run(spark, data_dir, None, out_dir, export=options(tmp_path))
    )
    assert decodes.value == len(brute_force.workbooks(data_dir))
    assert [
        len(list_exported_files(tmp_path / "run-1" / budget_type))
        for budget_type in BUDGET_TYPES
    ] == [4, 4]

    editions = map(Edition, BUDGET_TYPES)
    ledger_dfs = (
        compile_ledger_from_workbooks(spark, data_dir, edition=edition)
        for edition in editions
    )
    facts = pa.concat_tables(df.toArrow() for df in ledger_dfs)
    archived_df = VersionedTable(spark, f"{out_dir}/facts", RELEASE_KEY).read()
    assert_same_rows(
        collect_rows(archived_df, *facts.column_names), collect_rows(facts)
    )
    summary_sql = """
        SELECT budget_type, base_year, fy, count(*), sum(amount), sum(amount_deflated_gdp_2022),
            count(*) FILTER (bca_original_security_category = 'BCA.security'),
            count(*) FILTER (base_year = 2022),
            count(*) FILTER (function_code = '050' AND fy >= base_year - 2)
        FROM facts GROUP BY ALL
    """
    assert_same_rows(
        result, duckdb.from_arrow(facts).query("facts", summary_sql).fetchall()
    )


def test_archive_rerun_matches_dry_run(spark, odd_dir, tmp_path):
    def run_archive(**kwargs) -> list[tuple]:
        export_options = options(tmp_path, **kwargs)
        return collect_rows(
            archive_annual_run(
                spark, odd_dir, None, str(tmp_path), export=export_options
            )
        )

    dry_run_rows = run_archive(enabled=False)
    assert list(tmp_path.iterdir()) == []
    run_archive()
    assert_same_rows(run_archive(), dry_run_rows)
    rejected_df = VersionedTable(spark, f"{tmp_path}/rejected_files").read()
    assert sorted(collect_rows(rejected_df.dropna(), "file_id")) == [(7,), (13,)]


@pytest.mark.parametrize("job", [run_annual, archive_annual_run])
def test_annual_run_exports_nothing_when_anchor_year_is_missing(spark, tmp_path, job):
    workbook = make_workbook([["Title"], ["2021", "5", "1"]])
    deflator_workbooks = pa.table(
        {"file_path": ["raw/2022_tbl.10.1.xlsx"], "content": [workbook]}
    )
    data_dir = write_tables(
        tmp_path,
        [],
        **make_edge_case_files() | {"deflator_workbooks": deflator_workbooks},
    )
    with pytest.raises(ValueError, match="anchor year"):
        job(spark, data_dir, export=options(tmp_path))
    assert list(tmp_path.rglob("*.csv")) == []
