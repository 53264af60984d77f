"""Tests for staging raw files into a data directory with full and incremental loads."""

import re
from collections import defaultdict
from pathlib import Path

import pytest

from outyears import ExportOptions
from outyears.plans.annual_run import compile_ledger_from_workbooks
from outyears.plans.compilation import edition_facts
from outyears.plans.deflators import ingest_deflator_workbooks
from outyears.plans.exports import export_deflator_history
from outyears.plans.quality import repeated_lines
from outyears.plans.rankings import audit_sample
from outyears.plans.reports import function_share_of_gdp
from outyears.plans.staging import (
    LOOKUP_FILES,
    append_new_releases,
    stage_data_folder,
    stage_ledger_lines,
)
from outyears.sources import tables
from outyears.sources.tables import read_lines
from tests import brute_force
from tests.builders import add_table_file, make_deliveries_table, make_workbook
from tests.compare import assert_matches_reference_sql, assert_same_rows, collect_rows


def expected_lines(data_dir: str) -> list[dict]:
    return [
        {"base_year": file["release"][0], "budget_type": file["release"][1], **cells}
        for file in brute_force.workbooks(data_dir)
        for cells in file["lines"].values()
    ]


def expected_raw_tables(data_dir: str) -> dict[str, list[dict]]:
    rows_by_table = defaultdict(list, ledger_lines=expected_lines(data_dir))
    for file in brute_force.table(data_dir, "deflator_workbooks"):
        sheet = brute_force.parse_first_sheet(file["content"])
        header = min(row_number for row_number, row in sheet.items() if min(row) <= 3)
        for row in (
            row
            for row_number, row in sheet.items()
            if row_number > header and min(row) <= 4
        ):
            rows_by_table["deflator_rows"].append(
                {f"col_{c}": row.get(n) for n, c in enumerate("abcd", 1)}
            )
    lookups = {
        f["file_name"]: f["content"]
        for f in brute_force.table(data_dir, "lookup_files")
    }
    for table, file_name in LOOKUP_FILES.items():
        header, *records = brute_force.parse_csv_rows(lookups.get(file_name, "absent"))
        for record in records:
            cells = zip(header, brute_force.names(header), record)
            row = {
                n: brute_force.padded(x) if "code" in n else x
                for h, n, x in cells
                if h and x
            }
            rows_by_table[table] += [row] * bool(row)
    return rows_by_table


def test_preserves_all_extra_identifier_columns(spark, inbox, tmp_path):
    extra_cols = [f"extra_{i}" for i in range(60)] + ["note"]
    header = [2022, "Line ID", "FY", *extra_cols]
    rows = [[5, "mine", "own", *extra_cols[:-1], note] for note in ("note", "other")]
    files = make_deliveries_table(
        ("BUDGET-2022-DB-2.xlsx", 0, make_workbook([header, *rows]))
    )
    add_table_file(inbox, files, "ledger_workbooks")
    compile_ledger_from_workbooks(spark, inbox, out_dir=f"{tmp_path}/compiled")
    staged = stage_ledger_lines(spark, inbox, out_dir=inbox)
    compiled = spark.read.parquet(f"{tmp_path}/compiled/facts")
    for df in (staged, compiled, edition_facts(spark, inbox)):
        assert sorted(collect_rows(df, *extra_cols)) == [tuple(row[3:]) for row in rows]
    assert set(collect_rows(staged, "line_id_", "fy")) == {("mine", "own")}
    assert set(collect_rows(compiled, "fy_", "fy")) == {("own", 2022)}
    assert repeated_lines(spark, inbox).isEmpty()


def test_line_ids_and_audit_sample_are_independent_of_partitioning(
    spark, small_dir, tmp_path, monkeypatch
):
    results = []
    for min_bytes in (0, 2**62):
        monkeypatch.setattr(tables, "MIN_BYTES_TO_SPREAD", min_bytes)
        staged = stage_ledger_lines(spark, small_dir, out_dir=f"{tmp_path}/{min_bytes}")
        results.append(
            collect_rows(staged)
            + collect_rows(audit_sample(spark, f"{tmp_path}/{min_bytes}"))
        )
    assert_same_rows(*results)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_staged_data_profile_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for table, rows in expected_raw_tables(data_dir).items():
        for name in {name for row in rows for name in row}:
            if values := [row[name] for row in rows if isinstance(row.get(name), str)]:
                counts = len(rows), len(values), len(set(values))
                expected.append((table, name, *counts, min(values), max(values)))
    assert_same_rows(collect_rows(stage_data_folder(spark, data_dir)), expected)


def test_end_to_end_from_raw_files_to_reports_and_exports(spark, tiny_dir, tmp_path):
    raw_dir = tmp_path / "raw"
    staged_dir = str(tmp_path / "staged")
    files = brute_force.current(tiny_dir, "ledger_workbooks", "xlsx")
    for table in ("deflator_workbooks", "lookup_files"):
        files += brute_force.table(tiny_dir, table)
    latest_workbook = make_workbook([["Subfunction Code", 2020], [51, 7]])
    for file in [
        *files,
        {"file_path": "BUDGET-2022-DB-2.xlsx", "content": latest_workbook},
    ]:
        path = raw_dir / (file.get("file_path") or file["file_name"])
        content = file["content"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())

    profile = collect_rows(stage_data_folder(spark, None, str(raw_dir), staged_dir))
    shares = function_share_of_gdp(spark, staged_dir)
    assert_matches_reference_sql(shares, "function_share_of_gdp", staged_dir)
    assert not shares.isEmpty()
    history = export_deflator_history(
        spark, staged_dir, export=ExportOptions(enabled=False)
    )
    deflators = ingest_deflator_workbooks(spark, tiny_dir).drop("amount_gdp")
    assert_same_rows(collect_rows(history), collect_rows(deflators))

    written_paths = sorted(Path(staged_dir).rglob("*"))
    assert_same_rows(
        collect_rows(stage_data_folder(spark, None, str(raw_dir), staged_dir)), profile
    )
    assert sorted(Path(staged_dir).rglob("*")) == written_paths
    (raw_dir / "BUDGET-2022-DB-1.xlsx").write_bytes(latest_workbook)
    with pytest.raises(FileExistsError, match="other rows"):
        stage_ledger_lines(spark, None, str(raw_dir), staged_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_incremental_loads_match_full_load_and_decode_each_file_once(
    spark, request, folder, tmp_path, decodes
):
    data_dir = request.getfixturevalue(folder)
    lines, expected = expected_lines(data_dir), []
    releases = {(row["base_year"], row["budget_type"]) for row in lines}
    for name in {name for row in lines for name in row} - {"base_year", "budget_type"}:
        first_vintage = min(row["base_year"] for row in lines if name in row)
        for release in releases:
            release_rows = (
                row
                for row in lines
                if (row["base_year"], row["budget_type"]) == release
            )
            amounts = [
                brute_force.dollars(row[name]) for row in release_rows if name in row
            ]
            total = sum(amounts, 0.0) if re.fullmatch("x[0-9]{4}", name) else None
            load_number = 1 + (first_vintage > 2018) + (first_vintage > 2021)
            expected.append((*release, name, load_number, len(amounts), total))
    for _ in range(2):
        profile = append_new_releases(spark, data_dir, None, str(tmp_path))
        assert_same_rows(collect_rows(profile), expected)
    assert decodes.value == len(brute_force.workbooks(data_dir))

    appended = read_lines(spark, str(tmp_path))
    full_load = stage_ledger_lines(spark, data_dir)
    assert sorted(appended.columns) == sorted(
        tables.rename_reserved_columns(full_load).columns
    )
    assert_same_rows(
        collect_rows(appended),
        collect_rows(tables.rename_reserved_columns(full_load), *appended.columns),
    )


def test_incremental_load_accepts_late_arriving_files_but_rejects_reissues(
    spark, inbox
):
    def run_load() -> list[tuple]:
        append_new_releases(
            spark, inbox, None, inbox, [range(2021, 2022), range(2022, 2023)]
        )
        return sorted(collect_rows(edition_facts(spark, inbox), "base_year", "fy"))

    files = make_deliveries_table(
        ("BUDGET-2021-DB-2.xlsx", 0, make_workbook([[2020], [1]])),
        ("BUDGET-2022-DB-2.xlsx", 1, make_workbook([[2031], [2]])),
        ("late/BUDGET-2021-DB-2.xlsx", 1, make_workbook([[2019], [3]])),
        ("BUDGET-2021-DB-2.xlsx", 2, make_workbook([[2020], [4]])),
    )
    add_table_file(inbox, files[:1], "ledger_workbooks")
    assert run_load() == [(2021, 2020)]
    add_table_file(inbox, files[1:3], "ledger_workbooks")
    assert run_load() == [(2021, 2019), (2021, 2020), (2022, 2031)]
    add_table_file(inbox, files[3:], "ledger_workbooks")
    with pytest.raises(ValueError, match="reissued"):
        run_load()
