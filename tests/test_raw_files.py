"""Tests comparing the workbook and CSV jobs with a brute-force reference implementation."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from outyears.plans.annual_run import (
    annual_run_from_files,
    compile_ledger_from_workbooks,
)
from outyears.plans.deflators import ingest_deflator_workbooks
from outyears.plans.ingestion import (
    LOOKUP_COLUMNS,
    ingest_ledger_csv,
    ingest_ledger_workbooks,
    ingest_lookup_csv,
)
from outyears.plans.maintenance import reload_reissued_workbooks
from outyears.plans.manifests import (
    deflator_manifest,
    workbook_delivery_audit,
    workbook_layouts,
)
from outyears.plans.revisions import release_diff
from outyears.plans.staging import stage_ledger_lines
from outyears.schema import IDENTIFIER_COLUMNS
from outyears.sources import xlsx
from outyears.sources.tables import rename_reserved_columns, read_lines
from outyears.sources.workbooks import LINES_PER_BATCH
from outyears.sources.xlsx import read_first_sheet
from outyears.streaming.monitors import stream_workbook_arrivals
from tests import brute_force
from tests.builders import (
    make_deflator_table,
    make_deliveries_table,
    make_links_table,
    make_string_table,
    make_workbook,
    make_workbook_from_xml,
    write_tables,
)
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("spread_inputs")

ROWS_PER_FILE = 10_000


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded_dir(data_dir, tmp_path_factory) -> str:
    """Decode the raw files into tables that the reference SQL can query."""
    lines = [
        dict(
            zip(["base_year", "budget_type"], file["release"]),
            **line,
            line_id=file["file_id"] * ROWS_PER_FILE + row_number,
        )
        for file in brute_force.workbooks(data_dir)
        for row_number, line in file["lines"].items()
    ]
    deflators = []
    for file in brute_force.table(data_dir, "deflator_workbooks"):
        vintage = int(Path(file["file_path"]).name[:4])
        rows = [
            (n, row)
            for n, row in brute_force.parse_first_sheet(file["content"]).items()
            if min(row) <= 3
        ]
        deflators += [
            (vintage, n, row.get(1), row.get(2), row.get(3)) for n, row in rows[1:]
        ]
    lookups = {
        file["file_name"]: file["content"]
        for file in brute_force.table(data_dir, "lookup_files")
    }
    header, *functions = brute_force.parse_csv_rows(lookups["functions.csv"])
    return write_tables(
        tmp_path_factory.mktemp("decoded"),
        lines,
        deflator_rows=make_deflator_table(deflators),
        budget_functions=make_string_table(brute_force.names(header), functions),
    )


@pytest.fixture(scope="module")
def raw_dir(data_dir, tmp_path_factory) -> str:
    """Write the current ledger, deflator and lookup files to one download directory."""
    download_dir = tmp_path_factory.mktemp("raw files")
    files = [
        *brute_force.current(data_dir, "ledger_workbooks", "xlsx"),
        *brute_force.current(data_dir, "ledger_csv_files", "csv"),
        *brute_force.table(data_dir, "deflator_workbooks"),
        *brute_force.table(data_dir, "lookup_files"),
    ]
    for file in files:
        path = download_dir / (file.get("file_path") or file["file_name"])
        content = file["content"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(download_dir)


def yearly_amounts(file: dict) -> dict[int, list[float]]:
    amounts = defaultdict(list)
    for line in file["lines"].values():
        for fy, amount in brute_force.facts(line):
            amounts[fy].append(amount)
    return amounts


def test_workbook_ingestion_returns_cells_and_logs_rejected_files(
    spark, data_dir, tmp_path
):
    files = brute_force.workbooks(data_dir)
    expected = [
        (file["file_id"], *file["release"], row_number, name, text)
        for file in files
        for row_number, line in file["lines"].items()
        for name, text in line.items()
    ]
    assert_same_rows(
        collect_rows(ingest_ledger_workbooks(spark, data_dir, out_dir=str(tmp_path))),
        expected,
    )

    delivered = brute_force.table(data_dir, "ledger_workbooks")
    rejected = [
        file for file in delivered if not brute_force.release(file["file_path"], "xlsx")
    ]
    rejected += [file for file in files if not file["readable"]]
    logged = brute_force.read_parquet_rows(tmp_path / "rejected_files")
    assert sorted(row["file_id"] for row in logged) == sorted(
        file["file_id"] for file in rejected
    )
    assert all(row["reason"] for row in logged)


def test_staged_lines_are_unioned_by_name_and_usable_downstream(
    spark, data_dir, decoded_dir, tmp_path
):
    staged = rename_reserved_columns(
        stage_ledger_lines(spark, data_dir, out_dir=str(tmp_path))
    )
    expected = read_lines(spark, decoded_dir).drop("received_at")
    actual = staged.withColumn(
        "line_id", staged.file_id * ROWS_PER_FILE + staged.sheet_row
    )
    assert_same_rows(collect_rows(actual, *expected.columns), collect_rows(expected))
    assert len(set(collect_rows(staged, "line_id"))) == expected.count()
    assert_matches_reference_sql(
        release_diff(spark, str(tmp_path)), "release_diff", str(tmp_path)
    )


def test_unreadable_deflator_workbook_fails_job(spark, tmp_path):
    (tmp_path / "2022_tbl.10.1.xlsx").write_bytes(
        make_workbook([["cut off on purpose"]])[:99]
    )
    with pytest.raises(Exception, match="2022_tbl.10.1.xlsx: not a complete"):
        ingest_deflator_workbooks(spark, None, str(tmp_path)).collect()


def test_deflator_ingestion_matches_reference(spark, data_dir, decoded_dir):
    assert_matches_reference_sql(
        ingest_deflator_workbooks(spark, data_dir), "compile_deflators", decoded_dir
    )


def test_workbook_facts_match_reference(spark, data_dir, decoded_dir):
    facts = compile_ledger_from_workbooks(spark, data_dir)
    actual = facts.withColumn(
        "line_id", facts.file_id * ROWS_PER_FILE + facts.sheet_row
    )
    expected = run_reference_sql("ledger_all_vintages", decoded_dir)
    assert_same_rows(
        collect_rows(actual, *expected.column_names), collect_rows(expected)
    )


def test_annual_run_control_totals(spark, data_dir, decoded_dir):
    products = {
        "omb.outlays.FY2022": ("export_current_vintage", "amount_deflated_gdp_2022"),
        "fydp.defense.compilation.as.of.FY2022": (
            "export_defense_projections",
            "amount_deflated_gdp_2022",
        ),
        "omb.tbl.10.1.deflators.2022": ("export_current_deflators", "index"),
        "GDP.as.of.FY2022": ("export_real_gdp", "amount_deflated_gdp_2022"),
    }
    expected = []
    for product, (query_name, value_col) in products.items():
        totals = (
            run_reference_sql(query_name, decoded_dir)
            .group_by("fy")
            .aggregate([([], "count_all"), (value_col, "sum")])
        )
        expected += [
            (product, *row)
            for row in collect_rows(totals, "fy", "count_all", f"{value_col}_sum")
        ]
    assert_same_rows(collect_rows(annual_run_from_files(spark, data_dir)), expected)


def test_reload_matches_full_load_of_current_files(spark, data_dir):
    expected = [
        (
            file["file_path"],
            fy,
            file["file_id"],
            *file["release"],
            len(amounts),
            sum(amounts),
        )
        for file in brute_force.workbooks(data_dir)
        for fy, amounts in yearly_amounts(file).items()
    ]
    assert_same_rows(collect_rows(reload_reissued_workbooks(spark, data_dir)), expected)


def test_streamed_workbook_totals(spark, data_dir):
    amounts_by_key = defaultdict(list)
    for file in brute_force.workbooks(data_dir):
        for fy, amounts in yearly_amounts(file).items():
            amounts_by_key[*file["release"], fy].append(amounts)
    expected = [
        (
            *key,
            len(file_amounts),
            sum(map(len, file_amounts)),
            sum(map(sum, file_amounts)),
        )
        for key, file_amounts in amounts_by_key.items()
    ]
    assert_same_rows(collect_rows(stream_workbook_arrivals(spark, data_dir)), expected)


def test_workbook_layouts(spark, data_dir):
    headers = defaultdict(list)
    for file in brute_force.workbooks(data_dir):
        vintage, budget_type = file["release"]
        for name, header_cell in file["header"].items():
            headers[budget_type, vintage, name].append(header_cell)
    expected = []
    for (budget_type, vintage, name), header_cells in headers.items():
        positions, texts = zip(*header_cells)
        role = (
            "year"
            if len(name) == 5 and name[1:].isdigit()
            else "quarter" if name == "tq" else "identifier"
        )
        is_new = not any(
            (budget_type, prior_vintage, name) in headers
            for prior_vintage in range(2008, vintage)
        )
        expected.append(
            (
                budget_type,
                vintage,
                name,
                role,
                len(header_cells),
                len(set(texts)),
                min(positions),
                max(positions),
                is_new,
            )
        )
    assert_same_rows(collect_rows(workbook_layouts(spark, data_dir)), expected)


def test_delivery_audit(spark, data_dir):
    current_files = {file["file_id"]: file for file in brute_force.workbooks(data_dir)}
    expected, first_seen_ids = [], {}
    for file in sorted(
        brute_force.table(data_dir, "ledger_workbooks"), key=lambda f: f["file_id"]
    ):
        file_id = file["file_id"]
        path = file["file_path"]
        line_count = None
        if not brute_force.release(path, "xlsx"):
            status = "stray"
        elif file_id not in current_files:
            status = "superseded"
        elif not current_files[file_id]["readable"]:
            status = "unreadable"
        else:
            line_count = len(current_files[file_id]["lines"])
            status = "loaded" if line_count else "empty"
        expected.append(
            (
                file_id,
                path,
                status,
                line_count,
                first_seen_ids.get((path, file["content"])),
            )
        )
        first_seen_ids.setdefault((path, file["content"]), file_id)
    assert_same_rows(collect_rows(workbook_delivery_audit(spark, data_dir)), expected)


def test_csv_ingestion_returns_facts_and_quarantines_malformed_records(
    spark, data_dir, tmp_path
):
    expected, malformed_counts = [], Counter()
    for file in brute_force.current(data_dir, "ledger_csv_files", "csv"):
        header, *records = brute_force.parse_csv_rows(file["content"]) or [[]]
        for record in records:
            if len(record) != len(header):
                malformed_counts[file["file_path"]] += 1
                continue
            line = dict(zip(brute_force.names(header), record))
            line["subfunction_code"] = brute_force.padded(line.get("subfunction_code"))
            source = (
                file["file_path"],
                *file["release"],
                *map(line.get, IDENTIFIER_COLUMNS),
            )
            expected += [(*source, *fact) for fact in brute_force.facts(line)]
    assert_same_rows(
        collect_rows(ingest_ledger_csv(spark, data_dir, out_dir=str(tmp_path))),
        expected,
    )
    quarantined = brute_force.read_parquet_rows(tmp_path / "quarantined_records")
    assert Counter(row["file_path"] for row in quarantined) == malformed_counts


def test_lookup_ingestion_matches_reference(spark, data_dir):
    expected = []
    for file in brute_force.table(data_dir, "lookup_files"):
        header, *records = brute_force.parse_csv_rows(file["content"])
        for record in filter(any, records):
            fields = zip(brute_force.names(header), record)
            row = {
                name: brute_force.padded(x) if "code" in name else x
                for name, x in fields
            }
            expected.append((file["file_name"], *map(row.get, LOOKUP_COLUMNS)))
    assert_same_rows(collect_rows(ingest_lookup_csv(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "job",
    [
        ingest_ledger_workbooks,
        ingest_ledger_csv,
        ingest_lookup_csv,
        annual_run_from_files,
    ],
)
def test_directory_and_table_sources_return_same_rows(spark, data_dir, raw_dir, job):
    from_dir = job(spark, None, raw_dir)
    from_table = job(spark, data_dir)
    assert_same_rows(
        collect_rows(from_dir.drop("file_id")), collect_rows(from_table.drop("file_id"))
    )


def test_directory_audit_covers_all_workbooks_including_zero_byte_files(
    spark, data_dir, raw_dir
):
    from_table = workbook_delivery_audit(spark, data_dir)
    current_files = from_table.filter(~from_table.status.isin("stray", "superseded"))
    from_dir = workbook_delivery_audit(spark, None, raw_dir)
    audit_cols = ("file_path", "status", "line_count")
    assert_same_rows(
        collect_rows(from_dir, *audit_cols), collect_rows(current_files, *audit_cols)
    )


def test_extra_identifier_columns_are_written_to_fact_table(spark, odd_dir, tmp_path):
    compile_ledger_from_workbooks(spark, odd_dir, out_dir=str(tmp_path))
    stored = brute_force.read_parquet_rows(
        tmp_path / "facts/budget_type=outlays/base_year=2021"
    )
    extra_fields = {
        "note": "a",
        "note_2": "b",
        "x": "loose",
        "amount_": "own",
        "x_2": "beyond",
    }
    actual = [
        ({name: row[name] for name in extra_fields}, row["amount"]) for row in stored
    ]
    assert actual == [(extra_fields, -3000)] * 2


def test_large_sheet_is_not_truncated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_IN_MEMORY", 100)
    rows = range(2, 2 * LINES_PER_BATCH + 9)
    content = make_workbook([["2020"], *([row] for row in rows)])
    input_dir = write_tables(
        tmp_path,
        [],
        ledger_workbooks=make_deliveries_table(("BUDGET-2022-DB-1.xlsx", 0, content)),
    )
    cells = collect_rows(
        ingest_ledger_workbooks(spark, input_dir), "sheet_row", "cell_text"
    )
    assert sorted(cells) == [(row, str(row)) for row in rows]
    assert collect_rows(workbook_delivery_audit(spark, input_dir), "line_count") == [
        (len(rows),)
    ]


def test_lookup_record_is_retained_if_any_named_column_has_a_value(spark, tmp_path):
    text = "Function.Code,Remark,\n50,,\n,only here,\n,,unnamed\n,,"
    (tmp_path / "functions.csv").write_text(text)
    actual = collect_rows(
        ingest_lookup_csv(spark, None, str(tmp_path)), "function_code"
    )
    assert_same_rows(actual, [("050",), (None,)])


def test_large_csv_file_is_not_truncated(spark, tmp_path):
    large_csv = "Account Name,2020\n" + "".join(
        f'"two\nlines",{n}\n' for n in range(1, 500)
    )
    files = make_deliveries_table(
        ("a/BUDGET-2022-DB-1.csv", 0, large_csv),
        ("BUDGET-2022-DB-1.csv", 0, "2020\n500"),
    )
    facts = ingest_ledger_csv(spark, write_tables(tmp_path, [], ledger_csv_files=files))
    assert sorted(collect_rows(facts, "amount")) == [(n * 1000,) for n in range(1, 501)]


def test_parses_rich_text_formulas_and_cells_without_an_address():
    shared_strings = (
        "<si><r><rPr><b/></rPr><t> A</t></r><r><t>b </t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>007</v></c></row>'
        '<row r="5"><c r="AB5"><v>1.50E+3</v></c></row><row><c><v>2</v></c></row>'
    )
    expected = [(1, ["Ab", None, "007"]), (5, [None] * 27 + ["1.50E+3"]), (6, ["2"])]
    content = make_workbook_from_xml(rows_xml, shared_strings)
    actual, *summary = read_first_sheet(content)
    assert (list(actual), summary) == (expected, [3, 28, None])
    assert list(read_first_sheet(content, width=2).rows) == [(1, ["Ab"]), (6, ["2"])]


# Each case appends corrupt XML after a valid first row.
@pytest.mark.parametrize(
    "damage", ["<row><c>", '<row><c t="s"><v>9</v></c></row>', '<row r="99999999999"/>']
)
def test_corrupt_sheet_returns_error_reason_and_no_rows(damage):
    sheet = read_first_sheet(
        make_workbook_from_xml("<row><c><v>1</v></c></row>" + damage)
    )
    assert list(sheet.rows) == [] and "not a complete xlsx workbook" in sheet.reason


@pytest.mark.parametrize("positions", [range(1, 15), [*range(1, 16), 3]])
def test_deflator_manifest_requires_one_link_per_vintage(spark, tmp_path, positions):
    with pytest.raises(ValueError, match="exactly one deflator link"):
        deflator_manifest(
            spark,
            write_tables(tmp_path, [], deflator_links=make_links_table(positions)),
        )
