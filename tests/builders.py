"""Builders for small test inputs. All names, amounts and corrupt files are synthetic."""

import io
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from outyears.schema import AUTHORITY, IDENTIFIER_COLUMNS, OUTLAYS, VINTAGES

YEARS = range(1962, 2028)
BASE_TIMESTAMP = datetime(2021, 3, 1, 12, tzinfo=timezone.utc)

LINE_SCHEMA = pa.schema(
    [
        ("line_id", pa.int64()),
        ("base_year", pa.int32()),
        ("budget_type", pa.string()),
        ("received_at", pa.timestamp("us", "UTC")),
        *(
            (name, pa.string())
            for name in [*IDENTIFIER_COLUMNS, "tq", *(f"x{year}" for year in YEARS)]
        ),
    ]
)

BUDGET_FUNCTION_ROWS = [
    ("51", "50", "GUARD"),
    ("054", "50", "GUARD"),
    ("151", "150", "ENVOYS, ALL"),
    ("551", "550", None),
]
FUNCTIONS_CSV = 'Function.Code,Function.Title,Subfunction.Code\r\n50,GUARD,51\r\n150,"ENVOYS, ALL",151'

DIRTY_CELLS = [
    None,
    "",
    "0",
    "-0",
    ".....",
    "n/a",
    "1,234",
    "-5,000",
    "(7)",
    "$12",
    "12 r",
    "est. -4",
    "3e3",
    ".5",
    "\N{MINUS SIGN}8",
    " 9 ",
    "-,6",
    "900000",
]

_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def line(
    base_year: int = 2022,
    budget_type: str = OUTLAYS,
    account: str | None = "0100",
    **overrides,
) -> dict:
    """Build a valid ledger line. ``overrides`` sets year cells and any other columns."""
    return {
        "base_year": base_year,
        "budget_type": budget_type,
        "received_at": BASE_TIMESTAMP,
        "agency_code": "010",
        "bureau_code": "01",
        "account_code": account,
        "subfunction_code": "551",
        "bea_category": "Mandatory",
        "on_or_off_budget": "On-budget",
        **overrides,
    }


def cells(amounts: dict[int, float]) -> dict[str, str]:
    return {f"x{year}": str(amount) for year, amount in amounts.items()}


def make_lines_table(lines: list[dict]) -> pa.Table:
    """Build a table of ledger lines, defaulting ``line_id`` to the 1-based row number."""
    rows = [
        {"line_id": line_id, **record} for line_id, record in enumerate(lines, start=1)
    ]
    columns = {name for record in lines for name in record}
    extra_fields = [
        (name, pa.string()) for name in sorted(columns - set(LINE_SCHEMA.names))
    ]
    return pa.Table.from_pylist(rows, pa.schema([*LINE_SCHEMA, *extra_fields]))


def make_price_sheet(vintage: int) -> list[list[str | None]]:
    """Build a price sheet starting in 1995, with headers, a footnote and several dirty rows."""
    rows = {
        year: [
            f"{year} estimate" if year >= vintage - 1 else str(year),
            f"{9000 + 400 * (year - 1995) + vintage - 2008}.5",
            f"{1 + (year - 2010) * (vintage - 1850) / 10000:.4f}",
        ]
        for year in range(1995, vintage + 5)
    }
    rows[1996][0] = "1996*"
    rows[1997][1] = "9,804.5"
    rows[1998][1] = " \t"
    rows[2001][2] = "n/a"
    rows[2003][2] = "0"
    rows[2004][0] = "\t2004 1/ "
    headers = [
        ["Prices, 1995 on", None, None],
        ["Fiscal Year", "GDP", "Index"],
        [None, None, "All"],
    ]
    return [
        *headers,
        ["TQ", "1.5", "0.3"],
        *rows.values(),
        ["1/ Reworked.", None, None],
    ]


def write_tables(folder: Path, lines: list[dict], **overrides: pa.Table) -> str:
    """Write ledger lines and lookup tables as Parquet. ``overrides`` adds or replaces tables."""
    prices = [
        (v, n, *row)
        for v in VINTAGES
        for n, row in enumerate(make_price_sheet(v), start=1)
    ]
    tables = {
        "ledger_lines": make_lines_table(lines),
        "deflator_rows": make_deflator_table(prices),
        "budget_functions": make_string_table(
            ["subfunction_code", "function_code", "function_title"],
            BUDGET_FUNCTION_ROWS,
        ),
        "department_codes": make_string_table(
            ["department_code", "name_of_agency"],
            [
                ("7", "Purse B"),
                ("007", "Purse A"),
                ("12", None),
                (None, "Nobody"),
                (None, None),
            ],
        ),
        "title_crosswalk": make_string_table(
            ["crx_account", "bureau_name"],
            [
                ("Crews", "Pay"),
                ("Crews", "Pay"),
                ("Boats", "Pay"),
                (None, "Yards"),
                ("Misc", None),
            ],
        ),
        **overrides,
    }
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def add_table_file(
    input_dir: str, table: pa.Table, table_name: str = "ledger_lines"
) -> None:
    """Append a Parquet file to a table directory."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def make_string_table(columns: list[str], rows: list[tuple]) -> pa.Table:
    schema = pa.schema([(name, pa.string()) for name in columns])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_deflator_table(rows: list[tuple]) -> pa.Table:
    """Build a deflator table from ``(vintage, sheet_row, col_a, col_b, col_c)`` tuples."""
    vintages, row_numbers, *text_columns = zip(*rows)
    return pa.table(
        {
            "row_id": range(len(rows)),
            "table_base_year": pa.array(vintages, pa.int32()),
            "sheet_row": pa.array(row_numbers, pa.int32()),
            **{
                f"col_{letter}": pa.array(values, pa.string())
                for letter, values in zip("abc", text_columns)
            },
        }
    )


def make_links_table(positions: Sequence[int]) -> pa.Table:
    links = [f"https://archive.example/{position}.xls" for position in positions]
    return pa.table(
        {"hyperlink": links, "list_position": pa.array(positions, pa.int32())}
    )


def make_edge_case_lines(seed: int = 1) -> list[dict]:
    """Generate lines with dirty codes and cells for added, dropped, recoded and renamed accounts."""
    rng = random.Random(seed)
    names = [
        "Harbor Works",
        "HARBOR  works ",
        "Harbor Works",
        "Écoles",
        "écoles",
        " ",
        None,
    ]
    lines = []
    for account_index in range(24):
        first_year = rng.choice([1962, 1976, 1999, 1999, 2012])
        history = {
            year: rng.choice([0, 1, 2, 2, 40, -2] if account_index % 3 else [3, 5, 8])
            for year in range(first_year, 2028)
        }
        account = line(
            account=rng.choice([f"01{account_index:02}"] * 6 + ["0100", None, ""]),
            agency_code=rng.choice(["007", "007", "7", "024", "010", None]),
            bureau_code=rng.choice(["01", "01", "02", None]),
            bureau_name=rng.choice(
                ["Pay", "Yards", "National Nuclear Security Administration", None]
            ),
            account_name=f'Fund "{account_index}", a\\b\nc',
            treasury_agency_code=rng.choice(["7", "12", "1234", None]),
            subfunction_code=rng.choice(["51", "051", "54", "151", "551"]),
        )
        for vintage in VINTAGES:
            if rng.random() < 0.15:
                account["account_code"] = f"{vintage}{account_index:02}"
            if rng.random() < 0.1:
                account["bea_category"] = rng.choice(
                    ["Discretionary", "Mandatory", "Net interest"]
                )
            for budget_type in rng.choice(
                [[AUTHORITY, OUTLAYS]] * 8 + [[], [OUTLAYS] * 3]
            ):
                record = {
                    **account,
                    **cells({y: x for y, x in history.items() if y <= vintage + 5}),
                }
                delay = timedelta(
                    minutes=rng.choice([0, 30, 60, 91]),
                    days=rng.choice([0, 0, 0, 30, 31, 400]),
                )
                record |= {
                    "base_year": vintage,
                    "budget_type": budget_type,
                    "received_at": datetime(vintage - 1, 2, 1, tzinfo=timezone.utc)
                    + delay,
                    "agency_name": rng.choice(names),
                    "tq": rng.choice(DIRTY_CELLS),
                    f"x{vintage + rng.randint(-3, 1)}": rng.choice(DIRTY_CELLS),
                }
                if rng.random() < 0.2:
                    record[rng.choice(IDENTIFIER_COLUMNS)] = rng.choice(
                        [*names, "", "0511", "007\n"]
                    )
                lines += [record] * rng.choice([1] * 20 + [2, 3])
    rng.shuffle(lines)
    return lines


def make_workbook(rows: list[list], shared: bool = True) -> bytes:
    """Build an xlsx file. ``None`` omits a cell, and an empty list produces a blank row."""
    shared_strings = []

    def render_cell(cell_ref: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if not shared:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def to_column_letters(index: int) -> str:
        return (to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    rows_xml = ""
    for row_number, row in enumerate(rows, start=1):
        cells_xml = (
            render_cell(f"{to_column_letters(i)}{row_number}", x)
            for i, x in enumerate(row)
            if x is not None
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells_xml)}</row>'
    return make_workbook_from_xml(rows_xml, "".join(shared_strings))


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an xlsx file whose first sheet is ``sheet2.xml``, followed by a dummy ``sheet1.xml``."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{n}" Type="{_LINK_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    def render_sheet(body: str) -> str:
        return (
            f'<worksheet xmlns="{_SHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NS}" xmlns:r="{_LINK_NS}"><sheets>'
            '<sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="1"><c r="A1"><v>1999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NS}">{shared_strings_xml}</sst>',
    }
    content = io.BytesIO()
    with ZipFile(content, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def make_deliveries_table(*files: tuple[str, int, bytes | str]) -> pa.Table:
    """Build a table of downloads from ``(path, day_offset, content)`` tuples, with IDs from 1."""
    return pa.Table.from_pylist(
        [
            {
                "file_id": file_id,
                "file_path": path,
                "fetched_at": BASE_TIMESTAMP + timedelta(day_offset),
                "content": content,
            }
            for file_id, (path, day_offset, content) in enumerate(files, start=1)
        ]
    )


def make_edge_case_files() -> dict[str, pa.Table]:
    """Build raw file tables with corrections, ties, unexpected paths, corruption and schema drift."""
    header = [
        "Agency Code",
        "Account Code",
        "Subfunction Code",
        "BEA Category",
        2020,
        "TQ",
        2022,
    ]
    original = make_workbook(
        [
            header,
            ["007", "0100", 51, "Mandatory", 5, 9, "1,000"],
            ["010", "0200", 151, None, "(7)"],
        ]
    )
    corrected = make_workbook(
        [[], header, [" 007\t", "0100", 51, "Mandatory", 6, 9, 0], [" "]], shared=False
    )
    reordered = make_workbook(
        [
            [
                2030,
                "NOTE",
                "bea.category",
                "Note",
                "AGENCY\nCODE",
                None,
                "Amount",
                1990,
            ],
            [-3, "a", "Discretionary", "b", "024", "loose", "own", "n/a", "beyond"],
            [-3, "a", "Discretionary", "b", "024", "loose", "own", "n/a", "beyond"],
        ]
    )
    workbooks = make_deliveries_table(
        ("a/BUDGET-2022-DB-2.xlsx", 0, original),
        ("a/BUDGET-2022-DB-2.xlsx", 0, corrected),
        ("b/BUDGET-2022-DB-2.xlsx", 5, original),
        ("b/BUDGET-2022-DB-2.xlsx", 1, corrected),
        ("b/BUDGET-2022-DB-2.xlsx", 2, original),
        ("c/BUDGET-2020-DB-2.xlsx", 0, original),
        ("c/BUDGET-2020-DB-2.xlsx", 1, original[:200]),
        ("BUDGET-2021-DB-2.xlsx", 0, reordered),
        ("d/BUDGET-2021-DB-1.xlsx", 0, b"<html>resting</html>"),
        ("d/BUDGET-2021-DB-1.xlsx", 1, original),
        ("e/BUDGET-2019-DB-2.xlsx", 0, make_workbook([header])),
        ("f/BUDGET-2019-DB-2.xlsx", 0, make_workbook([])),
        ("g/BUDGET-2019-DB-2.xlsx", 0, b""),
        ("a/BUDGET-2023-DB-2.xlsx", 0, original),
        ("a/budget-2022-DB-2.xlsx", 0, original),
        ("a/BUDGET-2022-DB-2.xlsx\n", 0, original),
    )
    csv_files = make_deliveries_table(
        ("a/BUDGET-2022-DB-2.csv", 0, "Agency Code,2020\n007,1\n"),
        (
            "a/BUDGET-2022-DB-2.csv",
            0,
            '\N{BYTE ORDER MARK}\r\n"Agency\nCode",Account Name,TQ,2021\r\n'
            '007," a, ""b""\r\nc\\",9,"1,500"\r\n\r\n',
        ),
        (
            "b/BUDGET-2021-DB-1.csv",
            0,
            '2019,Subfunction.Code,2018\n1,51,NA\n1,51,NA\n2,"NA",-3\nshort,1\n1,2,3,4\n \n,,',
        ),
        ("c/BUDGET-2021-DB-1.csv", 0, "<html>resting</html>\n"),
        ("d/BUDGET-2021-DB-1.csv", 0, ""),
        ("e/BUDGET-2021-DB-1.csv", 0, 'Account Name,2020\n5" pipe,4\n"",5\n"""",6'),
        ("a/BUDGET-2021-DB-3.csv", 0, "2020\n1"),
    )
    prices = [
        {
            "file_path": f"raw/{vintage}_tbl.10.1.xlsx",
            "content": make_workbook([[None] * 3 + ["D"], *make_price_sheet(vintage)]),
        }
        for vintage in (2019, 2021, 2022)
    ]
    lookups = [
        ("functions.csv", FUNCTIONS_CSV),
        (
            "departments.csv",
            'Department Code,"\nName of Agency\n",,\r\n7,"A ""B""",,\r\n,,,\r\n1234,NA,,',
        ),
    ]
    return {
        "ledger_workbooks": workbooks,
        "ledger_csv_files": csv_files,
        "deflator_workbooks": pa.Table.from_pylist(prices),
        "deflator_links": make_links_table(range(15, 0, -1)),
        "lookup_files": make_string_table(["file_name", "content"], lookups),
    }
