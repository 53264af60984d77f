"""Naive reference parsers for the raw files, used to compute expected results for the jobs."""

import csv
import io
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from outyears.schema import BUDGET_TYPES, VINTAGES

Sheet = dict[int, dict[int, str]]


def dollars(cell: str | None) -> float:
    match = re.search(
        r"-?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", cell or ""
    )
    return float(match[0].replace(",", "")) * 1000 if match else 0.0


def padded(code: str | None) -> str | None:
    return None if code is None else code.rjust(3, "0")


def names(header: list[str | None]) -> list[str]:
    name_counts, result = Counter(), []
    for cell in header:
        name = "_".join(re.findall("[A-Za-z0-9]+", cell or "")).lower()
        name = name if name[:1].isalpha() else f"x{name}"
        name_counts[name] += 1
        result.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return result


def facts(line: dict) -> Iterator[tuple[int, float]]:
    for name, cell in line.items():
        if re.fullmatch("x[0-9]{4}", name) and dollars(cell):
            yield int(name[1:]), dollars(cell)


def read_parquet_rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def table(data_dir: str, name: str) -> list[dict]:
    return read_parquet_rows(Path(data_dir, f"{name}.parquet"))


def release(path: str, extension: str) -> tuple[int, str] | None:
    match = re.fullmatch(rf"BUDGET-(\d+)-DB-([12])\.{extension}", path.split("/")[-1])
    if match and int(match[1]) in VINTAGES:
        return int(match[1]), BUDGET_TYPES[int(match[2]) - 1]
    return None


def current(data_dir: str, name: str, extension: str) -> list[dict]:
    """Return the latest delivery of each path with a recognized file name, plus its ``release``."""
    files = sorted(
        table(data_dir, name), key=lambda file: (file["fetched_at"], file["file_id"])
    )
    latest = {
        file["file_path"]: file
        for file in files
        if release(file["file_path"], extension)
    }
    return [
        {**file, "release": release(path, extension)} for path, file in latest.items()
    ]


def parse_first_sheet(content: bytes) -> Sheet | None:
    """Return cell text by row number and column position (A is 1), or None if not a zip archive."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            x.data for elem in node.getElementsByTagName(tag) for x in elem.childNodes
        )

    rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [target] = [
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    sheet = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        letters, row = re.fullmatch("([A-Z]+)([0-9]+)", cell.getAttribute("r")).groups()
        value = get_text(cell, "v") or get_text(cell, "t")
        value = shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        position = 0
        for letter in letters:
            position = position * 26 + ord(letter) - ord("A") + 1
        if value.strip(" \t"):
            sheet.setdefault(int(row), {})[position] = value.strip(" \t")
    return sheet


@cache
def workbooks(data_dir: str) -> list[dict]:
    """Decode the latest workbooks, adding ``header`` and ``lines`` to each.

    ``header`` is ``{column_name: (position, text)}`` and ``lines`` is
    ``{row_number: {column_name: text}}``.
    """
    decoded = []
    for file in current(data_dir, "ledger_workbooks", "xlsx"):
        sheet = parse_first_sheet(file["content"])
        file |= {"readable": sheet is not None, "header": {}, "lines": {}}
        if sheet:
            width = max(max(row) for row in sheet.values())
            header = sheet.pop(min(sheet))
            columns = dict(
                enumerate(names([header.get(i + 1) for i in range(width)]), start=1)
            )
            file["header"] = {columns[i]: (i, text) for i, text in header.items()}
            file["lines"] = {
                n: {columns[i]: x for i, x in row.items()} for n, row in sheet.items()
            }
        decoded.append(file)
    return decoded


def parse_csv_rows(text: str) -> list[list[str | None]]:
    records = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    trimmed = [[field.strip(" \t") for field in record] for record in records if record]
    return [
        [None if field in ("", "NA") else field for field in record]
        for record in trimmed
    ]
