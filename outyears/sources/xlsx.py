"""Read the first sheet of an xlsx workbook as text. Runs on executors, one file at a time."""

import io
import posixpath
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, dropwhile, islice
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

SheetRow = tuple[int, list[str | None]]

# Worksheet size limits of the xlsx format.
MAX_ROWS = 2**20
MAX_COLUMNS = 2**14

# Maximum rows buffered during validation. Longer sheets are streamed again in a second pass.
ROWS_IN_MEMORY = 20_000

# Exceptions caused by truncated downloads, error pages, and encrypted or malformed workbooks.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


class Sheet(NamedTuple):
    """A sheet's non-empty rows and their ``count``, or no rows and a ``reason`` if unreadable."""

    rows: Iterator[SheetRow]
    count: int = 0
    width: int = 0
    reason: str | None = None


def read_first_sheet(
    content: bytes, width: int | None = None, header_within: int | None = None
) -> Sheet:
    """Read a workbook's first sheet, validating all of it before returning any rows.

    Each row is a ``(row_number, cells)`` tuple with at most ``width`` cells, starting at column A.
    Cells are strings trimmed of spaces and tabs, with numbers as stored; empty cells are ``None``.
    Leading rows are skipped until one has a value in its first ``header_within`` cells.
    """

    def iter_rows() -> Iterator[SheetRow]:
        with ZipFile(io.BytesIO(content)) as archive:
            non_empty_rows = _rows(
                archive, *_locate_first_sheet(archive), width or MAX_COLUMNS
            )
            yield from dropwhile(
                lambda row: not any(row[1][:header_within]), non_empty_rows
            )

    try:
        rows = iter_rows()
        buffer = list(islice(rows, ROWS_IN_MEMORY))
        widths = Counter(len(cells) for _, cells in chain(buffer, rows))
    except _CORRUPT_FILE_ERRORS as error:
        reason = f"not a complete xlsx workbook ({type(error).__name__}: {error})"
        return Sheet(iter([]), reason=reason)
    count = widths.total()
    return Sheet(
        iter(buffer) if count == len(buffer) else iter_rows(),
        count,
        max(widths, default=0),
    )


def _locate_first_sheet(archive: ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in workbook order, and the shared strings."""
    workbook = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook)
    first_sheet = ElementTree.fromstring(archive.read(workbook)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    shared_strings = []
    if "sharedStrings" in parts:
        items = _iter_elements(archive, parts["sharedStrings"], "si")
        shared_strings = [_parse_string_item(item).strip(" \t") for item in items]
    return parts[rel_id], shared_strings


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in rels
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _iter_elements(archive: ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream the XML elements named ``name`` without loading the full tree into memory."""
    tag_suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _parse_string_item(child)
        for child in item
        if child.tag.endswith(("}t", "}r", "}is"))
    )


def _rows(
    archive: ZipFile, part: str, shared_strings: list[str], width: int
) -> Iterator[SheetRow]:
    position_cache: dict[str, int] = {}
    row_number = 0
    for row in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number <= MAX_ROWS:
            raise ValueError(f"row {row_number} is outside the sheet")
        value_tag = row.tag.removesuffix("row") + "v"
        cells, position = [], -1
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in position_cache:
                position_cache[letters] = _column_index(letters)
            position = position_cache[letters] if letters else position + 1
            cell_type = cell.get("t")
            text = (
                _parse_string_item(cell)
                if cell_type == "inlineStr"
                else cell.findtext(value_tag, "")
            )
            text = (
                shared_strings[int(text)]
                if cell_type == "s" and text
                else text.strip(" \t")
            )
            if text and position < width:
                cells.extend([None] * (position + 1 - len(cells)))
                cells[position] = text
        if cells:
            yield row_number, cells


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index (A is 0, AA is 26)."""
    return (
        sum((int(letter, 36) - 9) * 26**i for i, letter in enumerate(reversed(letters)))
        - 1
    )
