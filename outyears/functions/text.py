"""Column expressions for cleaning codes, names and paths."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_WIDTH = 3

# Spaces, tabs, line breaks and non-breaking spaces.
WHITESPACE_PATTERN = "[ \t\r\n\xa0]+"


def trim_cell(cell: Column) -> Column:
    """Trim leading and trailing spaces and tabs. Return null if the result is empty."""
    return F.nullif(F.btrim(cell, F.lit(" \t")), F.lit(""))


def pad_code(code: Column, width: int = CODE_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width``. Unlike ``lpad``, never truncate a longer code."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def remove_first(text: Column, pattern: str) -> Column:
    """Remove the first match of a regular expression from the text."""
    return F.array_join(F.split(text, pattern, 2), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def clean_name(name: Column) -> Column:
    """Clean a name for matching: lowercase ASCII, collapse and trim whitespace; null if empty."""
    return F.nullif(
        F.trim(F.regexp_replace(lower_ascii(name), WHITESPACE_PATTERN, " ")), F.lit("")
    )


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters and remove all whitespace."""
    return F.regexp_replace(lower_ascii(name), WHITESPACE_PATTERN, "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a text, by Unicode code point."""
    # Each match consumes one code point, so no match starts inside a surrogate pair.
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def base_name(path: Column) -> Column:
    """Return the part of a path or URL after the last slash."""
    return F.substring_index(path, "/", -1)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the given columns. Null and empty strings hash differently.

    Null columns are omitted and column order is ignored, so stored hashes remain valid when a
    column is added to the table.
    """
    row = F.expr(f"struct({', '.join(f'`{name}`' for name in sorted(columns))})")
    return F.unhex(F.sha2(F.to_json(row, {"ignoreNullFields": "true"}), 256))
