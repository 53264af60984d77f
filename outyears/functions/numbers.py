"""Column expressions for parsing, formatting and summing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a number anywhere in a cell: optional minus, comma-grouped digits, fraction, exponent.
NUMBER_PATTERN = r"-?(?:[0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PLAIN_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

THOUSANDS = 1e3
BILLIONS = 1e9


def dollars(cell: Column) -> Column:
    """Convert a cell in thousands to dollars: its first number times 1000, or 0 if it has none.

    ``1,234``, ``$12``, ``(7)`` and ``est. 12`` all parse. Parentheses do not negate the value.

    This runs on every ledger cell. Most are blank, zero or integers, and those take a fast path
    that skips the regex, which would otherwise double the cost of a scan.
    """
    has_numeric_prefix = cell.between("1", ":") | cell.between("-1", "-:")
    integer_value = F.when(
        has_numeric_prefix & ~cell.contains("."),
        _strip_thousands_separators(cell).try_cast("bigint"),
    )
    # Append a zero so that the regex falls back to 0 when the cell contains no number.
    first_match = _strip_thousands_separators(
        F.regexp_extract(F.concat(cell, F.lit(" 0")), NUMBER_PATTERN, 0)
    )
    thousands = F.coalesce(integer_value.cast("double"), first_match.cast("double"))
    return F.when(cell != "0", thousands * THOUSANDS).otherwise(0.0)


def plain_number(cell: Column) -> Column:
    """Parse a plain decimal as a double. Return null for anything else, including ``1,204.5``."""
    return F.when(cell.rlike(PLAIN_NUMBER_PATTERN), cell.try_cast("double"))


def parse_integer(cell: Column) -> Column:
    """Parse a plain integer as an int. Return null for anything else."""
    return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("int"))


def as_plain_text(number: Column) -> Column:
    """Format a double without trailing decimal zeros, as ``98200000000`` instead of ``9.82E10``."""
    fixed_point = number.cast("decimal(38, 12)").cast("string")
    text = F.when(F.abs(number).between(1e7, 1e21), fixed_point).otherwise(
        number.cast("string")
    )
    return F.regexp_replace(text, r"\.0+$|(\.[0-9]*[1-9])0+$", "$1")


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_if(condition: Column, amount_col: str = "amount") -> Column:
    """Sum ``amount_col`` over the rows matching the condition. Return 0 if none match."""
    return F.sum(F.when(condition, F.col(amount_col)).otherwise(0.0))


def _strip_thousands_separators(text: Column) -> Column:
    return F.replace(text, F.lit(","))
