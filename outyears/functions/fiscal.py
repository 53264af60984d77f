"""Column expressions for fiscal years and budget cycle stages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from outyears.functions.numbers import parse_integer
from outyears.functions.text import remove_first
from outyears.schema import ACTUALS_LAG_YEARS

# Matches the suffix after the year in a label such as "2021 estimate". It requires at least two
# characters, so "1948*" keeps its asterisk and does not parse as a year.
LABEL_SUFFIX_PATTERN = "[^0-9].+"

SECONDS_PER_DAY = 24 * 60 * 60
MICROS_PER_MINUTE = 60 * 10**6


def label_year(label: Column) -> Column:
    """Parse the year from a price sheet row label. Return null for ``TQ``, titles and footnotes."""
    return parse_integer(remove_first(label, LABEL_SUFFIX_PATTERN))


def year_offset() -> Column:
    """Return the number of years from a fact row's vintage (``base_year``) to its ``fy``."""
    return F.col("fy") - F.col("base_year")


def budget_stage(offset: Column) -> Column:
    """Map a year offset to ``actual``, ``enacted``, ``PBR`` (request) or ``FYDP`` (future plan)."""
    return (
        F.when(offset <= -ACTUALS_LAG_YEARS, "actual")
        .when(offset == -1, "enacted")
        .when(offset == 0, "PBR")
        .when(offset > 0, "FYDP")
    )


def index_base_year(vintage: Column, base_years: Mapping[int, int]) -> Column:
    """Look up the base year of a vintage's price index.

    ``base_years`` maps the first vintage that uses each base year to that base year.
    """
    newest_first = sorted(base_years.items(), reverse=True)
    return F.coalesce(
        *(F.when(vintage >= start, base_year) for start, base_year in newest_first)
    )


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
