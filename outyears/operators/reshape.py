"""Reshape lines from wide format (one column per year) to long format (one row per year)."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.functions.fiscal import year_offset
from outyears.functions.numbers import dollars
from outyears.functions.text import pad_code
from outyears.operators.columns import prevent_filter_pushdown
from outyears.schema import (
    ACTUALS_LAG_YEARS,
    FIRST_VINTAGE,
    TRANSITION_QUARTER,
    YEAR_COLUMN_PATTERN,
)


def get_ledger_years(lines: DataFrame) -> list[int]:
    """Return the sorted years that have a column, matching by name rather than position."""
    years = sorted(
        int(name[1:])
        for name in lines.columns
        if re.fullmatch(YEAR_COLUMN_PATTERN, name)
    )
    if not years:
        raise ValueError("the lines have no year column, such as x2020")
    return years


def get_year_range(lines: DataFrame, first_year: int | None = None) -> range:
    """Return the years from ``first_year`` (default: the ledger's first) through the ledger's last."""
    years = get_ledger_years(lines)
    first_year = years[0] if first_year is None else first_year
    return range(first_year, max(first_year, years[-1]) + 1)


def year_cells(lines: DataFrame, years: Iterable[int]) -> Column:
    """Return an array of each line's cells for the given years, null where a year has no column."""
    available_years = set(get_ledger_years(lines))
    cell_exprs = (
        f"x{year}" if year in available_years else "CAST(NULL AS STRING)"
        for year in years
    )
    return F.expr(f"array({', '.join(cell_exprs)})")


def line_total(lines: DataFrame) -> Column:
    """Return the sum of a line's year cells, in dollars."""
    cells = year_cells(lines, get_ledger_years(lines))
    return F.aggregate(cells, F.lit(0.0), lambda acc, cell: acc + dollars(cell))


def with_amounts_at_offsets(lines: DataFrame, **offsets: int) -> DataFrame:
    """Add a column per keyword with the line's dollar amount for ``base_year`` plus that offset."""
    cells = {
        name: F.get(
            year_cells(lines, get_year_range(lines, FIRST_VINTAGE + offset)),
            F.col("base_year") - FIRST_VINTAGE,
        )
        for name, offset in offsets.items()
    }
    return lines.withColumns(cells).withColumns(
        {name: dollars(F.col(name)) for name in offsets}
    )


def melt_years(lines: DataFrame, first_year: int | None = None) -> DataFrame:
    """Unpivot the year cells of wide or packed lines into rows of ``fy`` and ``cell``.

    Null cells are kept and the transition quarter is dropped. Years before ``first_year`` are
    excluded, and their columns are pruned from the scan.
    """
    if "cells" not in lines.columns:
        lines = _pack_year_columns(lines, first_year)
    melted = lines.select("*", F.posexplode_outer("cells").alias("index", "cell"))
    return (
        melted.withColumn("fy", F.get("years", "index"))
        .filter(F.col("fy") >= (first_year or 0))
        .drop("index", "columns", "years", "cells")
    )


def unpivot_amounts(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per line and ``fy``, with ``amount`` in dollars. Blank cells become 0."""
    return melt_years(lines).withColumn("amount", dollars(F.col("cell"))).drop("cell")


def unpivot_facts(lines: DataFrame, first_year: int | None = None) -> DataFrame:
    """Unpivot to one row per line and year with a nonzero ``amount``.

    Negative amounts and duplicate lines are kept.
    """
    cells = melt_years(lines, first_year).filter(F.col("cell") != "0")
    parsed = cells.withColumn("amount", prevent_filter_pushdown(dollars(F.col("cell"))))
    return parsed.filter(F.col("amount") != 0).drop("cell")


def unpivot_recent_facts(lines: DataFrame) -> DataFrame:
    """Return each release's facts from its latest year of actuals onward."""
    return unpivot_facts(lines, FIRST_VINTAGE - ACTUALS_LAG_YEARS).filter(
        year_offset() >= -ACTUALS_LAG_YEARS
    )


def pad_subfunction(lines: DataFrame) -> DataFrame:
    """Restore the leading zero that some releases drop from ``subfunction_code``."""
    return lines.withColumn("subfunction_code", pad_code(F.col("subfunction_code")))


def _pack_year_columns(lines: DataFrame, first_year: int | None) -> DataFrame:
    available_years = get_ledger_years(lines)
    years = [
        year for year in available_years if year >= (first_year or 0)
    ] or available_years[-1:]
    packed_columns = {
        "years": F.expr(f"array({', '.join(map(str, years))})"),
        "cells": year_cells(lines, years),
    }
    return lines.withColumns(packed_columns).drop(
        TRANSITION_QUARTER, *(f"x{year}" for year in available_years)
    )
