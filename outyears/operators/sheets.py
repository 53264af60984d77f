"""Operators for lines read from files with different schemas.

These lines are *packed* into three parallel arrays: ``columns`` (normalised names), ``years`` (the
year of each column, or null) and ``cells``. This lets any number of file layouts share one schema
and be aligned by column name without a union per layout.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.functions.headers import column_names, column_year


def with_column_names(files: DataFrame, header: Column) -> DataFrame:
    """Add ``columns`` and ``years``, derived from an array of header cells."""
    with_columns = files.withColumn("columns", column_names(header))
    return with_columns.withColumn("years", F.transform("columns", column_year))


def collect_column_names(files: DataFrame) -> list[str]:
    """Collect the sorted, distinct column names across all files, for use as a table schema."""
    names = files.select(F.explode("columns")).dropna().distinct()
    return sorted(name for (name,) in names.collect())


def get_cell_by_name(name: str) -> Column:
    """Look up a packed line's cell by normalised column name; null if its file lacks the column."""
    return F.expr(f"get(cells, int(array_position(columns, '{name}')) - 1)")


def with_identifier_columns(
    lines: DataFrame, names: Iterable[str], rename: Callable[[str], str] = str
) -> DataFrame:
    """Extract each named cell into a top-level column."""
    return lines.withColumns({rename(name): get_cell_by_name(name) for name in names})


def melt_cells(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null cell, with ``column_name`` and ``cell_text``."""
    cells = lines.select("*", F.posexplode("cells").alias("index", "cell_text"))
    return (
        cells.filter(F.col("cell_text").isNotNull())
        .withColumn("column_name", F.get("columns", "index"))
        .drop("index", "columns", "years", "cells")
    )
