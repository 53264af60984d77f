"""Derive column names from header rows, which vary between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outyears.schema import TRANSITION_QUARTER, YEAR_COLUMN_PATTERN


def column_names(header: Column) -> Column:
    """Normalize an array of header cells to unique snake_case names.

    ``On- or Off- Budget`` becomes ``on_or_off_budget``, ``1976`` becomes ``x1976``, an empty cell
    becomes ``x``, and a second ``Note`` becomes ``note_2``.
    """
    empty_array = F.array().cast("array<string>")
    return F.aggregate(F.transform(header, _to_snake_case), empty_array, _append_unique)


def column_year(name: Column) -> Column:
    """Parse the fiscal year from a normalized column name. Return null for non-year columns."""
    return F.when(
        name.rlike(f"^{YEAR_COLUMN_PATTERN}$"), F.substring(name, 2, 4).try_cast("int")
    )


def column_role(name: Column) -> Column:
    """Classify a normalized column name as ``year``, ``quarter`` or ``identifier``."""
    return (
        F.when(column_year(name).isNotNull(), "year")
        .when(name == TRANSITION_QUARTER, "quarter")
        .otherwise("identifier")
    )


def _to_snake_case(cell: Column) -> Column:
    underscored = F.regexp_replace(F.coalesce(cell, F.lit("")), "[^A-Za-z0-9]+", "_")
    return F.regexp_replace(
        F.lower(F.btrim(underscored, F.lit("_"))), "^(?![a-z])", "x"
    )


def _append_unique(taken: Column, name: Column) -> Column:
    candidates = F.transform(
        F.sequence(F.lit(2), F.size(taken) + 1),
        lambda n: F.concat_ws("_", name, n.cast("string")),
    )
    unique_name = F.when(
        F.array_contains(taken, name), F.array_except(candidates, taken)[0]
    ).otherwise(name)
    return F.concat(taken, F.array(unique_name))
