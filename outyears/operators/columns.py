"""Helpers for selecting, renaming and reordering columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.functions.text import pad_code
from outyears.schema import DERIVED_COLUMNS, PRICE_PREFIXES

# Suffix for a sheet column whose name collides with another. No normalised header ends with it.
COLLISION_MARKER = "_"


def clear_of_derived(name: str) -> str:
    """Return a sheet column's name, suffixed if it could collide with a derived column."""
    return name + COLLISION_MARKER * (
        name in DERIVED_COLUMNS or name.startswith(PRICE_PREFIXES)
    )


def pad_code_columns(df: DataFrame) -> DataFrame:
    """Restore the leading zeros of every column whose name contains ``code``."""
    code_cols = [name for name in df.columns if "code" in name]
    return df.withColumns({name: pad_code(F.col(name)) for name in code_cols})


def reorder_columns(
    df: DataFrame, first: Sequence[str], last: Sequence[str] = ()
) -> DataFrame:
    """Move ``first`` to the front and ``last`` to the end, keeping the other columns in between."""
    other_cols = [name for name in df.columns if name not in last]
    return df.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*first, *other_cols, *last]))
    )


def prefix_columns(
    prefix: str, names: Sequence[str], struct: str | None = None
) -> list[Column]:
    """Alias columns, or fields of ``struct``, as ``<prefix>_<name>``."""
    return [
        F.col(f"{struct}.{name}" if struct else name).alias(f"{prefix}_{name}")
        for name in names
    ]


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not re-evaluate it.

    Predicate pushdown inlines a column's expression into the filter, which doubles the work.
    Spark does not do this for the output of a generator.
    """
    return F.explode(F.array(expr))
