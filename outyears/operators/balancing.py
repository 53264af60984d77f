"""Iterative proportional fitting of a table with many rows and few columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outyears.sources.scratch import materialize

CELLS_PER_TASK = 500_000


def balance_matrix(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    seed_col: str,
    target_col: str,
    iterations: int,
) -> DataFrame:
    """Add ``balanced``: the positive ``seed_col``, scaled to match the marginals of ``target_col``.

    Each iteration fits all rows, then all columns. A cell is always its seed times a row factor and
    a column factor, and the row factors can be derived from the column factors. Each matrix row is
    therefore stored as one record, an iteration takes one scan, and only one factor per column is
    carried between iterations. ``column_key`` should be the lower-cardinality dimension, such as
    the codes of a lookup table.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    cells = materialize(cells, "cells")
    label = F.to_json(F.array(column_key))
    by_column = cells.groupBy(label.alias("label"))
    marginals = by_column.agg(
        F.sum(target_col).alias("wanted"), F.count("*").alias("cells")
    )
    marginals = marginals.collect()

    labels = F.lit([marginal.label for marginal in marginals]).cast("array<string>")
    column_index = (F.array_position(labels, label) - 1).alias("slot")
    cell = F.struct(column_index, *(name for name in cells.columns if name != row_key))
    rows = cells.groupBy(row_key).agg(
        F.sum(target_col).alias("wanted"), F.collect_list(cell).alias("cells")
    )
    num_partitions = 1 + sum(marginal.cells for marginal in marginals) // CELLS_PER_TASK
    rows = materialize(rows, "rows").coalesce(num_partitions)

    def fit_rows(factors: list[float]) -> DataFrame:
        scaled_sql = f"cell.{seed_col} * {_double_array_sql(factors)}[cell.slot]"
        row_total_sql = f"aggregate(cells, 0D, (total, cell) -> total + {scaled_sql})"
        with_row_factor = rows.selectExpr(
            "*", f"wanted / {row_total_sql} AS row_factor"
        )
        return with_row_factor.selectExpr("*", "inline(cells)")

    factors = [1.0] * len(marginals)
    row_fitted = F.col(seed_col) * F.col("row_factor")
    for _ in range(iterations):
        fitted = fit_rows(factors)
        column_totals = dict(fitted.groupBy("slot").agg(F.sum(row_fitted)).collect())
        factors = [
            marginal.wanted / column_totals[i] for i, marginal in enumerate(marginals)
        ]
    return fitted.select(
        *cells.columns,
        (row_fitted * F.expr(f"{_double_array_sql(factors)}[slot]")).alias("balanced"),
    )


def _double_array_sql(values: list[float]) -> str:
    return (
        f"CAST(array({', '.join(f'{value!r}D' for value in values)}) AS ARRAY<DOUBLE>)"
    )
