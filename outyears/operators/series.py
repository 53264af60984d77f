"""Yearly totals stored as one array per group, with one element per year.

Shuffling one array per account moves far fewer bytes and rows than shuffling facts, and comparing
years or releases becomes an array lookup. Lines are pre-aggregated before the shuffle, so each
task emits one row per account regardless of how many lines the account has.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from outyears.functions import batches
from outyears.functions.numbers import dollars
from outyears.operators.columns import prevent_filter_pushdown
from outyears.operators.reshape import get_ledger_years, year_cells

# Pickle these helpers by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(batches)


def sum_arrays(column: str, length: int) -> Column:
    """Aggregate arrays by element-wise sum. An element missing from every array is null."""
    sum_exprs = (f"sum(get({column}, {position}))" for position in range(length))
    return F.expr(f"array({', '.join(sum_exprs)})")


def aggregate_yearly_totals(
    lines: DataFrame, keys: Sequence[str], years: range
) -> DataFrame:
    """Group lines by ``keys`` and sum each year's dollars into a ``totals`` array, zeros included."""
    amounts = lines.select(
        *keys, F.transform(year_cells(lines, years), dollars).alias("amounts")
    )
    return amounts.groupBy(*keys).agg(sum_arrays("amounts", len(years)).alias("totals"))


def preaggregate_lines(
    lines: DataFrame, keys: Sequence[str], years: range
) -> DataFrame:
    """Compute partial yearly totals within each Arrow batch, as input to ``merge_subtotals``.

    When there are about as many groups as lines, these two steps are much cheaper than
    ``aggregate_yearly_totals``, which uses one aggregate per year.
    """
    year_columns = [f"x{year}" for year in years]

    def extract_amounts(batch: pa.RecordBatch) -> list[np.ndarray]:
        zeros = np.zeros(len(batch))
        batch_columns = set(batch.column_names)
        return [
            batches.dollars(batch[name]) if name in batch_columns else zeros
            for name in year_columns
        ]

    return _preaggregate_batches(
        lines.select(*keys, *sorted({*year_columns} & {*lines.columns})),
        keys,
        extract_amounts,
    )


def preaggregate_arrays(df: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Sum ``totals`` by key within each Arrow batch, as input to ``merge_subtotals``.

    Every array must have exactly ``length`` elements.
    """

    def extract_amounts(batch: pa.RecordBatch) -> list[pa.Array]:
        values = batch["totals"].flatten()
        offsets = np.arange(len(batch)) * length
        return [values.take(offsets + position) for position in range(length)]

    return _preaggregate_batches(df.select(*keys, "totals"), keys, extract_amounts)


def merge_subtotals(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-batch subtotals into one row of ``totals`` per group, ignoring null elements."""

    def add_arrays(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.coalesce(a + b, a, b))

    parts = F.col("parts")
    totals = F.aggregate(F.slice(parts, 2, F.size(parts)), F.get(parts, 0), add_arrays)
    grouped = subtotals.groupBy(*keys).agg(F.collect_list("totals").alias("parts"))
    return grouped.select(*keys, prevent_filter_pushdown(totals).alias("totals"))


def compute_line_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each line's keys and ``amount``, the sum of its year cells in dollars."""
    year_columns = [f"x{year}" for year in get_ledger_years(lines)]

    def sum_year_columns(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            amounts = sum(batches.dollars(batch[name]) for name in year_columns)
            yield batch.select(keys).append_column("amount", pa.array(amounts))

    schema = _build_keyed_schema(lines, keys, "amount", DoubleType())
    return lines.select(*keys, *year_columns).mapInArrow(sum_year_columns, schema)


def total_for_year(
    fy: Column | int, years: range, column: Column | str = "totals"
) -> Column:
    """Return the array element for ``fy``, or null if it is outside ``years``."""
    return F.get(column, fy - years.start)


def slice_through_year(totals: Column, years: range, last_year: Column) -> Column:
    """Truncate the array after ``last_year``."""
    return F.slice(totals, 1, F.greatest(last_year - years.start + 1, F.lit(0)))


def explode_by_year(df: DataFrame, years: range, column: str = "totals") -> DataFrame:
    """Explode the array into one row per year, adding ``fy`` and ``amount``."""
    exploded = df.select("*", F.posexplode_outer(column).alias("fy", "amount"))
    return exploded.withColumn("fy", F.col("fy") + years.start)


def nonzero_figures(years: range, column: str = "totals") -> Column:
    """Return the array's nonzero elements as structs of ``fy`` and ``amount``, ordered by year."""
    figures = F.transform(
        column,
        lambda total, i: F.struct((i + years.start).alias("fy"), total.alias("amount")),
    )
    return F.filter(figures, lambda figure: figure["amount"] != 0)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _preaggregate_batches(
    df: DataFrame,
    keys: Sequence[str],
    extract_amounts: Callable[[pa.RecordBatch], list],
) -> DataFrame:
    def sum_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batch_iter):
            yield from batches.sum_by_key(batch.select(keys), extract_amounts(batch))

    return df.mapInArrow(
        sum_batches, _build_keyed_schema(df, keys, "totals", ArrayType(DoubleType()))
    )


def _build_keyed_schema(
    df: DataFrame, keys: Sequence[str], name: str, data_type: DataType
) -> StructType:
    return df.select(*keys).schema.toNullable().add(name, data_type)
