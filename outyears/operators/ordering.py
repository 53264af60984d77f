"""Running totals, medians and ranks within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outyears.operators.joins import null_safe_join
from outyears.sources.scratch import materialize


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``position`` (1-based), ``running_total``, ``group_size`` and ``group_total``.

    A window over the group would sort it in a single task. Instead, rows are range-partitioned into
    equal-size *slices*, each slice is summed independently, and only the slice subtotals go through
    a window over the group. End ``order_cols`` with a tiebreaker column so that a very frequent
    value can also be split across partitions.
    """
    ranged = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    sliced = materialize(ranged, "slices")
    slice_key = [*group_cols, "slice"]

    group_window = Window.partitionBy(*group_cols)
    preceding_slices = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = sliced.groupBy(*slice_key).agg(
        F.count("*").alias("n"), F.sum(value_col).alias("sum")
    )
    offsets = subtotals.select(
        *slice_key,
        F.coalesce(F.sum("n").over(preceding_slices), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("sum").over(preceding_slices), F.lit(0)).alias("total_before"),
        F.sum("n").over(group_window).alias("group_size"),
        F.sum("sum").over(group_window).alias("group_total"),
    )

    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = sliced.withColumns(
        {
            "position": F.row_number().over(slice_window),
            "running_total": F.sum(value_col).over(slice_window),
        }
    )
    adjusted_cols = {
        "position": F.col("position") + F.col("rows_before"),
        "running_total": F.col("running_total") + F.col("total_before"),
    }
    joined = null_safe_join(local_totals, offsets, slice_key)
    return joined.withColumns(adjusted_cols).drop(
        "slice", "rows_before", "total_before"
    )


def ranked_median(value_col: str) -> Column:
    """Return an exact median aggregate for ``with_running_total`` rows ordered by ``value_col``."""
    distance_from_middle = F.abs(2 * F.col("position") - F.col("group_size") - 1)
    return F.avg(F.when(distance_from_middle <= 1, F.col(value_col)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], metric: Column, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` rows by ``metric``. Ties share a rank and are all kept.

    Spark pushes the rank limit below the shuffle, so each task sends only its local top rows.
    """
    ranked = df.withColumn(
        rank_col, F.rank().over(Window.partitionBy(*group_cols).orderBy(metric.desc()))
    )
    return ranked.filter(F.col(rank_col) <= n)
