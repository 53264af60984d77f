"""Compare account totals across releases.

These transformations start from one array of totals per account and release. A window or collected
list over an account therefore holds at most one row per vintage, however many lines it has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outyears.operators.reshape import get_year_range
from outyears.operators.series import (
    merge_subtotals,
    array_sum,
    preaggregate_lines,
    slice_through_year,
    aggregate_yearly_totals,
)
from outyears.schema import ACCOUNT_KEY, ACTUALS_LAG_YEARS, AUTHORITY, OUTLAYS

TYPED_ACCOUNT_KEY = ("budget_type", *ACCOUNT_KEY)


def aggregate_release_totals(lines: DataFrame, years: range) -> DataFrame:
    """Return one row per budget type, account and vintage, with its ``totals`` for ``years``."""
    keys = [*TYPED_ACCOUNT_KEY, "base_year"]
    # Partition by account so that its releases can be compared without a second shuffle.
    return merge_subtotals(
        preaggregate_lines(lines, keys, years).repartition(*TYPED_ACCOUNT_KEY), keys
    )


def pair_consecutive_releases(
    releases: DataFrame, vintages: range, value_col: str = "totals"
) -> DataFrame:
    """Pair each account's ``new`` value in a vintage with its ``old`` value in the previous one.

    ``old`` is null when the account is added and ``new`` is null when it is removed. The first
    vintage has no predecessor and produces no rows.
    """
    vintage = F.col("base_year")
    account_window = Window.partitionBy(*TYPED_ACCOUNT_KEY).orderBy(vintage)
    has_previous = F.lag(vintage).over(account_window) == vintage - 1
    with_neighbors = releases.withColumns(
        {
            "before": F.when(has_previous, F.lag(value_col).over(account_window)),
            "continues": F.lead(vintage).over(account_window).eqNullSafe(vintage + 1),
        }
    )
    # Emit each release as ``new``, and again as ``old`` if the next vintage lacks the account.
    transitions = with_neighbors.withColumn(
        "leaves", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    is_removal = F.col("leaves")
    return (
        transitions.filter(~(is_removal & F.col("continues")))
        .select(
            *TYPED_ACCOUNT_KEY,
            (vintage + is_removal.cast("int")).alias("base_year"),
            F.when(is_removal, F.col(value_col))
            .otherwise(F.col("before"))
            .alias("old"),
            F.when(~is_removal, F.col(value_col)).alias("new"),
        )
        .filter(vintage.between(vintages[0] + 1, vintages[-1]))
    )


def find_conflicting_actuals(lines: DataFrame) -> DataFrame:
    """Find each account's closed fiscal years whose totals differ between releases.

    ``vintages`` lists, in order, the vintages in which the account has a line. ``figures`` holds
    their totals for ``fy``, including zeros, with null where the year was still open.
    """
    years = get_year_range(lines)
    releases = F.sort_array(F.collect_list(F.struct("base_year", "closed")))
    accounts = (
        aggregate_release_totals(lines, years)
        .withColumn(
            "closed",
            slice_through_year(
                F.col("totals"), years, F.col("base_year") - ACTUALS_LAG_YEARS
            ),
        )
        .groupBy(*TYPED_ACCOUNT_KEY)
        .agg(releases.alias("releases"))
    )
    figures_by_year = F.transform(
        F.sequence(F.lit(0), F.lit(len(years) - 1)),
        lambda year_index: F.transform(
            "releases", lambda release: F.get(release["closed"], year_index)
        ),
    )
    transposed = accounts.select(
        *TYPED_ACCOUNT_KEY,
        F.col("releases.base_year").alias("vintages"),
        figures_by_year.alias("years"),
    )
    yearly = transposed.select(
        *TYPED_ACCOUNT_KEY,
        "vintages",
        F.posexplode_outer("years").alias("fy", "figures"),
    )
    conflicts = yearly.filter(F.array_min("figures") < F.array_max("figures"))
    return conflicts.withColumn("fy", F.col("fy") + years.start)


def find_unit_errors(
    lines: DataFrame, factor: float = 100.0, min_reports: int = 3
) -> DataFrame:
    """Find closed-year totals at least ``factor`` times above or below the median reported magnitude."""
    magnitudes = F.array_compact(
        F.transform("figures", lambda x: F.when(x != 0, F.abs(x)))
    )
    reports = find_conflicting_actuals(lines).withColumn(
        "sizes", F.sort_array(magnitudes)
    )
    count = F.size("sizes")
    middle_values = [
        F.get("sizes", F.floor(position / 2).cast("int"))
        for position in (count - 1, count)
    ]
    with_median = reports.select(
        *TYPED_ACCOUNT_KEY,
        "fy",
        F.inline(F.arrays_zip("vintages", "figures")).alias("base_year", "amount"),
        ((middle_values[0] + middle_values[1]) / 2).alias("typical_amount"),
        count.alias("report_count"),
    )
    magnitude = F.abs("amount")
    median = F.col("typical_amount")
    is_outlier = (magnitude >= factor * median) | (
        (magnitude > 0) & (magnitude * factor <= median)
    )
    return with_median.filter(is_outlier & (F.col("report_count") >= min_reports))


def aggregate_authority_and_outlays(
    lines: DataFrame, keys: Sequence[str], years: range
) -> DataFrame:
    """Aggregate one vintage's lines by ``keys`` into yearly ``authority`` and ``outlays`` arrays."""
    zeros = F.array_repeat(F.lit(0.0), len(years))
    totals = aggregate_yearly_totals(lines, [*keys, "budget_type"], years)
    pivot_exprs = {
        name: F.first(
            F.when(F.col("budget_type") == budget_type, F.col("totals")),
            ignorenulls=True,
        )
        for name, budget_type in {"authority": AUTHORITY, "outlays": OUTLAYS}.items()
    }
    return totals.groupBy(*keys).agg(
        *(F.coalesce(expr, zeros).alias(name) for name, expr in pivot_exprs.items())
    )


def compute_spending_shapes(lines: DataFrame, years: range) -> DataFrame:
    """Compute ``amount`` and ``shape`` for one release's accounts with spending in every year.

    The shape is the mean-centered logarithm of the yearly totals, so accounts whose totals are
    proportional have the same shape regardless of scale.
    """
    funded = aggregate_yearly_totals(lines, ACCOUNT_KEY, years).filter(
        F.array_min("totals") > 0
    )
    with_logs = funded.withColumn(
        "logs", F.transform("totals", lambda total: F.log(total))
    )
    return with_logs.withColumn("level", array_sum(F.col("logs")) / len(years)).select(
        *ACCOUNT_KEY,
        array_sum(F.col("totals")).alias("amount"),
        F.transform("logs", lambda log_total: log_total - F.col("level")).alias(
            "shape"
        ),
    )
