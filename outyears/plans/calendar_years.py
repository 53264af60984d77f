"""Convert fiscal-year totals to calendar years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.functions.numbers import dollars
from outyears.operators.reshape import year_cells, get_year_range
from outyears.operators.series import sum_arrays, total_for_year
from outyears.schema import ACCOUNT_KEY, RELEASE_KEY, TRANSITION_QUARTER
from outyears.sources.scratch import materialize
from outyears.sources.tables import read_lines

# Fiscal years through this one end in June, and later ones in September. The transition quarter
# covers the gap.
LAST_JUNE_FISCAL_YEAR = 1976
JUNE, SEPTEMBER = 6, 9


def calendar_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's account totals by calendar year, including the 1976 transition quarter.

    Each period's amount is prorated evenly over its months, so an account's rows sum to the total
    of its cells. ``quarter_amount`` is the part from the transition quarter. ``covered_months`` is
    the number of months of the year that fall between the release's first and last nonzero periods.
    """
    lines = read_lines(spark, data_dir, spread_by="line_id")
    years = get_year_range(lines)
    totals = materialize(_account_totals(lines, years), "totals")
    release_spans = totals.groupBy(*RELEASE_KEY).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )

    year = F.col("calendar_year")
    quarter_amount = F.when(year == LAST_JUNE_FISCAL_YEAR, F.col("quarter")).otherwise(
        0.0
    )
    fy_total, next_fy_total = (
        F.coalesce(total_for_year(fy, years), F.lit(0.0)) for fy in (year, year + 1)
    )
    amount = fy_total * (_fiscal_year_end_month(year) / 12) + next_fy_total * (
        1 - _fiscal_year_end_month(year + 1) / 12
    )
    covered_months = F.least("end", 12 * year + 12) - F.greatest("start", 12 * year)
    return (
        totals.drop("start", "end")
        .join(materialize(release_spans, "spans"), list(RELEASE_KEY))
        .withColumn(
            "calendar_year",
            F.explode(F.sequence(F.lit(years[0] - 1), F.lit(years[-1]))),
        )
        .select(
            *RELEASE_KEY,
            *ACCOUNT_KEY,
            year,
            (amount + quarter_amount).alias("amount"),
            quarter_amount.alias("quarter_amount"),
            covered_months.alias("covered_months"),
        )
        .filter(F.col("amount") != 0)
    )


def _account_totals(lines: DataFrame, years: range) -> DataFrame:
    """Aggregate yearly ``totals`` and the transition ``quarter`` per release and account.

    ``start`` and ``end`` bound the periods with nonzero cells, in months since year 0.
    """
    quarter_cell = (
        lines[TRANSITION_QUARTER] if TRANSITION_QUARTER in lines.columns else F.lit("0")
    )
    parsed = lines.select(
        *RELEASE_KEY,
        *ACCOUNT_KEY,
        F.transform(year_cells(lines, years), dollars).alias("amounts"),
        dollars(quarter_cell).alias("quarter"),
    )
    funded_years = F.transform(
        "amounts", lambda amount, i: F.when(amount != 0, i + years.start)
    )
    first_fy = F.min(F.array_min("funded"))
    last_fy = F.max(F.array_max("funded"))
    quarter_year = F.max(F.when(F.col("quarter") != 0, LAST_JUNE_FISCAL_YEAR))
    return (
        parsed.withColumn("funded", funded_years)
        .groupBy(*RELEASE_KEY, *ACCOUNT_KEY)
        .agg(
            sum_arrays("amounts", len(years)).alias("totals"),
            F.sum("quarter").alias("quarter"),
            F.least(
                12 * (first_fy - 1) + _fiscal_year_end_month(first_fy),
                12 * quarter_year + JUNE,
            ).alias("start"),
            F.greatest(
                12 * last_fy + _fiscal_year_end_month(last_fy),
                12 * quarter_year + SEPTEMBER,
            ).alias("end"),
        )
    )


def _fiscal_year_end_month(fy: Column) -> Column:
    return F.when(fy <= LAST_JUNE_FISCAL_YEAR, JUNE).otherwise(SEPTEMBER)
