"""Year-over-year trends per account within a single vintage.

The windows run over one account's yearly totals, so each partition has at most one row per year.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.functions.numbers import sum_if, sums
from outyears.operators.accounts import aggregate_authority_and_outlays
from outyears.operators.prices import with_real_amount
from outyears.operators.reshape import get_year_range
from outyears.operators.series import (
    explode_by_year,
    total_for_year,
    aggregate_yearly_totals,
)
from outyears.plans.inputs import read_price_series
from outyears.schema import (
    ACCOUNT_KEY,
    ACTUALS_LAG_YEARS,
    AUTHORITY,
    FIRST_AUTHORITY_YEAR,
    LATEST_VINTAGE,
    OUTLAYS,
)
from outyears.sources.tables import read_lines


def authority_outlay_gap(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Compare authority with outlays per account and year, with the cumulative unspent balance."""
    lines = read_lines(spark, data_dir, vintage=vintage)
    years = get_year_range(lines, FIRST_AUTHORITY_YEAR)
    yearly = explode_by_year(
        aggregate_authority_and_outlays(lines, ACCOUNT_KEY, years), years, "authority"
    ).select(
        *ACCOUNT_KEY,
        "fy",
        F.col("amount").alias("authority"),
        total_for_year(F.col("fy"), years, "outlays").alias("outlays"),
    )
    authority = F.col("authority")
    outlays = F.col("outlays")
    cumulative_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("fy")
    return yearly.filter((authority != 0) | (outlays != 0)).withColumns(
        {
            "gap": authority - outlays,
            "running_gap": F.sum(authority - outlays).over(cumulative_window),
            "spent_ratio": F.when(authority > 0, outlays / authority),
        }
    )


def account_real_growth(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Compute each account's real outlays, year-over-year growth and five-year moving average.

    Window frames are ranges of years, so years without outlays are skipped and never substituted.
    """
    lines = read_lines(spark, data_dir, OUTLAYS, vintage)
    years = get_year_range(lines)
    yearly = explode_by_year(
        aggregate_yearly_totals(lines, ACCOUNT_KEY, years), years
    ).filter(F.col("amount") != 0)
    window = Window.partitionBy(*ACCOUNT_KEY).orderBy("fy")
    real = F.col("real_amount")
    prior_real = F.when(
        F.lag("fy").over(window) == F.col("fy") - 1, F.lag(real).over(window)
    )
    return with_real_amount(yearly, read_price_series(spark, data_dir, vintage)).select(
        *ACCOUNT_KEY,
        "fy",
        real,
        F.when(prior_real > 0, real / prior_real).alias("growth_factor"),
        F.avg(real).over(window.rangeBetween(-4, 0)).alias("mean_5y"),
    )


def funding_spells(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Find each account's consecutive years of positive authority, and the gap before each run."""
    lines = read_lines(spark, data_dir, AUTHORITY, vintage)
    years = get_year_range(lines)
    funded = explode_by_year(
        aggregate_yearly_totals(lines, ACCOUNT_KEY, years), years
    ).filter(F.col("amount") > 0)
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    spells = (
        funded.withColumn(
            "spell", F.col("fy") - F.row_number().over(account_window.orderBy("fy"))
        )
        .groupBy(*ACCOUNT_KEY, "spell")
        .agg(
            F.min("fy").alias("first_fy"),
            F.max("fy").alias("last_fy"),
            F.sum("amount").alias("amount"),
            F.min_by("fy", F.struct(-F.col("amount"), "fy")).alias("peak_fy"),
        )
    )
    gap_years = (
        F.col("first_fy") - F.lag("last_fy").over(account_window.orderBy("spell")) - 1
    )
    return spells.withColumn("pause_years", gap_years).drop("spell")


def growth_decomposition(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Decompose each agency's year-over-year change in outlays into four additive components.

    They are ``inflation`` on prior-year outlays, accounts that ``started``, accounts that
    ``ended``, and real change in ``continuing`` accounts. Years that lack either their own or the
    prior year's price index are excluded.
    """
    lines = read_lines(spark, data_dir, OUTLAYS, vintage)
    years = get_year_range(lines)
    fy = F.col("fy")
    amount = F.col("amount")
    prior_amount = F.col("before")
    agency_totals = (
        explode_by_year(aggregate_yearly_totals(lines, ACCOUNT_KEY, years), years)
        .withColumn("before", total_for_year(fy - 1, years))
        .filter((fy > years.start) & ((amount != 0) | (prior_amount != 0)))
        .groupBy("agency_code", "fy")
        .agg(
            *sums("amount", "before"),
            sum_if(prior_amount == 0).alias("started"),
            sum_if(amount == 0, "before").alias("lapsed"),
            sum_if(prior_amount != 0).alias("kept_now"),
            sum_if(amount != 0, "before").alias("kept_before"),
        )
    )
    indices = read_price_series(spark, data_dir, vintage).filter(F.col("index") != 0)
    prior_indices = indices.select(
        (fy + 1).alias("fy"), F.col("index").alias("index_before")
    )
    price_ratio = F.col("index") / F.col("index_before")
    return (
        agency_totals.join(indices, "fy")
        .join(prior_indices, "fy")
        .select(
            "agency_code",
            "fy",
            (amount - prior_amount).alias("total_change"),
            (prior_amount * (price_ratio - 1)).alias("inflation"),
            "started",
            (0 - F.col("lapsed") * price_ratio).alias("ended"),
            (F.col("kept_now") - F.col("kept_before") * price_ratio).alias(
                "continuing"
            ),
        )
    )


def account_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    vintage: int = LATEST_VINTAGE,
    years_back: int = 10,
    years_ahead: int = 6,
    min_points: int = 5,
) -> DataFrame:
    """Forecast each account's outlays at a constant growth rate, alongside the official plan.

    The rate comes from a log-linear least-squares fit over recent years of positive actual outlays.
    """
    first_forecast_year = vintage - ACTUALS_LAG_YEARS + 1
    years = range(first_forecast_year - years_back, first_forecast_year + years_ahead)
    lines = read_lines(spark, data_dir, OUTLAYS, vintage)
    fy, amount = F.col("fy"), F.col("amount")
    year_offset = fy - first_forecast_year
    log_amount = F.when((fy < first_forecast_year) & (amount > 0), F.log(amount))
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    slope = F.regr_slope(log_amount, year_offset).over(account_window)
    intercept = F.regr_intercept(log_amount, year_offset).over(account_window)
    fitted = explode_by_year(
        aggregate_yearly_totals(lines, ACCOUNT_KEY, years), years
    ).select(
        *ACCOUNT_KEY,
        "fy",
        F.count(log_amount).over(account_window).cast("int").alias("point_count"),
        F.exp(slope).alias("growth_factor"),
        F.exp(intercept + slope * year_offset).alias("forecast"),
        amount.alias("official"),
    )
    return fitted.filter(
        (fy >= first_forecast_year) & (F.col("point_count") >= min_points)
    )
