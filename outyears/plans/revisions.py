"""Track changes to amounts and accounts across releases."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.functions.fiscal import to_utc_date, year_offset
from outyears.functions.numbers import dollars, sums
from outyears.operators.accounts import (
    TYPED_ACCOUNT_KEY,
    find_conflicting_actuals,
    pair_consecutive_releases,
    aggregate_release_totals,
)
from outyears.operators.ordering import ranked_median, with_running_total
from outyears.operators.reshape import (
    unpivot_recent_facts,
    with_amounts_at_offsets,
    get_year_range,
)
from outyears.operators.series import total_for_year
from outyears.plans.inputs import read_lines_with_function
from outyears.schema import ACCOUNT_KEY, ACTUALS_LAG_YEARS, OUTLAYS, VINTAGES
from outyears.sources.tables import read_lines

# Totals that differ by less than this many dollars are treated as equal.
MIN_RESTATEMENT_AMOUNT = 1.0


def release_diff(
    spark: SparkSession, data_dir: str, vintages: range = VINTAGES
) -> DataFrame:
    """Return account totals ``added``, ``removed`` or ``revised`` between consecutive releases."""
    lines = read_lines(spark, data_dir, spread_by="line_id")
    years = get_year_range(lines)
    release_pairs = pair_consecutive_releases(
        aggregate_release_totals(lines, years), vintages
    )
    yearly_pairs = release_pairs.withColumn(
        "fy", F.explode(F.sequence(F.lit(years[0]), F.lit(years[-1])))
    )
    old, new = (
        F.coalesce(total_for_year(F.col("fy"), years, side), F.lit(0.0))
        for side in ("old", "new")
    )
    change_kind = (
        F.when(old == 0, "added").when(new == 0, "removed").otherwise("revised")
    )
    return yearly_pairs.filter(F.abs(new - old) >= MIN_RESTATEMENT_AMOUNT).select(
        "budget_type",
        "base_year",
        *ACCOUNT_KEY,
        "fy",
        old.alias("old_amount"),
        new.alias("new_amount"),
        change_kind.alias("change_kind"),
    )


def request_enacted_actual(
    spark: SparkSession, data_dir: str, vintages: range = VINTAGES
) -> DataFrame:
    """Compare requested, enacted and actual amounts per account and year across three releases.

    An amount is null if the account is missing from that release, and 0 if present with no value.
    """
    offsets = {"requested": 0, "enacted": -1, "actual": -ACTUALS_LAG_YEARS}
    lines = with_amounts_at_offsets(read_lines(spark, data_dir), **offsets)
    offset = F.col("offset")
    stage_totals = (
        lines.select(*TYPED_ACCOUNT_KEY, "base_year", *offsets)
        .withColumn("offset", F.explode(F.lit(list(offsets.values()))))
        .withColumn("fy", F.col("base_year") + offset)
        .filter(F.col("fy").between(vintages[0], vintages[-1] - ACTUALS_LAG_YEARS))
        .groupBy(*TYPED_ACCOUNT_KEY, "fy")
        .agg(
            *(
                F.sum(F.when(offset == stage_offset, F.col(name))).alias(name)
                for name, stage_offset in offsets.items()
            )
        )
    )
    return stage_totals.filter(F.greatest(*map(F.abs, offsets)) > 0).withColumns(
        {
            f"{name}_ratio": F.try_divide(name, "requested")
            for name in ("enacted", "actual")
        }
    )


def projection_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure outlay forecast error against first-reported actuals, by agency and horizon.

    Only accounts with a positive estimate and a positive actual are included. The median is exact.
    """
    totals = (
        unpivot_recent_facts(read_lines(spark, data_dir, OUTLAYS))
        .groupBy(*ACCOUNT_KEY, "fy", year_offset().alias("horizon"))
        .agg(F.sum("amount").alias("estimate"))
        .filter(F.col("estimate") > 0)
    )
    estimate = F.col("estimate")
    actual = F.col("actual")
    is_actual = F.col("horizon") == -ACTUALS_LAG_YEARS
    first_actual = F.max(F.when(is_actual, estimate)).over(
        Window.partitionBy(*ACCOUNT_KEY, "fy")
    )
    group_keys = ["agency_code", "horizon"]
    pairs = (
        totals.withColumn("actual", first_actual)
        .filter(~is_actual & actual.isNotNull())
        .select(*group_keys, estimate, actual, F.hash(*ACCOUNT_KEY, "fy").alias("tie"))
        .withColumn("ratio", estimate / actual)
    )
    return (
        with_running_total(pairs, group_keys, ["ratio", "tie"], "ratio")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("pair_count"),
            (F.sum(estimate) / F.sum(actual)).alias("bias_factor"),
            (F.sum(F.abs(estimate - actual)) / F.sum(actual)).alias("weighted_error"),
            ranked_median("ratio").alias("median_ratio"),
            F.count_if(estimate > actual).alias("over_count"),
        )
    )


def restated_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed-year totals restated by a later release, including reverted restatements."""
    amounts = F.col("figures")
    restatement_vintages = F.filter(
        "vintages",
        lambda _, i: F.abs(amounts[i] - F.get(amounts, i - 1))
        >= MIN_RESTATEMENT_AMOUNT,
    )
    conflicts = find_conflicting_actuals(
        read_lines(spark, data_dir, spread_by="line_id")
    )
    return conflicts.filter(F.size(restatement_vintages) > 0).select(
        *TYPED_ACCOUNT_KEY,
        "fy",
        F.element_at(F.array_compact(amounts), 1).alias("first_amount"),
        F.element_at(amounts, -1).alias("latest_amount"),
        F.size(restatement_vintages).alias("restatement_count"),
        F.array_max(restatement_vintages).alias("last_restated_in"),
    )


def account_turnover(
    spark: SparkSession, data_dir: str, vintages: range = VINTAGES
) -> DataFrame:
    """Count continued, opened, returned and dropped accounts per agency and vintage."""
    accounts = (
        read_lines(spark, data_dir)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.collect_set("base_year").alias("seen"))
    )
    vintage = F.col("base_year")
    in_current = F.array_contains("seen", vintage)
    in_previous = F.array_contains("seen", vintage - 1)
    is_first_vintage = F.array_min("seen") == vintage
    return (
        accounts.withColumn("base_year", F.explode(F.lit(list(vintages[1:]))))
        .filter(in_current | in_previous)
        .groupBy("agency_code", "base_year")
        .agg(
            F.count_if(in_current & in_previous).alias("continued"),
            F.count_if(is_first_vintage).alias("opened"),
            F.count_if(in_current & ~in_previous & ~is_first_vintage).alias("returned"),
            F.count_if(~in_current).alias("dropped"),
        )
    )


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts that changed function or spending category, and sum their requested outlays.

    An account with conflicting labels within a vintage gets a null label there and is excluded.
    """
    label_columns = {"function": "function_code", "bea_category": "bea_category"}
    lines = with_amounts_at_offsets(
        read_lines_with_function(spark, data_dir, OUTLAYS), amount=0
    )
    accounts = lines.groupBy(*ACCOUNT_KEY, "base_year").agg(
        *sums("amount"),
        *(
            _unique_value_or_null(column).alias(kind)
            for kind, column in label_columns.items()
        ),
    )
    account_labels = accounts.unpivot(
        [*ACCOUNT_KEY, "base_year", "amount"],
        list(label_columns),
        "label_kind",
        "to_label",
    )
    previous_vintage_window = (
        Window.partitionBy(*ACCOUNT_KEY, "label_kind")
        .orderBy("base_year")
        .rangeBetween(-1, -1)
    )
    return (
        account_labels.withColumn(
            "from_label", F.max("to_label").over(previous_vintage_window)
        )
        .filter(F.col("from_label") != F.col("to_label"))
        .groupBy("label_kind", "base_year", "from_label", "to_label")
        .agg(F.count("*").alias("account_count"), *sums("amount"))
    )


def totals_as_known_monthly(
    spark: SparkSession,
    data_dir: str,
    fy: int = 2015,
    first_month: date = date(2007, 1, 1),
    last_month: date = date(2022, 1, 1),
) -> DataFrame:
    """Return point-in-time agency outlays for one fiscal year, as of the first of each month (UTC).

    Each account uses the highest vintage for which a line had been received. To avoid a row per
    account per month, the job sums the deltas and forward-fills the agency totals.
    """
    vintage = F.col("base_year")
    as_of = F.col("as_of")
    next_month = F.add_months(F.trunc(to_utc_date(F.col("received_at")), "month"), 1)
    received_totals = (
        read_lines(spark, data_dir, OUTLAYS)
        .withColumn("as_of", F.greatest(next_month, F.lit(first_month)))
        .filter(as_of <= last_month)
        .groupBy(*ACCOUNT_KEY, as_of, vintage)
        .agg(F.sum(dollars(F.col(f"x{fy}"))).alias("amount"))
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(as_of, vintage)
    vintage_window = Window.partitionBy(*ACCOUNT_KEY, vintage).orderBy(as_of)
    deltas = (
        received_totals.withColumn("newest", F.max(vintage).over(account_window))
        .filter(vintage == F.col("newest"))
        .withColumn("figure", F.sum("amount").over(vintage_window))
        .withColumn("before", F.lag("figure").over(account_window))
        .groupBy("agency_code", as_of)
        .agg(
            F.count_if(F.col("before").isNull()).alias("accounts"),
            F.sum(F.col("figure") - F.coalesce("before", F.lit(0.0))).alias("change"),
            F.max(vintage).alias("newest"),
        )
    )
    agency_window = Window.partitionBy("agency_code").orderBy(as_of)
    valid_through = F.coalesce(
        F.add_months(F.lead(as_of).over(agency_window), -1), F.lit(last_month)
    )
    snapshots = deltas.select(
        F.sequence(as_of, valid_through, F.expr("INTERVAL 1 MONTH")).alias("as_of"),
        "agency_code",
        F.sum("accounts").over(agency_window).alias("account_count"),
        F.sum("change").over(agency_window).alias("amount"),
        F.max("newest").over(agency_window).alias("newest_vintage"),
    )
    return snapshots.withColumn("as_of", F.explode("as_of"))


def _unique_value_or_null(column: str) -> Column:
    """Aggregate to the column's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column))
