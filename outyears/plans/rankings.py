"""Account rankings, spending concentration metrics and audit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.functions.numbers import sums
from outyears.operators.joins import null_safe_join
from outyears.operators.ordering import (
    ranked_median,
    top_n_per_group,
    with_running_total,
)
from outyears.operators.reshape import with_amounts_at_offsets, get_year_range
from outyears.operators.series import explode_by_year, aggregate_yearly_totals
from outyears.plans.inputs import read_lines_with_function
from outyears.schema import (
    ACCOUNT_KEY,
    ACTUALS_LAG_YEARS,
    AUTHORITY,
    LATEST_VINTAGE,
    OUTLAYS,
    RELEASE_KEY,
)
from outyears.sources.tables import read_lines


def top_accounts_by_function(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top accounts by requested authority for each budget function and release.

    Shares are relative to all positive requests in the function, including those outside the top N.
    """
    group_keys = ["base_year", "function_code"]
    lines = with_amounts_at_offsets(
        read_lines_with_function(spark, data_dir, AUTHORITY), amount=0
    )
    requests = (
        lines.groupBy(*group_keys, *ACCOUNT_KEY)
        .agg(*sums("amount"))
        .filter(F.col("amount") > 0)
    )
    top_accounts = top_n_per_group(
        requests, group_keys, F.col("amount"), top_n, "amount_rank"
    )
    totals = requests.groupBy(*group_keys).agg(F.sum("amount").alias("whole"))
    share = F.col("amount") / F.col("whole")
    return (
        null_safe_join(top_accounts, totals, group_keys)
        .withColumn("share_of_function", share)
        .drop("whole")
    )


def request_top_movers(
    spark: SparkSession, data_dir: str, top_n: int = 25
) -> DataFrame:
    """Return each release's largest proposed authority increases and cuts from the enacted year."""
    lines = with_amounts_at_offsets(
        read_lines(spark, data_dir, AUTHORITY), enacted=-1, requested=0
    )
    enacted = F.col("enacted")
    requested = F.col("requested")
    changes = (
        lines.groupBy("base_year", *ACCOUNT_KEY)
        .agg(*sums("enacted", "requested"))
        .filter(requested != enacted)
        .withColumn("difference", requested - enacted)
        .withColumn(
            "direction", F.when(requested > enacted, "increase").otherwise("cut")
        )
    )
    move_kind = (
        F.when(enacted == 0, "start")
        .when(requested == 0, "closure")
        .otherwise("change")
    )
    top_movers = top_n_per_group(
        changes, ["base_year", "direction"], F.abs("difference"), top_n, "move_rank"
    )
    return top_movers.withColumn("move_kind", move_kind)


def spending_concentration(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Compute yearly concentration metrics across accounts with positive outlays.

    Returns the exact median, the Herfindahl-Hirschman index, the Gini coefficient, and the minimum
    number of accounts needed to reach 80% of the total.
    """
    lines = read_lines(spark, data_dir, OUTLAYS, vintage)
    years = get_year_range(lines)
    amount = F.col("amount")
    count = F.col("group_size")
    total = F.col("group_total")
    accounts = aggregate_yearly_totals(lines, ACCOUNT_KEY, years).withColumn(
        "tie", F.hash(*ACCOUNT_KEY)
    )
    positive_outlays = (
        explode_by_year(accounts, years)
        .filter(amount > 0)
        .select("fy", "amount", "tie")
    )
    ranked = with_running_total(positive_outlays, ["fy"], ["amount", "tie"], "amount")
    larger_accounts_total = total - F.col("running_total")
    return ranked.groupBy("fy").agg(
        F.count("*").alias("account_count"),
        F.sum(amount).alias("amount"),
        ranked_median("amount").alias("median_amount"),
        F.sum((amount / total) ** 2).alias("hhi"),
        (
            F.sum((2 * F.col("position") - count - 1) * amount) / F.max(count * total)
        ).alias("gini"),
        F.count_if(5 * larger_accounts_total < 4 * total).alias("accounts_for_80pct"),
    )


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 100
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of each release's lines to audit against sources.

    Absolute amounts for the latest actual year are accumulated in ``line_id`` order and sampled at
    ``sample_size`` evenly spaced points. A large line may span several points, counted in ``hits``.
    """
    lines = with_amounts_at_offsets(
        read_lines(spark, data_dir), amount=-ACTUALS_LAG_YEARS
    )
    weighted = lines.select(
        "line_id", *RELEASE_KEY, "amount", F.abs("amount").alias("weight")
    )
    cumulative = with_running_total(
        weighted.filter(F.col("weight") > 0), RELEASE_KEY, ["line_id"], "weight"
    )
    total_weight = F.col("group_total")
    running_total = F.col("running_total")

    def count_points_up_to(cumulative_weight: Column) -> Column:
        return F.floor(cumulative_weight * sample_size / total_weight + 0.5)

    hits = (
        count_points_up_to(running_total)
        - count_points_up_to(running_total - F.col("weight"))
    ).cast("int")
    return cumulative.filter(hits > 0).select(
        "line_id",
        "base_year",
        "budget_type",
        "amount",
        hits.alias("hits"),
        (hits * total_weight / sample_size).alias("represented_amount"),
    )
