"""A model of how far actual outlays deviate from the requested amounts.

An account's deviation from its request tends to persist across years. The model is a table of
typical log ratios of actual to expected outlays at the ledger, agency and account levels. Each
level is shrunk toward its parent, more strongly when it has fewer observations. The model grows
with the number of accounts, so it is stored and joined like any other table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outyears.functions.numbers import sums
from outyears.operators.joins import null_safe_join
from outyears.operators.reshape import with_amounts_at_offsets
from outyears.schema import ACCOUNT_KEY, ACTUALS_LAG_YEARS

# Weight of the parent level's prior, as an equivalent number of observations.
AGENCY_PRIOR_WEIGHT = 3.0
ACCOUNT_PRIOR_WEIGHT = 0.3
# Account log ratios are clipped to this magnitude before pooling, so that a data entry error cannot
# skew the agency mean.
MAX_POOLED_ERROR = 0.5


def build_request_records(outlays: DataFrame) -> DataFrame:
    """Return ``requested``, ``actual`` and ``basis`` per account and vintage with a positive request.

    ``actual`` is the outturn, if a later release in the input reports it. ``basis`` is the median
    of the request and the previous two releases' plans for that year. Predictions use it as their
    baseline, since a single release may have a mistyped cell, a duplicate line or a missing line.
    """
    offsets = {"requested": 0, "closed": -ACTUALS_LAG_YEARS, "plan_1": 1, "plan_2": 2}
    totals = (
        with_amounts_at_offsets(outlays, **offsets)
        .groupBy(*ACCOUNT_KEY, "base_year")
        .agg(*sums(*offsets))
    )
    requested = F.col("requested")

    def amount_for_request_year(name: str) -> Column:
        """Look up the named amount in the release where it refers to this row's request year."""
        account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("base_year")
        return F.max(name).over(
            account_window.rangeBetween(-offsets[name], -offsets[name])
        )

    plans = [amount_for_request_year("plan_1"), amount_for_request_year("plan_2")]
    estimates = F.array(
        requested, *(F.when(plan > 0, plan).otherwise(requested) for plan in plans)
    )
    records = totals.select(
        *ACCOUNT_KEY,
        "base_year",
        requested,
        amount_for_request_year("closed").alias("actual"),
        F.sort_array(estimates)[1].alias("basis"),
    )
    return records.filter(requested > 0)


def fit_outturn_model(outlays: DataFrame) -> DataFrame:
    """Fit the model on every request that has a positive outturn in the input.

    Returns:
        ``level``, the key columns for that level, ``log_ratio`` and ``evidence`` (the sample size).
    """
    actual = F.col("actual")
    log_ratio = F.col("log_ratio")
    account_stats = (
        build_request_records(outlays)
        .filter(actual > 0)
        .withColumn("log_ratio", F.log(actual / F.col("basis")))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.median(log_ratio).alias("log_ratio"), F.count("*").alias("years"))
    )
    is_account = F.grouping("account_code") == 0
    clipped = F.greatest(
        F.least(log_ratio, F.lit(MAX_POOLED_ERROR)), F.lit(-MAX_POOLED_ERROR)
    )
    level = F.when(is_account, "account").when(F.grouping("agency_code") == 0, "agency")
    return account_stats.groupingSets(
        [list(ACCOUNT_KEY), ["agency_code"], []], *ACCOUNT_KEY
    ).agg(
        level.otherwise("ledger").alias("level"),
        F.round(
            F.when(is_account, F.max(log_ratio)).otherwise(F.avg(clipped)), 9
        ).alias("log_ratio"),
        F.when(is_account, F.max("years")).otherwise(F.count("*")).alias("evidence"),
    )


def with_predicted_outturn(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` to the output of ``build_request_records``.

    Accounts missing from the model fall back to their agency's estimate.
    """

    def get_level_stats(level: str, *keys: str) -> DataFrame:
        level_df = model.filter(F.col("level") == level)
        return level_df.select(*keys, F.struct("log_ratio", "evidence").alias(level))

    def shrink_toward_prior(prior: Column, level: str, weight: float) -> Column:
        log_ratio = F.col(f"{level}.log_ratio")
        evidence = F.col(f"{level}.evidence")
        return F.coalesce(
            (log_ratio * evidence + prior * weight) / (evidence + weight), prior
        )

    ledger_log_ratio = F.coalesce(
        get_level_stats("ledger").select("ledger.log_ratio").scalar(), F.lit(0.0)
    )
    agency_log_ratio = shrink_toward_prior(
        ledger_log_ratio, "agency", AGENCY_PRIOR_WEIGHT
    )
    account_log_ratio = shrink_toward_prior(
        agency_log_ratio, "account", ACCOUNT_PRIOR_WEIGHT
    )
    joined = null_safe_join(
        requests, get_level_stats("agency", "agency_code"), ["agency_code"], "left"
    )
    joined = null_safe_join(
        joined, get_level_stats("account", *ACCOUNT_KEY), ACCOUNT_KEY, "left"
    )
    return joined.select(
        *requests.columns,
        (F.col("basis") * F.exp(account_log_ratio)).alias("predicted"),
    )
