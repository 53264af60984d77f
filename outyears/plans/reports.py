"""Aggregate reports by budget function, agency and category.

Facts are partially aggregated map-side, and inflation adjustments are applied to the totals.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.functions.fiscal import year_offset
from outyears.functions.numbers import sum_if, sums
from outyears.functions.text import pad_code
from outyears.operators.classify import (
    classify,
    is_defense,
    is_discretionary,
    with_defense_labels,
)
from outyears.operators.columns import pad_code_columns
from outyears.operators.facts import count_and_sum
from outyears.operators.prices import with_real_amount
from outyears.operators.reshape import unpivot_recent_facts, unpivot_facts
from outyears.plans.deflators import rebase_all_vintages
from outyears.plans.inputs import read_lines_with_function, read_price_series
from outyears.schema import (
    ACCOUNT_KEY,
    ACTUALS_LAG_YEARS,
    AUTHORITY,
    LATEST_VINTAGE,
    OUTLAYS,
    PLAN_HORIZON,
    RELEASE_KEY,
)
from outyears.sources.scratch import materialize
from outyears.sources.tables import read_lines, read_table

MILITARY_AGENCY_CODE = "007"


def function_share_of_gdp(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Sum a release's outlays by function and year: nominal, real, and shares of total and GDP."""
    facts = unpivot_facts(read_lines_with_function(spark, data_dir, OUTLAYS, vintage))
    totals = facts.groupBy("function_code", "fy").agg(*sums("amount"))
    yearly_total = F.sum("amount").over(Window.partitionBy("fy"))
    return totals.join(
        read_price_series(spark, data_dir, vintage), "fy", "left"
    ).select(
        *totals.columns,
        F.try_divide("amount", "price_level").alias("real_amount"),
        F.try_divide("amount", yearly_total).alias("share_of_outlays"),
        F.try_divide("amount", "amount_gdp").alias("share_of_gdp"),
    )


def agency_rollup(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Roll up one release's yearly outlays by account, bureau, agency and grand total.

    Each row includes its share of the parent total. Parent totals are joined because a window
    would put all accounts of a large bureau in a single partition.
    """
    facts = unpivot_facts(read_lines(spark, data_dir, OUTLAYS, vintage))
    accounts = materialize(
        facts.groupBy(*ACCOUNT_KEY, "fy").agg(*count_and_sum()), "accounts"
    )
    depth = F.col("depth")
    grouping_sets = [
        [*ACCOUNT_KEY[:prefix_length], "fy"]
        for prefix_length in range(len(ACCOUNT_KEY))
    ]
    subtotals = accounts.groupingSets(grouping_sets, *ACCOUNT_KEY, "fy").agg(
        *sums("fact_count", "amount"),
        (len(ACCOUNT_KEY) - F.bit_count(F.grouping_id())).alias("depth"),
    )
    levels = accounts.withColumn("depth", F.lit(len(ACCOUNT_KEY))).unionByName(
        subtotals
    )

    def get_key_prefix(length: Column) -> Column:
        return F.when(length >= 0, F.slice(F.array(*ACCOUNT_KEY), 1, length))

    parents = subtotals.select(
        get_key_prefix(depth).alias("parent"), "fy", F.col("amount").alias("whole")
    )
    joined = levels.withColumn("parent", get_key_prefix(depth - 1)).join(
        parents, ["parent", "fy"], "left"
    )
    return joined.select(
        F.get(F.lit(["total", "agency", "bureau", "account"]), depth).alias(
            "code_level"
        ),
        *accounts.columns,
        F.try_divide("amount", "whole").alias("share_of_parent"),
    )


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals per release and year over spending category, budget status and defense.

    ``rolled_up`` is a bitmask of the aggregated dimensions, in that order (4, 2, 1). It
    distinguishes subtotal rows from nulls in the data.
    """
    group_keys = [*RELEASE_KEY, "fy"]
    dimensions = ["bea_category", "on_or_off_budget", "national_defense_yes_or_no"]
    facts = unpivot_facts(
        with_defense_labels(read_lines_with_function(spark, data_dir))
    )
    base_totals = facts.groupBy(*group_keys, *dimensions).agg(*count_and_sum())
    grouping_sets = [
        [*group_keys, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cube = base_totals.groupingSets(grouping_sets, *group_keys, *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sums("fact_count", "amount")
    )
    return cube.select(*group_keys, "rolled_up", *dimensions, "fact_count", "amount")


def cap_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum budget authority by spending-cap category for each vintage, from its last actual year on.

    Comparing the two security columns shows how much mandatory spending the table-wide
    classification includes.
    """
    functions = read_table(spark, data_dir, "budget_functions")
    lines = classify(read_lines(spark, data_dir, AUTHORITY), functions)
    discretionary = sum_if(is_discretionary())
    defense = sum_if(F.col("bca_revised_defense_category") == "BCA.defense")
    security_tablewide = sum_if(
        F.col("bca_original_security_category") == "BCA.security"
    )
    security_rowwise = sum_if(F.col("security_category_rowwise") == "BCA.security")
    return (
        unpivot_recent_facts(lines)
        .groupBy("base_year", "fy")
        .agg(
            discretionary.alias("discretionary"),
            defense.alias("defense"),
            (discretionary - defense).alias("non_defense"),
            security_tablewide.alias("security_tablewide"),
            security_rowwise.alias("security_rowwise"),
            (discretionary - security_rowwise).alias("non_security"),
        )
    )


def defense_by_title(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Sum nominal and real military budget authority by appropriation title, release and year.

    The manually maintained crosswalk is deduplicated to one title per bureau so that the join
    does not double-count facts.
    """
    titles = (
        read_table(spark, data_dir, "title_crosswalk")
        .groupBy("bureau_name")
        .agg(F.min("crx_account").alias("crx_account"))
    )
    lines = read_lines_with_function(spark, data_dir, AUTHORITY)
    military_lines = lines.filter(
        (F.col("agency_code") == MILITARY_AGENCY_CODE) & is_defense()
    )
    facts = unpivot_facts(military_lines.join(titles, "bureau_name", "left"))
    totals = facts.groupBy("base_year", "crx_account", "fy").agg(*count_and_sum())
    return with_real_amount(totals, read_price_series(spark, data_dir, vintage))


def defense_plan_matrix(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Pivot defense authority per release and account into one column per budget cycle year.

    The columns run from the last actual year to the plan horizon, in ``vintage`` prices.
    """
    offsets = {"actual": -ACTUALS_LAG_YEARS, "enacted": -1, "requested": 0}
    offsets |= {f"plan_{offset}": offset for offset in range(1, PLAN_HORIZON + 1)}
    lines = read_lines_with_function(spark, data_dir, AUTHORITY).filter(is_defense())
    facts = unpivot_recent_facts(lines).filter(year_offset() <= PLAN_HORIZON)

    def compute_real_total(offset: int) -> Column:
        is_at_offset = year_offset() == offset
        nominal = F.sum(F.when(is_at_offset, F.col("amount")))
        return F.try_divide(nominal, F.max(F.when(is_at_offset, F.col("price_level"))))

    return (
        facts.join(read_price_series(spark, data_dir, vintage), "fy", "left")
        .groupBy("base_year", *ACCOUNT_KEY)
        .agg(
            *(
                compute_real_total(offset).alias(name)
                for name, offset in offsets.items()
            )
        )
    )


def department_totals(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Sum one vintage's authority and outlays by agency, paying department and year."""
    lines = read_lines(spark, data_dir, vintage=vintage)
    facts = unpivot_facts(
        lines.withColumn("department_code", pad_code(F.col("treasury_agency_code")))
    )
    group_keys = ["agency_code", "department_code", "fy"]
    totals = facts.groupBy(*group_keys).agg(
        sum_if(F.col("budget_type") == AUTHORITY).alias("authority"),
        sum_if(F.col("budget_type") == OUTLAYS).alias("outlays"),
    )
    department_names = (
        pad_code_columns(read_table(spark, data_dir, "department_codes"))
        .groupBy("department_code")
        .agg(F.min("name_of_agency").alias("name_of_agency"))
    )
    joined = totals.join(department_names, "department_code", "left")
    return joined.select(*group_keys, "name_of_agency", "authority", "outlays")


def own_vintage_deflation(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Sum outlays by release, function and year, deflated to each release's base-year prices.

    ``real_then`` uses the price series published with the release, and ``real_now`` uses the series
    from ``vintage``. Their difference reflects subsequent revisions to inflation.
    """
    facts = unpivot_facts(read_lines_with_function(spark, data_dir, OUTLAYS))
    totals = facts.groupBy("base_year", "function_code", "fy").agg(*sums("amount"))
    original_deflators = rebase_all_vintages(spark, data_dir).select(
        F.col("table_base_year").alias("base_year"), "fy", "index_own_year"
    )
    current_deflators = read_price_series(spark, data_dir, vintage).select(
        "fy", "index"
    )
    return (
        totals.join(original_deflators, ["base_year", "fy"], "left")
        .join(current_deflators, "fy", "left")
        .join(current_deflators.toDF("base_year", "base_index"), "base_year", "left")
        .select(
            *totals.columns,
            F.try_divide("amount", "index_own_year").alias("real_then"),
            F.try_divide("amount", F.try_divide("index", "base_index")).alias(
                "real_now"
            ),
        )
    )
