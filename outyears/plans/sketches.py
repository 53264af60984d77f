"""Approximate aggregations using fixed-size sketches, built per partition and then merged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.functions.numbers import sums
from outyears.functions.text import clean_name
from outyears.operators.backlog import Backlog
from outyears.operators.classify import with_budget_function
from outyears.operators.columns import prevent_filter_pushdown
from outyears.operators.facts import with_budget_stage
from outyears.operators.prices import with_real_amount
from outyears.operators.reshape import unpivot_facts
from outyears.plans.inputs import read_price_series
from outyears.schema import ACCOUNT_KEY, LATEST_VINTAGE, RELEASE_KEY
from outyears.sources.scratch import create_scratch_dir
from outyears.sources.tables import read_lines, read_table
from outyears.sources.versions import VersionedTable

# 2**14 registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Estimate each budget function's distinct account count, per vintage and cumulatively.

    One HyperLogLog sketch per function and vintage is stored in ``<out_dir>/sketches``. Later runs
    on the same directory are incremental: they read only unprocessed lines, including late arrivals.
    """
    table = VersionedTable(
        spark, f"{out_dir or create_scratch_dir(spark, 'distinct')}/sketches"
    )
    group_keys = ["function_code", "base_year"]
    in_range = F.col("base_year") <= vintage
    backlog = Backlog(table, read_lines(spark, data_dir).filter(in_range))
    if backlog.releases or not table.exists:
        lines = with_budget_function(
            backlog.lines(), read_table(spark, data_dir, "budget_functions")
        )
        sketch = F.hll_sketch_agg(
            F.to_json(F.array(*ACCOUNT_KEY)), DISTINCT_PRECISION
        ).alias("sketch")
        sketches = lines.groupBy(*group_keys).agg(
            F.count("*").alias("line_count"), sketch
        )
        table.add(sketches, **backlog.notes())
    merged = table.read().filter(in_range).groupBy(*group_keys)
    merged = merged.agg(*sums("line_count"), F.hll_union_agg("sketch").alias("sketch"))
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("function_code").orderBy("base_year")
    )
    return merged.select(
        "function_code",
        "base_year",
        "line_count",
        F.hll_sketch_estimate("sketch").alias("accounts_now"),
        F.hll_sketch_estimate(cumulative_sketch).alias("accounts_so_far"),
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Estimate quantiles of fact amounts per release and budget stage, in ``vintage`` prices."""
    facts = with_budget_stage(
        unpivot_facts(read_lines(spark, data_dir, spread_by="line_id"))
    )
    price_series = read_price_series(spark, data_dir, vintage)
    sketches = (
        with_real_amount(facts, price_series)
        .filter(F.col("real_amount").isNotNull())
        .groupBy(*RELEASE_KEY, "enacted_category")
        .agg(
            F.count("*").alias("fact_count"),
            F.kll_sketch_agg_double("real_amount", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        for name, q in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def approx_common_account_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find names too frequent for account matching: those on at least ``min_share`` of named lines.

    A frequent-items pass finds candidates with a few hundred counters per task and no false
    negatives. A second pass counts them exactly, so the long tail of rare names is never shuffled.
    """
    name = F.col("clean_name")
    lines = read_lines(spark, data_dir)
    cleaned_name = prevent_filter_pushdown(clean_name(F.col("account_name")))
    names = lines.select(cleaned_name.alias("clean_name")).dropna()
    [candidates] = names.stat.freqItems(["clean_name"], min_share / 2).first()
    counts = names.groupBy(F.when(name.isin(candidates), name).alias("clean_name")).agg(
        F.count("*").alias("line_count")
    )
    share = F.col("line_count") / counts.agg(F.sum("line_count")).scalar()
    return counts.filter(F.when(share >= min_share, name.isNotNull()))
