"""Jobs that fit a model to the ledger."""

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.functions.numbers import sums
from outyears.operators.accounts import (
    aggregate_authority_and_outlays,
    compute_spending_shapes,
)
from outyears.operators.balancing import balance_matrix
from outyears.operators.category_model import fit_category_model, predict_categories
from outyears.operators.columns import prefix_columns
from outyears.operators.joins import null_safe_join
from outyears.operators.neighbours import BLOCK_SIZE, find_nearest_neighbours
from outyears.operators.outturn_model import (
    fit_outturn_model,
    build_request_records,
    with_predicted_outturn,
)
from outyears.operators.reshape import with_amounts_at_offsets
from outyears.operators.series import (
    array_sum,
    explode_by_year,
    sum_arrays,
    total_for_year,
)
from outyears.plans.inputs import read_lines_with_function
from outyears.schema import (
    ACCOUNT_KEY,
    ACTUALS_LAG_YEARS,
    FIRST_AUTHORITY_YEAR,
    LATEST_VINTAGE,
    OUTLAYS,
)
from outyears.sources.scratch import materialize, create_scratch_dir
from outyears.sources.tables import read_lines, write_table

# Number of closed fiscal years in an account's spending shape vector.
SHAPE_WINDOW_YEARS = 20
# Distances between shapes below this threshold are treated as floating-point error.
SHAPE_TOLERANCE = 1e-9
# Normal equations with a reciprocal condition number below this are treated as singular.
SINGULARITY_TOLERANCE = 1e-12


def balance_agency_function(
    spark: SparkSession,
    data_dir: str,
    vintage: int = LATEST_VINTAGE,
    num_iterations: int = 25,
) -> DataFrame:
    """Scale the latest actual outlays by agency and function to the request's marginal totals.

    A ``shift_factor`` other than 1 indicates a change in the request that agency and function
    growth do not explain. Only cells that are positive in both years are included.
    """
    lines_df = read_lines_with_function(spark, data_dir, OUTLAYS, vintage)
    cells_df = (
        with_amounts_at_offsets(lines_df, actual=-ACTUALS_LAG_YEARS, requested=0)
        .groupBy("agency_code", "function_code")
        .agg(*sums("actual", "requested"))
        .where((F.col("actual") > 0) & (F.col("requested") > 0))
    )
    balanced_df = balance_matrix(
        cells_df, "agency_code", "function_code", "actual", "requested", num_iterations
    )
    return balanced_df.withColumn(
        "shift_factor", F.col("requested") / F.col("balanced")
    )


def spendout_rates(
    spark: SparkSession,
    data_dir: str,
    vintage: int = LATEST_VINTAGE,
    num_lags: int = 4,
    min_samples: int = 30,
) -> DataFrame:
    """Estimate, per function, the share of authority spent in the same year and each following year.

    Outlays are regressed on current and lagged authority over all accounts and closed years. Each
    sample is scaled by its largest absolute value so that large accounts do not dominate the fit.
    Only the sums of cross products are shuffled. Rates are null if there are too few samples to
    determine them.
    """
    years = range(FIRST_AUTHORITY_YEAR, vintage - ACTUALS_LAG_YEARS + 1)
    lines_df = read_lines_with_function(spark, data_dir, vintage=vintage)
    accounts_df = aggregate_authority_and_outlays(
        lines_df, ["function_code", *ACCOUNT_KEY], years
    )
    fy, outlays = F.col("fy"), F.col("amount")
    lagged_authority = [
        total_for_year(fy - lag, years, "authority") for lag in range(num_lags)
    ]
    max_abs_authority = F.greatest(F.lit(0.0), *map(F.abs, lagged_authority))
    samples_df = (
        explode_by_year(accounts_df, years, "outlays")
        .where(
            (fy >= years.start + num_lags - 1)
            & (outlays != 0)
            & (max_abs_authority > 0)
        )
        .withColumn("scale", F.greatest(max_abs_authority, F.abs(outlays)))
        .withColumn(
            "x",
            F.array(
                *(value / F.col("scale") for value in [*lagged_authority, outlays])
            ),
        )
    )
    x = F.col("x")
    cross_products = F.array(
        *(F.sum(x[i] * x[j]) for i in range(num_lags) for j in range(num_lags + 1))
    )
    function_stats_df = samples_df.groupBy("function_code").agg(
        F.count("*").alias("sample_count"), cross_products.alias("products")
    )
    rates = F.when(
        F.col("sample_count") >= min_samples,
        _solve_normal_equations(F.col("products"), num_lags),
    )
    return function_stats_df.withColumn("rates", rates).select(
        "function_code",
        "sample_count",
        *(F.col("rates")[lag].alias(f"rate_{lag}") for lag in range(num_lags)),
    )


def predict_actual_outlays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vintage: int = LATEST_VINTAGE - ACTUALS_LAG_YEARS,
) -> DataFrame:
    """Predict each account's actual outlays from its request in ``vintage``.

    The model is trained only on releases up to that vintage and saved to ``<out_dir>/model`` for
    ``with_predicted_outturn``. ``actual`` is the observed value, if a later release reports it.
    """
    outlays_df = read_lines(spark, data_dir, OUTLAYS)
    base_year = F.col("base_year")
    out_dir = out_dir or create_scratch_dir(spark, "outturn")
    model_df = write_table(
        fit_outturn_model(outlays_df.where(base_year <= vintage)), f"{out_dir}/model"
    )
    nearby_vintages_df = outlays_df.where(
        base_year.between(vintage - 2, vintage + ACTUALS_LAG_YEARS)
    )
    requests_df = build_request_records(nearby_vintages_df).where(base_year == vintage)
    return with_predicted_outturn(requests_df, model_df).drop("base_year", "basis")


def predict_bea_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Predict the spending category of each line in ``vintage``, to impute or validate its label.

    The model is trained only on earlier vintages and saved to ``<out_dir>/model`` for
    ``predict_categories``.
    """
    lines_df = read_lines(spark, data_dir, spread_by="line_id")
    out_dir = out_dir or create_scratch_dir(spark, "category")
    model_df = write_table(
        fit_category_model(lines_df, vintage - 1), f"{out_dir}/model"
    )
    return predict_categories(read_lines(spark, data_dir, vintage=vintage), model_df)


def spending_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    vintage: int = LATEST_VINTAGE,
    num_clusters: int = 6,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster accounts by the shape of twenty years of outlays, such as steady, growing or peaked.

    ``distance`` is the Euclidean distance from an account's shape to its cluster centroid. K-means
    can waste clusters on a few outliers, so the lowest-cost model of ``num_runs`` runs is used.
    """
    shapes_df = materialize(_read_shapes(spark, data_dir, vintage), "shapes")
    if shapes_df.isEmpty():
        clustered_df = shapes_df.withColumn("cluster_id", F.lit(0))
    else:
        features_df = shapes_df.withColumn("features", array_to_vector(F.col("shape")))
        k_means = KMeans(
            k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=0.01
        )
        models = [k_means.setSeed(seed).fit(features_df) for seed in range(num_runs)]
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    cluster_totals_df = clustered_df.groupBy("cluster_id").agg(
        sum_arrays("shape", SHAPE_WINDOW_YEARS).alias("sum"),
        F.count("*").alias("members"),
    )
    squared_diffs = F.zip_with(
        "shape", "sum", lambda value, total: (value - total / F.col("members")) ** 2
    )
    return null_safe_join(clustered_df, cluster_totals_df, ["cluster_id"]).select(
        *ACCOUNT_KEY,
        "amount",
        "cluster_id",
        F.sqrt(array_sum(squared_diffs)).alias("distance"),
    )


def similar_spending_paths(
    spark: SparkSession,
    data_dir: str,
    vintage: int = LATEST_VINTAGE,
    num_neighbours: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each account's nearest neighbours among all accounts, by twenty-year spending shape.

    Distances are exact, but the neighbour search is approximate.

    Args:
        block_size: Number of accounts each account is compared with per pass. Larger blocks improve
            recall but cost more. The search is exact if one block holds all accounts.
    """
    shapes_df = _read_shapes(spark, data_dir, vintage).select(
        *ACCOUNT_KEY,
        F.monotonically_increasing_id().alias("id"),
        F.col("shape").alias("vector"),
    )
    vectors_df = materialize(shapes_df, "shapes")
    distance = F.when(F.col("distance") < SHAPE_TOLERANCE, 0.0).otherwise(
        F.col("distance")
    )
    return (
        find_nearest_neighbours(vectors_df, num_neighbours, block_size)
        .join(vectors_df, "id")
        .join(
            vectors_df.select(
                F.col("id").alias("peer"), F.struct(*ACCOUNT_KEY).alias("codes")
            ),
            "peer",
        )
        .select(
            *ACCOUNT_KEY,
            *prefix_columns("peer", ACCOUNT_KEY, "codes"),
            distance.alias("distance"),
        )
    )


def _read_shapes(spark: SparkSession, data_dir: str, vintage: int) -> DataFrame:
    first_open_year = vintage - ACTUALS_LAG_YEARS + 1
    lines_df = read_lines(spark, data_dir, OUTLAYS, vintage)
    return compute_spending_shapes(
        lines_df, range(first_open_year - SHAPE_WINDOW_YEARS, first_open_year)
    )


def _solve_normal_equations(equations: Column, num_unknowns: int) -> Column:
    """Solve normal equations given as a row-major augmented matrix. Return null if singular."""

    def solve_system(values: np.ndarray) -> np.ndarray | None:
        matrix = values.reshape(num_unknowns, num_unknowns + 1)
        if not np.isfinite(matrix).all():
            return None
        solution, _, rank, _ = np.linalg.lstsq(
            matrix[:, :-1], matrix[:, -1], rcond=SINGULARITY_TOLERANCE
        )
        return solution if rank == num_unknowns else None

    @F.pandas_udf("array<double>")
    def solve(systems: pd.Series) -> pd.Series:
        return systems.map(solve_system)

    return solve(equations)
