"""Input readers shared across jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from outyears.operators.classify import with_budget_function
from outyears.operators.facts import compile_facts
from outyears.operators.prices import clean_deflators, build_price_series
from outyears.schema import LATEST_VINTAGE
from outyears.settings import Edition
from outyears.sources.tables import (
    read_lines,
    read_table,
    repartition_if_small,
    table_path,
)


def read_price_series(
    spark: SparkSession, data_dir: str, vintage: int = LATEST_VINTAGE
) -> DataFrame:
    """Read the price series for ``vintage``, rebased to the vintage year."""
    return build_price_series(
        clean_deflators(read_table(spark, data_dir, "deflator_rows")), vintage
    )


def read_lines_with_function(
    spark: SparkSession,
    data_dir: str,
    budget_type: str | None = None,
    vintage: int | None = None,
) -> DataFrame:
    """Read ledger lines with ``read_lines`` and add each line's budget function."""
    lines_df = read_lines(spark, data_dir, budget_type, vintage)
    return with_budget_function(
        lines_df, read_table(spark, data_dir, "budget_functions")
    )


def read_facts(
    spark: SparkSession,
    data_dir: str,
    edition: Edition,
    first_year: int | None = None,
    **repartition_options
) -> DataFrame:
    """Run ``compile_facts`` on the tables in ``data_dir``.

    ``repartition_options`` are passed to ``repartition_if_small``.
    """
    lines_df = read_lines(spark, data_dir).drop("received_at")
    functions_df = read_table(spark, data_dir, "budget_functions")
    prices_df = read_price_series(spark, data_dir, edition.to_year)
    return compile_facts(
        lines_df,
        functions_df,
        prices_df,
        edition,
        first_year,
        make_repartitioner(data_dir, **repartition_options),
    )


def make_repartitioner(data_dir: str, **options) -> Callable[[DataFrame], DataFrame]:
    """Bind ``repartition_if_small`` to the ledger lines in ``data_dir``, for use after filtering."""
    return lambda df: repartition_if_small(
        df, table_path(data_dir, "ledger_lines"), "line_id", **options
    )
