"""Build the fact table and the data products derived from it."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.functions.fiscal import budget_stage, year_offset
from outyears.operators.classify import (
    any_discretionary,
    is_defense,
    is_discretionary,
    security_category,
    with_defense_labels,
    with_budget_function,
)
from outyears.operators.columns import reorder_columns
from outyears.operators.prices import build_price_columns, compute_real_gdp
from outyears.operators.reshape import unpivot_facts
from outyears.schema import ACTUALS_LAG_YEARS, FACT_COLUMNS
from outyears.settings import Edition


class DataProduct(NamedTuple):
    """A table exported under a fixed name. ``small`` means it does not grow with the ledger."""

    name: str
    rows: DataFrame
    small: bool = False


def filter_to_edition(df: DataFrame, edition: Edition) -> DataFrame:
    """Filter lines or files to the edition's budget type and vintage range."""
    return df.filter(
        (F.col("budget_type") == edition.budget_type)
        & F.col("base_year").between(edition.from_year, edition.to_year)
    )


def count_and_sum() -> list[Column]:
    """Return the ``fact_count`` and ``amount`` aggregate expressions for facts."""
    return [F.count("*").alias("fact_count"), F.sum("amount").alias("amount")]


def with_budget_stage(facts: DataFrame) -> DataFrame:
    """Add each fact's year offset from its vintage and its stage in the budget cycle."""
    offset = year_offset()
    return facts.withColumns(
        {"current_year_math": offset, "enacted_category": budget_stage(offset)}
    )


def in_security_scope(lines: DataFrame, edition: Edition) -> Column:
    """Return whether a line is eligible for the original security category in this edition."""
    if edition.security_per_line:
        return is_discretionary()
    return any_discretionary(filter_to_edition(lines, edition), [edition.budget_type])


def compile_facts(
    lines: DataFrame,
    functions: DataFrame,
    price_series: DataFrame,
    edition: Edition,
    first_year: int | None = None,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Classify, unpivot and deflate the lines of an edition.

    Lines are classified before they are unpivoted by year, and only lookup tables are joined, so
    facts are not shuffled. Columns outside the fact schema pass through. Facts for years missing
    from the price series are kept, with null indices and deflated amounts.

    Args:
        lines: Wide or packed lines.
        functions: The budget function lookup table.
        price_series: The result of ``build_price_series`` for the edition's current vintage.
        first_year: The first fiscal year to include.
        repartition: Repartitions the lines. The subquery that checks for a discretionary line
            reads the original input, so it does not wait for this shuffle.
    """
    in_scope = in_security_scope(lines, edition)
    lines = repartition(filter_to_edition(lines, edition))
    labelled = with_defense_labels(with_budget_function(lines, functions)).withColumn(
        "bca_original_security_category", security_category(in_scope)
    )
    price_cols = build_price_columns("amount", edition)
    facts = (
        with_budget_stage(unpivot_facts(labelled, first_year))
        .join(price_series.select("fy", "index", "price_level"), "fy", "left")
        .withColumns(price_cols)
        .drop("index", "price_level")
    )
    return reorder_columns(facts, FACT_COLUMNS, list(price_cols))


def build_current_vintage(facts: DataFrame, edition: Edition) -> DataProduct:
    """Return all facts of the current release."""
    name = f"omb.{edition.budget_type}.FY{edition.to_year}"
    return DataProduct(name, facts.filter(F.col("base_year") == edition.to_year))


def build_defense_projections(facts: DataFrame, edition: Edition) -> DataProduct:
    """Return each vintage's defense facts, starting from its latest year of actuals."""
    name = f"fydp.defense.compilation.as.of.FY{edition.to_year}"
    return DataProduct(
        name,
        facts.filter(is_defense() & (F.col("current_year_math") >= -ACTUALS_LAG_YEARS)),
    )


def build_current_deflators(deflators: DataFrame, edition: Edition) -> DataProduct:
    """Return the current vintage's price index."""
    df = deflators.filter(F.col("table_base_year") == edition.to_year).drop(
        "amount_gdp"
    )
    return DataProduct(f"omb.tbl.10.1.deflators.{edition.to_year}", df, small=True)


def build_deflator_history(deflators: DataFrame, edition: Edition) -> DataProduct:
    """Return the price index as published in each vintage."""
    name = (
        f"omb.tbl.10.1.historical.deflators_FY{edition.from_year}.to.{edition.to_year}"
    )
    df = deflators.filter(
        F.col("table_base_year").between(edition.from_year, edition.to_year)
    )
    return DataProduct(name, df.drop("amount_gdp"), small=True)


def build_gdp_history(price_series: DataFrame, edition: Edition) -> DataProduct:
    """Return nominal and real GDP as of the current vintage."""
    return DataProduct(
        f"GDP.as.of.FY{edition.to_year}",
        compute_real_gdp(price_series, edition),
        small=True,
    )
