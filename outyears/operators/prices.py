"""GDP price indices and conversion of amounts to constant dollars."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.functions.fiscal import index_base_year, label_year
from outyears.functions.numbers import BILLIONS, plain_number
from outyears.functions.text import trim_cell
from outyears.settings import INDEX_BASE_YEARS, Edition


def with_price_cells(df: DataFrame) -> DataFrame:
    """Add trimmed ``label``, ``gdp_cell`` and ``index_cell``, plus ``fy``, to price sheet rows."""
    source_columns = {"label": "col_a", "gdp_cell": "col_b", "index_cell": "col_c"}
    trimmed = df.withColumns(
        {name: trim_cell(F.col(source)) for name, source in source_columns.items()}
    )
    return trimmed.withColumn("fy", label_year(F.col("label")))


def clean_deflators(
    df: DataFrame, base_years: Mapping[int, int] = INDEX_BASE_YEARS
) -> DataFrame:
    """Parse price sheets into one typed row per vintage and year, with GDP in dollars.

    Rows without a year or with a blank cell are dropped. Non-numeric cells become null, and their
    rows are kept.
    """
    complete_rows = with_price_cells(df).dropna(subset=["fy", "gdp_cell", "index_cell"])
    return complete_rows.select(
        "table_base_year",
        "fy",
        (plain_number(F.col("gdp_cell")) * BILLIONS).alias("amount_gdp"),
        plain_number(F.col("index_cell")).alias("index"),
        index_base_year(F.col("table_base_year"), base_years).alias("index_base_year"),
    )


def build_price_series(deflators: DataFrame, vintage: int) -> DataFrame:
    """Return ``fy``, ``amount_gdp``, ``index`` and ``price_level`` for one vintage.

    ``price_level`` is the index rebased to 1 in the vintage year.

    Raises:
        ValueError: If the vintage year does not appear exactly once, or its index is null or zero.
            This is checked eagerly, so that a job fails before it writes anything.
    """
    series = deflators.filter(F.col("table_base_year") == vintage)
    anchor_indices = [
        row[0] for row in series.filter(F.col("fy") == vintage).select("index").take(2)
    ]
    if len(anchor_indices) != 1 or not anchor_indices[0]:
        raise ValueError(
            f"the {vintage} price series needs exactly one index for its anchor year {vintage},"
            f" but has {anchor_indices}"
        )
    price_level = F.col("index") / anchor_indices[0]
    return series.select("fy", "amount_gdp", "index", price_level.alias("price_level"))


def with_real_amount(df: DataFrame, series: DataFrame) -> DataFrame:
    """Add ``real_amount``: ``amount`` in anchor-year prices, or null if its year has no index."""
    joined = df.join(series.select("fy", "price_level"), "fy", "left")
    return joined.select(
        *df.columns, F.try_divide("amount", "price_level").alias("real_amount")
    )


def build_price_columns(amount_col: str, edition: Edition) -> dict[str, Column]:
    """Build columns for both price indices and for the amount deflated by each.

    The expressions apply to rows joined to a price series. Each name is suffixed with its base year.
    """
    indices = {edition.published_base_year: "index", edition.to_year: "price_level"}
    return {
        **{
            f"deflator_index_gdp_{year}": F.col(index)
            for year, index in indices.items()
        },
        **{
            deflated_column_name(year): F.try_divide(amount_col, index)
            for year, index in indices.items()
        },
    }


def deflated_column_name(year: int) -> str:
    return f"amount_deflated_gdp_{year}"


def compute_real_gdp(series: DataFrame, edition: Edition) -> DataFrame:
    """Return nominal GDP by year, with both price indices and real GDP under each."""
    return series.withColumns(build_price_columns("amount_gdp", edition)).drop(
        "index", "price_level"
    )
