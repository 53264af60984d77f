"""Jobs that process the GDP and price index sheets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.functions.numbers import plain_number
from outyears.operators.prices import clean_deflators, with_price_cells
from outyears.settings import Edition
from outyears.sources.deliveries import read_deliveries
from outyears.sources.tables import read_table
from outyears.sources.workbooks import extract_price_sheet_rows


def compile_deflators(
    spark: SparkSession, data_dir: str, edition: Edition = Edition()
) -> DataFrame:
    """Return typed GDP and price index values by vintage and year, with each index's base year."""
    return clean_deflators(
        read_table(spark, data_dir, "deflator_rows"), edition.index_bases
    )


def ingest_deflator_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    edition: Edition = Edition(),
) -> DataFrame:
    """Build the ``compile_deflators`` output directly from workbooks in a table or ``raw_dir``."""
    files_df = read_deliveries(spark, data_dir, "deflator_workbooks", raw_dir)
    return clean_deflators(extract_price_sheet_rows(files_df), edition.index_bases)


def rebase_all_vintages(
    spark: SparkSession, data_dir: str, common_year: int = 2000
) -> DataFrame:
    """Rebase every vintage's price index to show how past inflation was revised.

    The published indices have different base years, so each is rebased to its own vintage year and
    to ``common_year``. ``inflation_factor`` is the ratio to the previous year, and
    ``revision_factor`` the ratio to the previous vintage. Both are null across gaps in the data.
    """
    vintage_window = Window.partitionBy("table_base_year")
    prev_year_window = vintage_window.orderBy("fy").rangeBetween(-1, -1)
    prev_vintage_window = (
        Window.partitionBy("fy").orderBy("table_base_year").rangeBetween(-1, -1)
    )
    common_index_col = f"index_{common_year}"

    def rebase_index(year: Column | int) -> Column:
        base_index = F.max(F.when(F.col("fy") == year, F.col("index"))).over(
            vintage_window
        )
        return F.try_divide("index", base_index)

    indices_df = compile_deflators(spark, data_dir).select(
        "table_base_year",
        "fy",
        rebase_index(F.col("table_base_year")).alias("index_own_year"),
        rebase_index(common_year).alias(common_index_col),
        F.try_divide("index", F.max("index").over(prev_year_window)).alias(
            "inflation_factor"
        ),
    )
    revision_factor = F.try_divide(
        common_index_col, F.max(common_index_col).over(prev_vintage_window)
    )
    return indices_df.withColumn("revision_factor", revision_factor)


def deflator_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning outcome of each price sheet row, as a dropped year leaves facts undeflated.

    ``not_data``, ``quarter``, ``bad_label`` and ``no_gdp`` rows are dropped. ``bad_index`` and
    ``bad_gdp`` rows are kept but contain an unusable value. All other rows are ``ok``.
    """
    label = F.col("label")
    gdp = F.col("gdp_cell")
    index = F.col("index_cell")
    outcome = (
        F.when(label.isNull() | index.isNull(), "not_data")
        .when(label == "TQ", "quarter")
        .when(F.col("fy").isNull(), "bad_label")
        .when(gdp.isNull(), "no_gdp")
        .when(F.coalesce(plain_number(index), F.lit(0.0)) == 0, "bad_index")
        .when(plain_number(gdp).isNull(), "bad_gdp")
        .otherwise("ok")
    )
    rows_df = with_price_cells(read_table(spark, data_dir, "deflator_rows"))
    return rows_df.select("row_id", "table_base_year", "fy", outcome.alias("outcome"))
