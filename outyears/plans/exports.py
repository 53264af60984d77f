"""CSV export jobs, one per data product. Each job returns the rows it exports."""

from pyspark.sql import DataFrame, SparkSession

from outyears.operators.facts import (
    DataProduct,
    build_current_deflators,
    build_current_vintage,
    build_defense_projections,
    build_deflator_history,
    build_gdp_history,
)
from outyears.plans.deflators import compile_deflators
from outyears.plans.inputs import read_facts, read_price_series
from outyears.schema import ACTUALS_LAG_YEARS
from outyears.settings import Edition, ExportOptions
from outyears.sources.exports import export_csv
from outyears.sources.scratch import materialize
from outyears.sources.tables import SINGLE_VINTAGE_FRACTION


def export_current_vintage(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export every line and year of the current release, in nominal and constant dollars."""
    facts_df = read_facts(spark, data_dir, edition, share=SINGLE_VINTAGE_FRACTION)
    return _export(build_current_vintage(facts_df, edition), export)


def export_defense_projections(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export each release's defense amounts, from its latest actual year to its last projected year."""
    facts_df = read_facts(
        spark,
        data_dir,
        edition,
        edition.from_year - ACTUALS_LAG_YEARS,
        share=SINGLE_VINTAGE_FRACTION,
    )
    return _export(build_defense_projections(facts_df, edition), export)


def export_current_deflators(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export the current vintage's price index as it was published."""
    return _export(
        build_current_deflators(compile_deflators(spark, data_dir, edition), edition),
        export,
    )


def export_deflator_history(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export the price indices of all vintages as they were published."""
    return _export(
        build_deflator_history(compile_deflators(spark, data_dir, edition), edition),
        export,
    )


def export_real_gdp(
    spark: SparkSession,
    data_dir: str,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export GDP by year in nominal, index base-year and current-vintage prices."""
    return _export(
        build_gdp_history(read_price_series(spark, data_dir, edition.to_year), edition),
        export,
    )


def _export(product: DataProduct, export: ExportOptions) -> DataFrame:
    name, df, is_small = product
    if export.enabled and not is_small:
        df = materialize(df, "export")
    export_csv(df, name, export, single_file=is_small)
    return df
