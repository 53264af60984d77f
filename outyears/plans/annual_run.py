"""The annual pipeline: compile raw workbooks into the fact table and export the data products."""

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.operators.classify import FUNCTION_COLUMNS, SECURITY_LABEL
from outyears.operators.columns import COLLISION_MARKER, clear_of_derived
from outyears.operators.facts import (
    DataProduct,
    compile_facts,
    count_and_sum,
    build_current_deflators,
    build_current_vintage,
    build_defense_projections,
    build_gdp_history,
    filter_to_edition,
)
from outyears.operators.prices import (
    deflated_column_name,
    build_price_columns,
    build_price_series,
)
from outyears.operators.sheets import collect_column_names, with_identifier_columns
from outyears.plans.deflators import ingest_deflator_workbooks
from outyears.schema import (
    BUDGET_TYPES,
    FACT_COLUMNS,
    IDENTIFIER_COLUMNS,
    RELEASE_KEY,
    TRANSITION_QUARTER,
    YEAR_COLUMN_PATTERN,
)
from outyears.settings import Edition, ExportOptions
from outyears.sources.csv_files import parse_lookup_rows
from outyears.sources.deliveries import (
    get_current_files,
    read_deliveries,
    read_workbooks,
)
from outyears.sources.exports import export_csv, read_export
from outyears.sources.scratch import materialize, create_scratch_dir
from outyears.sources.tables import write_table
from outyears.sources.versions import VersionedTable
from outyears.sources.workbooks import DecodedWorkbooks, materialize_workbooks

log = logging.getLogger(__name__)

FUNCTIONS_FILE = "functions.csv"


@dataclass(frozen=True)
class AnnualRunResult:
    """The outputs of a run, and its missing or unreadable inputs.

    Actions on these DataFrames do not decode the workbooks again.

    Attributes:
        facts: The stored fact table of all vintages.
        products: The current release, the defense projections, the price index and GDP.
        exports: Export paths by product name; empty if export was disabled.
        missing_vintages: Vintages for which no workbook of the budget type was delivered.
        unreadable_files: Current workbooks that yielded no lines, each with a reason.
    """

    facts: DataFrame
    products: list[DataProduct]
    exports: dict[str, str]
    missing_vintages: list[int]
    unreadable_files: DataFrame


@dataclass(frozen=True)
class _RunInputs:
    """The raw input files of a run, each decoded once."""

    workbooks: DecodedWorkbooks
    functions: DataFrame
    deflators: DataFrame
    series: DataFrame

    def facts(self, edition: Edition) -> DataFrame:
        """Compile the facts, with a column for every identifier found in any workbook."""
        lines = self.workbooks.lines.drop("file_path", "file_name", "fetched_at")
        period_pattern = f"{YEAR_COLUMN_PATTERN}|{TRANSITION_QUARTER}"
        id_columns = [
            c
            for c in collect_column_names(self.workbooks.files)
            if not re.fullmatch(period_pattern, c)
        ]

        def resolve_name_collision(name: str) -> str:
            return (
                name + COLLISION_MARKER
                if name in lines.columns
                else clear_of_derived(name)
            )

        lines_with_ids = with_identifier_columns(
            lines, [*IDENTIFIER_COLUMNS, *id_columns], resolve_name_collision
        )
        return compile_facts(lines_with_ids, self.functions, self.series, edition)

    def products(self, facts: DataFrame, edition: Edition) -> list[DataProduct]:
        return [
            build_current_vintage(filter_to_edition(facts, edition), edition),
            build_defense_projections(filter_to_edition(facts, edition), edition),
            build_current_deflators(self.deflators, edition),
            build_gdp_history(self.series, edition),
        ]


def run_annual(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
    out_dir: str | None = None,
) -> AnnualRunResult:
    """Compile an edition from raw files and export its four products with a shared timestamp.

    The facts are compiled once and the products are derived from them. Missing and unreadable
    workbooks are reported without failing the run. A price series without a usable anchor year
    fails the run before anything is written.

    Args:
        out_dir: Output directory for ``facts`` and ``rejected_files``. If omitted, or if export is
            disabled, they are written to scratch storage that lasts only for the session.
    """
    inputs = _read_inputs(spark, data_dir, raw_dir, edition, [edition.budget_type])
    missing_vintages = _log_missing_vintages(inputs.workbooks, edition)
    facts, unreadable_files = _persist_outputs(
        inputs, edition, out_dir if export.enabled else None
    )
    products = inputs.products(facts, edition)
    export_paths = _export_products(products, _resolve_export_options(spark, export))
    return AnnualRunResult(
        facts, products, export_paths, missing_vintages, unreadable_files
    )


def annual_run_from_files(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
    out_dir: str | None = None,
) -> DataFrame:
    """Run the annual pipeline and return control totals: row count and sum per product and year.

    The totals are computed from the exported files, so they verify what was written. The summed
    value is the amount at current prices, or the index for the product that has no amounts.
    """
    result = run_annual(spark, data_dir, raw_dir, edition, export, out_dir)
    real_amount_col = deflated_column_name(edition.to_year)
    value_dfs = []
    for name, df, _ in _read_back_exports(result.products, result.exports, export):
        value = F.col(real_amount_col if real_amount_col in df.columns else "index")
        value_dfs.append(
            df.select(F.lit(name).alias("product"), "fy", value.alias("value"))
        )
    return (
        reduce(DataFrame.unionByName, value_dfs)
        .groupBy("product", "fy")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )


def archive_annual_run(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    edition: Edition = Edition(),
    export: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Run the annual pipeline for both budget types, archive the facts and reconcile the exports.

    ``<out_dir>/facts`` and ``<out_dir>/rejected_files`` are versioned tables, so a run supersedes
    the previous one and both remain readable. Exports are written to ``run-<version>/<budget type>``
    in the export folder. If export is disabled, nothing persists beyond the session.

    Returns:
        Per release and year, the count and sums of the stored facts, the number labelled security,
        and the row counts of the current-vintage and defense exports.
    """
    inputs = _read_inputs(spark, data_dir, raw_dir, edition, BUDGET_TYPES)
    editions = [
        replace(edition, budget_type=budget_type) for budget_type in BUDGET_TYPES
    ]
    out_dir = (
        out_dir if out_dir and export.enabled else create_scratch_dir(spark, "archive")
    )
    VersionedTable(spark, f"{out_dir}/rejected_files").replace(
        inputs.workbooks.unreadable()
    )
    table = VersionedTable(spark, f"{out_dir}/facts", RELEASE_KEY)
    table.replace(reduce(DataFrame.unionByName, map(inputs.facts, editions)))

    facts = table.read()
    export = _resolve_export_options(spark, export)
    keys = [*RELEASE_KEY, "fy"]
    exported_dfs = []
    for budget_edition in editions:
        _log_missing_vintages(inputs.workbooks, budget_edition)
        products = inputs.products(facts, budget_edition)
        folder = f"{export.folder}/run-{table.version}/{budget_edition.budget_type}"
        paths = _export_products(products, replace(export, folder=folder))
        for is_current, product in zip(
            (True, False), _read_back_exports(products, paths, export)
        ):
            exported_dfs.append(
                product.rows.select(*keys, F.lit(is_current).alias("is_current"))
            )

    export_counts = (
        reduce(DataFrame.union, exported_dfs)
        .groupBy(*keys)
        .agg(
            F.count_if("is_current").alias("current_rows"),
            F.count_if(~F.col("is_current")).alias("defense_rows"),
        )
    )
    fact_totals = facts.groupBy(*keys).agg(
        *count_and_sum(),
        F.sum(deflated_column_name(edition.to_year)).alias("real_amount"),
        F.count_if(F.col("bca_original_security_category") == SECURITY_LABEL).alias(
            "security_facts"
        ),
    )
    return fact_totals.join(export_counts, keys, "full").fillna(
        0, ["current_rows", "defense_rows"]
    )


def compile_ledger_from_workbooks(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    out_dir: str | None = None,
    edition: Edition = Edition(),
) -> DataFrame:
    """Compile the fact table from raw workbooks into ``<out_dir>/facts``, partitioned by release.

    ``file_id`` and ``sheet_row`` record each fact's lineage. The stored table also includes any
    extra identifier columns found in the files; the returned DataFrame has only the standard ones.
    Unreadable workbooks are listed in ``<out_dir>/rejected_files``.
    """
    inputs = _read_inputs(spark, data_dir, raw_dir, edition, [edition.budget_type])
    stored_facts, _ = _persist_outputs(inputs, edition, out_dir)
    other_id_columns = [name for name in IDENTIFIER_COLUMNS if name not in FACT_COLUMNS]
    price_columns = build_price_columns("amount", edition)
    return stored_facts.select(
        *FACT_COLUMNS, "file_id", "sheet_row", *other_id_columns, *price_columns
    )


def _read_inputs(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None,
    edition: Edition,
    budget_types: Sequence[str],
) -> _RunInputs:
    """Read the inputs, validating the price series and lookup before the slow workbook decoding."""
    deflators = materialize(
        ingest_deflator_workbooks(spark, data_dir, raw_dir, edition), "prices"
    )
    series = build_price_series(deflators, edition.to_year)
    lookup_files = read_deliveries(spark, data_dir, "lookup_files", raw_dir)
    function_files = lookup_files.filter(F.col("file_name") == FUNCTIONS_FILE)
    if len(function_files.select("file_name").take(2)) != 1:
        raise ValueError(
            f"exactly one {FUNCTIONS_FILE} is needed to classify the lines"
        )
    deliveries = read_workbooks(
        spark, data_dir, raw_dir, edition.vintages, budget_types
    )
    workbooks = materialize_workbooks(get_current_files(deliveries))
    return _RunInputs(
        workbooks,
        parse_lookup_rows(function_files, FUNCTION_COLUMNS),
        deflators,
        series,
    )


def _persist_outputs(
    inputs: _RunInputs, edition: Edition, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Write the facts and the list of unreadable workbooks, and return both tables."""
    out_dir = out_dir or create_scratch_dir(inputs.series.sparkSession, "ledger")
    unreadable_files = write_table(
        inputs.workbooks.unreadable(), f"{out_dir}/rejected_files"
    )
    return (
        write_table(inputs.facts(edition), f"{out_dir}/facts", RELEASE_KEY),
        unreadable_files,
    )


def _resolve_export_options(
    spark: SparkSession, export: ExportOptions
) -> ExportOptions:
    """Pin the export folder and timestamp, so that all products of a run share them."""
    started_at = export.clock()
    folder = export.folder or create_scratch_dir(spark, "exports")
    return replace(export, folder=folder, clock=lambda: started_at)


def _export_products(
    products: list[DataProduct], export: ExportOptions
) -> dict[str, str]:
    if not export.enabled:
        return {}
    return {
        name: export_csv(df, name, export, is_small) for name, df, is_small in products
    }


def _read_back_exports(
    products: list[DataProduct], paths: dict[str, str], export: ExportOptions
) -> Iterator[DataProduct]:
    """Yield each product as read back from its export, or unchanged if export is disabled."""
    for name, df, is_small in products:
        if export.enabled:
            df = read_export(
                df.sparkSession, paths[name], df.schema, export.dotted_headers
            )
        yield DataProduct(name, df, is_small)


def _log_missing_vintages(workbooks: DecodedWorkbooks, edition: Edition) -> list[int]:
    """Warn about vintages with unreadable or missing workbooks, and return the missing vintages."""
    by_vintage = filter_to_edition(workbooks.files, edition).groupBy("base_year")
    unreadable_counts = dict(by_vintage.agg(F.count("reason")).collect())
    for vintage in edition.vintages:
        release = f"{edition.budget_type} {vintage}"
        if vintage not in unreadable_counts:
            log.warning("%s: no workbook was delivered", release)
        elif unreadable_counts[vintage]:
            log.warning(
                "%s: %d unreadable workbook(s)", release, unreadable_counts[vintage]
            )
    return [vintage for vintage in edition.vintages if vintage not in unreadable_counts]
