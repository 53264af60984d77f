"""Jobs that apply a sequence of incremental runs to a stored table.

Each run reopens the table and relies only on persisted state. To schedule a single run, call the
functions in ``operators.incremental`` directly.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.operators.backlog import ReleaseKey
from outyears.operators.facts import count_and_sum
from outyears.operators.incremental import (
    WorkbookTable,
    update_fact_table,
    update_name_history,
    backfill,
    read_latest_figures,
    merge_latest_figures,
    read_name_history,
)
from outyears.operators.prices import with_real_amount
from outyears.operators.reshape import unpivot_facts
from outyears.operators.sheets import with_identifier_columns
from outyears.plans.inputs import read_price_series, make_repartitioner
from outyears.schema import ACCOUNT_KEY, LATEST_VINTAGE, OUTLAYS, RELEASE_KEY, VINTAGES
from outyears.settings import Edition
from outyears.sources.deliveries import read_workbooks
from outyears.sources.scratch import create_scratch_dir
from outyears.sources.tables import read_lines
from outyears.sources.versions import VersionedTable

# Vintage ranges for three loads. The last load contains late-arriving data.
LOAD_VINTAGE_RANGES = (range(2008, 2019), range(2021, 2023), range(2019, 2021))


def reload_reissued_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vintages: range = VINTAGES,
) -> DataFrame:
    """Load each path's first download into a fact table, then merge all later downloads into it.

    A newer download replaces all facts for its path, so lines removed by a correction are deleted.
    Returns the fact count and total amount by path and year, with the source download's ID.
    """
    table_root = f"{out_dir or create_scratch_dir(spark, 'reload')}/facts"
    deliveries_df = read_workbooks(spark, data_dir, vintages=vintages)
    first_ids_df = deliveries_df.groupBy("file_path").agg(
        F.min("file_id").alias("file_id")
    )
    for join_type in ("left_semi", "left_anti"):
        table = WorkbookTable(spark, table_root, workbook_facts)
        table.merge(deliveries_df.join(first_ids_df, "file_id", join_type))
    by_path = table.figures().groupBy(
        "file_path", "fy", "file_id", "base_year", "budget_type"
    )
    return by_path.agg(*count_and_sum())


def workbook_facts(lines: DataFrame) -> DataFrame:
    """Unpivot packed lines into facts, keeping the account key, source file and sheet row."""
    facts_df = unpivot_facts(with_identifier_columns(lines, ACCOUNT_KEY))
    return facts_df.select(
        "file_path", "file_id", *RELEASE_KEY, "sheet_row", *ACCOUNT_KEY, "fy", "amount"
    )


def resume_stopped_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vintages: range = VINTAGES,
    stop_in: ReleaseKey = (2015, OUTLAYS),
) -> DataFrame:
    """Test failure recovery by interrupting a backfill partway through a release and resuming it.

    Returns the fact count and total amount by release and year, with the run that wrote them.
    The counts and totals match those of an uninterrupted backfill.
    """
    table_root = f"{out_dir or create_scratch_dir(spark, 'backfill')}/facts"
    lines = read_lines(spark, data_dir)
    with suppress(_SimulatedWriteFailure):
        backfill(_FailingTable(spark, table_root, stop_in), lines, vintages)
    table = VersionedTable(spark, table_root, RELEASE_KEY)
    backfill(table, lines, vintages)
    by_release = table.read().groupBy("base_year", "budget_type", "fy")
    return by_release.agg(*count_and_sum(), F.max("run_no").alias("run_no"))


def annual_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    edition: Edition = Edition(),
) -> DataFrame:
    """Store the facts as of the previous year, then add the current vintage and reprice all facts.

    Returns the fact count, total amount and real amount at both previous and current prices,
    by vintage and year.
    """
    table_root = f"{out_dir or create_scratch_dir(spark, 'update')}/facts"
    lines = read_lines(spark, data_dir, edition.budget_type)
    lines = lines.filter(F.col("base_year") >= edition.from_year)
    prev_year = edition.to_year - 1
    prices_by_vintage = {
        year: read_price_series(spark, data_dir, year)
        for year in (prev_year, edition.to_year)
    }
    for vintage, prices_df in prices_by_vintage.items():
        table = VersionedTable(spark, table_root, RELEASE_KEY)
        update_fact_table(
            table,
            lines,
            prices_df,
            vintage,
            make_repartitioner(data_dir, by_release=True),
        )
    by_year = table.read().groupBy("base_year", "fy")
    totals_df = by_year.agg(*count_and_sum(), F.sum("real_amount").alias("real_after"))
    real_before = F.when(F.col("base_year") <= prev_year, F.col("real_amount")).alias(
        "real_before"
    )
    return with_real_amount(totals_df, prices_by_vintage[prev_year]).select(
        "base_year", "fy", "fact_count", "amount", real_before, "real_after"
    )


def upsert_latest_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: Sequence[range] = LOAD_VINTAGE_RANGES,
) -> DataFrame:
    """Upsert each load and return the latest figures per account. Vintages may arrive out of order.

    An account that is missing from later releases keeps the figures from its last release.
    """
    table_root = f"{out_dir or create_scratch_dir(spark, 'latest')}/figures"
    lines = read_lines(spark, data_dir, spread_by="line_id")
    for vintages in loads:
        table = VersionedTable(spark, table_root)
        merge_latest_figures(table, lines.filter(F.col("base_year").isin(*vintages)))
    return read_latest_figures(table)


def account_name_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Return each account's agency, bureau and account names with the vintages they were valid for.

    The dimension is stored as of the previous vintage, and ``vintage`` is then merged into it.
    """
    table_root = f"{out_dir or create_scratch_dir(spark, 'names')}/accounts"
    lines = read_lines(spark, data_dir)
    for as_of in (vintage - 1, vintage):
        table = VersionedTable(spark, table_root)
        update_name_history(table, lines, as_of)
    return read_name_history(table)


class _SimulatedWriteFailure(Exception):
    """Raised to simulate a write failure when testing backfill recovery."""


class _FailingTable(VersionedTable):
    """A fact table whose write fails after staging about half of a given release."""

    def __init__(self, spark: SparkSession, root: str, failing_release: ReleaseKey):
        super().__init__(spark, root, RELEASE_KEY)
        self._fatal = failing_release

    def add(self, df: DataFrame, **notes) -> None:
        if notes.get("release", ()) >= self._fatal:
            self.stage(df.sample(0.5, seed=0))
            raise _SimulatedWriteFailure
        super().add(df, **notes)
