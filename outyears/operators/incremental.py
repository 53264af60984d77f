"""Incremental updates to stored tables. Each update is atomic and idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.operators.backlog import Backlog, in_releases
from outyears.operators.prices import with_real_amount
from outyears.operators.reshape import get_ledger_years, unpivot_facts, get_year_range
from outyears.operators.series import nonzero_figures, aggregate_yearly_totals
from outyears.schema import ACCOUNT_KEY, ACCOUNT_NAME_COLUMNS, RELEASE_KEY
from outyears.sources.deliveries import get_current_files
from outyears.sources.versions import VersionedTable
from outyears.sources.workbooks import materialize_workbooks

_STORED_FACT_COLUMNS = (*RELEASE_KEY, "line_id", *ACCOUNT_KEY, "fy", "amount")


class WorkbookTable:
    """Figures from the latest delivery of each file path, upserted as paths are re-fetched.

    A path's figures and the metadata of their source delivery are stored under the same key, so
    they are always replaced together.

    Args:
        extract: Transforms packed lines into the rows to store. Must preserve ``file_path``.
        bucketed: Use for tables with a few rows per path that receive small updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        extract: Callable[[DataFrame], DataFrame],
        bucketed: bool = False,
    ):
        self.table = VersionedTable(
            spark, root, ["kind"], key=["file_path"], bucketed=bucketed
        )
        self._extract = extract

    def merge(self, deliveries: DataFrame, **metadata) -> None:
        """Decode and upsert only the deliveries newer than the one stored for their path."""
        existing = (
            self._holdings(self.table.read_keys(deliveries))
            if self.table.exists
            else None
        )
        files, lines = materialize_workbooks(get_current_files(deliveries, existing))
        if self.table.exists and files.isEmpty():
            return
        file_records = self._holdings(files.withColumn("kind", F.lit("holding")))
        figures = self._extract(lines).withColumn("kind", F.lit("figure"))
        self.table.add(
            file_records.unionByName(figures, allowMissingColumns=True), **metadata
        )

    def holdings(self) -> DataFrame:
        """Return the delivery stored for each path. Unreadable deliveries have a ``reason``."""
        return self._holdings(self.table.read()).drop("kind")

    def figures(
        self, paths: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Return the figures, optionally filtered to ``paths`` or as of an earlier ``version``."""
        df = (
            self.table.read(version)
            if paths is None
            else self.table.read_keys(paths, version)
        )
        return df.filter(F.col("kind") == "figure").drop("kind", "fetched_at", "reason")

    @staticmethod
    def _holdings(df: DataFrame) -> DataFrame:
        records = df.filter(F.col("kind") == "holding")
        return records.select(
            "kind", "file_path", "file_id", "fetched_at", *RELEASE_KEY, "reason"
        )


def backfill(table: VersionedTable, lines: DataFrame, vintages: range) -> None:
    """Append the facts of all lines not yet loaded into the table, one release at a time.

    Each release is committed together with its progress metadata, so an interrupted run loses only
    the release in progress and can simply be restarted. ``run_no`` identifies the run that wrote
    each fact.
    """
    year_cols = (f"x{year}" for year in get_ledger_years(lines))
    lines = lines.select(*RELEASE_KEY, "line_id", *ACCOUNT_KEY, *year_cols)
    backlog = Backlog(
        table, lines.filter(F.col("base_year").between(vintages[0], vintages[-1]))
    )
    run_no = table.notes.get("run_no", 0) + 1

    def build_facts(df: DataFrame) -> DataFrame:
        return unpivot_facts(df).select(
            *_STORED_FACT_COLUMNS, F.lit(run_no).alias("run_no")
        )

    if not table.exists:
        table.add(build_facts(backlog.lines([])), run_no=run_no)
    if not backlog.releases:
        return
    with backlog.by_release() as new_lines:
        facts = build_facts(new_lines)
        for num_loaded, release in enumerate(backlog.releases, 1):
            metadata = backlog.notes(backlog.releases[:num_loaded])
            table.add(
                facts.filter(in_releases([release])),
                run_no=run_no,
                release=release,
                **metadata,
            )


def update_fact_table(
    table: VersionedTable,
    lines: DataFrame,
    price_series: DataFrame,
    vintage: int,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Update a fact table to ``vintage``, with every ``real_amount`` in that year's prices.

    Only lines not yet loaded are read. Existing facts are repriced from their stored nominal
    amounts. Does nothing if the table is already past ``vintage``.

    Args:
        price_series: The price series of ``vintage``.
        repartition: Repartitions the new lines.
    """
    priced_at = table.notes.get("priced_at", 0)
    if priced_at > vintage:
        return
    backlog = Backlog(table, lines.filter(F.col("base_year") <= vintage))
    facts = unpivot_facts(repartition(backlog.lines())).select(*_STORED_FACT_COLUMNS)
    if priced_at < vintage:
        if table.exists:
            facts = facts.unionByName(table.read().drop("real_amount"))
        table.replace(
            with_real_amount(facts, price_series), priced_at=vintage, **backlog.notes()
        )
    elif backlog.releases:
        table.add(
            with_real_amount(facts, price_series), priced_at=vintage, **backlog.notes()
        )


def merge_latest_figures(table: VersionedTable, lines: DataFrame) -> None:
    """Upsert each account's figures, keeping the latest vintage among stored and incoming rows.

    Each account is stored as one row even if all its figures are zero, which prevents a
    late-arriving older vintage from taking its place. Reloading a vintage overwrites it.
    """
    years = get_year_range(lines)
    merge_key = ["budget_type", *ACCOUNT_KEY]
    totals = aggregate_yearly_totals(lines, [*merge_key, "base_year"], years)
    accounts = totals.select(
        *merge_key, "base_year", nonzero_figures(years).alias("figures")
    )
    accounts = accounts.withColumn("incoming", F.lit(True))
    if table.exists:
        accounts = accounts.unionByName(
            table.read().withColumn("incoming", F.lit(False))
        )
    latest_first = Window.partitionBy(*merge_key).orderBy(
        F.desc("base_year"), F.desc("incoming")
    )
    ranked = accounts.withColumn("rank", F.row_number().over(latest_first))
    table.replace(ranked.filter(F.col("rank") == 1).drop("rank", "incoming"))


def read_latest_figures(table: VersionedTable) -> DataFrame:
    """Read the ``merge_latest_figures`` table as one row per budget type, account and year."""
    figures = table.read().select("*", F.inline("figures"))
    return figures.select("budget_type", *ACCOUNT_KEY, "fy", "base_year", "amount")


def update_name_history(table: VersionedTable, lines: DataFrame, vintage: int) -> None:
    """Update an SCD Type 2 dimension of account names to ``vintage``.

    In each vintage, an account takes the names of its first line. A validity interval ends when any
    name changes or the account skips a vintage. Intervals store the ids of their first lines, so a
    late-arriving line can still split an interval or fill a gap. Does nothing if the table is
    already past ``vintage``.
    """
    as_of = table.notes.get("as_of", 0)
    if as_of > vintage:
        return
    backlog = Backlog(table, lines.filter(F.col("base_year") <= vintage))
    if as_of == vintage and not backlog.releases:
        return
    names = backlog.lines().select(
        *ACCOUNT_KEY, *ACCOUNT_NAME_COLUMNS, "base_year", "line_id"
    )
    if table.exists:
        stored = table.read().select(
            *ACCOUNT_KEY, *ACCOUNT_NAME_COLUMNS, F.inline("first_lines")
        )
        names = names.unionByName(stored)
    first_line = F.min(F.struct("line_id", *ACCOUNT_NAME_COLUMNS)).alias("first")
    first_lines = (
        names.groupBy(*ACCOUNT_KEY, "base_year").agg(first_line).select("*", "first.*")
    )

    name_window = Window.partitionBy(*ACCOUNT_KEY, *ACCOUNT_NAME_COLUMNS).orderBy(
        "base_year"
    )
    intervals = (
        first_lines.withColumn(
            "run", F.col("base_year") - F.row_number().over(name_window)
        )
        .groupBy(*ACCOUNT_KEY, *ACCOUNT_NAME_COLUMNS, "run")
        .agg(
            F.min("base_year").alias("valid_from"),
            F.max("base_year").alias("valid_to"),
            (F.max("base_year") == vintage).alias("is_current"),
            F.sort_array(F.collect_list(F.struct("base_year", "line_id"))).alias(
                "first_lines"
            ),
        )
    )
    table.replace(intervals.drop("run"), as_of=vintage, **backlog.notes())


def read_name_history(table: VersionedTable) -> DataFrame:
    """Read the ``update_name_history`` table as one row per account and validity interval."""
    return table.read().select(
        *ACCOUNT_KEY, "valid_from", "valid_to", *ACCOUNT_NAME_COLUMNS, "is_current"
    )
