"""Streaming jobs that maintain summary tables. Each micro-batch upserts only the affected keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outyears.functions.fiscal import MICROS_PER_MINUTE, to_utc_date
from outyears.functions.numbers import sums
from outyears.operators.accounts import TYPED_ACCOUNT_KEY, aggregate_release_totals
from outyears.operators.classify import with_budget_function
from outyears.operators.facts import count_and_sum
from outyears.operators.incremental import WorkbookTable
from outyears.operators.reshape import unpivot_facts
from outyears.operators.series import sum_arrays, total_for_year
from outyears.schema import (
    FIRST_VINTAGE,
    LATEST_VINTAGE,
    OUTLAYS,
    RELEASE_KEY,
    reported_years,
)
from outyears.sources.deliveries import is_unrecognized_file, with_release_columns
from outyears.sources.scratch import materialize, create_scratch_dir
from outyears.sources.tables import read_table, repartition_if_small, table_path
from outyears.sources.versions import VersionedTable
from outyears.streaming.runner import (
    is_batch_uncommitted,
    stream_lines,
    stream_table,
    update_table,
)


def stream_release_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Maintain running totals by release, budget function and year in ``<out_dir>/totals``."""
    out_dir = out_dir or create_scratch_dir(spark, "totals")
    key = [*RELEASE_KEY, "function_code", "fy"]
    budget_functions = read_table(spark, data_dir, "budget_functions")
    lines = stream_lines(spark, data_dir, files_per_batch, vintage)
    totals = (
        unpivot_facts(with_budget_function(lines, budget_functions))
        .groupBy(*key)
        .agg(*count_and_sum(), F.max("received_at").alias("last_received_at"))
    )
    table = VersionedTable(spark, f"{out_dir}/totals", key=key)
    update_table(totals, table, out_dir, mode="update")
    return table.read()


def stream_workbook_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Maintain totals by release and year in ``<out_dir>/totals`` as workbooks are downloaded.

    ``<out_dir>/files`` stores each path's yearly totals, or an error reason if it is unreadable.
    Each micro-batch adds the current totals for its paths and retracts their previous totals.
    """
    out_dir = out_dir or create_scratch_dir(spark, "arrivals")
    files = WorkbookTable(spark, f"{out_dir}/files", _aggregate_by_year, bucketed=True)
    key = ["base_year", "budget_type", "fy"]
    table = VersionedTable(spark, f"{out_dir}/totals", key=key)
    sum_exprs = sums("file_count", "fact_count", "exact", "outsize")

    def compute_updated_totals(batch: DataFrame, batch_id: int) -> DataFrame:
        files.merge(batch, batch=batch_id)
        # On replay, this batch may already be committed to the files table.
        previous_version = files.table.version - (
            not is_batch_uncommitted(files.table, batch_id)
        )
        deltas = _to_signed_deltas(files.figures(batch), 1)
        if previous_version:
            deltas = deltas.union(
                _to_signed_deltas(files.figures(batch, previous_version), -1)
            )
        deltas = deltas.groupBy(*key).agg(*sum_exprs)
        if not table.exists:
            return deltas
        deltas = materialize(deltas, "changes")
        return deltas.unionByName(table.read_keys(deltas)).groupBy(*key).agg(*sum_exprs)

    deliveries = stream_table(spark, data_dir, "ledger_workbooks", files_per_batch)
    deliveries = repartition_if_small(
        deliveries, table_path(data_dir, "ledger_workbooks"), "file_id"
    )
    recognized = with_release_columns(
        deliveries, "xlsx", range(FIRST_VINTAGE, vintage + 1)
    ).filter(~is_unrecognized_file())
    update_table(recognized, table, out_dir, compute_updated_totals)
    amount = (F.col("exact").cast("double") + F.col("outsize")).alias("amount")
    return (
        table.read()
        .filter("file_count > 0")
        .select(*key, "file_count", "fact_count", amount)
    )


def stream_revision_tracker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    vintage: int = LATEST_VINTAGE,
) -> DataFrame:
    """Compare each account's latest request with its previous release's plan for the same year.

    ``alert`` flags a deviation of more than 10%. ``<out_dir>/accounts`` also stores the totals for
    each account's two latest vintages, the only state needed to process later lines. Each
    micro-batch reads only the buckets that contain its accounts.
    """
    out_dir = out_dir or create_scratch_dir(spark, "revisions")
    years = range(FIRST_VINTAGE, reported_years(vintage).stop)
    table = VersionedTable(
        spark, f"{out_dir}/accounts", key=TYPED_ACCOUNT_KEY, bucketed=True
    )

    def compute_updated_accounts(batch: DataFrame, batch_id: int) -> DataFrame:
        totals = aggregate_release_totals(batch, years)
        if table.exists:
            existing = table.read_keys(batch).select(
                *TYPED_ACCOUNT_KEY, F.inline("newest")
            )
            grouped = totals.unionByName(existing).groupBy(
                *TYPED_ACCOUNT_KEY, "base_year"
            )
            totals = grouped.agg(sum_arrays("totals", len(years)).alias("totals"))
        releases = F.sort_array(
            F.collect_list(F.struct("base_year", "totals")), asc=False
        )
        latest = F.get("newest", 0)
        previous = F.get("newest", 1)
        requested = total_for_year(latest["base_year"], years, latest["totals"])
        previous_total = total_for_year(latest["base_year"], years, previous["totals"])
        planned = F.when(previous.isNotNull(), F.coalesce(previous_total, F.lit(0.0)))
        accounts = totals.groupBy(*TYPED_ACCOUNT_KEY).agg(
            F.slice(releases, 1, 2).alias("newest")
        )
        return accounts.withColumns(
            {
                "latest_vintage": latest["base_year"],
                "previous_vintage": previous["base_year"],
                "requested": requested,
                "planned": planned,
                "alert": planned.isNotNull()
                & (10 * F.abs(requested - planned) > F.abs(planned)),
            }
        )

    lines = stream_lines(spark, data_dir, files_per_batch, vintage)
    account_lines = lines.select(
        *TYPED_ACCOUNT_KEY, "base_year", *(f"x{year}" for year in years)
    )
    update_table(account_lines, table, out_dir, compute_updated_accounts)
    return table.read().drop("newest")


def stream_delivery_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each agency's line arrivals by inactivity gap into ``<out_dir>/sessions``.

    ``late_lines`` counts lines received in or after their vintage's calendar year. Lines are
    pre-aggregated into slots of ``gap_minutes``, which cannot contain a session boundary. Each
    agency's window partition therefore has one row per slot, regardless of line volume. Slots are
    merged with the stored sessions, so an out-of-order line can merge two existing sessions.
    """
    out_dir = out_dir or create_scratch_dir(spark, "sessions")
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    table = VersionedTable(spark, f"{out_dir}/sessions", key=["agency_code"])
    session_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *sums("line_count", "outlay_lines", "late_lines"),
    ]

    def compute_updated_sessions(batch: DataFrame, batch_id: int) -> DataFrame:
        slot = F.floor(F.unix_micros("first_at") / gap_micros).alias("slot")
        intervals = batch.groupBy("agency_code", slot).agg(*session_aggs).drop("slot")
        if table.exists:
            intervals = intervals.unionByName(table.read_keys(batch))
        agency_window = Window.partitionBy("agency_code").orderBy("first_at", "last_at")
        prev_end = F.max("last_at").over(
            agency_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "opens",
                F.unix_micros("first_at") - F.unix_micros(prev_end) > gap_micros,
            )
            .withColumn("session", F.count_if("opens").over(agency_window))
            .groupBy("agency_code", "session")
            .agg(*session_aggs)
            .drop("session")
        )

    received_at = F.col("received_at")
    events = stream_lines(spark, data_dir, files_per_batch).select(
        "agency_code",
        received_at.alias("first_at"),
        received_at.alias("last_at"),
        F.lit(1).alias("line_count"),
        (F.col("budget_type") == OUTLAYS).cast("int").alias("outlay_lines"),
        (F.year(to_utc_date(received_at)) >= F.col("base_year"))
        .cast("int")
        .alias("late_lines"),
    )
    update_table(events, table, out_dir, compute_updated_sessions)
    return table.read()


def _aggregate_by_year(lines: DataFrame) -> DataFrame:
    return (
        unpivot_facts(lines)
        .groupBy("file_path", "file_id", *RELEASE_KEY, "fy")
        .agg(*count_and_sum())
    )


def _to_signed_deltas(file_totals: DataFrame, sign: int) -> DataFrame:
    """Convert per-file yearly totals to deltas to add (``sign`` 1) or retract (``sign`` -1).

    Amounts are cast to decimal so that retracting a file leaves no rounding error. Amounts too
    large for that go in a separate column, so they cannot cause precision loss in the others.
    """
    amount = sign * F.col("amount")
    fits_decimal = F.abs(amount) < 1e20
    return file_totals.select(
        *RELEASE_KEY,
        "fy",
        F.lit(sign).alias("file_count"),
        (sign * F.col("fact_count")).alias("fact_count"),
        F.when(fits_decimal, amount)
        .otherwise(0)
        .cast("decimal(38, 10)")
        .alias("exact"),
        F.when(fits_decimal, 0.0).otherwise(amount).alias("outsize"),
    )
