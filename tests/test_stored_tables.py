"""Stored table updates are atomic, idempotent and order-independent."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outyears.operators.backlog import in_releases
from outyears.operators.incremental import (
    WorkbookTable,
    update_fact_table,
    update_name_history,
    backfill,
    read_name_history,
)
from outyears.plans.inputs import read_price_series
from outyears.plans.maintenance import (
    account_name_history,
    annual_update,
    resume_stopped_backfill,
    upsert_latest_figures,
    workbook_facts,
)
from outyears.plans.quality import quarantine_malformed_lines
from outyears.plans.sketches import approx_distinct_accounts
from outyears.schema import AUTHORITY, OUTLAYS, RELEASE_KEY
from outyears.sources import versions
from outyears.sources.deliveries import read_workbooks
from outyears.sources.scratch import CHECKPOINT_DIR_KEY, materialize
from outyears.sources.tables import read_lines
from outyears.sources.versions import VersionedTable
from tests import brute_force
from tests.builders import add_table_file, line, make_lines_table, write_tables
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)


def test_load_replaces_rows_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LOADS", 2)
    loads = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [(None, 6), ("c", 7)],
        [("c", 8)],
    ]
    for rows in loads:
        table = VersionedTable(spark, str(tmp_path), key=["key"])
        table.add(spark.createDataFrame(rows, "key string, value int"))
    assert_same_rows(
        collect_rows(table.read()), [("a", 5), ("b", 4), ("c", 8), (None, 6)]
    )
    assert_same_rows(collect_rows(table.read(version=1)), loads[0])
    active_loads = {Path(file).parent.name for file in table.read().inputFiles()}
    stored_loads = {load.name for load in (tmp_path / "loads").iterdir()}
    assert len(active_loads) <= 2
    assert {
        Path(load).name for load in table.unused_loads()
    } == stored_loads - active_loads


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LOADS", 2)
    table = VersionedTable(spark, str(tmp_path), key=["id"])
    for load_id, row_count in enumerate([10_000, 3, 2, 1]):
        table.add(spark.range(row_count).withColumn("load", F.lit(load_id)))
    assert set(table.read(version=1).inputFiles()) < set(table.read().inputFiles())
    assert sorted(collect_rows(table.read())) == [
        (n, max(0, 3 - n)) for n in range(10_000)
    ]


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.add(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.add(spark.range(5))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


def test_key_lookup_on_bucketed_table_avoids_full_scan(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["id"], bucketed=True)
    table.add(spark.range(3_000_000).withColumn("load", F.lit(0)))
    table.add(spark.range(7, 8).withColumn("load", F.lit(1)))
    matched_df = table.read_keys(spark.range(6, 8))
    assert sorted(map(tuple, matched_df.collect())) == [(6, 0), (7, 1)]
    assert count_scanned_rows(matched_df) < 300_000


def count_scanned_rows(df) -> int:
    """Return the number of rows read by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if "QueryStage" in node.nodeName():
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "stop_in", [(2020, AUTHORITY), (2021, OUTLAYS), (2022, OUTLAYS)]
)
def test_interrupted_backfill_loses_only_in_progress_release(
    spark, odd_dir, tmp_path, stop_in
):
    vintages = range(2020, 2023)
    result = collect_rows(
        resume_stopped_backfill(spark, odd_dir, str(tmp_path), vintages, stop_in)
    )
    reference_rows = collect_rows(run_reference_sql("resume_stopped_backfill", odd_dir))
    expected = [
        (*row[:-1], 1 + (row[:2] >= stop_in))
        for row in reference_rows
        if row[0] in vintages
    ]
    assert_same_rows(result, expected)

    table = VersionedTable(spark, f"{tmp_path}/facts", RELEASE_KEY)
    [uncommitted_df] = map(spark.read.parquet, table.unused_loads())
    assert set(collect_rows(uncommitted_df, "base_year", "budget_type")) == {stop_in}
    assert uncommitted_df.count() < table.read().filter(in_releases([stop_in])).count()
    assert set(table.read(version=2).inputFiles()) < set(table.read().inputFiles())

    final_version = table.version
    backfill(table, read_lines(spark, odd_dir), vintages)
    assert table.version == final_version


@pytest.mark.parametrize(
    "job",
    [
        annual_update,
        account_name_history,
        approx_distinct_accounts,
        resume_stopped_backfill,
    ],
)
def test_incremental_runs_with_new_vintage_and_late_lines_match_full_rebuild(
    spark, inbox, tmp_path, job
):
    def make_named_line(
        line_id: int, vintage: int, name: str, account: str = "1"
    ) -> dict:
        return line(
            vintage,
            account=account,
            line_id=line_id,
            account_name=name,
            x2015=str(line_id),
        )

    deliveries = [
        [
            make_named_line(10, 2018, "Old"),
            make_named_line(11, 2019, "Old"),
            make_named_line(12, 2021, "Old"),
        ],
        [make_named_line(13, 2022, "Old"), make_named_line(14, 2021, "Late", "2")],
        [make_named_line(15, 2020, "Old"), make_named_line(1, 2019, "Earlier")],
    ]
    for lines in deliveries:
        add_table_file(inbox, make_lines_table(lines))
        job(spark, inbox, f"{tmp_path}/out")
    committed_versions = sorted(tmp_path.glob("out/*/versions/*"))
    incremental_df = job(spark, inbox, f"{tmp_path}/out")
    rebuilt_df = job(spark, inbox)
    assert_same_rows(
        collect_rows(incremental_df.drop("run_no")),
        collect_rows(rebuilt_df.drop("run_no")),
    )
    assert sorted(tmp_path.glob("out/*/versions/*")) == committed_versions


def test_late_line_is_merged_after_older_lines_are_archived(spark, tmp_path):
    old_dir = write_tables(
        tmp_path / "old", [line(2021, x2015="1"), line(2021, x2015="2")]
    )
    late_dir = write_tables(tmp_path / "late", [line(2021, x2015="4", line_id=9)])
    for data_dir in (old_dir, late_dir, late_dir):
        result_df = annual_update(spark, data_dir, str(tmp_path))
    assert collect_rows(result_df, "fact_count", "amount") == [(3, 7000)]


def test_annual_update_is_atomic_and_matches_full_rebuild(spark, odd_dir, tmp_path):
    lines_df = read_lines(spark, odd_dir)
    price_series = read_price_series(spark, odd_dir, 2022)
    incremental_table = VersionedTable(spark, f"{tmp_path}/updated", RELEASE_KEY)
    update_fact_table(
        incremental_table, lines_df, read_price_series(spark, odd_dir, 2021), 2021
    )
    rows_before_failure = collect_rows(incremental_table.read())

    with pytest.raises(Exception, match="disk on fire"):
        update_fact_table(
            incremental_table,
            lines_df.withColumn("x2020", F.raise_error("disk on fire").cast("string")),
            price_series,
            2022,
        )
    assert_same_rows(
        collect_rows(VersionedTable(spark, f"{tmp_path}/updated").read()),
        rows_before_failure,
    )

    for _ in range(2):
        update_fact_table(
            incremental_table, lines_df.filter("base_year = 2022"), price_series, 2022
        )
    rebuilt_table = VersionedTable(spark, f"{tmp_path}/fresh", RELEASE_KEY)
    update_fact_table(rebuilt_table, lines_df, price_series, 2022)
    assert incremental_table.version == 2
    assert_same_rows(
        collect_rows(incremental_table.read()), collect_rows(rebuilt_table.read())
    )


def test_latest_figures_are_independent_of_load_order(spark, odd_dir):
    loads = [range(2020, 2023), range(2008, 2015), range(2020, 2023), range(2012, 2021)]
    assert_matches_reference_sql(
        upsert_latest_figures(spark, odd_dir, loads=loads),
        "upsert_latest_figures",
        odd_dir,
    )


def test_all_zero_release_supersedes_late_arriving_older_release(spark, tmp_path):
    lines = [line(2018, x2015="1"), line(2022, x2015="0"), line(2019, x2015="2")]
    assert upsert_latest_figures(spark, write_tables(tmp_path, lines)).isEmpty()


@pytest.mark.parametrize("steps", [[2022], [2010, 2011, 2017, 2022, 2022]])
def test_name_history_is_identical_for_full_and_incremental_builds(
    spark, odd_dir, tmp_path, steps
):
    table = VersionedTable(spark, str(tmp_path))
    for vintage in steps:
        update_name_history(table, read_lines(spark, odd_dir), vintage)
    assert_matches_reference_sql(
        read_name_history(table), "account_name_history", odd_dir
    )


def test_already_ingested_workbooks_are_not_decoded_again(spark, odd_dir, tmp_path):
    workbook_table = WorkbookTable(spark, str(tmp_path), workbook_facts)
    workbook_table.merge(read_workbooks(spark, odd_dir))
    workbook_table.merge(
        read_workbooks(spark, odd_dir).withColumn("content", F.lit(b""))
    )
    assert workbook_table.table.version == 1
    ingested_files = {
        path: (file_id, reason is None)
        for path, file_id, reason in collect_rows(
            workbook_table.holdings(), "file_path", "file_id", "reason"
        )
    }
    assert ingested_files == {
        f["file_path"]: (f["file_id"], f["readable"])
        for f in brute_force.workbooks(odd_dir)
    }


def test_union_of_accepted_and_quarantined_lines_equals_input(spark, odd_dir, tmp_path):
    quarantine_malformed_lines(spark, odd_dir, str(tmp_path))
    output_df = spark.read.parquet(f"{tmp_path}/lines")
    verdicts = {
        (verdict, bool(rules))
        for verdict, rules in collect_rows(output_df, "verdict", "broken_rules")
    }
    assert verdicts == {("accepted", False), ("quarantined", True)}
    assert_same_rows(
        collect_rows(output_df.drop("verdict", "broken_rules")),
        collect_rows(read_lines(spark, odd_dir)),
    )


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: (
            str(tmp_path) if key == CHECKPOINT_DIR_KEY else original_get(key, *args)
        ),
    )
    assert all(
        str(tmp_path) in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_backfill_reads_each_release_from_staged_partition(spark, odd_dir, tmp_path):
    lines_df = read_lines(spark, odd_dir)
    input_files = []

    class SpyTable(VersionedTable):
        def add(self, df, **metadata):
            if "release" in metadata:
                input_files.extend(df.inputFiles())
            super().add(df, **metadata)

    backfill(
        SpyTable(spark, f"{tmp_path}/facts", RELEASE_KEY), lines_df, range(2022, 2023)
    )
    assert input_files and all("/base_year=2022/" in path for path in input_files)
    assert set(input_files).isdisjoint(lines_df.inputFiles())
