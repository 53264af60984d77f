"""Streaming results are independent of arrival order, batch size and restarts."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from outyears.plans.compilation import ledger_all_vintages
from outyears.schema import AUTHORITY
from outyears.sources import versions
from outyears.sources.versions import VersionedTable
from outyears.streaming import lines as line_streams
from outyears.streaming.lines import (
    stream_authority_outlay_pairs,
    stream_drop_repeats,
    stream_facts_to_table,
)
from outyears.streaming.monitors import (
    stream_delivery_sessions,
    stream_release_totals,
    stream_revision_tracker,
    stream_workbook_arrivals,
)
from tests.builders import (
    BASE_TIMESTAMP,
    add_table_file,
    make_deliveries_table,
    line,
    make_lines_table,
    make_workbook,
)
from tests.compare import assert_matches_reference_sql, assert_same_rows, collect_rows

APPEND_JOBS = [
    stream_facts_to_table,
    stream_drop_repeats,
    stream_authority_outlay_pairs,
]
UPDATE_JOBS = [stream_release_totals, stream_revision_tracker, stream_delivery_sessions]


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    """Lower the compaction threshold so stored tables compact from the third batch on."""
    monkeypatch.setattr(versions, "MAX_LOADS", 2)


def split_into_thirds(
    data_dir: str, table_name: str = "ledger_lines"
) -> list[pa.Table]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [table.take(list(range(start, len(table), 3))) for start in (2, 0, 1)]


@pytest.mark.parametrize("job", APPEND_JOBS + UPDATE_JOBS)
def test_out_of_order_lines_match_reference_across_batches_and_restarts(
    spark, odd_dir, inbox, tmp_path, job
):
    first_batch, *later_batches = split_into_thirds(odd_dir)
    add_table_file(inbox, first_batch)
    job(spark, inbox, f"{tmp_path}/out")
    for batch in later_batches:
        add_table_file(inbox, batch)
    job(spark, inbox, f"{tmp_path}/out", files_per_batch=1)
    assert_matches_reference_sql(
        job(spark, inbox, f"{tmp_path}/out"), job.__name__, odd_dir
    )


@pytest.mark.parametrize(
    ("job", "stored_tables"),
    [*((job, 1) for job in UPDATE_JOBS), (stream_authority_outlay_pairs, 2)],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, odd_dir, inbox, tmp_path, monkeypatch, job, stored_tables
):
    for batch in split_into_thirds(odd_dir):
        add_table_file(inbox, batch)
    original_add = VersionedTable.add

    def add_then_crash(table, df, **metadata):
        original_add(table, df, **metadata)
        if metadata["batch"] == 1:
            raise OSError("power cut")

    monkeypatch.setattr(VersionedTable, "add", add_then_crash)
    for _ in range(stored_tables):
        with pytest.raises(Exception, match="power cut"):
            job(spark, inbox, f"{tmp_path}/out", files_per_batch=1)
    assert_matches_reference_sql(
        job(spark, inbox, f"{tmp_path}/out"), job.__name__, odd_dir
    )


def test_superseded_workbooks_are_retracted_in_any_arrival_order(
    spark, odd_dir, inbox, tmp_path
):
    for batch in split_into_thirds(odd_dir, "ledger_workbooks"):
        add_table_file(inbox, batch, "ledger_workbooks")
        totals_df = stream_workbook_arrivals(spark, inbox, f"{tmp_path}/out")
    assert_same_rows(
        collect_rows(totals_df), collect_rows(stream_workbook_arrivals(spark, odd_dir))
    )


def test_superseded_workbook_is_fully_retracted_after_crash(
    spark, inbox, tmp_path, monkeypatch
):
    amounts = [("a", 0.0001), ("b", 7e15), ("c", 1e99), ("b", 0), ("c", 0)]
    workbooks = [
        (f"{folder}/BUDGET-2022-DB-2.xlsx", 0, make_workbook([[2020], [x]]))
        for folder, x in amounts
    ]
    deliveries = make_deliveries_table(*workbooks)
    add_table_file(inbox, deliveries[:3], "ledger_workbooks")
    stream_workbook_arrivals(spark, inbox, f"{tmp_path}/out")
    add_table_file(inbox, deliveries[3:], "ledger_workbooks")
    original_add = VersionedTable.add

    def add_then_crash(table, df, **metadata):
        original_add(table, df, **metadata)
        monkeypatch.undo()
        raise OSError("power cut")

    monkeypatch.setattr(VersionedTable, "add", add_then_crash)
    with pytest.raises(Exception, match="power cut"):
        stream_workbook_arrivals(spark, inbox, f"{tmp_path}/out")
    totals_df = stream_workbook_arrivals(spark, inbox, f"{tmp_path}/out")
    assert collect_rows(totals_df, "file_count", "fact_count", "amount") == [
        (1, 1, 0.1)
    ]


def test_late_line_merges_two_sessions(spark, inbox, tmp_path):
    def ingest_and_get_session_sizes(*minutes: float) -> list[tuple]:
        add_table_file(
            inbox,
            make_lines_table(
                [
                    line(received_at=BASE_TIMESTAMP + timedelta(minutes=m))
                    for m in minutes
                ]
            ),
        )
        return sorted(
            collect_rows(
                stream_delivery_sessions(spark, inbox, f"{tmp_path}/out"), "line_count"
            )
        )

    assert ingest_and_get_session_sizes(0, 60, 90.001) == [(1,), (1,), (1,)]
    assert ingest_and_get_session_sizes(30) == [(1,), (3,)]


def test_revision_tracker_resumes_with_new_vintage(spark, inbox, tmp_path):
    add_table_file(inbox, make_lines_table([line(2022, x2022="5", x2023="10")]))
    stream_revision_tracker(spark, inbox, f"{tmp_path}/out")
    add_table_file(inbox, make_lines_table([line(2023, x2023="12", x2028="1")]))
    revisions_df = stream_revision_tracker(
        spark, inbox, f"{tmp_path}/out", vintage=2023
    )
    assert [row[4:] for row in collect_rows(revisions_df)] == [
        (2023, 2022, 12000, 10000, True)
    ]


def test_duplicates_are_dropped_after_year_column_is_added(spark, inbox, tmp_path):
    add_table_file(inbox, make_lines_table([line(x2022="5")]))
    stream_drop_repeats(spark, inbox, f"{tmp_path}/out")
    add_table_file(
        inbox,
        make_lines_table(
            [line(x2022="5", line_id=2), line(2023, x2028="1", line_id=3)]
        ),
    )
    deduplicated_df = stream_drop_repeats(spark, inbox, f"{tmp_path}/out", vintage=2023)
    assert sorted(collect_rows(deduplicated_df, "base_year", "amount")) == [
        (2022, 5000),
        (2023, 1000),
    ]


def test_lines_differing_only_in_new_column_are_not_deduplicated(
    spark, inbox, tmp_path
):
    add_table_file(inbox, make_lines_table([line(x2022="5")]))
    stream_drop_repeats(spark, inbox, f"{tmp_path}/out")
    new_rows = [{}, {"x2028": "1"}, {"note": "new"}, {"note": "new"}]
    new_rows = [
        line(x2022="5", line_id=line_id, **extra_fields)
        for line_id, extra_fields in enumerate(new_rows, 2)
    ]
    add_table_file(inbox, make_lines_table(new_rows))
    deduplicated_df = stream_drop_repeats(spark, inbox, f"{tmp_path}/out")
    assert sorted(collect_rows(deduplicated_df, "amount")) == [
        (5000,),
        (5000,),
        (6000,),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/out/lines", mergeSchema=True)
    assert set(collect_rows(stored_df, "x2028", "note")) == {
        (None, None),
        ("1", None),
        (None, "new"),
    }


@pytest.mark.parametrize(
    "job", [stream_facts_to_table, stream_release_totals, ledger_all_vintages]
)
def test_year_column_added_in_later_file_produces_facts(spark, inbox, job):
    add_table_file(inbox, make_lines_table([line(x2022="5")]))
    add_table_file(
        inbox, make_lines_table([line(x2028="1", line_id=2, fy="own", cells="own")])
    )
    assert sorted(collect_rows(job(spark, inbox), "fy", "amount")) == [
        (2022, 5000),
        (2028, 1000),
    ]


def test_newly_skewed_account_uses_tiled_join_within_time_window(
    spark, inbox, tmp_path, monkeypatch
):
    original_sides_in_tiles = line_streams._sides_in_tiles
    comparison_counts = []

    def spy_sides_in_tiles(lines_df, max_gap):
        left_df, right_df, join_key = original_sides_in_tiles(lines_df, max_gap)
        partition_counts_df = (
            left_df.join(right_df, join_key).groupBy(F.spark_partition_id()).count()
        )
        comparison_counts[:] = [row["count"] for row in partition_counts_df.collect()]
        return left_df, right_df, join_key

    monkeypatch.setattr(line_streams, "LINES_PER_TILE", 4)
    monkeypatch.setattr(line_streams, "_sides_in_tiles", spy_sides_in_tiles)
    next_year_line = line(received_at=BASE_TIMESTAMP + timedelta(days=365))
    lines = [line(budget_type=AUTHORITY)] * 30 + [line()] * 20 + [next_year_line] * 50
    for batch in (make_lines_table(lines)[:1], make_lines_table(lines)[1:]):
        add_table_file(inbox, batch)
        pairs_df = stream_authority_outlay_pairs(spark, inbox, f"{tmp_path}/out")
    id_pairs = collect_rows(pairs_df, "authority_line_id", "outlay_line_id")
    assert len(id_pairs) == len(set(id_pairs)) == sum(comparison_counts) == 30 * 20
    assert max(comparison_counts) < len(id_pairs) / 2


def test_lines_exactly_720_hours_apart_are_joined_across_restart(
    spark, inbox, tmp_path
):
    max_gap = timedelta(hours=720)
    epsilon = timedelta(microseconds=1)
    gaps = [max_gap, -max_gap, max_gap + epsilon, -max_gap - epsilon]
    lines = make_lines_table(
        [
            line(budget_type=AUTHORITY),
            *(line(received_at=BASE_TIMESTAMP + g) for g in gaps),
        ]
    )
    for batch in (lines[:1], lines[1:]):
        add_table_file(inbox, batch)
        pairs_df = stream_authority_outlay_pairs(spark, inbox, f"{tmp_path}/out")
    assert sorted(collect_rows(pairs_df, "authority_line_id", "outlay_line_id")) == [
        (1, 2),
        (1, 3),
    ]
