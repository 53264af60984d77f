"""Tests for ledger repair and the calendar-year series, using hand-calculated expected values."""

import json

import pytest
from pyspark.sql import functions as F

from outyears.plans import repair
from outyears.plans.calendar_years import calendar_year_series
from outyears.plans.quality import repeated_lines, unit_slip_suspects
from outyears.sources.tables import read_lines
from tests import brute_force
from tests.builders import line, write_tables
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def faulty(tmp_path) -> str:
    lines = [
        line(vintage, agency_code="007", x2010="100") for vintage in (2019, 2020, 2021)
    ]
    lines += [
        line(2022, agency_code=code, x2010="6,500", note="kept")
        for code in ("7", "007")
    ]
    lines += [line(2022, agency_code="007", x2010="6500"), line(agency_code=" 7")]
    return write_tables(tmp_path / "faulty", lines)


def test_repairs_apply_in_sequence_and_preserve_other_data(spark, faulty, tmp_path):
    repair.repair_ledger(spark, faulty, str(tmp_path))
    change_log = {
        row["change_kind"]: row
        for row in brute_force.read_parquet_rows(tmp_path / "changes")
    }
    actual = {
        kind: (row["line_id"], row["amount_change"]) for kind, row in change_log.items()
    }
    assert actual == {
        "padded": (4, 0),
        "dropped": (5, -6_500_000),
        "rescaled": (4, -6_493_500),
    }
    assert (change_log["padded"]["original"], change_log["rescaled"]["original"]) == (
        "7",
        "6,500",
    )
    assert json.loads(change_log["dropped"]["original"])["note"] == "kept"

    expected = {
        row["line_id"]: row for row in brute_force.table(faulty, "ledger_lines")
    }
    expected[4] |= {"agency_code": "007", "x2010": "6.5"}
    del expected[5]
    repaired = collect_rows(read_lines(spark, str(tmp_path)))
    assert sorted(repaired) == [tuple(row.values()) for row in expected.values()]
    assert all(
        job(spark, str(tmp_path)).isEmpty()
        for job in (repeated_lines, unit_slip_suspects)
    )


def test_unlogged_change_fails_reconciliation(spark, faulty, monkeypatch):
    monkeypatch.setattr(
        repair, "as_plain_text", lambda number: (number + 1).cast("string")
    )
    with pytest.raises(RuntimeError, match="do not agree"):
        repair.repair_ledger(spark, faulty)


def test_reconciliation_computes_totals_independently_of_change_logging(
    spark, faulty, monkeypatch
):
    monkeypatch.setattr(repair, "line_total", lambda lines: F.lit(0.0))
    lines = read_lines(spark, faulty)
    no_changes = lines.withColumn("amount_change", F.lit(0.0)).limit(0)
    repair._reconcile(lines, no_changes, lines)
    with pytest.raises(RuntimeError, match="difference=6500000.0"):
        repair._reconcile(lines, no_changes, lines.filter("line_id != 5"))


def test_calendar_year_series_handles_transition_quarter(spark, tmp_path):
    lines = [line(x1976="12", tq="5", x1977="24"), line(2021, tq="1")]
    lines += [line(2020, x2000="4", x2001=cell) for cell in ("8", "-8")]
    series = calendar_year_series(spark, write_tables(tmp_path, lines))
    assert_same_rows(
        [(row[1], *row[5:]) for row in collect_rows(series)],
        [
            (2022, 1975, 6000.0, 0.0, 6),
            (2022, 1976, 17000.0, 5000.0, 12),
            (2022, 1977, 18000.0, 0.0, 9),
            (2021, 1976, 1000.0, 1000.0, 3),
            (2020, 1999, 2000.0, 0.0, 3),
            (2020, 2000, 6000.0, 0.0, 12),
        ],
    )
