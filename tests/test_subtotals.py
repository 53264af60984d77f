"""Tests for batch parsing and aggregation of amounts. The malformed cells are synthetic."""

import re
from itertools import product

import pyarrow as pa
import pytest

from outyears.functions import batches
from outyears.operators.accounts import (
    pair_consecutive_releases,
    aggregate_release_totals,
)
from outyears.sources.tables import read_lines
from tests import brute_force
from tests.builders import line, write_tables
from tests.compare import collect_rows


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_vectorized_parsing_matches_per_cell_parsing():
    cells = ["".join(chars) for n in range(6) for chars in product("-,.07e ", repeat=n)]
    cells += [None, "(1,234)", "est. 12", "−5", "٣", "9" * 30, "9" * 400, "1e999"]
    for batch in (cells, [None], ["n/a"], ["12"]):
        parsed = batches.dollars(pa.array(batch, pa.string()))
        assert parsed.tolist() == [brute_force.dollars(cell) for cell in batch]


def test_releases_are_summed_and_paired_in_one_shuffle(
    spark, tmp_path, tiny_batches, capsys
):
    lines = [
        line(2021, account=None, x2000=cell)
        for cell in ("1", "2,000", "n/a", "-4", "8")
    ]
    lines += [line(2022, account=None, x2001="5")]
    totals_df = aggregate_release_totals(
        read_lines(spark, write_tables(tmp_path, lines)), range(2000, 2002)
    )
    release_pairs_df = pair_consecutive_releases(totals_df, range(2021, 2023))
    release_pairs_df.explain()
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1
    [(old, new)] = collect_rows(release_pairs_df, "old", "new")
    assert (list(old), list(new)) == ([2_005_000, 0], [0, 5000])
