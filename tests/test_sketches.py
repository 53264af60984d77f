"""Tests that sketch estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from outyears.plans.sketches import (
    QUANTILES,
    approx_amount_quantiles,
    approx_common_account_names,
    approx_distinct_accounts,
)
from outyears.schema import ACCOUNT_KEY, RELEASE_KEY
from tests import brute_force
from tests.builders import line, write_tables
from tests.compare import run_reference_sql, collect_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_account_estimates_are_within_tolerance(spark, data_dir):
    function_codes = dict(
        collect_rows(
            run_reference_sql("classify_lines", data_dir), "line_id", "function_code"
        )
    )
    accounts = defaultdict(Counter)
    for row in brute_force.table(data_dir, "ledger_lines"):
        accounts[function_codes[row["line_id"]], row["base_year"]][
            tuple(map(row.get, ACCOUNT_KEY))
        ] += 1
    estimates = collect_rows(approx_distinct_accounts(spark, data_dir))
    assert len(estimates) == len(accounts)
    for (
        function_code,
        vintage,
        line_count,
        distinct_count,
        cumulative_count,
    ) in estimates:
        cumulative_accounts = set().union(
            *(accounts[function_code, year] for year in range(2008, vintage + 1))
        )
        assert line_count == accounts[function_code, vintage].total()
        assert distinct_count == pytest.approx(
            len(accounts[function_code, vintage]), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            len(cumulative_accounts), rel=0.05, abs=2
        )


def test_new_vintage_is_merged_with_stored_sketches(spark, tmp_path):
    old_dir = write_tables(
        tmp_path / "old", [line(2021, account=str(n)) for n in range(6000)]
    )
    new_dir = write_tables(
        tmp_path / "new", [line(2022, account=str(n)) for n in range(4000, 9000)]
    )
    approx_distinct_accounts(spark, old_dir, str(tmp_path), vintage=2021)
    cumulative_counts = dict(
        collect_rows(
            approx_distinct_accounts(spark, new_dir, str(tmp_path)),
            "base_year",
            "accounts_so_far",
        )
    )
    assert cumulative_counts == pytest.approx({2021: 6000, 2022: 9000}, rel=0.05)


def test_amount_quantiles_are_within_rank_error_bounds(spark, data_dir):
    amounts_by_group = defaultdict(list)
    facts = run_reference_sql("stream_facts_to_table", data_dir)
    for *group_key, real_amount in collect_rows(
        facts, *RELEASE_KEY, "enacted_category", "amount_deflated_gdp_2022"
    ):
        if real_amount is not None:
            amounts_by_group[tuple(group_key)].append(real_amount)
    estimates = collect_rows(approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        sorted_amounts = sorted(amounts_by_group[row[:3]])
        count = row[3]
        quantiles = row[4:]
        assert count == len(sorted_amounts) and list(quantiles) == sorted(quantiles)
        for q, estimate in zip(QUANTILES.values(), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * count))
            max_rank = min(count, math.ceil((q + 0.005) * count + 1))
            assert (
                sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]
            )


def test_detects_frequent_name_among_many_rare_names(spark, tmp_path):
    names = (
        ["Pay", " PAY"] * 10
        + ["Almost"] * 19
        + [f"Fund {n}" for n in range(3961)]
        + [None, " "] * 500
    )
    input_dir = write_tables(tmp_path, [line(account_name=name) for name in names])
    assert collect_rows(approx_common_account_names(spark, input_dir)) == [("pay", 20)]
