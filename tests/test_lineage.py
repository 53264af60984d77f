"""Tests for account lineage (chains, splits and mergers) and fuzzy name matching."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from outyears.operators.graphs import connected_components
from outyears.schema import VINTAGES
from tests.builders import cells, line, write_tables
from tests.compare import assert_same_rows, run_reference_sql, collect_rows

# One mapping per activity, from effective vintage to account. None marks the end of the activity.
ACCOUNT_HISTORIES = [
    {2008: "a", 2010: "a2", 2012: "a3", 2014: "a", 2020: "big"},
    {2008: "big"},
    {2008: "whole", 2013: "left", 2016: "left2"},
    {2008: "whole", 2013: "right"},
    {2008: "giver"},
    {2008: "giver", 2015: "taker", 2018: "union"},
    {2008: "taker", 2018: "union"},
    {2008: "third", 2018: "union"},
    {2008: "closed", 2011: None},
]


@pytest.fixture(scope="module")
def reorganised(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write a ledger of account totals; return its path and expected amounts by final account."""
    rng = random.Random(3)
    published = defaultdict(lambda: defaultdict(int))
    expected = defaultdict(float)
    for history in ACCOUNT_HISTORIES:
        # Activities grow at the same rate from 2008 on, so open-year shares can be inferred.
        base_amounts = {fy: rng.randint(100, 9000) for fy in range(1995, 2009)}
        final_account = [account for account in history.values() if account][-1]
        for vintage in VINTAGES:
            account = history[max(year for year in history if year <= vintage)]
            for fy in range(1995, vintage + 3) if account else []:
                amount = base_amounts.get(fy) or base_amounts[2008] * (
                    fy - 2007 + max(0, fy - vintage + 2)
                )
                published[vintage, account][fy] += amount
                expected[vintage, final_account, fy, final_account != "closed"] += (
                    amount * 1000.0
                )
    lines = [
        line(vintage, account=account, **cells(totals))
        for (vintage, account), totals in published.items()
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("reorganised"), lines)
    return data_dir, [(*key, amount) for key, amount in expected.items()]


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_of_long_chains_and_star_graph(spark):
    node_ids = random.Random(5).sample(range(10**6), 900)
    groups = [node_ids[:400], node_ids[400:402], node_ids[402:600], node_ids[600:]]
    edges = [pair for chain in groups[:3] for pair in zip(chain, chain[1:])]
    edges += [(max(groups[3]), node) for node in groups[3]] * 2
    actual = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert_same_rows(
        collect_rows(actual),
        [(n, min(group)) for group in groups for n in group if n != min(group)],
    )


def brute_force_pairs(data_dir: str) -> dict[tuple, float]:
    trigrams_by_agency = defaultdict(dict)
    for agency, name in collect_rows(
        run_reference_sql("named_lines", data_dir), "agency_code", "name"
    ):
        if agency is not None and name and len(name) >= 3:
            trigrams_by_agency[agency][name] = {
                name[i : i + 3] for i in range(len(name) - 2)
            }
    jaccard_scores = {
        (agency, a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for agency, trigrams in trigrams_by_agency.items()
        for a, b in combinations(sorted(trigrams), 2)
    }
    return {pair: score for pair, score in jaccard_scores.items() if score >= 0.8}
