import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from outyears.llm import corpus_counts, jaccard_join
from outyears.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_links,
    find_near_duplicates,
)
from outyears.llm.prefix_filter import Tile
from outyears.llm.queries import near_duplicate_groups
from outyears.llm.ragged import Ragged
from outyears.operators import joins
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_words,
    read_table_rows,
    words_of,
)


def find_connected_components(sets: list[set], threshold: Fraction) -> list[int]:
    numerator, denominator = threshold.as_integer_ratio()
    labels = list(range(len(sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        overlap = len(set_a & set_b)
        if overlap and overlap * denominator >= numerator * (
            len(set_a) + len(set_b) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return labels


def build_shingle_sets(rows: list[tuple], shingle_size: int) -> list[set]:
    texts = [words_of(row[1], lower=True) for row in rows]
    return [
        {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in texts
    ]


def brute_force_clusters(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    sets = build_shingle_sets(rows, shingle_size)
    labels = find_connected_components(sets, Fraction(threshold))
    component_ids = {}
    for (doc_id, *_), label in zip(rows, labels):
        if doc_id is not None:
            component_ids[label] = min(component_ids.get(label, doc_id), doc_id)
    return [
        (row[0], len(shingles), component_ids.get(label))
        for row, shingles, label in zip(rows, sets, labels)
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = make_random_words(
            rng.random(), rng.randint(0, 2), 6
        )
    return words


def make_near_duplicate_rows() -> list[tuple]:
    """Build near duplicates above and below the threshold, a long chain, and texts sharing a prefix."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(make_random_words(seed, length), rng.randint(0, 4), rng)
        for seed, length, count in [(1, 120, 120), (2, 60, 60), (3, 300, 8), (4, 9, 8)]
        for _ in range(count)
    ]
    texts += [
        make_random_words(5, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    texts += [
        make_random_words(6, 50) + make_random_words(100 + seed, seed % 12)
        for seed in range(50)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


def test_matches_brute_force_on_sample_documents(spark, small_dir):
    expected = brute_force_clusters(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 4, "0.85"
    )
    assert_same_rows(collect_rows(near_duplicate_groups(spark, small_dir)), expected)


@pytest.mark.usefixtures("many_partitions")
def test_finds_dense_clusters_with_small_cells_and_blocks_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", -1)
    result = find_near_duplicates(
        documents(spark, make_near_duplicate_rows()), 4, 0.85, cell_size=7
    )
    assert_same_rows(
        collect_rows(result),
        brute_force_clusters(make_near_duplicate_rows(), 4, "0.85"),
    )


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    boundary_texts = [
        make_random_words(7, 104),
        make_random_words(7, 84),
        make_random_words(8, 104),
        make_random_words(8, 83),
    ]
    rows = make_edge_case_rows() + list(enumerate(map(" ".join, boundary_texts), 200))
    result = collect_rows(find_near_duplicates(documents(spark, rows)))
    assert_same_rows(result, brute_force_clusters(rows, 5, "0.8"))
    assert {(201, 80, 200), (203, 79, 203)} <= set(result)


def test_links_are_emitted_once_and_counted_per_document(spark):
    texts = [row[1] for row in make_near_duplicate_rows() + make_edge_case_rows()]
    rows = list(enumerate(texts))
    sets = build_shingle_sets(rows, 5)
    neighbors = [
        {
            b
            for b, set_b in enumerate(sets)
            if set_a and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
        }
        for set_a in sets
    ]
    links = find_near_duplicate_links(documents(spark, rows), cell_size=20)
    members = sorted(collect_rows(links.members, "doc_id", "n_links", "set_id"))
    assert [row[:2] for row in members] == [
        (a, len(matches - {a})) for a, matches in enumerate(neighbors)
    ]
    assert all((set_id is None) == (count == 0) for _, count, set_id in members)
    set_ids = [set_id for *_, set_id in members]
    similar_pairs = [
        (a, b) for a, matches in enumerate(neighbors) for b in matches - {a}
    ]
    assert all(
        (set_ids[a] == set_ids[b]) == (sets[a] == sets[b]) for a, b in similar_pairs
    )
    expected = {
        (set_ids[a], set_ids[b]) for a, b in similar_pairs if set_ids[a] < set_ids[b]
    }
    assert sorted(collect_rows(links.pairs)) == sorted(expected)


def test_keeps_one_document_per_cluster(spark):
    docs = documents(spark, make_near_duplicate_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = {
        (component_id,)
        for *_, component_id in brute_force_clusters(
            make_near_duplicate_rows(), 5, "0.8"
        )
    }
    assert_same_rows(collect_rows(deduplicated_df, "doc_id"), expected_ids)


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    first, second, third, fourth, fifth = (
        " ".join(make_random_words(seed, 100)) for seed in range(5)
    )
    expected_rows = [
        (1, first),
        (2, second),
        (None, third),
        (3, fourth),
        (None, fifth),
        (4, None),
    ]
    duplicate_rows = [
        (1, first),
        (2, f"{first} more"),
        (None, f"{fourth} more"),
        (None, fifth),
    ]
    docs = documents(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(collect_rows(deduplicated_df, "doc_id", "text"), expected_rows)


def test_links_large_near_duplicate_cluster_with_linear_work(spark, monkeypatch):
    base = make_random_words(1, 300)
    route_counts = []
    original_link_tiles = jaccard_join._link_tiles
    rows = [
        (n, " ".join([*base[: n % 300], f"own{n}", *base[n % 300 + 1 :]]))
        for n in range(1500)
    ]

    def spy_link_tiles(routes, *args):
        route_counts.append(routes.count())
        return original_link_tiles(routes, *args)

    monkeypatch.setattr(jaccard_join, "_link_tiles", spy_link_tiles)
    result = find_near_duplicates(documents(spark, rows), cell_size=20)
    assert set(collect_rows(result, "component_id")) == {(0,)}
    assert sum(route_counts) < 4 * len(rows)


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.85", "1"])
def test_filters_preserve_components_and_verify_each_pair_at_most_once(threshold):
    rng, verified_pairs = random.Random(threshold), []

    class SpyTile(Tile):
        def verify(self, probe, candidates):
            verified_pairs.extend((probe, candidate) for candidate in candidates)
            return super().verify(probe, candidates)

    for _ in range(60):
        base_set = set(rng.sample(range(80), rng.randint(1, 50)))
        sets = [
            base_set ^ set(rng.sample(range(80), rng.randint(0, 25))) for _ in range(12)
        ]
        sets = sorted(filter(None, sets), key=len)
        sizes = np.array(list(map(len, sets)))
        tokens = Ragged.of_lengths(np.concatenate(list(map(sorted, sets))), sizes)
        verified_pairs.clear()
        tile = SpyTile(tokens, sizes, Fraction(threshold))
        labels = tile.spanning_links(np.ones((len(sets), len(sets)), bool))
        assert labels.tolist() == find_connected_components(sets, Fraction(threshold))
        assert len(verified_pairs) == len(set(verified_pairs))


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
