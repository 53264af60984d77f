from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outyears.llm import corpus_counts
from outyears.llm.corpus_counts import (
    DocumentBlocks,
    decode_responses,
    with_corpus_counts,
)
from outyears.llm.tasks import doc_id, sanitized_text
from outyears.llm.words import split_words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_words, words_of


@pytest.mark.parametrize("key_type", [np.uint64, np.uint32])
@pytest.mark.parametrize("max_direct_blocks", [1000, 3])
def test_direct_and_join_strategies_return_same_totals(
    spark, monkeypatch, max_direct_blocks, key_type
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(corpus_counts, "MAX_DIRECT_BLOCKS", max_direct_blocks)

    def count_words(block):
        return np.unique(split_words(block["text"]).hashes.values, return_counts=True)

    def sum_totals_per_document(block, totals):
        word_hashes = split_words(block["text"]).hashes
        word_totals = totals[np.unique(word_hashes.values, return_inverse=True)[1]]
        sums = np.bincount(word_hashes.rows(), word_totals, len(word_hashes)).astype(
            np.int64
        )
        return pa.table({"doc_id": block["doc_id"], "total": sums})

    rows = make_edge_case_rows() + [
        (n, " ".join(make_random_words(n, 50, 300))) for n in range(200, 220)
    ]
    docs = documents(spark, rows).select(doc_id(), sanitized_text())
    result = with_corpus_counts(
        docs, count_words, sum_totals_per_document, "doc_id long, total long", key_type
    )
    counts = Counter(word for row in rows for word in words_of(row[1]))
    expected = [(row[0], sum(map(counts.get, words_of(row[1])))) for row in rows]
    assert_same_rows(collect_rows(result), expected)


def test_duplicate_rows_are_distributed_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)

    def count_rows(block):
        return np.array([1], np.uint64), np.array([len(block)])

    def get_sizes(block, totals):
        return pa.table({"in_block": [len(block)], "in_corpus": totals})

    docs = documents(spark, [(None, "x" * 68)] * 2000).select(
        doc_id(), sanitized_text()
    )
    result = with_corpus_counts(
        docs, count_rows, get_sizes, "in_block long, in_corpus long"
    )
    block_sizes, corpus_sizes = zip(*collect_rows(result))
    assert (
        set(corpus_sizes) == {2000}
        and sum(block_sizes) == 2000
        and max(block_sizes) < 300
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("by_join", [False, True])
def test_key_in_every_block_has_same_total_and_is_flagged_first_once(
    spark, monkeypatch, by_join
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(corpus_counts, "BLOCKS_PER_TASK", 50)
    monkeypatch.setattr(corpus_counts, "MAX_DIRECT_BLOCKS", 100 if by_join else 390)
    keys = np.array([5, 2**63, 2**64 - 1], np.uint64)
    counts = np.array([1, 2**31, 3])

    def decode_to_table(block, responses):
        totals, is_first = decode_responses(responses)
        return pa.table(
            {"place": np.arange(len(totals)), "total": totals, "first": is_first}
        )

    docs = documents(spark, [(n, "x" * 68) for n in range(7800)])
    blocks = DocumentBlocks(docs.select(doc_id(), sanitized_text()))
    responses = blocks.totals(lambda block: (keys, counts))
    assert (
        "partial_sum" in responses._jdf.queryExecution().executedPlan().toString()
    ) == by_join
    actual = Counter(
        collect_rows(
            blocks.apply(
                decode_to_table, "place long, total long, first boolean", responses
            )
        )
    )
    totals = enumerate((390 * counts).tolist())
    expected = {
        (*key, is_first): 1 if is_first else 389
        for key in totals
        for is_first in (True, False)
    }
    assert actual == expected
