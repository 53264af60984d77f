"""Tests for deduplicating and serialising the hash keys used in corpus-wide counts."""

import numpy as np
import pyarrow as pa
import pytest

from outyears.llm import corpus_counts
from outyears.llm.ragged import distinct


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
@pytest.mark.parametrize("count", [0, 1, 5000])
def test_hashes_differing_in_least_significant_bit_stay_distinct(dtype, count):
    hashes = np.random.default_rng(0).integers(
        np.iinfo(dtype).max, size=count, dtype=dtype
    )
    hashes = np.concatenate([hashes, hashes ^ dtype(1), hashes[::3]])
    for actual, expected in zip(
        distinct(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


def test_compressed_shuffle_uses_under_seven_bytes_per_key():
    keys = np.unique(
        np.random.default_rng(0).integers(2**64, size=500_000, dtype=np.uint64)
    )
    counts = np.arange(len(keys)) % 5
    requests = corpus_counts._build_shard_requests(0, keys, counts, 200, np.uint64)
    assert len(pa.compress(b"".join(requests["keys"].to_pylist()), "lz4")) < 7 * len(
        keys
    )
    responses = corpus_counts._aggregate_shard_requests(requests, np.uint64)
    assert np.array_equal(corpus_counts.decode_totals(responses), counts)
