"""Build word shingle sets ordered by ascending document frequency, for prefix filtering.

Each shingle is encoded as a *token*: a positive long with its frequency band in the high bits and
its hash in the low bits. Sorting tokens therefore gives a global order with rare shingles first.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.llm.corpus_counts import with_corpus_counts
from outyears.llm.ragged import Ragged
from outyears.llm.tasks import doc_id, sanitized_text
from outyears.llm.words import split_words, hash_windows

_HASH_BITS = 57
# Each frequency up to this value has its own band. Above it, each band spans a factor of two.
_EXACT_BANDS = 32

_SETS_SCHEMA = "node long, doc_id long, size long, digest binary, typicality double, tokens array<long>"


def build_ordered_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return a unique ``node`` id, the ``doc_id`` and the shingle set ``size`` for each row, with
    shingle frequencies counted over the whole corpus.

    Sets that share too few shingles with the corpus to reach ``threshold`` have a null ``digest``.
    The others include their sorted shared ``tokens`` and a ``typicality`` score, which is highest
    for the most central set in a cluster of near duplicates.
    """

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            compute_shingle_sets(block["text"], width).values, return_counts=True
        )

    def build_block_sets(block: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        sets = compute_shingle_sets(block["text"], width)
        doc_freq = corpus_counts[np.unique(sets.values, return_inverse=True)[1]]
        sizes = sets.lengths()
        num_shared = sets.count(doc_freq > 1)
        can_match = (num_shared > 0) & (
            num_shared * threshold.denominator >= sizes * threshold.numerator
        )
        keep_mask = (doc_freq > 1) & sets.per_value(can_match)
        hashes = (sets.values[keep_mask] >> (64 - _HASH_BITS)).view(np.int64)
        tokens = Ragged.of_lengths(
            _to_frequency_bands(doc_freq[keep_mask]) << _HASH_BITS | hashes,
            num_shared * can_match,
        )

        digests = [None] * len(sets)
        typicality = np.zeros(len(sets))
        for row in np.flatnonzero(can_match):
            tokens[row].sort()
            digests[row] = xxhash.xxh3_128_digest(sets[row])
            tie_break = int.from_bytes(digests[row]) / 2**128
            typicality[row] = ((tokens[row] >> _HASH_BITS).sum() + tie_break) / sizes[
                row
            ]
        columns = {
            "node": (block["block"][0].as_py() << 32) + np.arange(len(sets)),
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "typicality": typicality,
            "tokens": pa.ListArray.from_arrays(tokens.offsets, tokens.values),
        }
        return pa.table(columns)

    # 32-bit keys suffice: collisions inflate frequencies, which costs time but never loses a match.
    return with_corpus_counts(
        docs.select(doc_id(), sanitized_text()),
        count_shingles,
        build_block_sets,
        _SETS_SCHEMA,
        np.uint32,
    )


def compute_shingle_sets(texts: pa.ChunkedArray, width: int) -> Ragged:
    """Return each text's sorted distinct shingles. Fewer than ``width`` words form one shingle."""
    word_hashes = split_words(texts, lower=True).hashes
    window_hashes, is_shingle = hash_windows(word_hashes, width)
    is_shingle[word_hashes.offsets[:-1][word_hashes.lengths() > 0]] = True
    shingles = Ragged.of_lengths(
        window_hashes[is_shingle], word_hashes.count(is_shingle)
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = (shingles.values != np.roll(shingles.values, 1)) | (
        shingles.places() == 0
    )
    return Ragged.of_lengths(shingles.values[is_first], shingles.count(is_first))


def is_exclusive_to_copies(token: Column, num_copies: Column) -> Column:
    """Return whether the token's frequency band proves it occurs only in copies of a single set."""
    return F.shiftright(token, _HASH_BITS) <= F.least(num_copies, F.lit(_EXACT_BANDS))


def _to_frequency_bands(doc_freq: np.ndarray) -> np.ndarray:
    log_bands = np.ceil(np.log2(doc_freq / _EXACT_BANDS)).clip(0, 63 - _EXACT_BANDS)
    return np.minimum(doc_freq, _EXACT_BANDS) + log_bands.astype(np.int64)
