"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from outyears.llm.ragged import Ragged, find

# Hashing is vectorized for words up to this many bytes; longer words are hashed individually.
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts.

    Attributes:
        text: The bytes of each text, followed by a newline.
        starts, ends: The byte offsets of each word in ``text.values``.
        hashes: The word hashes of each text.
    """

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> WordBatch:
    """Split non-null texts into words and hash them. ``lower`` lowercases ASCII letters only."""
    texts = texts.cast(pa.string())
    text = Ragged.from_arrow(
        pc.binary_join_element_wise(pc.ascii_lower(texts) if lower else texts, "", "\n")
    )
    data = text.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    hashes = Ragged(
        _hash_spans(data, starts, ends), np.searchsorted(starts, text.offsets)
    )
    return WordBatch(text, starts, ends, hashes)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values, using the SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_windows(words: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window starting at each word, and whether it is full.

    A window that runs past the end of its text is hashed from the remaining words only.
    """
    n_words = len(words.values)
    remaining = words.per_value(words.offsets[1:]) - np.arange(n_words)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = words.values
    for offset in range(1, width):
        hashes = combine_hashes(
            hashes, padded[offset : offset + n_words] * (remaining > offset)
        )
    return hashes, remaining >= width


def in_repeated_window(words: Ragged, width: int) -> np.ndarray:
    """Flag each word in a ``width``-word window that occurs more than once in the same text."""
    hashes, is_full = hash_windows(words, width)
    starts = np.flatnonzero(is_full)
    keys = combine_hashes(words.rows().view(np.uint64), hashes)[starts]
    unique_keys, counts = np.unique(keys, return_counts=True)
    repeated_starts = starts[find(keys, unique_keys[counts > 1]) >= 0]
    covered = np.zeros(len(hashes), bool)
    for offset in range(width):
        covered[repeated_starts + offset] = True
    return covered


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        excess_bits = (8 * np.maximum(offset + 8 - lengths[active], 0)).view(np.uint64)
        word_bytes = uint64_view[starts[active] + offset] << excess_bits
        hashes[active] = combine_hashes(hashes[active], word_bytes)
    for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return combine_hashes(hashes, lengths.view(np.uint64))
