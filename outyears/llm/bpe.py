"""Byte-pair encoding and decoding that matches the output of the ``tokenizers`` library.

Each task deduplicates the words in its texts and applies the merges to all of them at once (see
``PairIndex``), so the cost scales with a partition's distinct words rather than its total size.
No shuffle is required.

``ids`` is a binary column of packed little-endian uint32 values, the format training code reads.
No special tokens are inserted, and there is no truncation or padding. Added tokens that appear in
the text are mapped to their ids. Null text or ids are treated as empty. Each input row produces one
output row, including duplicates and rows with null ids. Other columns are ignored, and an empty
input produces an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outyears.llm.pair_index import PairIndex
from outyears.llm.ragged import Ragged
from outyears.llm.tasks import (
    broadcast,
    doc_id,
    release_arrow_memory,
    slices,
    sanitized_text,
)
from outyears.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")

# Maximum bytes of text covered by one PairIndex. Larger partitions build several sequentially.
MAX_INDEXED_BYTES = 2**25

_CHUNKS_PER_BATCH = 2**13
_MULTIBYTE_SPACES = [
    space.encode() for space in map(chr, range(0x80, 0x3001)) if space.isspace()
]

Batches = Iterator[pa.RecordBatch]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id`` and ``ids``."""
    get_vocabulary = broadcast(docs.sparkSession, vocabulary)
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        lambda batches: encode_batches(batches, get_vocabulary()),
        "doc_id long, ids binary",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, returning ``doc_id``, ``ids`` and ``text``. Fail on unknown token ids."""
    get_vocabulary = broadcast(encoded_df.sparkSession, vocabulary)
    return encoded_df.select(doc_id(), "ids").mapInArrow(
        lambda batches: _decode_batches(batches, get_vocabulary()),
        "doc_id long, ids binary, text string",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``decode(encode(docs))`` in one Python worker to get each text as a model sees it."""
    get_vocabulary = broadcast(docs.sparkSession, vocabulary)

    def encode_and_decode(batches: Batches) -> Batches:
        task_vocabulary = get_vocabulary()
        return _decode_batches(
            encode_batches(batches, task_vocabulary), task_vocabulary
        )

    texts_df = docs.select(doc_id(), sanitized_text())
    return texts_df.mapInArrow(
        encode_and_decode, "doc_id long, ids binary, text string"
    )


def encode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    """Tokenize Arrow batches. This is the executor-side implementation of ``encode``."""
    for batch in batches:
        for row_slice in slices(batch["text"], MAX_INDEXED_BYTES, MAX_INDEXED_BYTES):
            yield from _encode_batch(batch[row_slice], vocabulary)


def _decode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for sub_batch in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["ids"])
    ):
        yield sub_batch.append_column(
            "text", vocabulary.spell(Ragged.from_arrow(sub_batch["ids"], ID_TYPE))
        )


def _encode_batch(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Batches:
    sub_batches = [batch[row_slice] for row_slice in slices(batch["text"])]
    distinct_chunks, chunk_indices, text_offsets = _deduplicate_chunks(
        [sub_batch["text"] for sub_batch in sub_batches]
    )
    release_arrow_memory()
    chunk_token_ids = _encode_distinct_chunks(distinct_chunks, vocabulary)
    release_arrow_memory()
    for i, sub_batch in enumerate(sub_batches):
        token_ids = chunk_token_ids.take(chunk_indices[i]).joined(text_offsets[i])
        yield pa.record_batch(
            {"doc_id": sub_batch["doc_id"], "ids": token_ids.to_arrow()}
        )


def _deduplicate_chunks(
    text_arrays: list[pa.Array],
) -> tuple[pa.Array, Ragged, tuple[np.ndarray, ...]]:
    """Split texts into chunks and dictionary-encode them.

    Returns the distinct chunks and, for each input array, its dictionary indices and the chunk
    offsets at which its texts start.
    """
    chunks, text_offsets = zip(*map(_split_before_whitespace, text_arrays))
    dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    chunk_indices = Ragged.of_lengths(
        dict_encoded.indices.to_numpy(), list(map(len, chunks))
    )
    return dict_encoded.dictionary.cast(pa.string()), chunk_indices, text_offsets


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into *chunks* where whitespace runs start. Tokens never span these boundaries.

    Returns the chunks and the offset of each text's first chunk, followed by the total chunk count.
    """
    text_bytes = Ragged.from_arrow(texts)
    data = text_bytes.values
    split_points = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_points] = True
    after_multibyte = split_points[data[split_points - 1] >= 0x80]
    prev_two_bytes = (
        data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1]
    )
    is_start[after_multibyte] = ~np.isin(
        prev_two_bytes, [int.from_bytes(s[-2:]) for s in _MULTIBYTE_SPACES]
    )
    is_start[text_bytes.offsets] = True
    starts = np.flatnonzero(is_start)
    return Ragged(data, starts).to_arrow(), starts.searchsorted(text_bytes.offsets)


def _encode_distinct_chunks(chunks: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each chunk, applying merges only once per distinct word."""
    added_tokens = vocabulary.added_ids
    words = [pa.array(list(added_tokens), pa.binary())]
    words_per_chunk = []
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        chunk_words = vocabulary.words(chunks[start : start + _CHUNKS_PER_BATCH])
        words.append(pa.array(chunk_words, pa.list_(pa.binary())).flatten())
        words_per_chunk += map(len, chunk_words)
    dict_encoded = pa.concat_arrays(words).dictionary_encode()

    symbols = vocabulary.symbols(
        Ragged.from_arrow(dict_encoded.dictionary[len(added_tokens) :])
    )
    del words
    release_arrow_memory()
    merged = PairIndex(symbols, vocabulary.merges).merge_all()
    word_token_ids = Ragged.of_lengths(
        np.insert(merged.values, 0, list(added_tokens.values())).astype(ID_TYPE),
        np.insert(merged.lengths(), 0, [1] * len(added_tokens)),
    )
    ordered_token_ids = word_token_ids.take(
        dict_encoded.indices.to_numpy()[len(added_tokens) :]
    )
    return ordered_token_ids.joined(np.cumsum([0, *words_per_chunk]))
