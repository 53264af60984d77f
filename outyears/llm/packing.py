"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
to minimise the sum of N(g) squared (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006). This keeps gaps of every size available, so later pieces tend to fit exactly.

A null or empty text yields one piece containing only the end token. Every row is packed, including
duplicates and null ids. Ties go to the tightest fit, with a new sequence as the last choice. Other
document columns are ignored, and empty input gives empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from outyears.llm.bpe import ID_TYPE, encode_batches
from outyears.llm.ragged import Ragged
from outyears.llm.tasks import (
    MAX_TASKS,
    broadcast,
    doc_id,
    assign_partitions,
    sanitized_text,
)
from outyears.llm.vocabulary import Vocabulary
from outyears.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 4096
PIECES_PER_SHARD = 8192


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns:
        One row per piece, with ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in
        the document, its ``length`` and its token ``ids``.
    """
    get_vocabulary = broadcast(docs.sparkSession, vocabulary)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches, get_vocabulary()):
            token_ids = Ragged.from_arrow(batch["ids"], ID_TYPE)
            doc_lengths = token_ids.lengths() + 1
            doc_idx = np.repeat(np.arange(len(token_ids)), -(-doc_lengths // capacity))
            piece_idx = np.arange(len(doc_idx)) - doc_idx.searchsorted(doc_idx)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * capacity, capacity
            )
            ids_with_eos = np.insert(token_ids.values, token_ids.offsets[1:], end_id)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": Ragged.of_lengths(ids_with_eos, piece_lengths).to_arrow(),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), sanitized_text()).mapInArrow(split_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into shards, and each shard is packed independently, longest piece
    first. The result is therefore independent of the input partitioning, unless a piece has more
    duplicates than fit in one shard. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and other columns are passed through.
    """
    placement_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    pieces = materialize(pieces.drop("sequence_id", "offset", "_shard"), "pieces")
    piece_hash = F.xxhash64("doc_id", "piece", "length")
    sharded, num_shards = assign_partitions(
        pieces, "_shard", piece_hash, F.lit(1), pieces_per_shard
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        order = pc.sort_indices(shard, sort_keys).to_numpy()
        local_ids, offsets = pack_sum_of_squares(
            shard["length"].take(order).to_pylist(), capacity
        )
        sequence_ids = local_ids * num_shards + shard["_shard"][0].as_py()
        inverse_order = order.argsort()
        with_ids = shard.drop_columns("_shard").append_column(
            "sequence_id", [sequence_ids[inverse_order]]
        )
        return with_ids.append_column("offset", [offsets[inverse_order]])

    repartitioned = sharded.repartitionById(min(num_shards, MAX_TASKS), "_shard")
    return repartitioned.groupBy("_shard").applyInArrow(
        pack_shard, StructType([*pieces.schema, *placement_fields])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in the given order and return each piece's sequence id and offset."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from adding or removing a sequence at each gap size. Full and
    # unused sequences are not counted. Infinite cost rules out gap sizes that no sequence has.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0] = remove_cost[capacity] = 0
    num_sequences = 0
    for piece_idx, length in enumerate(lengths):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        sequence_id = (
            num_sequences if old_gap == capacity else sequences_by_gap[old_gap].pop()
        )
        num_sequences += old_gap == capacity
        sequences_by_gap[new_gap].append(sequence_id)
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[gap])
            add_cost[gap], remove_cost[gap] = 2 * count + 1, (
                1 - 2 * count if count else np.inf
            )
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, capacity - old_gap
    return sequence_ids, offsets
