import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from outyears.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from outyears.llm.queries import TOKENIZER_FILE, load_vocabulary, sequence_layout
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def pieces_of(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def get_contiguous_fills(packed) -> Counter:
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sequence_lengths


def test_packs_sample_documents_with_little_unused_capacity(spark, small_dir):
    packed = sequence_layout(spark, small_dir).toArrow()
    pieces = pieces_of(read_table_rows(small_dir, "documents", "doc_id", "text"), 4096)
    expected = [(*metadata, zlib.crc32(token_ids)) for *metadata, token_ids in pieces]
    assert_same_rows(collect_rows(packed, *PIECE_COLUMNS, "ids_crc32"), expected)
    sequence_lengths = get_contiguous_fills(packed)
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 4096


def test_edge_cases_round_trip_through_sharded_packing(spark):
    rows = [*make_edge_case_rows(), (200, "a " * 511), (201, "a " * 512)]
    pieces = split_into_pieces(
        documents(spark, rows), load_vocabulary(), end_id=1, capacity=512
    )
    packed = pack_pieces(
        pieces.withColumn("offset", pieces["start"]), 512, pieces_per_shard=100
    )
    assert_same_rows(collect_rows(packed, *PIECE_COLUMNS, "ids"), pieces_of(rows, 512))
    sequence_lengths = get_contiguous_fills(packed)
    assert max(sequence_lengths.values()) == 512

    sequences = dict(collect_rows(assemble_sequences(packed), "sequence_id", "ids"))
    assert {
        sequence_id: len(token_ids) // 4 for sequence_id, token_ids in sequences.items()
    } == sequence_lengths
    for sequence_id, offset, token_ids in collect_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(token_ids, 4 * offset)
    repacked = pack_pieces(pieces.repartition(5), 512, pieces_per_shard=100)
    assert_same_rows(collect_rows(repacked), collect_rows(packed))


def test_duplicate_pieces_do_not_cause_partition_skew(spark):
    pieces = spark.range(2000).selectExpr("7L AS doc_id", "0 AS piece", "5L AS length")
    packed = pack_pieces(pieces, 20, pieces_per_shard=200)
    packed = packed.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert max(Counter(collect_rows(packed, "task")).values()) < 300
    sequence_lengths = get_contiguous_fills(packed)
    assert (
        sequence_lengths.total() == 10_000
        and max(sequence_lengths.values()) == 20
        and len(sequence_lengths) < 510
    )


def test_placement_minimises_sum_of_squares_and_breaks_ties_by_best_fit():
    rng = random.Random(0)
    lengths = [rng.randint(1, 20) for _ in range(400)]
    gaps: list[int] = []

    def compute_cost(sequence_id: int, length: int) -> tuple[int, int]:
        updated_gaps = [*gaps, 20]
        updated_gaps[sequence_id] -= length
        counts = Counter(gap for gap in updated_gaps if 0 < gap < 20)
        return sum(count**2 for count in counts.values()), updated_gaps[sequence_id]

    for length, sequence_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidates = [
            candidate for candidate, gap in enumerate([*gaps, 20]) if gap >= length
        ]
        assert compute_cost(sequence_id, length) == min(
            compute_cost(candidate, length) for candidate in candidates
        )
        gaps += [20] * int(sequence_id == len(gaps))
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 20 tokens"):
        pack_sum_of_squares([5, length], 20)


def test_handles_empty_table(spark):
    assert pack_pieces(
        split_into_pieces(documents(spark, []), load_vocabulary(), end_id=1)
    ).isEmpty()
