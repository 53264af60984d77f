import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outyears.llm.bpe import decode, encode, encode_batches
from outyears.llm.pair_index import MergeTable, PairIndex
from outyears.llm.queries import TOKENIZER_FILE, bpe_round_trip
from outyears.llm.ragged import Ragged
from outyears.llm.vocabulary import Vocabulary
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 ᠎́éÉàΣİß'.1sa", "'re", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def pair(request) -> tuple[Vocabulary, Tokenizer]:
    path = str(TOKENIZER_DIR / request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def reference_round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def assert_matches_reference_tokenizer(
    tokenizer_pair: tuple[Vocabulary, Tokenizer], texts: list[str]
) -> None:
    vocabulary, tokenizer = tokenizer_pair
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ids = pa.Table.from_batches(encode_batches([batch], vocabulary))["ids"]
    decoded = vocabulary.spell(Ragged.from_arrow(ids, "<u4"))
    for text, *actual in zip(texts, ids.to_pylist(), decoded.to_pylist(), strict=True):
        assert tuple(actual) == reference_round_trip(tokenizer, text), ascii(text[:200])


def test_round_trip_matches_reference_on_sample_documents(spark, small_dir):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(tokenizer, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(collect_rows(bpe_round_trip(spark, small_dir)), expected)


def test_round_trip_handles_edge_cases_and_empty_input(spark, pair):
    vocabulary, tokenizer = pair
    result = decode(
        encode(documents(spark, make_edge_case_rows()), vocabulary), vocabulary
    )
    assert_same_rows(
        collect_rows(result),
        [
            (n, *reference_round_trip(tokenizer, t))
            for n, t, *_ in make_edge_case_rows()
        ],
    )
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert collect_rows(decode(null_ids_df, vocabulary)) == [(1, None, "")]


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.text(), min_size=1))
def test_matches_reference_on_arbitrary_text(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_matches_reference_on_mixed_whitespace_diacritics_and_added_tokens(pair):
    rng = random.Random(0)
    assert_matches_reference_tokenizer(
        pair, ["".join(rng.choices(FRAGMENTS, k=8)) for _ in range(4000)]
    )


def test_matches_reference_on_latin_characters_next_to_letters_digits_and_punctuation(
    pair,
):
    assert_matches_reference_tokenizer(
        pair, [f"a{c}b {c}1 .{c}. {c} {c}{c}  x" for c in map(chr, range(0x400))]
    )


def test_matches_reference_on_long_words_and_repeated_characters(pair):
    long_word = "".join(random.Random(0).choices("aeinorst", k=100_000))
    assert_matches_reference_tokenizer(
        pair, [long_word, "a" * 20_001, "ha" * 5000, *("!" * n for n in range(40))]
    )


def test_merges_lowest_rank_first_and_resolves_overlaps_left_to_right():
    merges = MergeTable([(1, 2, 10), (0, 1, 11), (0, 0, 12), (0, 10, 13)])
    words = Ragged.of_lengths(np.array([0, 1, 2, 0, 0, 0, 0, 1]), [3, 3, 0, 1, 1])
    merged = PairIndex(words, merges).merge_all()
    assert [merged[row].tolist() for row in range(5)] == [[13], [12, 0], [], [0], [1]]


def test_rejects_unsupported_merge_order_and_normalizer(tmp_path):
    with pytest.raises(ValueError, match="one merge"):
        MergeTable([(0, 10, 11), (1, 2, 10)])
    spec = json.loads((TOKENIZER_DIR / TOKENIZER_FILE).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(str(tmp_path / "other.json"))
