"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file.

Normalization and pre-tokenization of non-Latin scripts are delegated to that library, so that its
Unicode tables apply. Merging and decoding are implemented in this package.
"""

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from outyears.llm.pair_index import MergeTable
from outyears.llm.ragged import Ragged

# The ByteLevel pre-tokenizer's split pattern, used when the file does not define one.
DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Marks a word as an added token. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"

# Outside the Latin blocks, character classes vary with the regex engine's Unicode version.
_NON_LATIN_PATTERN = r"[^\t-\r -~\x{A0}-\x{24F}]"


class Vocabulary:
    """The lookup tables of one tokenizer. Files that use unsupported features are rejected."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _check_supported(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_ids = {
            ADDED_TOKEN_MARKER + text.encode(): token_id
            for text, token_id in added_tokens.items()
        }

        alphabet = _build_byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        split_step = _get_stage_steps(spec["pre_tokenizer"])[0]
        self._word_pattern = (
            split_step["pattern"]["Regex"]
            if "pattern" in split_step
            else DEFAULT_PATTERN
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = "|".join(map(regex.escape, longest_first)) or r"[^\s\S]"

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        to_bytes = (
            (lambda text: bytes(map(char_to_byte.get, text)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(text)
            for text, token_id in vocab.items()
            if text not in added_tokens
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "

    def words(self, chunks: pa.Array) -> list[Sequence[str | bytes]]:
        """Pre-tokenize each text chunk into normalized words and added tokens."""
        needs_fallback = pc.match_substring_regex(
            chunks, f"{_NON_LATIN_PATTERN}|{self._added_pattern}"
        )
        normalized = self._normalize(
            "\0".join(pc.if_else(needs_fallback, "", chunks).to_pylist())
        )
        words = list(
            map(regex.compile(self._word_pattern).findall, normalized.split("\0"))
        )
        for row in pc.indices_nonzero(needs_fallback).to_pylist():
            words[row] = self._unusual_words(chunks[row].as_py())
        return words

    def symbols(self, words: Ragged) -> Ragged:
        """Return the byte-level token IDs of each word, before any merges."""
        ids = self._byte_ids[words.values]
        last_indices = words.offsets[1:] - 1
        ids[last_indices] = self._last_byte_ids[words.values[last_indices]]
        return Ragged(ids, words.offsets)

    def spell(self, ids: Ragged) -> pa.Array:
        """Decode each row of IDs to text. If the file has no decoder, join tokens with spaces."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        joined = pc.binary_join(tokens, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _unusual_words(self, chunk: str) -> list[str | bytes]:
        words = []
        for i, part in enumerate(regex.split(f"({self._added_pattern})", chunk)):
            if i % 2:
                words.append(ADDED_TOKEN_MARKER + part.encode())
            else:
                text = self._normalize(part)
                words += [
                    text[start:end]
                    for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
                ]
        return words


def _build_byte_alphabet() -> list[str]:
    """Map bytes to characters: visible Latin-1 to itself, the rest to code points above 255."""
    extra_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(extra_code_points))
        for b in range(256)
    ]


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        stage.get("normalizers") or stage.get("pretokenizers") or [stage]
        if stage
        else []
    )


def _check_supported(spec: dict) -> None:
    """Reject unsupported specs. Text is chunked at whitespace first, so no step may span chunks."""
    model = spec["model"]
    pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"])
    layout = [
        (step["type"], step.get("use_regex", step.get("invert")))
        for step in pre_tokenizers
    ]
    patterns = (
        DEFAULT_PATTERN,
        r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in _get_stage_steps(spec["normalizer"])
        ),
        "pre_tokenizer": layout
        in ([("ByteLevel", True)], [("Split", True), ("ByteLevel", False)])
        and not pre_tokenizers[-1]["add_prefix_space"]
        and all(
            step["pattern"].get("Regex") in patterns for step in pre_tokenizers[:-1]
        )
        and all(step["behavior"] == "Removed" for step in pre_tokenizers[:-1]),
        "added_tokens": not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (token["normalized"] and spec["normalizer"])
            or regex.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        ),
        "decoder": all(
            step["type"] == "ByteLevel" for step in _get_stage_steps(spec["decoder"])
        ),
    }
    if unsupported := [
        component for component, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"this tokenizer's {', '.join(unsupported)} cannot be used here"
        )
