"""Language identification by multinomial naive Bayes over hashed character n-grams.

Predictions depend only on the text, so duplicate rows get the same result. Text that is null or has
no letters is labelled ``und`` with score 0, as is every text if the model has no languages. Ties go
to the first language in sorted order. Rows with no language label or no letters are excluded from
training. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outyears.llm.tasks import (
    broadcast,
    make_text_udf,
    slices,
    make_struct_array,
    sanitized_text,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS

# N-grams are generated for this many characters at a time, regardless of text length.
_WINDOW_SIZE = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (from document counts) and log probabilities of each hash bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Multiply the texts' sparse n-gram count matrix by the log-probability matrix."""
        totals = np.zeros((len(self.languages), len(texts)))
        for rows, buckets in hash_ngrams(texts):
            flat_indices, counts = np.unique(
                rows << BUCKET_BITS | buckets, return_counts=True
            )
            window_rows = np.arange(rows.min(), rows.max() + 1, dtype=np.uint32)
            row_starts = np.searchsorted(flat_indices, window_rows << BUCKET_BITS)
            columns = (flat_indices & (NUM_BUCKETS - 1)).astype(np.intp)
            for total, weights in zip(totals, self.log_probabilities):
                total[window_rows] += np.add.reduceat(
                    weights[columns] * counts, row_starts
                )
        return totals.T

    def predict(self, batch: pa.Array) -> pa.StructArray:
        texts = batch.to_pylist()
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = _find_rows_with_letters(texts)
        if self.languages and valid_rows:
            log_joint = self.log_priors + self.log_likelihoods(
                [texts[row] for row in valid_rows]
            )
            labels[valid_rows] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[valid_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return make_struct_array(lang_pred=labels, score=scores)


def fit_language_model(
    docs: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Fit the model by counting the n-grams of ``text`` for each ``lang``.

    Args:
        smoothing: Additive smoothing constant applied to every n-gram count.
        max_languages: Limits the size of the matrix that is collected and broadcast. Exceeding it
            raises ``ValueError``.
    """
    labelled_docs = docs.select(F.col("lang").cast("string"), sanitized_text()).dropna(
        subset="lang"
    )
    distinct_langs = (
        labelled_docs.select("lang").distinct().limit(max_languages + 1).toArrow()
    )
    languages = sorted(distinct_langs["lang"].to_pylist())
    if len(languages) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    # The last column holds the document count.
    shape = (len(languages), NUM_BUCKETS + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for chunk in (
            batch[rows] for batch in batches for rows in slices(batch["text"])
        ):
            for language in chunk["lang"].unique():
                texts = (
                    chunk["text"].filter(pc.equal(chunk["lang"], language)).to_pylist()
                )
                texts = [texts[row] for row in _find_rows_with_letters(texts)]
                lang_counts = counts[languages.index(language.as_py())]
                lang_counts[-1] += len(texts)
                for _, buckets in hash_ngrams(texts):
                    lang_counts += np.bincount(buckets, minlength=len(lang_counts))
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    partial_counts = labelled_docs.mapInArrow(count_ngrams, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    trained_rows = np.flatnonzero(counts[:, -1])
    doc_counts = counts[trained_rows, -1]
    ngram_counts = counts[trained_rows, :-1] + smoothing
    return LanguageModel(
        tuple(languages[row] for row in trained_rows),
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``."""
    get_model = broadcast(docs.sparkSession, model)
    prediction = make_text_udf(
        lambda: get_model().predict, "lang_pred string, score double"
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def hash_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of n-grams in the lower-cased, space-padded texts."""
    padded = [f" {text.lower()} " for text in texts]
    offsets = np.cumsum([0, *map(len, padded)])
    joined = "".join(padded)
    for start in range(0, len(joined), _WINDOW_SIZE):
        window = joined[start : start + _WINDOW_SIZE + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        chars_per_row = np.diff(offsets.clip(start, start + len(window)))
        row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), chars_per_row)
        hashes = np.ones(len(code_points), np.uint32)
        rows = []
        buckets = []
        for end_offset in range(MAX_NGRAM_LENGTH):
            ends = slice(end_offset, end_offset + _WINDOW_SIZE)
            hashes = hashes[: len(code_points[ends])]
            hashes = ((hashes ^ (hashes >> 15)) + code_points[ends]) * _HASH_MULTIPLIER
            in_same_row = row_ids[: len(hashes)] == row_ids[ends]
            rows.append(row_ids[ends][in_same_row])
            buckets.append(hashes[in_same_row] >> (32 - BUCKET_BITS))
        yield np.concatenate(rows), np.concatenate(buckets)


def _find_rows_with_letters(texts: Sequence[str]) -> list[int]:
    return [row for row, text in enumerate(texts) if any(map(str.isalpha, text))]
