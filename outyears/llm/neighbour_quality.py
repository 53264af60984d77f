"""A k-nearest-neighbour (k-NN) document quality classifier.

Texts are converted to TF-IDF vectors over hashed words and word-form features, then reduced with a
truncated SVD of the training examples (latent semantic analysis). The example embeddings are
broadcast and each batch of documents is compared with all of them, so the search is exact.

A score depends only on the text, so duplicate rows get the same score. A text that is null or has
no words scores the fraction of positive examples. With no examples, every text scores 0.5. All
neighbours tied for k-th place vote. Other columns are ignored, and empty input gives empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.llm.ragged import Ragged
from outyears.llm.tasks import broadcast, make_text_udf
from outyears.llm.words import WordBatch, in_repeated_window, split_words

DEFAULT_THRESHOLD = 0.3

# Byte classes for word-form features. Any other byte is treated as a lower-case letter.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
)
# A word form combines the classes of the first, second and last byte with two repetition flags.
_WORD_FORM_DIMS = (*[len(BYTE_CLASSES) + 1] * 3, 2, 2)
NUM_WORD_TERMS = 1536
NUM_TERMS = NUM_WORD_TERMS + int(np.prod(_WORD_FORM_DIMS))

_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model over labelled examples embedded in a latent space.

    Attributes:
        projection: Matrix that maps term weights to the latent space, including IDF weighting.
        examples: One unit-length embedding per training example.
        labels: 1 for a high-quality example and 0 for a low-quality one.
        neighbours: Number of nearest neighbours that vote.
        sharpness: Exponent applied to the cosine similarity to weight each vote.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(compute_term_weights(texts) @ self.projection)

    def score(self, texts: pa.Array) -> pa.Array:
        if not len(self.labels):
            return pa.repeat(0.5, len(texts))
        similarities = self.embed(texts) @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_idx, neighbour_idx = np.nonzero(similarities >= cutoff)
        weights = similarities[text_idx, neighbour_idx] ** self.sharpness
        total_weight = np.bincount(text_idx, weights, len(texts))
        positive_weight = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(texts)
        )
        default_scores = np.full(len(texts), self.labels.mean())
        return pa.array(
            np.divide(
                positive_weight,
                total_weight,
                out=default_scores,
                where=total_weight > 0,
            )
        )


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 9,
    sharpness: float = 8.0,
) -> NeighbourModel:
    """Fit a model on documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null ids and other label values are skipped. Duplicate ids are reduced to one example with the
    minimum label.

    Args:
        max_examples: Maximum sample size, which bounds the data collected and broadcast. The
            examples with the lowest ``doc_id`` hashes are selected.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").alias("label"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features = labelled_docs.withColumn(
        "terms", make_text_udf(lambda: _term_weights_to_arrow, "binary")
    )
    sample = (
        features.groupBy("doc_id", "label").agg(F.min("terms").alias("terms")).toArrow()
    )
    sample = sample.sort_by([("terms", "ascending"), ("label", "ascending")])

    term_weights = Ragged.from_arrow(sample["terms"], np.float32).values.reshape(
        -1, NUM_TERMS
    )
    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    components = _randomized_svd(
        _normalize_rows(term_weights * idf.astype(np.float32)), dimensions
    )
    projection = idf[:, None] * components
    embeddings = _normalize_rows(term_weights @ projection)
    return NeighbourModel(
        projection, embeddings, sample["label"].to_numpy(), neighbours, sharpness
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``)."""
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: NeighbourModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_score_column(docs, model) >= threshold)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-rooted term counts per text. Each word adds a hash term and a form term."""
    words = split_words(texts)
    row_starts = words.hashes.rows() * NUM_TERMS
    word_terms = (words.hashes.values % np.uint64(NUM_WORD_TERMS)).astype(np.int64)
    flat_indices = np.concatenate(
        [
            row_starts + word_terms,
            row_starts + NUM_WORD_TERMS + _encode_word_forms(words),
        ]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS)
    return np.sqrt(counts.astype(np.float32)).reshape(-1, NUM_TERMS)


def _encode_word_forms(words: WordBatch) -> np.ndarray:
    class_by_byte = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, 1):
        class_by_byte[list(class_bytes)] = class_id
    last_pos = words.ends - 1
    byte_positions = (words.starts, np.minimum(words.starts + 1, last_pos), last_pos)
    hashes = words.hashes
    repeats_previous = (hashes.values == np.roll(hashes.values, 1)) & (
        hashes.places() > 0
    )
    class_features = [class_by_byte[words.text.values[pos]] for pos in byte_positions]
    return np.ravel_multi_index(
        [*class_features, repeats_previous, in_repeated_window(hashes, 3)],
        _WORD_FORM_DIMS,
    )


def _term_weights_to_arrow(texts: pa.Array) -> pa.Array:
    return Ragged(
        compute_term_weights(texts).ravel(), np.arange(len(texts) + 1) * NUM_TERMS
    ).to_arrow()


def _randomized_svd(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors using randomised SVD (Halko et al., 2011)."""
    if not matrix.any():
        return np.zeros((matrix.shape[1], 0))
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * num_components), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ vt[singular_values > 1e-4 * singular_values[0]][:num_components].T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _score_column(docs: DataFrame, model: NeighbourModel) -> Column:
    get_model = broadcast(docs.sparkSession, model)
    return make_text_udf(lambda: get_model().score, "double")
