"""Queries that run each corpus operator with production settings on a data directory.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html). Jobs that train a model exclude a fixed subset of the documents from
training and flag it as ``held_out``, so that results can be evaluated on unseen texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outyears.llm import warc
from outyears.llm.bpe import ID_TYPE, round_trip
from outyears.llm.exact_dedup import find_exact_duplicates
from outyears.llm.host_rules import apply_host_rules
from outyears.llm.jaccard_join import find_near_duplicates
from outyears.llm.language_id import fit_language_model, identify_languages
from outyears.llm.licences import scan_licences
from outyears.llm.lm_scoring import score_texts
from outyears.llm.neighbour_quality import (
    NeighbourModel,
    fit_neighbour_model,
    score_quality,
)
from outyears.llm.packing import split_into_pieces, pack_pieces
from outyears.llm.vocabulary import Vocabulary
from outyears.sources.scratch import create_scratch_dir
from outyears.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document and its host."""
    return apply_host_rules(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def neighbour_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from the labels of its nearest neighbours."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out(score_quality(docs, fit_quality_model(docs, data_dir)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its character n-grams."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out(
        identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    round_tripped = round_trip(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_path)
    )
    return round_tripped.select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width, threshold
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, load_vocabulary(tokenizer_path), EOS_TOKEN_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and return the pages read back from them."""
    archive_dir = out_dir or create_scratch_dir(spark, "warc")
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_archived_pages(warc.read_archives(archives))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), held_out(folds=7, fold=2)
    )


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in ``fold``, by CRC32 of its id. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True)
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> NeighbourModel:
    """Fit the quality classifier on ``docs``, using the labels in ``data_dir`` not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_neighbour_model(docs, labels.filter(~held_out()))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _with_held_out(result: DataFrame) -> DataFrame:
    return result.select("doc_id", held_out().alias("held_out"), *result.columns[1:])
