"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return a subset of their input rows, unmodified. See each operator for how it
handles nulls, empty texts, ties and duplicate rows. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from outyears.llm.exact_dedup import drop_exact_duplicates
from outyears.llm.host_rules import filter_by_host_rules
from outyears.llm.jaccard_join import drop_near_duplicates
from outyears.llm.neighbour_quality import filter_by_quality
from outyears.llm.packing import split_into_pieces, pack_pieces
from outyears.llm.queries import EOS_TOKEN_ID, load_vocabulary, fit_quality_model
from outyears.sources.scratch import materialize
from outyears.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short and repetitive texts, and all documents from hosts that mostly fail."""
    return filter_by_host_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents similar to input documents labelled bad. Keep all if there are no labels."""
    return filter_by_quality(docs, fit_quality_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null is treated as empty text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence."""
    return pack_pieces(split_into_pieces(docs, load_vocabulary(), EOS_TOKEN_ID))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
