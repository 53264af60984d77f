"""Exact deduplication that avoids skew by keeping the most duplicated texts out of the shuffle.

A Misra-Gries sketch identifies the frequent digests (heavy hitters). These are counted exactly and
the surviving row of each is broadcast, so their duplicates are resolved map-side. The remaining
rows are shuffled by digest, and no such group holds more than 1 / ``counters`` of all rows.

Texts are compared byte for byte, and null is treated as empty text. Exactly one row is kept per
distinct text: the one with the largest ``doc_id``. Null ids rank lowest, and fully identical rows
count as separate duplicates. Other columns are ignored, and an empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outyears.sources.scratch import materialize

DEFAULT_SKETCH_SIZE = 4096


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the id of the surviving row in the duplicate group.

    Args:
        counters: The sketch size, at most 10,000. Bounds the number of broadcast rows.
    """
    digests_df = _materialize_digests(docs)
    joined_df = _join_heavy_hitters(
        digests_df, find_heavy_hitters(digests_df, counters)
    )
    frequent_df = joined_df.filter(F.col("group_size").isNotNull())
    digest_window = Window.partitionBy("text_sha256")
    infrequent_df = joined_df.filter(F.col("group_size").isNull()).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
            "kept": _is_survivor(),
        }
    )
    combined_df = infrequent_df.unionByName(
        frequent_df.withColumn("kept", F.col("number") == F.col("winner"))
    )
    return combined_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Return the deduplicated rows with all their columns.

    For a heavy hitter, only the surviving row is shuffled, at most once per task if it is repeated.
    """
    keyed_df = docs.select("doc_id", _text_digest(), F.struct("*").alias("row"))
    joined_df = _join_heavy_hitters(
        keyed_df, find_heavy_hitters(_materialize_digests(docs), counters)
    )
    candidates_df = joined_df.filter("group_size IS NULL OR doc_id <=> keep_id")
    return (
        candidates_df.withColumn("kept", _is_survivor()).filter("kept").select("row.*")
    )


def find_heavy_hitters(
    digests_df: DataFrame, counters: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each digest in over 1 / ``counters`` of the rows.

    ``freqItems`` implements the Misra-Gries sketch: each task keeps that many counters and
    decrements them all when a new digest arrives and none is free. The per-task sketches are merged
    the same way. There are no false negatives, and the exact count removes any false positives.

    Each row of ``digests_df`` has a unique ``number``. The output column ``winner`` holds the
    ``number`` of the surviving row for each ``text_sha256``.
    """
    sketch_df = digests_df.freqItems(["text_sha256"], support=1 / counters)
    candidates_df = sketch_df.select(
        F.explode(sketch_df.columns[0]).alias("text_sha256")
    )
    counts_df = (
        digests_df.join(F.broadcast(candidates_df), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
            F.max_by("number", F.struct("doc_id", "number")).alias("winner"),
        )
    )
    is_frequent = F.col("group_size") > max(digests_df.count() // counters, 1)
    return materialize(counts_df.filter(is_frequent), "winners")


def _text_digest() -> Column:
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias(
        "text_sha256"
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("number")
    return materialize(docs.select("doc_id", _text_digest(), row_id), "digests")


def _join_heavy_hitters(df: DataFrame, heavy_hitters_df: DataFrame) -> DataFrame:
    return df.join(F.broadcast(heavy_hitters_df), "text_sha256", "left")


def _is_survivor() -> Column:
    return (
        F.row_number().over(Window.partitionBy("text_sha256").orderBy(F.desc("doc_id")))
        == 1
    )
