"""Near-duplicate text detection with MinHash LSH, avoiding an all-pairs comparison."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outyears.functions.text import trigrams
from outyears.operators.columns import prevent_filter_pushdown
from outyears.operators.joins import (
    TILE_KEYS,
    salt_join_side,
    null_safe_join,
    plan_skew_tiles,
)
from outyears.sources.scratch import materialize

# False negative rate for a pair exactly at the threshold. It drops quickly at higher similarities.
MISS_RATE = 0.003
# Probability that such a pair collides in a given band. Determines the number of hashes per band.
BAND_HIT_RATE = 1 / 6
# Buckets with more texts than this are split by prefix filtering.
CROWDED_BUCKET_SIZE = 64
TEXTS_PER_TILE = 1_000


def find_similar_texts(
    texts: DataFrame, group_col: str, text_col: str, threshold: float
) -> DataFrame:
    """Find pairs of distinct texts within a group with trigram Jaccard similarity >= ``threshold``.

    MinHash banding generates candidate pairs, and the exact similarity is then computed for each.
    Templated texts can fill large buckets without being similar. Those buckets are split by prefix
    filtering on the rarest trigrams, which loses no matches, and any that remain large are joined
    in salted tiles.

    Returns:
        The group column, ``text_a``, ``text_b`` and ``similarity``, where ``text_a < text_b``.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1: {threshold}")
    docs = (
        texts.select(group_col, F.col(text_col).alias("text"))
        .where(F.length("text") >= 3)
        .distinct()
    )
    # Hash trigrams to 64-bit integers, which compare much faster than strings.
    gram_hashes = F.transform(trigrams(F.col("text")), lambda gram: F.xxhash64(gram))
    docs = docs.withColumns(
        {"id": F.monotonically_increasing_id(), "grams": gram_hashes}
    )
    docs = materialize(
        docs.withColumn("bands", _minhash_bands(F.col("grams"), threshold)), "texts"
    )

    overlap = F.col("shared")
    return (
        _generate_candidate_pairs(_assign_buckets(docs, group_col, threshold))
        .join(docs.alias("a"), F.col("id_a") == F.col("a.id"))
        .join(docs.alias("b"), F.col("id_b") == F.col("b.id"))
        .withColumn(
            "shared",
            prevent_filter_pushdown(F.size(F.array_intersect("a.grams", "b.grams"))),
        )
        .select(
            f"a.{group_col}",
            F.least("a.text", "b.text").alias("text_a"),
            F.greatest("a.text", "b.text").alias("text_b"),
            (overlap / (F.size("a.grams") + F.size("b.grams") - overlap)).alias(
                "similarity"
            ),
        )
        .where(F.col("similarity") >= threshold)
    )


def _minhash_bands(gram_hashes: Column, threshold: float) -> Column:
    """Return one hash per MinHash band, computed over all of the text's trigrams."""
    band_size = max(1, int(math.log(BAND_HIT_RATE, threshold)))
    num_bands = math.ceil(math.log(MISS_RATE, 1 - threshold**band_size))
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, band_size), dtype=np.uint64
        )
        | 1
    )

    @F.pandas_udf("array<bigint>")
    def minhash(hashes: pd.Series) -> pd.Series:
        if hashes.empty:
            return hashes
        lengths = hashes.map(len).to_numpy()
        offsets = lengths.cumsum() - lengths
        values = np.concatenate(hashes.tolist()).view(np.uint64)
        bands = np.zeros((num_bands, len(hashes)), np.uint64)
        for band, band_multipliers in zip(bands, multipliers):
            for multiplier in band_multipliers:
                band += multiplier * np.minimum.reduceat(values * multiplier, offsets)
        return pd.Series(list(bands.view(np.int64).T))

    return minhash(gram_hashes)


def _assign_buckets(docs: DataFrame, group_col: str, threshold: float) -> DataFrame:
    """Assign each ``id`` to its LSH buckets.

    Two members of a bucket form a candidate pair if ``leads`` is true for at least one of them.
    """
    bands = docs.select("id", group_col, F.explode("bands").alias("band"))
    bucket = F.xxhash64(group_col, "band").alias("bucket")
    buckets = _filter_candidate_buckets(
        bands.select("id", bucket, F.lit(True).alias("leads"))
    )
    oversized = buckets.where(F.col("size") > CROWDED_BUCKET_SIZE).select(
        "id", "bucket"
    )
    if oversized.isEmpty():
        return buckets
    prefix_grams = _select_prefix_trigrams(
        docs.join(oversized, "id", "left_semi"), group_col, threshold
    )
    bucket = F.xxhash64("bucket", "gram").alias("bucket")
    sub_buckets = _filter_candidate_buckets(
        oversized.join(prefix_grams, "id").select("id", bucket, "leads")
    )
    return buckets.where(F.col("size") <= CROWDED_BUCKET_SIZE).unionByName(sub_buckets)


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with a candidate pair, adding the ``size`` and ``leaders`` counts."""
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.count_if("leads").alias("leaders"))
        .where((F.col("size") > 1) & (F.col("leaders") > 0))
    )
    return materialize(null_safe_join(members, bucket_stats, ["bucket"]), "buckets")


def _select_prefix_trigrams(
    docs: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    """Select each text's prefix: enough of its rarest trigrams that similar texts must share one.

    In the shorter text, the shared trigram falls within an even shorter prefix, flagged by ``leads``
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    grams = docs.select("id", group_col, F.explode("grams").alias("gram"))
    with_counts = null_safe_join(
        grams, grams.groupBy(group_col, "gram").count(), [group_col, "gram"]
    )
    doc_window = Window.partitionBy("id")
    size = F.count("*").over(doc_window)
    rank = F.row_number().over(doc_window.orderBy("count", "gram"))
    # Fraction of trigrams at or after this rank. The epsilon keeps exact ties despite rounding error.
    remaining_fraction = (size - rank + 1) / size + 1e-9
    return (
        with_counts.withColumn("remaining", remaining_fraction)
        .where(F.col("remaining") >= threshold)
        .select(
            "id",
            "gram",
            (F.col("remaining") >= 2 * threshold / (1 + threshold)).alias("leads"),
        )
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    skewed = buckets.where(F.col("size") > TEXTS_PER_TILE).select(
        "bucket", "leaders", "size"
    )
    tile_plan = plan_skew_tiles(
        skewed.toDF("bucket", "left_rows", "right_rows").distinct(), TEXTS_PER_TILE
    )
    left_id = F.col("first")
    right_id = F.col("second")
    leaders = buckets.where("leads").select("bucket", F.col("id").alias("first"))
    members = buckets.select("bucket", F.col("id").alias("second"), "leads")
    return (
        salt_join_side(leaders, tile_plan, "left", left_id)
        .join(
            salt_join_side(members, tile_plan, "right", right_id),
            ["bucket", *TILE_KEYS],
        )
        .where((left_id < right_id) | ~F.col("leads"))
        .select(
            F.least(left_id, right_id).alias("id_a"),
            F.greatest(left_id, right_id).alias("id_b"),
        )
        .distinct()
    )
