"""Approximate nearest neighbour search over vectors in O(n log n)."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points are compared only within their block, which bounds each task's memory and compute.
BLOCK_SIZE = 1_024
BLOCKS_PER_TASK = 256
PIVOTS_PER_PASS = 64
# Number of nearest pivots encoded in a point's sort key, at one byte each.
KEY_LENGTH = 7


def find_nearest_neighbours(
    points: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each point's approximate ``k`` nearest neighbours: ``id``, ``peer``, exact ``distance``.

    ``points`` should be materialized and have a bigint ``id`` and a ``vector``.

    Points are sorted by their nearest sampled pivots, in order of distance, which places nearby
    points next to each other (Esuli, "PP-Index", 2009). The sorted points are split into equal-size
    blocks, so dense clusters cause no skew, and each point is searched against its own block.
    Additional passes with different pivots recover neighbours split across block boundaries; the
    number of passes is logarithmic in the number of points. The result is exact if all points fit
    in one block.
    """
    num_points = points.count()
    num_blocks = math.ceil(num_points / block_size)
    num_passes = 1 if num_blocks <= 1 else 2 + math.ceil(math.log2(num_blocks))
    pivots = _sample_pivots(points, num_points, num_passes)

    num_cores = points.sparkSession.sparkContext.defaultParallelism
    total_blocks = num_passes * num_blocks
    num_tasks = max(
        1, min(num_cores, total_blocks // 4), total_blocks // BLOCKS_PER_TASK
    )
    sort_cols = ["key", "radius", "id"]
    keyed_df = points.select(
        "id", "vector", F.inline(_build_sort_keys(F.col("vector"), pivots))
    )
    sorted_df = keyed_df.repartitionByRange(num_tasks, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    candidates = _search_blocks(sorted_df, k, block_size)
    top_k = F.slice(F.sort_array(F.collect_set(F.struct("distance", "peer"))), 1, k)
    return (
        candidates.groupBy("id").agg(top_k.alias("best")).select("id", F.inline("best"))
    )


def _sample_pivots(
    points: DataFrame, num_points: int, num_passes: int
) -> list[np.ndarray]:
    """Sample up to ``PIVOTS_PER_PASS`` distinct points for each pass."""
    num_pivots = num_passes * PIVOTS_PER_PASS
    sampled = points.sample(
        min(1.0, 2 * num_pivots / max(num_points, 1)), seed=0
    ).orderBy(F.xxhash64("id"))
    vectors = np.round(
        [row.vector for row in sampled.select("vector").take(num_pivots)], 9
    )
    return [
        np.unique(vectors[pass_id::num_passes], axis=0) for pass_id in range(num_passes)
    ]


def _build_sort_keys(vector: Column, pivots: list[np.ndarray]) -> Column:
    """Per pass, build ``key`` (pass id, nearest pivots) and ``radius`` (nearest pivot distance)."""

    @F.pandas_udf("key array<bigint>, radius array<double>")
    def compute_keys(vectors: pd.Series) -> pd.DataFrame:
        points = np.stack(vectors)
        keys, radii = [], []
        for pass_id, centres in enumerate(pivots):
            nearest = np.argsort((centres**2).sum(axis=1) - 2 * points @ centres.T)[
                :, :KEY_LENGTH
            ]
            byte_weights = 256 ** np.arange(KEY_LENGTH - 1, -1, -1)[: nearest.shape[1]]
            keys.append(pass_id * 256**KEY_LENGTH + nearest @ byte_weights)
            radii.append(np.linalg.norm(points - centres[nearest[:, 0]], axis=1))
        return pd.DataFrame(
            {"key": list(np.transpose(keys)), "radius": list(np.transpose(radii))}
        )

    sort_keys = compute_keys(vector)
    return F.arrays_zip(
        sort_keys["key"].alias("key"), sort_keys["radius"].alias("radius")
    )


def _search_blocks(sorted_df: DataFrame, k: int, block_size: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its block of sorted points, per pass."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        points = np.stack(block["vector"])
        centred = points - points.mean(axis=0)
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        block_k = min(k, len(ids) - 1)
        peers = np.argpartition(distance_scores, block_k)[:, :block_k]
        distances = np.linalg.norm(points[:, None] - points[peers], axis=2)
        return pd.DataFrame(
            {
                "id": ids.repeat(block_k),
                "peer": ids[peers].ravel(),
                "distance": distances.ravel(),
            }
        )

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = None
        for batch in batches:
            for pass_id, rows in batch.groupby("pass"):
                if buffer is not None and buffer["pass"].iat[0] != pass_id:
                    yield search_block(buffer)
                    buffer = None
                buffer = pd.concat([buffer, rows])
                # Merge a short remainder into the last block, as a small block has poor recall.
                while len(buffer) >= 1.5 * block_size:
                    yield search_block(buffer.iloc[:block_size])
                    buffer = buffer.iloc[block_size:]
        if buffer is not None:
            yield search_block(buffer)

    with_pass = sorted_df.select(
        "id", "vector", F.shiftright("key", 8 * KEY_LENGTH).alias("pass")
    )
    return with_pass.mapInPandas(
        search_partition, "id bigint, peer bigint, distance double"
    )
