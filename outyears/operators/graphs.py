"""Graph algorithms for chains of account links of any length.

Each iteration is checkpointed to shared storage, which truncates the query plan and limits the
cost of a lost executor to one iteration.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.operators.joins import null_safe_join
from outyears.sources.scratch import materialize


def connected_components(
    edges: DataFrame, locality_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to its ``component``, given edges between bigint ``node`` and ``other``.

    A component is identified by its minimum node id, which has no output row of its own. The edges
    in each batch are first contracted to stars. The algorithm then alternates the small-star and
    large-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In
    this order, stars that share a node merge in a single iteration. The number of iterations is
    logarithmic in the chain length, and a node's neighbours are only aggregated, never collected.

    Args:
        locality_cols: Columns that tend to be equal along a chain. If given, edges are sorted by
            them first, so that most components fall within one batch.
    """
    if locality_cols:
        edges = edges.repartitionByRange(*locality_cols, "node").sortWithinPartitions(
            *locality_cols, "node"
        )
    edges = materialize(_contract_batches(edges.select("node", "other")), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct(), "edges")
    return edges.withColumnRenamed("other", "component")


def with_next_move(df: DataFrame, account_col: str, moves: DataFrame) -> DataFrame:
    """Add ``next_year``: the vintage of the account's first move after ``base_year``, or null."""
    by_account = moves.groupBy(F.col("old").alias(account_col))
    move_years = by_account.agg(F.collect_set("base_year").alias("years"))
    next_year = F.array_min(F.filter("years", lambda year: year > F.col("base_year")))
    return (
        df.join(move_years, account_col, "left")
        .withColumn("next_year", next_year)
        .drop("years")
    )


def resolve_transitive_moves(
    moves: DataFrame,
    combine: Callable[[Column, Column], Column],
    merge_agg: Column | None = None,
) -> DataFrame:
    """Resolve each move to its final destination by following all later moves transitively.

    Each iteration self-joins the paths, doubling their length (pointer jumping).

    Args:
        moves: Edges from account ``old`` to account ``new`` in ``base_year``, with a ``value``.
        combine: Computes a path's value from the values of its two segments.
        merge_agg: For moves that can fork, an aggregate of ``value`` over paths that reconverge.

    Returns:
        The same columns with ``new`` set to the final destination, plus ``last_year``, the vintage
        of the path's last move.
    """
    paths = with_next_move(
        moves.withColumn("last_year", F.col("base_year")), "new", moves
    )
    paths = materialize(paths, "paths")
    while not (unresolved := paths.where(F.col("next_year").isNotNull())).isEmpty():
        join_condition = F.expr(
            "head.new = tail.old AND head.next_year = tail.base_year"
        )
        joined = unresolved.alias("head").join(paths.alias("tail"), join_condition)
        extended = joined.select(
            "head.base_year",
            "head.old",
            "tail.new",
            "tail.last_year",
            "tail.next_year",
            combine(F.col("head.value"), F.col("tail.value")).alias("value"),
        )
        if merge_agg is not None:
            extended = extended.groupBy("base_year", "old", "new", "next_year").agg(
                F.max("last_year").alias("last_year"), merge_agg.alias("value")
            )
        paths = materialize(
            paths.where(F.col("next_year").isNull()).unionByName(extended), "paths"
        )
    return paths.drop("next_year")


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Replace the edges of each Arrow batch with stars that preserve connectivity."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, endpoints = np.unique(batch.to_numpy(), return_inverse=True)
            endpoints = endpoints.reshape(-1, 2)
            parent = np.arange(len(ids))
            while (roots := parent[endpoints]).size and (
                roots[:, 0] != roots[:, 1]
            ).any():
                np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            stars = pd.DataFrame({"node": ids, "other": ids[parent]})
            yield stars[stars["node"] != stars["other"]]

    return edges.mapInPandas(contract, "node bigint, other bigint")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest. Edges point from larger to smaller id."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    joined = null_safe_join(edges, min_neighbours, ["other"], "left")
    return joined.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        null_safe_join(edges, min_neighbours, ["node"])
        .select(source, "lowest")
        .toDF("node", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "other")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()
