"""Near-duplicate detection using an exact Jaccard similarity join over word shingles.

Two similar sets must share one of their rarest few shingles, their *prefix*. Sets are joined on
prefix shingles, pruned by length, positional and suffix filters, and verified at most once per
pair. ``find_near_duplicate_links`` returns every similar pair. ``find_near_duplicates`` needs only
the connected components, so it avoids enumerating all pairs in a large group:

1. Identical sets are deduplicated before the join.
2. A set with a high-frequency prefix shingle is first compared with the most typical set that has
   that shingle (its *centre*). Sets connected in this step are not compared with each other again.
3. Sets that are likely candidates for each other form a *cohort*, which is partitioned into *cells*
   of bounded size. The prefix join routes each set to the cells that may contain a match. Each pair
   of cells is a *tile*, which one task filters and verifies, returning only spanning links.

Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width is
a single shingle. A null or wordless text has no shingles and is never linked. The threshold is
inclusive. Each input row produces one output row, and a duplicate row counts as another copy. A row
with a null id is linked like any other but never supplies its group's id. Other columns are
ignored, and empty input produces an empty result. Shingles are compared by 57-bit hashes.
"""

from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outyears.llm.prefix_filter import Tile
from outyears.llm.ragged import Ragged, find
from outyears.llm.shingles import is_exclusive_to_copies, build_ordered_sets
from outyears.operators.graphs import connected_components
from outyears.operators.joins import broadcast_if_small, null_safe_join
from outyears.sources.scratch import materialize

SETS_PER_CELL = 256
SHINGLES_PER_CELL = 2**19


class DuplicateLinks(NamedTuple):
    """Near-duplicate links. Two rows are linked if their shingle sets are equal or in ``pairs``.

    Attributes:
        pairs: One row per pair of similar sets, with ``set_id`` less than ``other_set_id``.
        members: One row per input row, with ``doc_id``, ``n_shingles``, ``set_id`` and ``n_links``,
            the number of other rows it is linked to. A row without links has a null ``set_id``.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    cell_size: int = SETS_PER_CELL,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Args:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two documents to be linked, in (0, 1].
        cell_size: Target number of sets per cell. Affects performance but not the result.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the row's component.
    """
    similarity = _parse_threshold(width, threshold)
    sets = materialize(build_ordered_sets(docs, width, similarity), "shingles")
    distinct_sets = materialize(_deduplicate_sets(sets, similarity), "sets")
    postings = _build_postings(distinct_sets, similarity)
    members = materialize(_assign_cohorts(postings, cell_size), "cohorts")

    centre_links = _link_tiles(_route_to_centres(members, cell_size), sets, similarity)
    if not centre_links.isEmpty():
        centre_links = connected_components(centre_links)
        members = _mark_connected_cohorts(members, centre_links)
    members = materialize(_assign_cells(members, cell_size), "cells")
    prefix_links = _link_tiles(_route_by_prefix(postings, members), sets, similarity)
    return _assign_component_ids(
        sets, distinct_sets, connected_components(prefix_links.union(centre_links))
    )


def find_near_duplicate_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    cell_size: int = SETS_PER_CELL,
) -> DuplicateLinks:
    """Return all links within the groups that ``find_near_duplicates`` finds for these arguments.

    Exact duplicates share one set. A group of n distinct sets has up to n * (n - 1) / 2 pairs.
    """
    similarity = _parse_threshold(width, threshold)
    sets = materialize(build_ordered_sets(docs, width, similarity), "shingles")
    distinct_sets = materialize(_deduplicate_sets(sets, similarity), "sets")
    postings = _build_postings(distinct_sets, similarity)
    members = materialize(
        _assign_cohorts(postings, cell_size).drop("centres"), "cohorts"
    )
    members = materialize(_assign_cells(members, cell_size), "cells")
    members = members.withColumn("centres", F.array().cast("array<long>"))
    links = _link_tiles(
        _route_by_prefix(postings, members), sets, similarity, spanning=False
    )
    return _resolve_link_ids(sets, distinct_sets, links)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, with all its columns.

    Null ids sort last, and ties on id are broken by a hash of the text. Rows with a duplicate or
    null id are each compared by their own text.
    """
    if not _ids_are_unique(docs):
        return _deduplicate_by_surrogate_id(docs, width, threshold)
    groups = find_near_duplicates(docs, width, threshold)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "beaten"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _parse_threshold(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be 1 or more, and threshold above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _ids_are_unique(docs: DataFrame) -> bool:
    return (
        docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty()
    )


def _deduplicate_by_surrogate_id(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Materialize the rows with unique surrogate ids and deduplicate using those as ``doc_id``."""
    surrogate_id = F.monotonically_increasing_id().alias("doc_id")
    keyed_docs = materialize(
        docs.select(surrogate_id, F.struct("*").alias("row")), "numbered"
    )
    groups = find_near_duplicates(
        keyed_docs.select("doc_id", "row.text"), width, threshold
    )
    sort_key = F.struct(
        F.isnull("row.doc_id"), "row.doc_id", F.xxhash64("row.text")
    ).alias("rank")
    ranked = groups.join(keyed_docs.select("doc_id", sort_key), "doc_id")
    canonical_ids = ranked.groupBy("component_id").agg(
        F.min_by("doc_id", "rank").alias("doc_id")
    )
    canonical_ids = broadcast_if_small(
        materialize(canonical_ids.select("doc_id"), "winners")
    )
    return keyed_docs.join(canonical_ids, "doc_id", "left_semi").select("row.*")


def _deduplicate_sets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Collapse all ``copies`` of a linkable set into one ``node`` with its shared prefix tokens."""
    numerator, denominator = similarity.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
    candidates = sets.filter(F.col("digest").isNotNull()).withColumn("prefix", prefix)
    return candidates.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "typicality", "prefix")),
    )


def _build_postings(distinct_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Build an inverted index with one row per set and prefix ``token``.

    ``reach`` is the size of the largest set that can be similar if this is their first shared
    token. It combines the length and positional filters.
    """
    numerator, denominator = similarity.as_integer_ratio()
    tokens = distinct_sets.select(
        "*", F.posexplode(F.reverse("prefix")).alias("from_end", "token")
    )
    remaining_sql = (
        f"(from_end + (size * {numerator} + {denominator - 1}) div {denominator})"
    )
    max_match_size = F.expr(
        f"{remaining_sql} * {numerator + denominator} div {numerator} - size"
    )
    shared_tokens = tokens.filter(
        ~is_exclusive_to_copies(F.col("token"), F.col("copies"))
    )
    return shared_tokens.select(
        "token", "node", "size", "typicality", max_match_size.alias("reach")
    )


def _assign_cohorts(postings: DataFrame, cell_size: int) -> DataFrame:
    """Assign a cohort to each set that shares a prefix token with another set.

    A set's ``cohort`` is its most frequent prefix token. Its ``centres`` are the most typical sets
    for each of its prefix tokens that is shared by more than ``cell_size`` sets.
    """
    buckets = postings.groupBy("token").agg(
        F.count("*").alias("sets"), F.max_by("node", "typicality").alias("centre")
    )
    buckets = buckets.withColumn(
        "centre", F.when(F.col("sets") > cell_size, F.col("centre"))
    )
    shared_postings = postings.select("token", "node", "size").join(
        materialize(buckets.filter(F.col("sets") > 1), "buckets"), "token"
    )
    return shared_postings.groupBy("node", "size").agg(
        F.max(F.struct("sets", "token"))["token"].alias("cohort"),
        F.collect_set(F.nullif("centre", "node")).alias("centres"),
    )


def _mark_connected_cohorts(members: DataFrame, components: DataFrame) -> DataFrame:
    """Give each component its own cohort, with a negative id to mark it as already connected."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    joined = members.join(components.unionByName(roots), "node", "left")
    return joined.withColumn("cohort", F.coalesce(-1 - F.col("component"), "cohort"))


def _assign_cells(members: DataFrame, cell_size: int) -> DataFrame:
    cells_needed = F.greatest(
        F.count("*") / cell_size, F.sum("size") / SHINGLES_PER_CELL
    )
    cell_counts = members.groupBy("cohort").agg(F.ceil(cells_needed).alias("cells"))
    cell_id = F.xxhash64("cohort", F.pmod(F.xxhash64("node"), "cells"))
    return null_safe_join(members, cell_counts, ["cohort"]).withColumn("cell", cell_id)


def _route_to_centres(members: DataFrame, cell_size: int) -> DataFrame:
    """Route sets to tiles that each compare one centre with one cell of its candidate sets."""
    candidates = members.select("node", "size", F.explode("centres").alias("cohort"))
    candidates = _assign_cells(candidates, cell_size)
    candidate_routes = candidates.select(
        "node", "cell", F.col("cohort").alias("other_cell")
    )
    centre_routes = (
        candidates.select("cohort", "cohort", "cell")
        .toDF(*candidate_routes.columns)
        .distinct()
    )
    return candidate_routes.union(centre_routes).withColumn(
        "centres", F.array().cast("array<long>")
    )


def _route_by_prefix(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Route each set to the cells that share a prefix token and pass both ``reach`` bounds."""
    cell_postings = postings.drop("typicality").join(
        members.select("node", "cohort", "cell"), "node"
    )
    cell_stats = cell_postings.groupBy(
        "token",
        F.col("cohort").alias("other_cohort"),
        F.col("cell").alias("other_cell"),
    ).agg(
        F.count("*").alias("sets"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    cell_stats = materialize(cell_stats, "postings")

    # Join on cohorts before cells, so a connected cohort's self-matches are pruned in one step.
    cohort_stats = cell_stats.groupBy("token", "other_cohort").agg(
        F.sum("sets").alias("in_cohort")
    )
    needs_self_join = (F.col("cohort") >= 0) & (F.col("in_cohort") > 1)
    candidates = null_safe_join(cell_postings, cohort_stats, ["token"]).filter(
        (F.col("cohort") != F.col("other_cohort")) | needs_self_join
    )
    within_size_bounds = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )
    candidates = candidates.join(cell_stats, ["token", "other_cohort"]).filter(
        within_size_bounds
    )
    routes = candidates.select("node", "other_cell").distinct()
    return routes.join(members.select("node", "cell", "centres"), "node")


def _link_tiles(
    routes: DataFrame, sets: DataFrame, similarity: Fraction, spanning: bool = True
) -> DataFrame:
    """Group nodes into tiles by ``cell`` and ``other_cell``, and find the links in each tile."""

    def find_tile_links(
        cell_pair: tuple[pa.Scalar, pa.Scalar], tile: pa.Table
    ) -> pa.Table:
        tile = tile.sort_by("size")
        nodes, cell_ids, sizes = (
            tile[name].to_numpy() for name in ("node", "cell", "size")
        )
        candidate_mask = (cell_ids[:, None] != cell_ids) | (
            cell_pair[0] == cell_pair[1]
        )
        member_idx = pc.list_parent_indices(tile["centres"]).to_numpy()
        centre_idx = find(pc.list_flatten(tile["centres"]).to_numpy(), nodes)
        compared_pairs = member_idx[centre_idx >= 0], centre_idx[centre_idx >= 0]
        candidate_mask[compared_pairs] = candidate_mask[compared_pairs[::-1]] = False

        lengths = pc.list_value_length(tile["tokens"]).to_numpy()
        tokens = Ragged.of_lengths(pc.list_flatten(tile["tokens"]).to_numpy(), lengths)
        if not spanning:
            node_idx, other_idx = Tile(tokens, sizes, similarity).all_links(
                candidate_mask
            )
            return pa.table({"node": nodes[node_idx], "other": nodes[other_idx]})
        roots = nodes[Tile(tokens, sizes, similarity).spanning_links(candidate_mask)]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})

    routes = broadcast_if_small(materialize(routes, "routes"))
    routed_sets = sets.select("node", "size", "tokens").join(routes, "node")
    tiles = routed_sets.groupBy(
        F.least("cell", "other_cell"), F.greatest("cell", "other_cell")
    )
    return materialize(
        tiles.applyInArrow(find_tile_links, "node long, other long"), "links"
    )


def _resolve_link_ids(
    sets: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DuplicateLinks:
    set_id = F.hex("digest").alias("set_id")
    node_sets = distinct_sets.select("node", set_id, "copies")
    other_sets = node_sets.toDF("other", "other_set_id", "other_copies")
    symmetric_links = (
        links.union(links.select("other", "node"))
        .join(node_sets, "node")
        .join(other_sets, "other")
    )
    pairs = symmetric_links.select("set_id", "other_set_id").filter(
        "set_id < other_set_id"
    )

    partial_counts = node_sets.select("set_id", (F.col("copies") - 1).alias("rows"))
    partial_counts = partial_counts.union(
        symmetric_links.select("set_id", "other_copies")
    )
    link_counts = partial_counts.groupBy("set_id").agg(F.sum("rows").alias("n_links"))
    doc_sets = sets.select("doc_id", F.col("size").alias("n_shingles"), set_id)
    singletons = doc_sets.filter("set_id IS NULL").withColumn("n_links", F.lit(0))
    members = singletons.unionByName(
        null_safe_join(doc_sets.filter("set_id IS NOT NULL"), link_counts, ["set_id"])
    )
    return DuplicateLinks(
        pairs,
        members.withColumn("set_id", F.when(F.col("n_links") > 0, F.col("set_id"))),
    )


def _assign_component_ids(
    sets: DataFrame, distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    set_components = distinct_sets.select("digest", "node", "least_id").join(
        components, "node", "left"
    )
    set_components = set_components.withColumn(
        "component", F.coalesce("component", "node")
    )
    component_ids = set_components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labels = null_safe_join(set_components, component_ids, ["component"]).select(
        "digest", "component_id"
    )

    doc_sets = sets.select("doc_id", F.col("size").alias("n_shingles"), "digest")
    singletons = doc_sets.filter(F.col("digest").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    return singletons.unionByName(doc_sets.join(labels, "digest")).drop("digest")
