"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

A node is a *context*: the last few tokens before a position. Its parent drops the oldest token,
and the root is the empty context. A context is retained if its next-token distribution diverges
enough from its parent's. As in the paper, that test considers a context's frequent successors and
pools the rest. The frequency threshold is an absolute count, so the tree grows with the corpus.
It is stored as a distributed table, and each document block looks up only the contexts it contains.

N-grams are counted in two passes: unigrams and bigrams, then longer n-grams. A context containing
a rare bigram is itself rare and has no frequent successor, so the second pass can skip it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outyears.llm.corpus_counts import DocumentBlocks, decode_responses
from outyears.llm.ragged import Ragged, distinct
from outyears.llm.words import combine_hashes, split_words
from outyears.session import preferring
from outyears.sources.scratch import materialize, short_lived_folder
from outyears.sources.tables import write_table

ROOT, END = np.uint64(1), np.uint64(2)

# Smoothing: the absolute discount for frequent successors, and the count multiplier for rare ones.
DISCOUNT = 0.75
RARE_WEIGHT = 0.2

# Every step materializes its result, so Spark can delete the step's shuffle files immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_EVIDENCE_SCHEMA = (
    "asker int, asked int, keys binary, context long, parent long, total long, parent_total long,"
    " followed long, successors long, in_parent long, log_ratio double"
)


@dataclass(frozen=True)
class GrowthParams:
    """Thresholds that determine which contexts the tree retains.

    Attributes:
        max_depth: Maximum context length, in tokens.
        min_count: A successor is *frequent* if it follows its context at least this many times.
        min_divergence: Minimum Kullback-Leibler divergence of a context from its parent, in nats.
            The context's log-likelihood gain must also exceed its BIC penalty.
    """

    max_depth: int = 4
    min_count: int = 8
    min_divergence: float = 0.1


@dataclass(frozen=True)
class RootStats:
    """Total and distinct token counts of the training data."""

    n_tokens: int
    n_symbols: int

    def probability(self, counts, n_symbols=1):
        """Return the add-one smoothed probability, reserving one symbol for all unseen tokens."""
        return (counts + n_symbols) / (self.n_tokens + self.n_symbols + 1)


class ContextLevel(NamedTuple):
    """Token positions in a block, with their contexts and parent contexts at one depth."""

    positions: np.ndarray
    contexts: np.ndarray
    parents: np.ndarray


class BlockNgrams:
    """The n-grams of a block, expanded using the corpus counts from ``steps`` counting passes.

    Attributes:
        levels: One ``ContextLevel`` per depth, starting at the root.
        counts: Per counted depth and position, how often the token follows its context in training.
    """

    def __init__(
        self,
        block: pa.Table,
        known: pa.Table | None,
        params: GrowthParams,
        steps: int = 2,
    ):
        self.tokens = tokenize_texts(block["text"])
        self._growth = params
        self._training = self.tokens.per_value(~block["held_out"].to_numpy())
        positions = np.arange(len(self._training))
        roots = np.full(len(positions), ROOT)
        self.levels = [ContextLevel(positions, roots, roots)]
        self.counts = []
        self._owned = []
        self._deepen(min(1, params.max_depth), np.ones(len(positions), bool))
        if steps > 0:
            self._learn(known.filter(pc.field("step") == 0))
            # A text's first word is preceded only by ``END``, so contexts never extend past it.
            is_frequent = self.counts[-1] >= params.min_count
            self._deepen(params.max_depth, is_frequent & (self.tokens.values != END))
        if steps > 1:
            self._learn(known.filter(pc.field("step") == 1))

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncounted n-gram keys and their counts in the block's training texts."""
        keys, key_indices = self._uncounted()
        training_masks = [
            self._training[level.positions] for level in self.levels[len(self.counts) :]
        ]
        training_indices = key_indices.values[
            np.concatenate([np.empty(0, bool), *training_masks])
        ]
        return keys, np.bincount(training_indices, minlength=len(keys))

    def sums(self) -> pa.Table:
        """Return this block's partial sums over each context's frequent successors."""
        return pa.concat_tables(map(self._sums_at, range(len(self.levels))))

    def common_contexts(self) -> np.ndarray:
        """Return the block's contexts that are frequent enough to be retained, sorted ascending."""
        frequent_contexts = [
            level.contexts[
                self._totals(depth, level.positions) >= self._growth.min_count
            ]
            for depth, level in enumerate(self.levels)
        ]
        return np.sort(pc.unique(np.concatenate(frequent_contexts)))

    def probability(
        self,
        depth: int,
        positions: np.ndarray,
        backoffs: np.ndarray,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return normalized probabilities of tokens whose contexts at ``depth`` are retained."""
        counts = self.counts[depth][positions]
        totals = self._totals(depth, positions)
        rare_probs = RARE_WEIGHT * counts / totals + backoffs * parent_probs
        return np.where(
            counts >= self._growth.min_count, (counts - DISCOUNT) / totals, rare_probs
        )

    def _deepen(self, max_depth: int, extendable: np.ndarray) -> None:
        """Add levels up to ``max_depth``, growing contexts whose oldest token is ``extendable``."""
        for depth in range(len(self.levels), max_depth + 1):
            parent_level = self.levels[-1]
            mask = extendable[parent_level.positions - (depth - 1)]
            positions = parent_level.positions[mask]
            parents = parent_level.contexts[mask]
            contexts = combine_hashes(parents, self.tokens.values[positions - depth])
            self.levels.append(ContextLevel(positions, contexts, parents))

    def _uncounted(self) -> tuple[np.ndarray, Ragged]:
        """Return the distinct keys of the uncounted levels, and each level's indices into them."""
        levels = self.levels[len(self.counts) :]
        ngrams = [
            combine_hashes(self.tokens.values[level.positions], level.contexts)
            for level in levels
        ]
        all_ngrams = np.concatenate([np.empty(0, np.uint64), *ngrams])
        keys, key_indices = distinct(all_ngrams)
        return keys, Ragged.of_lengths(key_indices, list(map(len, ngrams)))

    def _learn(self, responses: pa.Table) -> None:
        """Store corpus counts. One position in the first block containing an n-gram *owns* it."""
        (totals, is_first_block), (_, key_indices) = (
            decode_responses(responses),
            self._uncounted(),
        )
        owned = Ragged(np.zeros(len(key_indices.values), bool), key_indices.offsets)
        owned.values[
            _representative_indices(key_indices.values, len(totals))[is_first_block]
        ] = True
        for row, level in enumerate(self.levels[len(self.counts) :]):
            self.counts.append(np.zeros(len(self._training), np.int64))
            self.counts[-1][level.positions] = totals[key_indices[row]]
            self._owned.append(owned[row])

    def _totals(self, depth: int, positions: np.ndarray) -> np.ndarray:
        """Return context counts: those of the n-grams ending one token earlier, or 0 at the root."""
        return (
            self.counts[depth - 1][positions - 1]
            if depth > 0
            else np.zeros_like(positions)
        )

    def _sums_at(self, depth: int) -> pa.Table:
        """Aggregate frequent owned n-grams by context. At the root, one occurrence is enough."""
        level = self.levels[depth]
        min_count = max(self._growth.min_count, 1) if depth else 1
        mask = self._owned[depth] & (self.counts[depth][level.positions] >= min_count)
        positions, contexts, parents = (column[mask] for column in level)
        counts = self.counts[depth][positions]
        parent_counts = self.counts[max(depth - 1, 0)][positions]
        contexts, group_ids = distinct(contexts)
        representatives = _representative_indices(group_ids, len(contexts))
        sums = {
            "context": contexts.view(np.int64),
            "parent": parents[representatives].view(np.int64),
            "total": self._totals(depth, positions[representatives]),
            "parent_total": self._totals(depth - 1, positions[representatives]),
            "followed": np.bincount(group_ids, counts).astype(np.int64),
            "successors": np.bincount(group_ids),
            "in_parent": np.bincount(group_ids, parent_counts).astype(np.int64),
            "log_ratio": np.bincount(
                group_ids, counts * np.log(counts / parent_counts)
            ).astype(float),
        }
        return pa.table(sums)


def tokenize_texts(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the hashes of each text's lowercased words, followed by ``END``."""
    words = split_words(texts, lower=True).hashes
    return Ragged.of_lengths(
        np.insert(words.values, words.offsets[1:], END), words.lengths() + 1
    )


def fit_suffix_tree(
    blocks: DocumentBlocks, params: GrowthParams = GrowthParams()
) -> tuple[RootStats, DataFrame]:
    """Fit the tree on every ``text`` that is not ``held_out``.

    Returns:
        The root statistics, and the lookup results for each block (``asker``): the counts that
        ``BlockNgrams`` takes, and the block's retained contexts (``keys``) with their backoff
        weights (``values``).
    """
    spark = blocks.spark
    encode_requests = blocks.questions()

    def count_short_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return BlockNgrams(block, None, params, steps=0).tally()

    def count_long_ngrams(
        block: pa.Table, known: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        return BlockNgrams(block, known, params, steps=1).tally()

    def compute_evidence(block: pa.Table, known: pa.Table) -> pa.Table:
        ngrams = BlockNgrams(block, known, params)
        requests = encode_requests(block["block"][0].as_py(), ngrams.common_contexts())
        return pa.concat_tables([requests, ngrams.sums()], promote_options="default")

    with preferring(spark, _SHUFFLE_CLEANUP_CONF), short_lived_folder(
        spark, "tree"
    ) as folder:
        short_counts = materialize(
            blocks.totals(count_short_ngrams), "pairs"
        ).withColumn("step", F.lit(0))
        long_counts = materialize(
            blocks.totals(count_long_ngrams, known=short_counts), "ngrams"
        )
        totals = short_counts.union(long_counts.withColumn("step", F.lit(1)))
        evidence = write_table(
            blocks.apply(compute_evidence, _EVIDENCE_SCHEMA, totals),
            f"{folder}/evidence",
        )
        contexts = write_table(_aggregate_evidence(evidence), f"{folder}/contexts")

        is_root = F.col("context") == int(ROOT)
        root = RootStats(
            *(
                contexts.filter(is_root).select("followed", "successors").first()
                or (0, 0)
            )
        )
        states = write_table(
            _prune_contexts(contexts.filter(~is_root), root, params), f"{folder}/states"
        )
        requests = evidence.select("asker", "asked", "keys").filter(
            F.col("asker").isNotNull()
        )
        matched_states = materialize(
            blocks.look_up(requests, states.toDF("key", "value")), "states"
        )
    return root, totals.unionByName(matched_states, allowMissingColumns=True)


def _representative_indices(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the index of one occurrence of each group ID."""
    indices = np.empty(n_groups, np.intp)
    indices[group_ids] = np.arange(len(group_ids))
    return indices


def _aggregate_evidence(evidence: DataFrame) -> DataFrame:
    """Merge the partial sums per context: the number of frequent ``successors``, and their counts
    after the context (``followed``) and after its parent (``in_parent``)."""
    by_context = evidence.filter(F.col("asker").isNull()).groupBy("context")
    return by_context.agg(
        *(F.max(name).alias(name) for name in ("parent", "total", "parent_total")),
        *(
            F.sum(name).alias(name)
            for name in ("followed", "successors", "in_parent", "log_ratio")
        ),
    )


def _prune_contexts(
    contexts: DataFrame, root: RootStats, params: GrowthParams
) -> DataFrame:
    """Return contexts that pass the divergence test and their suffixes, with backoff weights."""
    total, followed, successors, in_parent = map(
        F.col, ("total", "followed", "successors", "in_parent")
    )
    parent_is_root = F.col("parent") == int(ROOT)
    parent_total = F.when(parent_is_root, root.n_tokens).otherwise(
        F.col("parent_total")
    )
    rare_mass = F.greatest(1 - followed / total, F.lit(1e-12))
    parent_rare_mass = F.greatest(1 - in_parent / parent_total, F.lit(1e-12))
    divergence = (F.col("log_ratio") + followed * F.log(parent_total / total)) / total
    divergence = divergence + rare_mass * F.log(rare_mass / parent_rare_mass)
    bic_penalty = successors / 2 * F.log(total)
    is_significant = (divergence >= params.min_divergence) & (
        divergence * total > bic_penalty
    )

    backoff_mass = (1 - RARE_WEIGHT) * rare_mass + DISCOUNT * successors / total
    parent_mass = (in_parent - DISCOUNT * successors) / parent_total
    parent_mass = F.when(
        parent_is_root, root.probability(in_parent, successors)
    ).otherwise(parent_mass)

    retained = contexts.filter(is_significant)
    for _ in range(params.max_depth - 1):
        parents = retained.select(
            F.col("parent").alias("context"), F.lit(True).alias("is_suffix")
        )
        joined = contexts.join(parents.distinct(), "context", "left")
        retained = joined.filter(is_significant | F.col("is_suffix"))
    return retained.select(
        "context", (backoff_mass / (1 - parent_mass)).alias("backoff")
    )
