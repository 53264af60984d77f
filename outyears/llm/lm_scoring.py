"""Text scoring with a probabilistic suffix tree trained on a subset of the same corpus.

Each token is scored using the longest suffix of its context that the tree retains. The tree and its
per-state next-token counts, including the root's full vocabulary, grow with the corpus. They stay
distributed, and each block of documents looks up only the entries it needs.

Tokens are the words of a text, with A-Z lower-cased, followed by an end token. Null or empty text
has only the end token. Each input row produces one output row, including null ids, and duplicate
rows each count in training. A null ``held_out`` is treated as true. With no training rows, every
score is 0. Other columns are ignored, and empty input produces an empty result. The input is read
several times, so both it and ``held_out`` must be deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outyears.llm.corpus_counts import DocumentBlocks
from outyears.llm.ragged import Ragged, find
from outyears.llm.suffix_tree import GrowthParams, BlockNgrams, fit_suffix_tree
from outyears.llm.tasks import doc_id, sanitized_text

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_texts(
    docs: DataFrame, held_out: Column, growth_params: GrowthParams = GrowthParams()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (how many of those were seen in
        training), ``train_tokens`` (the training token count), and the text's log10 probability
        under the root alone (``base_score``) and under the full tree (``score``).
    """
    input_df = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(True)).alias("held_out"), sanitized_text()
    )
    blocks = DocumentBlocks(input_df)
    root, tree = fit_suffix_tree(blocks, growth_params)

    def score_block(block: pa.Table, lookup_table: pa.Table) -> pa.Table:
        ngrams = BlockNgrams(block, lookup_table, growth_params)
        retained_contexts = Ragged.from_arrow(lookup_table["keys"], np.uint64).values
        backoff_weights = Ragged.from_arrow(lookup_table["values"], np.float64).values
        tokens, counts = ngrams.tokens, ngrams.counts

        root_probs = root.probability(counts[0])
        tree_probs = root_probs.copy()
        for depth, level in enumerate(ngrams.levels[1:], 1):
            node_idx = find(level.contexts, retained_contexts)
            positions = level.positions[node_idx >= 0]
            weights = backoff_weights[node_idx[node_idx >= 0]]
            tree_probs[positions] = ngrams.probability(
                depth, positions, weights, tree_probs[positions]
            )
        scores = {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": tokens.lengths(),
            "n_known": tokens.count(counts[0] > 0),
            "train_tokens": np.full(len(tokens), root.n_tokens),
            "base_score": np.add.reduceat(np.log10(root_probs), tokens.offsets[:-1]),
            "score": np.add.reduceat(np.log10(tree_probs), tokens.offsets[:-1]),
        }
        return pa.table(scores)

    return blocks.apply(score_block, _SCORES_SCHEMA, tree)
