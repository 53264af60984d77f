"""Set similarity self-join within a single tile.

Implements PPJoin+ (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008),
with each filter vectorised over all candidates of a probe set.
"""

from fractions import Fraction

import numpy as np

from outyears.llm.ragged import Ragged

_SUFFIX_PARTS = 16


class Tile:
    """Sets in ascending order of size, each stored as its shared tokens, rarest first.

    ``sizes`` also counts tokens that are unique to a set. These are not stored but would sort
    first, so a position in a set is measured by the number of tokens *remaining* from that point.
    """

    def __init__(self, tokens: Ragged, sizes: np.ndarray, threshold: Fraction):
        unique_tokens, ranks = np.unique(tokens.values, return_inverse=True)
        self._sets = Ragged(ranks, tokens.offsets)
        self._sizes = sizes
        self._universe = len(unique_tokens)
        self._part = threshold.numerator
        self._whole = threshold.denominator
        self._owners = tokens.rows()
        self._sorted_keys = self._owners * self._universe + ranks
        self._left = tokens.per_value(tokens.offsets[1:]) - np.arange(len(ranks))

        # A set is only probed by sets at least as large, so indexing a shorter prefix is enough.
        postings = np.flatnonzero(
            self._left >= tokens.per_value(self._overlap_for(2 * sizes))
        )
        postings = postings[ranks[postings].argsort()]
        self._index = Ragged.of_lengths(
            postings, np.bincount(ranks[postings], None, len(unique_tokens))
        )

    def spanning_links(self, pair_mask: np.ndarray) -> np.ndarray:
        """Label each set with the lowest index in its connected component of similar pairs.

        Only pairs selected by the matrix ``pair_mask`` are considered, each at most once. Pairs
        that are already connected need no verification, so one candidate per component is tried
        first.
        """
        components = np.arange(len(self._sets))
        for probe in range(1, len(components)):
            candidates = self.candidates(probe, pair_mask[probe])
            _, first_indices = np.unique(components[candidates], return_index=True)
            for batch in (
                candidates[first_indices],
                np.delete(candidates, first_indices),
            ):
                batch = batch[components[batch] != components[probe]]
                if len(batch):
                    linked_components = components[
                        [probe, *batch[self.verify(probe, batch)]]
                    ]
                    components[np.isin(components, linked_components)] = (
                        linked_components.min()
                    )
        return components

    def all_links(self, pair_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (higher, lower) set indices of all similar pairs selected by ``pair_mask``."""
        is_similar = np.zeros_like(pair_mask)
        for probe in range(1, len(self._sets)):
            candidates = self.candidates(probe, pair_mask[probe])
            is_similar[probe, candidates] = self.verify(probe, candidates)
        return np.nonzero(is_similar)

    def candidates(self, probe: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the earlier sets that pass the prefix, length, positional and suffix filters."""
        probe_tokens = self._sets[probe]
        probe_size = self._sizes[probe]
        min_size = -(-probe_size * self._part // self._whole)
        hits = self._index.take(probe_tokens[: len(probe_tokens) - min_size + 1])
        first_hits = np.full(len(self._sets), len(hits.values))
        np.minimum.at(
            first_hits, self._owners[hits.values], np.arange(len(hits.values))
        )

        length_mask = self._sizes >= min_size
        candidates = np.flatnonzero(
            ((first_hits < len(hits.values)) & length_mask & candidate_mask)[:probe]
        )
        probe_starts = (
            hits.offsets.searchsorted(first_hits[candidates], side="right") - 1
        )
        candidate_starts = hits.values[first_hits[candidates]]
        min_overlap = self._overlap_for(probe_size + self._sizes[candidates])

        pos_mask = (
            np.minimum(len(probe_tokens) - probe_starts, self._left[candidate_starts])
            >= min_overlap
        )
        max_overlap = self._suffix_bound(
            probe_tokens,
            candidates[pos_mask],
            probe_starts[pos_mask],
            candidate_starts[pos_mask],
        )
        return candidates[pos_mask][max_overlap >= min_overlap[pos_mask]]

    def verify(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return whether each candidate's exact overlap with the probe meets the threshold."""
        in_probe = np.zeros(self._universe, bool)
        in_probe[self._sets[probe]] = True
        candidate_sets = self._sets.take(candidates)
        min_overlap = self._overlap_for(self._sizes[probe] + self._sizes[candidates])
        return candidate_sets.count(in_probe[candidate_sets.values]) >= min_overlap

    def _suffix_bound(
        self, probe_tokens, candidates, probe_starts, candidate_starts
    ) -> np.ndarray:
        """Bound the overlap: split both suffixes at the same pivots and sum the shorter lengths."""
        probe_splits = np.arange(_SUFFIX_PARTS + 1) * len(probe_tokens) // _SUFFIX_PARTS
        pivots = np.append(probe_tokens[probe_splits[:-1]], self._universe)
        candidate_splits = self._sorted_keys.searchsorted(
            candidates[:, None] * self._universe + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, probe_starts[:, None]))
        candidate_part_sizes = np.diff(
            np.maximum(candidate_splits, candidate_starts[:, None])
        )
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _overlap_for(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap two sets need to meet the Jaccard similarity threshold."""
        return -(-summed_sizes * self._part // (self._part + self._whole))
