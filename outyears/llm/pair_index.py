"""Apply BPE merges to all words in a partition at once, using an index of pair occurrences."""

import heapq
from collections.abc import Sequence

import numpy as np

from outyears.llm.ragged import Ragged

# Separates words and replaces any symbol that has been merged into its left neighbour.
_SENTINEL = -1


class MergeTable:
    """BPE merge rules as (left, right, result) token ids, ordered by rank.

    Each merged token must be produced by exactly one merge, before any merge uses it, as is the
    case for rules from BPE training. A merge can then only create pairs of a later rank, so each
    rank can be applied to all of its occurrences at once.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.by_rank = np.array(merges, np.int64).reshape(-1, 3)
        rank_by_token = {result: rank for rank, (_, _, result) in enumerate(merges)}
        forward_refs = (
            rank_by_token.get(token, -1) >= r
            for r, ids in enumerate(merges)
            for token in ids[:2]
        )
        if len(rank_by_token) < len(merges) or any(forward_refs):
            raise ValueError(
                "each token must be made by one merge, before any merge uses it"
            )
        keys = _encode_pair_keys(self.by_rank[:, 0], self.by_rank[:, 1])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, -1)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair key, or -1 if the pair has no merge rule."""
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


class PairIndex:
    """Words stored as linked lists of symbols, with the start positions of each mergeable pair."""

    def __init__(self, words: Ragged, merges: MergeTable):
        self._merges = merges
        self._symbols = np.insert(
            words.values.astype(np.int32), words.offsets, _SENTINEL
        )
        self._word_bounds = words.offsets + np.arange(len(words) + 1)
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(positions), 2**18):
            self._record(positions[:-1][start : start + 2**18])

    def merge_all(self) -> Ragged:
        """Apply all pending merges in ascending rank order and return each word's tokens."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        token_positions = np.flatnonzero(self._symbols != _SENTINEL)
        return Ragged(
            self._symbols[token_positions],
            token_positions.searchsorted(self._word_bounds),
        )

    def _merge(self, rank: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        left, right, result = self._merges.by_rank[rank].tolist()
        positions = np.concatenate(self._occurrences.pop(rank), dtype=np.intp)
        # Drop stale entries: they stay in the index when an earlier merge consumes either symbol.
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = result, _SENTINEL
        next_pos[positions] = successors = next_pos[right_positions]
        prev_pos[successors] = positions
        predecessors = prev_pos[positions]
        self._record(
            np.concatenate([predecessors[symbols[predecessors] != result], positions])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        continues_run = self._before[positions] == np.roll(positions, 1)
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _record(self, positions: np.ndarray) -> None:
        """Add the mergeable pairs starting at ``positions`` to the occurrence index."""
        if not len(positions):
            return
        keys = _encode_pair_keys(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = keys.argsort()
        keys = keys[order]
        positions = positions[order].astype(np.int32)
        bounds = np.concatenate(
            [[0], (keys[1:] != keys[:-1]).nonzero()[0] + 1, [len(keys)]]
        )
        ranks = self._merges.ranks(keys[bounds[:-1]])
        mergeable = (ranks >= 0).nonzero()[0]
        rank_spans = (
            ranks[mergeable].tolist(),
            bounds[mergeable].tolist(),
            bounds[mergeable + 1].tolist(),
        )
        for rank, start, end in zip(*rank_spans):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._occurrences[rank].append(positions[start:end])


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
