"""Bitmask scoring for moderately sized forests, several times faster than tree traversal.

Each leaf covers one interval per feature. With one bit per leaf, every feature value maps to a mask
of the leaves whose interval contains it, and ANDing a row's masks leaves one bit set per tree.
Based on Lucchese et al., "QuickScorer" (2015). Results are identical to tree traversal.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np

from coppice.operators.trees import Trees

# Mask size scales with thresholds times leaves; above this limit, fall back to tree traversal.
MAX_MASK_BYTES = 32 * 1024 * 1024
# Traversal is also faster once a row would have to combine more than this many words per tree.
MAX_WORDS_PER_TREE = 128
# A task memoizes a forest's predictions if those for all bin combinations fit within this limit.
MAX_MEMO_BYTES = 32 * 1024 * 1024

_WORD_SIZES = (8, 16, 32, 64)
_WORDS_IN_CACHE = 32_768
_MAX_COMBINED = 62


class LeafMasks(NamedTuple):
    """The thresholds of each split feature, with a leaf bitmask for each bin they define.

    Each tree has its own words of `word` bits, no wider than the largest tree needs. `shares` holds
    one row of class probabilities per bit, plus a zero row after each word for when no bit is set.
    """

    thresholds: dict[int, np.ndarray]
    masks: dict[int, np.ndarray]
    shares: np.ndarray
    n_trees: int
    word: int

    @classmethod
    def of(cls, trees: Trees) -> "LeafMasks | None":
        """Build the masks for a forest, or return None if tree traversal is more efficient."""
        is_leaf = trees.children[:, 0] == np.arange(len(trees.tree))
        n_leaves = np.bincount(trees.tree[is_leaf])
        word_size = next(
            (size for size in _WORD_SIZES if size >= n_leaves.max()), _WORD_SIZES[-1]
        )
        n_bits = -(-n_leaves // word_size) * word_size
        features = np.flatnonzero(np.bincount(trees.feature[~is_leaf])).tolist()
        if not 0 < len(features) * n_bits.mean() / word_size <= MAX_WORDS_PER_TREE:
            return None
        thresholds = {
            feature: np.unique(trees.threshold[~is_leaf & (trees.feature == feature)])
            for feature in features
        }
        n_bins = sum(len(edges) + 1 for edges in thresholds.values())
        if n_bins * n_bits.sum() // 8 > MAX_MASK_BYTES:
            return None

        leaves = np.flatnonzero(is_leaf)[np.argsort(trees.tree[is_leaf], kind="stable")]
        padding = n_bits - n_leaves
        leaf_bits = np.arange(len(leaves)) + (padding.cumsum() - padding).repeat(
            n_leaves
        )
        masks = {}
        for feature, edges in thresholds.items():
            first, last = np.ones(n_bits.sum(), np.int32), np.zeros(
                n_bits.sum(), np.int32
            )
            first[leaf_bits], last[leaf_bits] = (
                bounds[leaves] for bounds in _node_bin_ranges(trees, feature, edges)
            )
            bin_masks = [
                (first <= bin_id) & (bin_id <= last) for bin_id in range(len(edges) + 1)
            ]
            masks[feature] = np.packbits(bin_masks, axis=1, bitorder="little").view(
                f"<u{word_size // 8}"
            )
        leaf_probs = np.zeros(
            (n_bits.sum() // word_size * (word_size + 1), trees.shares.shape[1])
        )
        leaf_probs[leaf_bits + leaf_bits // word_size] = trees.shares[leaves]
        return cls(thresholds, masks, leaf_probs, len(trees.roots), word_size)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's class probabilities, averaged over the leaves it reaches."""
        return self._mean_shares(self._gaps_of(vectors))

    def remembering(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a memoized `probabilities` that scores each bin combination once across batches.

        Vectors in the same bin for every feature reach the same leaves. If there are too many
        combinations to cache, the uncached method is returned.
        """
        shape = [len(edges) + 1 for edges in self.thresholds.values()]
        n_cells = math.prod(shape)
        if n_cells * self.shares[0].nbytes > MAX_MEMO_BYTES:
            return self.probabilities
        cache = np.empty((n_cells, self.shares.shape[1]))
        is_cached = np.zeros(n_cells, bool)

        def predict_cached(vectors: np.ndarray) -> np.ndarray:
            cells = np.ravel_multi_index(self._gaps_of(vectors), shape)
            misses = np.unique(cells[~is_cached[cells]])
            cache[misses], is_cached[misses] = (
                self._mean_shares(np.unravel_index(misses, shape)),
                True,
            )
            return cache.take(cells, axis=0)

        return predict_cached

    def _gaps_of(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(
            np.searchsorted(edges, vectors[:, feature])
            for feature, edges in self.thresholds.items()
        )

    def _mean_shares(self, bins: tuple[np.ndarray, ...]) -> np.ndarray:
        word_offsets = np.arange(0, len(self.shares), self.word + 1)
        n_rows = len(bins[0])
        n_classes = self.shares.shape[1]
        # NumPy gathers rows of four doubles much faster than rows of three.
        leaf_probs = (
            np.pad(self.shares, ((0, 0), (0, 1))) if n_classes == 3 else self.shares
        )
        prob_sums = np.empty((n_rows, leaf_probs.shape[1]))
        batch_size = max(1, _WORDS_IN_CACHE // len(word_offsets))
        lookups = self._lookups(bins)
        batch_offsets = np.tile(word_offsets, batch_size)
        for start in range(0, n_rows, batch_size):
            rows = slice(start, start + batch_size)
            batch_masks = (
                masks.take(indices[rows], axis=0) for indices, masks in lookups
            )
            words = next(batch_masks)
            for mask in batch_masks:
                words &= mask
            if len(word_offsets) > self.n_trees:
                # Only one word per tree still has a bit set.
                nonzero = np.flatnonzero(words != 0).reshape(-1, self.n_trees).T.copy()
                leaves = np.bitwise_count(words.take(nonzero) - 1) + batch_offsets.take(
                    nonzero
                )
            else:
                leaves = np.bitwise_count(words - 1).T.copy() + word_offsets[:, None]
            prob_sums[rows] = leaf_probs.take(leaves, axis=0).sum(axis=0)
        return prob_sums[:, :n_classes] / self.n_trees

    def _lookups(
        self, bins: tuple[np.ndarray, ...]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (per-row indices, mask lookup table) pairs.

        Single-threshold features, such as one-hot categories, share one table of the observed
        combinations.
        """
        lookups = sorted(
            zip(bins, self.masks.values()), key=lambda lookup: len(lookup[1])
        )
        n_combined = min(sum(len(masks) == 2 for _, masks in lookups), _MAX_COMBINED)
        if n_combined < 2:
            return lookups
        binary_lookups = lookups[:n_combined]
        patterns = sum(
            indices << bit for bit, (indices, _) in enumerate(binary_lookups)
        )
        _, first_rows, pattern_ids = np.unique(
            patterns, return_index=True, return_inverse=True
        )
        if len(first_rows) * binary_lookups[0][1][0].nbytes > MAX_MASK_BYTES:
            return lookups
        combined_masks = reduce(
            np.bitwise_and,
            (masks[indices[first_rows]] for indices, masks in binary_lookups),
        )
        return [(pattern_ids, combined_masks), *lookups[n_combined:]]


def _node_bin_ranges(
    trees: Trees, feature: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last bin of `feature` that can reach each node."""
    first = np.zeros(len(trees.tree), np.int32)
    last = np.full(len(trees.tree), len(thresholds))
    level = trees.roots
    while (level := level[trees.children[level, 0] != level]).size:
        children = trees.children[level]
        first[children], last[children] = first[level, None], last[level, None]
        split_nodes = level[trees.feature[level] == feature]
        left, right = trees.children[split_nodes].T
        split_bin = np.searchsorted(thresholds, trees.threshold[split_nodes])
        last[left], first[right] = np.minimum(last[left], split_bin), np.maximum(
            first[right], split_bin + 1
        )
        level = children.ravel()
    return first, last
