"""Traverse deep trees using one bit-packed integer per node and one byte per feature.

A forest's prediction depends only on each value's rank among its feature's thresholds. Ranks and
packed nodes fit in the CPU cache where doubles do not. Results match those of `Trees` exactly.
"""

from typing import NamedTuple

import numpy as np

from coppice.operators.trees import Trees

# No rank exceeds this split rank, so a node that uses it routes every row to its first child.
NO_SPLIT = 255

_RANK_BITS, _NODE_BITS = 8, 28
_STEPS_BETWEEN_CHECKS = 4


class PackedTrees(NamedTuple):
    """A forest stored as thresholds per split feature and packed nodes in breadth-first order."""

    thresholds: dict[int, np.ndarray]
    nodes: np.ndarray
    shares: np.ndarray
    n_trees: int

    @classmethod
    def of(cls, trees: Trees) -> "PackedTrees | None":
        """Pack a forest, or return None if its ranks or nodes do not fit the packed format."""
        is_internal = trees.children[:, 0] != np.arange(len(trees.tree))
        levels = [trees.roots]
        while len(level := levels[-1]):
            levels.append(trees.children[level[is_internal[level]]].ravel())
        if len(bfs_order := np.concatenate(levels)) >= 2**_NODE_BITS:
            return None
        internal_idx = np.flatnonzero(is_internal[bfs_order])
        features = trees.feature[bfs_order[internal_idx]]
        values = trees.threshold[bfs_order[internal_idx]]
        thresholds = {}
        split_ranks = np.full(len(bfs_order), NO_SPLIT, np.uint8)
        for feature in np.flatnonzero(np.bincount(features)).tolist():
            split_idx = np.flatnonzero(features == feature)
            thresholds[feature] = unique_values = np.unique(values[split_idx])
            if len(unique_values) > NO_SPLIT or np.isnan(unique_values[-1]):
                return None
            split_ranks[internal_idx[split_idx]] = np.searchsorted(
                unique_values, values[split_idx]
            )
        first_child = np.arange(len(bfs_order))
        first_child[internal_idx] = np.arange(len(trees.roots), len(bfs_order), 2)
        nodes = pack_nodes(trees.feature[bfs_order], split_ranks, first_child)
        return cls(thresholds, nodes, trees.shares[bfs_order], len(trees.roots))

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's class probabilities, averaged over the leaves it reaches."""
        ranks = np.zeros((max(vectors.shape[1], 1), len(vectors)), np.uint8)
        for feature, values in self.thresholds.items():
            ranks[feature] = np.searchsorted(values, vectors[:, feature])
        ranks = ranks.T.copy()
        total = np.zeros((len(vectors), self.shares.shape[1]))
        for tree in range(self.n_trees):
            total += self.shares.take(self._leaves(tree, ranks), axis=0)
        return total / self.n_trees

    def _leaves(self, tree: int, ranks: np.ndarray) -> np.ndarray:
        active_rows = np.arange(len(ranks))
        leaf_ids = np.empty(len(ranks), np.intp)
        row_offsets = active_rows * ranks.shape[1]
        node_ids = np.full(len(ranks), tree)
        while len(active_rows):
            for _ in range(_STEPS_BETWEEN_CHECKS):
                prev_node_ids = node_ids
                node_ids = step_down(self.nodes, node_ids, ranks, row_offsets)
            has_moved = node_ids != prev_node_ids
            # Filtering out finished rows costs a step or two, so wait until many have finished.
            if 3 * np.count_nonzero(has_moved) < 2 * len(active_rows):
                leaf_ids[active_rows], remaining = node_ids, np.flatnonzero(has_moved)
                active_rows = active_rows.take(remaining)
                row_offsets = row_offsets.take(remaining)
                node_ids = node_ids.take(remaining)
        return leaf_ids


def pack_nodes(
    offset: np.ndarray, split_rank: np.ndarray, first_child: np.ndarray
) -> np.ndarray:
    """Pack nodes that route ranks up to `split_rank` to `first_child`, others to `first_child + 1`."""
    return (offset.astype(np.int64) << _NODE_BITS | first_child) << _RANK_BITS | (
        NO_SPLIT - split_rank
    )


def step_down(
    nodes: np.ndarray, node_ids: np.ndarray, ranks: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Return each row's next node id, indexing flat `ranks` by row offset plus the node's offset."""
    packed = nodes.take(node_ids, mode="wrap")
    rank_idx = packed >> (_NODE_BITS + _RANK_BITS)
    rank_idx += row_offsets
    # A rank above the split rank carries into the child index bits, selecting the second child.
    packed += ranks.take(rank_idx, mode="wrap")
    packed >>= _RANK_BITS
    packed &= 2**_NODE_BITS - 1
    return packed
