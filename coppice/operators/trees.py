"""Decision trees as flat arrays, with vectorized traversal over Arrow batches.

Forests stored as table rows cannot be loaded into Spark ML, and translating their tens of
thousands of nodes into `CASE` expressions exceeds the limits of code generation.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from coppice.sources import schemas

MAX_NODES_SETTING = "spark.coppice.maxForestNodes"
# About 300 MB with two classes.
DEFAULT_MAX_NODES = 8_000_000

TREE_ROWS_SCHEMA = f"tree int, nodes {schemas.TREE}"

_STEPS_BETWEEN_CHECKS = 3


class Trees(NamedTuple):
    """A forest whose nodes are indexed globally across all trees.

    From node `i`, a vector goes to `children[i, 0]` if its value at `feature[i]` is at most
    `threshold[i]`, otherwise to `children[i, 1]`. A leaf is its own child and stores its class
    probabilities in `shares`.
    """

    roots: np.ndarray
    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_arrow(cls, trees: pa.ListArray) -> "Trees":
        """Deserialize a forest from Arrow: one zero-indexed list of nodes per tree, root first."""
        sizes = trees.value_lengths().to_numpy()
        roots = np.cumsum(sizes, dtype=np.int32) - sizes
        tree_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        nodes = trees.flatten()
        feature, threshold, left, right = (
            nodes.field(name).fill_null(0).to_numpy()
            for name in ("feature", "threshold", "low", "high")
        )
        leaves = np.flatnonzero(nodes.field("feature").is_null())
        children = np.column_stack([left, right]) + roots[tree_ids, None]
        children[leaves] = leaves[:, None]
        leaf_probabilities = as_matrix(nodes.field("shares").take(leaves))
        probabilities = np.zeros((len(nodes), leaf_probabilities.shape[1]))
        probabilities[leaves] = leaf_probabilities
        return cls(roots, tree_ids, feature, threshold, children, probabilities)

    def to_arrow(self) -> pa.ListArray:
        """Serialize the forest to the format read by `from_arrow`."""
        order = np.argsort(self.tree, kind="stable")
        offsets = np.searchsorted(self.tree[order], np.arange(len(self.roots) + 1))
        local_ids = (np.argsort(order) - offsets[self.tree]).astype(np.int32)
        left, right = self.children[order].T
        is_leaf = left == order
        fields = {
            "feature": pa.array(self.feature[order].astype(np.int32), mask=is_leaf),
            "threshold": pa.array(self.threshold[order], mask=is_leaf),
            "low": pa.array(local_ids[left], mask=is_leaf),
            "high": pa.array(local_ids[right], mask=is_leaf),
            "shares": as_lists(self.shares).take(pa.array(order, mask=~is_leaf)),
        }
        nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), nodes)

    def leaves(
        self, tree_id: int, vectors: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Traverse one tree and return the leaf index for each of `vectors[row_indices]`."""
        values = vectors.ravel()
        children = self.children.ravel()
        leaf_ids = np.empty(len(row_indices), np.intp)
        active_rows = np.arange(len(row_indices))
        offsets = row_indices * vectors.shape[1]
        nodes = np.full(len(row_indices), self.roots[tree_id], np.intp)
        while active_rows.size:
            for _ in range(_STEPS_BETWEEN_CHECKS):
                feature_values = values.take(offsets + self.feature.take(nodes))
                goes_right = ~(feature_values <= self.threshold.take(nodes))
                nodes = children.take(2 * nodes + goes_right).astype(np.intp)
            leaf_ids[active_rows] = nodes
            non_leaf = np.flatnonzero(children.take(2 * nodes) != nodes)
            active_rows = active_rows[non_leaf]
            offsets = offsets[non_leaf]
            nodes = nodes[non_leaf]
        return leaf_ids

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each vector, averaged over all trees."""
        row_indices = np.arange(len(vectors))
        total = np.zeros((len(vectors), self.shares.shape[1]))
        for tree_id in range(len(self.roots)):
            total += self.shares.take(
                self.leaves(tree_id, vectors, row_indices), axis=0
            )
        return total / len(self.roots)


def get_max_nodes(spark: SparkSession) -> int:
    """Return the session's limit on the number of nodes loaded or broadcast at once."""
    return int(spark.conf.get(MAX_NODES_SETTING, str(DEFAULT_MAX_NODES)))


def get_node_limit_error(trees_df: DataFrame) -> str | None:
    """Return an error message if a `TREE_ROWS_SCHEMA` forest is too large to collect, else None."""
    n_nodes = trees_df.agg(F.sum(size("nodes"))).first()[0]
    if n_nodes > (limit := get_max_nodes(trees_df.sparkSession)):
        return f"has {n_nodes:,} nodes, and {MAX_NODES_SETTING} is {limit:,}"
    return None


def collect_trees(trees_df: DataFrame) -> Trees:
    """Collect a `TREE_ROWS_SCHEMA` forest to the driver. The caller must check its size first."""
    return Trees.from_arrow(
        trees_df.toArrow().sort_by("tree")["nodes"].combine_chunks()
    )


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix, replacing nulls with NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
