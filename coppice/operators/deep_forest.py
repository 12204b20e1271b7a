"""Random forests with per-tree class weights and unlimited depth, which Spark ML does not support.

Tree size grows with the row count, so training uses a bounded sample and is parallelized across
trees. Rows are binned once into one byte per feature and replicated by a shuffle to every task,
which fits its assigned trees to full depth. Bootstrap samples and feature subsets are derived
from the row keys and the seed, so the forest is deterministic regardless of partitioning.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from coppice.errors import InputError
from coppice.operators.trees import (
    TREE_ROWS_SCHEMA,
    Trees,
    as_matrix,
    collect_trees,
    get_node_limit_error,
)
from coppice.operators.weights import POISSON_CDF
from coppice.sources.folders import checkpoint
from coppice.sources.frames import cluster_cores
from coppice.tasks import ForestParams

N_BINS = 32


def grow_forest(
    train_df: DataFrame,
    n_classes: int,
    params: ForestParams,
    class_weights: Sequence[float] | None,
    seed: int,
) -> Trees:
    """Fit a random forest on a bounded DataFrame with `key` (unique), `label` and `vector`.

    Without `class_weights`, each tree balances the classes of its own bootstrap sample. Trees are
    never truncated: exceeding the session's node limit raises `InputError`.
    """
    edges = _bin_edges(train_df)
    n_partitions = min(params.n_estimators, cluster_cores(train_df))

    @arrow_udf("binary")
    def bin_features(vectors: pa.Array) -> pa.Array:
        bins = np.column_stack(list(map(np.searchsorted, edges, as_matrix(vectors).T)))
        return pa.array(map(bytes, bins.astype(np.uint8)), pa.binary())

    def fit_trees(rows: pa.Table) -> pa.Table:
        hashes = rows["hash"].to_numpy()
        labels = rows["label"].to_numpy()
        bins = np.frombuffer(b"".join(rows["bins"].to_numpy()), np.uint8).reshape(
            len(rows), -1
        )
        tree_ids = range(rows["share"][0].as_py(), params.n_estimators, n_partitions)
        fitted_trees = []
        for tree in tree_ids:
            draws = bootstrap_counts(hashes, tree)
            class_counts = np.bincount(labels, draws, n_classes)[:, None]
            weights = (
                1 / np.maximum(class_counts, 1)
                if class_weights is None
                else np.c_[class_weights]
            )
            sample = _BootstrapSample(
                bins, labels, draws, weights, np.random.default_rng([seed, tree])
            )
            fitted_trees.append(
                _fit_tree(sample, class_counts, edges, params).to_arrow()
            )
        return pa.table(
            {
                "tree": pa.array(tree_ids, pa.int32()),
                "nodes": pa.concat_arrays(fitted_trees),
            }
        )

    binned_df = train_df.select(
        row_hash(seed), "label", bin_features("vector").alias("bins")
    )
    replicated_df = binned_df.withColumn(
        "share", explode(sequence(lit(0), lit(n_partitions - 1)))
    )
    forest_df = (
        replicated_df.repartitionById(n_partitions, "share")
        .groupBy("share")
        .applyInArrow(fit_trees, TREE_ROWS_SCHEMA)
    )
    forest_df = checkpoint(forest_df)
    if limit_error := get_node_limit_error(forest_df):
        raise InputError(
            f"{params.run_name} {limit_error}; allow more, or fit it on fewer rows"
        )
    return collect_trees(forest_df)


def row_hash(seed: int) -> Column:
    """Return the seeded hash of a row's `key`, which determines its bootstrap count in each tree."""
    return xxhash64(lit(seed), "key").alias("hash")


def bootstrap_counts(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's Poisson bootstrap count for a tree, mixing the hashes with SplitMix64."""
    mixed = hashes.astype(np.uint64) + np.uint64(
        (tree + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON_CDF, (mixed >> 11) * 2.0**-53, "right")


def _bin_edges(train_df: DataFrame) -> np.ndarray:
    """Return each feature's distinct exact quantiles from the minimum up, padded with infinity."""
    values_df = train_df.select(posexplode("vector").alias("feature", "value"))
    feature_window = Window.partitionBy("feature")
    cdf = F.sum("count").over(feature_window.orderBy("value")) / F.sum("count").over(
        feature_window
    )
    binned_df = (
        values_df.groupBy("feature", "value")
        .count()
        .withColumn("step", ceil(cdf * N_BINS))
    )
    quantiles_df = binned_df.groupBy("feature", "step").agg(
        F.min("value").alias("value")
    )
    edge_rows = (
        quantiles_df.groupBy("feature").agg(sort_array(collect_list("value"))).collect()
    )
    return np.array(
        [
            edges + [math.inf] * (N_BINS + 1 - len(edges))
            for _, edges in sorted(edge_rows)
        ]
    )


class _BootstrapSample(NamedTuple):
    """Training data for one tree. Per-class arrays such as `weights` have the class on axis 0."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    weights: np.ndarray
    random: np.random.Generator


def _fit_tree(
    sample: _BootstrapSample,
    class_counts: np.ndarray,
    edges: np.ndarray,
    params: ForestParams,
) -> Trees:
    """Fit a tree breadth-first; `class_counts` has one column per node in the current level."""
    rows = np.flatnonzero(sample.draws)
    n_features = len(edges)
    nodes = np.zeros(len(rows), np.intp)
    levels = []
    n_nodes = 0
    while level_size := class_counts.shape[1]:
        needs_split = (np.count_nonzero(class_counts, 0) > 1) & (
            class_counts.sum(0) >= params.min_samples_split
        )
        needs_split &= len(levels) != params.max_depth
        feature = np.zeros(level_size, np.intp)
        split_bin = np.zeros(level_size, np.intp)
        left_counts = class_counts.copy()
        # Each node tries random batches of sqrt(n_features) features until one is non-constant.
        feature_order = sample.random.random((level_size, n_features)).argsort(1)
        for start in range(0, n_features, math.isqrt(n_features)):
            if not needs_split.any():
                break
            row_mask = needs_split[nodes]
            candidate_features = feature_order[
                needs_split, start : start + math.isqrt(n_features)
            ]
            node_indices = (np.cumsum(needs_split) - 1)[nodes[row_mask]]
            best_splits = _find_best_splits(
                sample,
                rows[row_mask],
                node_indices,
                candidate_features,
                class_counts[:, needs_split],
            )
            (
                feature[needs_split],
                split_bin[needs_split],
                left_counts[:, needs_split],
            ) = best_splits
            needs_split &= (left_counts == class_counts).all(0)

        is_split = (left_counts != class_counts).any(0)
        left_child = 2 * (np.cumsum(is_split) - 1)
        children = (
            np.where(
                is_split, level_size + left_child + [[0], [1]], np.arange(level_size)
            )
            + n_nodes
        )
        levels.append(
            (
                feature,
                edges[feature, split_bin],
                children.T,
                (class_counts * sample.weights).T,
            )
        )
        rows = rows[is_split[nodes]]
        nodes = nodes[is_split[nodes]]
        nodes = left_child[nodes] + (
            sample.bins.take(rows * n_features + feature[nodes]) > split_bin[nodes]
        )
        class_counts = np.stack([left_counts, class_counts - left_counts], 2)[
            :, is_split
        ].reshape(len(class_counts), -1)
        n_nodes += level_size

    *splits, weighted_counts = map(np.concatenate, zip(*levels))
    # A tree with an empty bootstrap sample predicts a uniform class distribution.
    weighted_counts[~weighted_counts.any(1)] = 1.0
    probabilities = weighted_counts / weighted_counts.sum(1, keepdims=True)
    return Trees(
        np.zeros(1, np.intp), np.zeros(n_nodes, np.intp), *splits, probabilities
    )


def _find_best_splits(
    sample: _BootstrapSample,
    rows: np.ndarray,
    nodes: np.ndarray,
    candidate_features: np.ndarray,
    class_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature and bin by Gini impurity, and its left child's class counts.

    If no candidate feature can split a node, all its samples are assigned to the left child.
    """
    n_cells = candidate_features.size * (N_BINS + 1)
    cell_offsets = (
        nodes * (candidate_features.shape[1] * (N_BINS + 1))
        + sample.labels[rows] * n_cells
    )
    histograms = np.zeros(len(class_counts) * n_cells, np.int32)
    row_offsets = rows * sample.bins.shape[1]
    draws = sample.draws[rows].astype(np.int32)
    for i, features in enumerate(candidate_features.T):
        bins = sample.bins.take(row_offsets + features.take(nodes))
        np.add.at(histograms[i * (N_BINS + 1) :], cell_offsets + bins, draws)
    histograms = histograms.reshape(len(class_counts), n_cells)

    nonempty_cells = np.flatnonzero(histograms.any(0))
    candidate_ids, split_bins = np.divmod(nonempty_cells, N_BINS + 1)
    split_nodes = candidate_ids // candidate_features.shape[1]
    candidate_counts = class_counts.repeat(candidate_features.shape[1], 1)
    left_counts = histograms.take(nonempty_cells, 1).cumsum(1) - (
        candidate_counts.cumsum(1) - candidate_counts
    ).take(candidate_ids, 1)
    right_counts = class_counts.take(split_nodes, 1) - left_counts
    purity = (
        _weighted_purity(left_counts * sample.weights)
        + _weighted_purity(right_counts * sample.weights)
    ) * right_counts.any(0)
    node_offsets = np.searchsorted(split_nodes, np.arange(len(candidate_features)))
    max_indices = np.flatnonzero(
        purity == np.maximum.reduceat(purity, node_offsets)[split_nodes]
    )
    best_indices = max_indices[np.searchsorted(max_indices, node_offsets)]
    return (
        candidate_features.ravel()[candidate_ids[best_indices]],
        split_bins[best_indices],
        left_counts[:, best_indices],
    )


def _weighted_purity(weights: np.ndarray) -> np.ndarray:
    """Return a child's total weight * (1 - Gini impurity); the best split maximizes their sum."""
    return np.square(weights).sum(0) / np.maximum(weights.sum(0), np.finfo(float).tiny)
