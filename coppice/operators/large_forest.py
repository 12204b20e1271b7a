"""Large-scale random forest training, with one histogram aggregation per tree level.

Spark ML stores a value for every (row, tree) pair, which exhausts executor memory, and ships all
nodes built so far with every job. Here rows are stored once, at one byte per feature, and bootstrap
counts are regenerated from the seed. Each block of rows builds histograms by node, bin and class,
which are summed per tree to select the splits. All rows are used, with no downsampling.

The model matches Spark ML's: Gini impurity over 32 bins, Poisson bootstrap, a random feature subset
per node, a minimum sample count per child, and pruning of sibling leaves of the same class.
"""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from coppice.errors import InputError
from coppice.operators.packed_trees import NO_SPLIT, pack_nodes, step_down
from coppice.operators.trees import (
    MAX_NODES_SETTING,
    Trees,
    as_lists,
    as_matrix,
    get_max_nodes,
)
from coppice.operators.weights import POISSON_CDF
from coppice.sources.folders import checkpoint
from coppice.tasks import SEED, ForestParams

N_BINS = 32
# Approximate sample size for computing bin thresholds; Spark ML uses 10,000.
THRESHOLD_SAMPLE_ROWS = 20_000
MIN_BLOCKS = 6
BLOCK_ROWS = 250_000
BLOCK_BYTES = 16 * 1024 * 1024
# Above this many `_Patterns`, it is faster to build a block's histogram row by row.
MAX_PATTERNS = 1024

_POISSON_LOOKUP = np.searchsorted(
    POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
# Up to this depth, a path code (one bit per level) fits in a byte and there are few enough nodes
# to process individually.
_TOP_LEVELS = 8
_ROWS_IN_CACHE, _STEPS_BETWEEN_CHECKS = 16_384, 4
_HISTOGRAM_SCHEMA = "tree long, cells binary, draws binary"
_SPLITS_SCHEMA = (
    "tree long, feature int, cut short, low array<double>, high array<double>"
)


class _TreeLevel(NamedTuple):
    """The splits at one tree depth, with per-class sample counts for the left and right child."""

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _TreeCache:
    """Thread-safe cache that grows each tree once and shares it between forests.

    A tree's bootstrap sample and feature subsets are determined by the seed and the tree ID, so
    forests with the same minimum child size have identical trees, up to each forest's depth.
    """

    def __init__(self) -> None:
        self._growing = threading.Lock()
        self._trees: dict[int, list[_TreeLevel]] = defaultdict(list)
        self._wanted: list[tuple[int, int]] = []

    def expect(self, n_trees: int, depth: int) -> None:
        """Register a forest size so that subsequent passes also grow its trees."""
        self._wanted.append((n_trees, depth))

    def grown(
        self, n_trees: int, depth: int, next_level: Callable
    ) -> list[list[_TreeLevel]]:
        """Return the levels of the first `n_trees` trees, growing them as needed.

        Each pass over the data advances all registered forests.
        """
        self.expect(n_trees, depth)
        while self._unfinished(n_trees, depth):
            with self._growing:
                if self._unfinished(n_trees, depth):
                    tree_ids = {
                        tree
                        for size in self._wanted
                        for tree in self._unfinished(*size)
                    }
                    levels = next_level({tree: self._trees[tree] for tree in tree_ids})
                    for tree in tree_ids:
                        self._trees[tree].append(levels[tree])
        return [self._trees[tree][:depth] for tree in range(n_trees)]

    def _unfinished(self, n_trees: int, depth: int) -> list[int]:
        def can_grow(levels: list[_TreeLevel]) -> bool:
            return len(levels) < depth and (
                not levels or (levels[-1].cut != NO_SPLIT).any()
            )

        return [tree for tree in range(n_trees) if can_grow(self._trees[tree])]


class BinnedRows:
    """Binned (`key`, `label`, `vector`) rows, shared by all forests with the same class weights.

    Rows with identical class and bins are deduplicated and stored with their count. This is
    lossless because a sum of Poisson variables is itself Poisson-distributed.
    """

    def __init__(
        self, vectors: DataFrame, n_rows: int, class_weights: Sequence[float]
    ) -> None:
        self._weights = np.array(class_weights, float)
        self._thresholds = _thresholds(vectors, n_rows, self._weights)
        self.blocks = _blocks(vectors, self._thresholds)
        self._groves: dict[tuple[int, int], _TreeCache] = {}

    def expect(self, params: ForestParams, depth: int, seed: int) -> None:
        """Register an upcoming `fit` so that earlier fits grow its trees in the same passes."""
        self._grove(params, depth, seed).expect(params.n_estimators, depth)

    def fit(self, params: ForestParams, depth: int, seed: int) -> Trees:
        """Fit a forest, deterministically for the given rows and seed under any partitioning."""
        next_level = partial(
            self._next_level, min_child=_min_child_samples(params), seed=seed
        )
        trees = self._grove(params, depth, seed).grown(
            params.n_estimators, depth, next_level
        )
        forest = pa.concat_arrays(
            [self._finished(levels).to_arrow() for levels in trees]
        )
        if len(forest.values) > (limit := get_max_nodes(self.blocks.sparkSession)):
            reason = f"has {len(forest.values):,} nodes, and {MAX_NODES_SETTING} is {limit:,}"
            raise InputError(f"{params.run_name} {reason}; allow more")
        return Trees.from_arrow(forest)

    def _grove(self, params: ForestParams, depth: int, seed: int) -> _TreeCache:
        # Deeper trees are too large to cache for later forests.
        if depth > _TOP_LEVELS:
            return _TreeCache()
        return self._groves.setdefault((_min_child_samples(params), seed), _TreeCache())

    def _next_level(
        self, trees: dict[int, list[_TreeLevel]], min_child: int, seed: int
    ) -> dict[int, _TreeLevel]:
        weights = self._weights
        n_features = len(self._thresholds)

        def plan_level(tree: int, levels: list[_TreeLevel]) -> tuple[list, np.ndarray]:
            n_nodes = 2 * np.count_nonzero(levels[-1].cut != NO_SPLIT) if levels else 1
            sort_keys = np.random.default_rng([seed, tree, len(levels), 1]).random(
                (n_nodes, n_features)
            )
            feature_subsets = sort_keys.argsort(1)[
                :, : math.isqrt(n_features)
            ].T.astype(np.int32)
            return [(level.feature, level.cut) for level in levels], feature_subsets

        sc = self.blocks.sparkSession.sparkContext
        level_plans = sc.broadcast(
            {tree: plan_level(tree, tree_levels) for tree, tree_levels in trees.items()}
        )

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                bins = np.frombuffer(block["bins"], np.uint8).reshape(
                    -1, n_features + 1
                )
                binned_block = _BinnedBlock(bins)
                duplicate_counts = np.frombuffer(block["copies"], np.int64)
                for tree, (path, feature_subsets) in level_plans.value.items():
                    sample_counts = _bootstrap_counts(
                        len(bins), duplicate_counts, [seed, tree, block["block"], 2]
                    )
                    histogram = binned_block.histogram(
                        sample_counts, path, feature_subsets, len(weights)
                    )
                    serialized = [
                        [array.astype(np.uint32).tobytes()] for array in histogram
                    ]
                    yield pa.record_batch(
                        [[tree], *serialized], ["tree", "cells", "draws"]
                    )

        def select_splits(histograms: pa.Table) -> pa.Table:
            tree = histograms["tree"][0].as_py()
            feature_subsets = level_plans.value[tree][1]
            counts = np.zeros((*feature_subsets.shape, len(weights), N_BINS))
            for cells, cell_counts in zip(histograms["cells"], histograms["draws"]):
                cells, cell_counts = (
                    np.frombuffer(blob.as_py(), np.uint32)
                    for blob in (cells, cell_counts)
                )
                counts.ravel()[cells] += cell_counts
            feature, split_bin, left, right = _find_best_splits(
                counts, feature_subsets, weights, min_child
            )
            columns = [
                np.full(len(split_bin), tree),
                feature,
                split_bin,
                as_lists(left),
                as_lists(right),
            ]
            return pa.table(columns, ["tree", *_TreeLevel._fields])

        histograms_df = self.blocks.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)
        splits = (
            histograms_df.groupBy("tree")
            .applyInArrow(select_splits, _SPLITS_SCHEMA)
            .toArrow()
            .sort_by("tree")
        )
        level_plans.destroy()
        tree_ids, starts = np.unique(splits["tree"].to_numpy(), return_index=True)
        fields = [
            splits["feature"].to_numpy(),
            splits["cut"].to_numpy().astype(np.uint8),
        ]
        fields += [as_matrix(splits[side].combine_chunks()) for side in ("low", "high")]
        levels = map(_TreeLevel, *(np.split(field, starts[1:]) for field in fields))
        return dict(zip(tree_ids.tolist(), levels))

    def _finished(self, levels: list[_TreeLevel]) -> Trees:
        """Assemble the levels into a pruned tree.

        Nodes are numbered breadth-first, so the children of split `n` are `2n + 1` and `2n + 2`.
        """
        feature, split_bin, left, right = map(np.concatenate, zip(*levels))
        parents = np.flatnonzero(split_bin != NO_SPLIT)
        child_counts = np.stack([left[parents], right[parents]], 1).reshape(
            -1, len(self._weights)
        )
        weighted = np.vstack([left[0] + right[0], child_counts]) * self._weights
        # A tree with an empty bootstrap sample predicts uniform class probabilities.
        weighted[~weighted.any(1)] = 1.0
        classes = weighted.argmax(1)
        is_split = np.zeros(len(weighted), bool)
        for _ in levels:
            is_split[parents] = (
                (classes[1::2] != classes[2::2]) | is_split[1::2] | is_split[2::2]
            )

        retained = np.flatnonzero(np.r_[True, is_split[parents].repeat(2)])
        internal = np.flatnonzero(is_split[retained])
        n_nodes = len(retained)
        features = np.zeros(n_nodes, np.intp)
        thresholds = np.zeros(n_nodes)
        features[internal] = feature[retained[internal]]
        thresholds[internal] = self._thresholds[
            features[internal], split_bin[retained[internal]]
        ]
        children = np.arange(n_nodes).repeat(2).reshape(-1, 2)
        children[internal] = np.arange(1, n_nodes).reshape(-1, 2)
        class_probs = weighted[retained] / weighted[retained].sum(1, keepdims=True)
        root = np.zeros(1, np.intp)
        tree = np.zeros(n_nodes, np.intp)
        return Trees(root, tree, features, thresholds, children, class_probs)


def _min_child_samples(params: ForestParams) -> int:
    return math.ceil(params.min_samples_split / 2)


def _thresholds(vectors: DataFrame, n_rows: int, weights: np.ndarray) -> np.ndarray:
    """Compute each feature's bin thresholds.

    Thresholds are the midpoints following the weighted quantiles, padded with infinity.
    """
    is_sampled = (
        pmod(xxhash64(lit(SEED), lit("bins"), "key"), lit(n_rows))
        < THRESHOLD_SAMPLE_ROWS
    )
    sample = (
        vectors.filter(is_sampled).select("label", "vector").toArrow().sort_by("label")
    )
    matrix = as_matrix(sample["vector"].combine_chunks())
    labels = sample["label"].to_numpy()
    thresholds = np.full((matrix.shape[1], N_BINS - 1), math.inf)
    for feature_thresholds, column in zip(thresholds, matrix.T):
        is_number = ~np.isnan(column)
        values, codes = np.unique(column[is_number], return_inverse=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > N_BINS:
            cum_weights = np.bincount(codes, weights[labels[is_number]]).cumsum()
            split_indices, last_index = [], -1
            # If a value spans several quantiles, shift the duplicate thresholds to the next values.
            for index in np.searchsorted(
                cum_weights, cum_weights[-1] * np.arange(1, N_BINS) / N_BINS
            ):
                split_indices.append(last_index := max(index - 1, last_index + 1))
            split_indices = np.unique(np.minimum(split_indices, len(values) - 2))
        feature_thresholds[: len(split_indices)] = (
            values[split_indices] + values[split_indices + 1]
        ) / 2
    return thresholds


def _blocks(vectors: DataFrame, thresholds: np.ndarray) -> DataFrame:
    """Bin and deduplicate the rows, then pack them into blocks.

    Returns the columns `block`, `bins` (binned rows, each ending in its class label) and `copies`
    (counts of the rows that occur more than once). Those rows come first in `bins`.
    """
    block_rows = min(BLOCK_ROWS, BLOCK_BYTES // (len(thresholds) + 1))

    def bin_rows(values: pa.Array, labels: pa.Array) -> pa.Array:
        columns = [
            *map(np.searchsorted, thresholds, as_matrix(values).T),
            labels.to_numpy(),
        ]
        data = pa.py_buffer(np.array(columns, np.uint8).T.tobytes())
        rows = pa.Array.from_buffers(pa.binary(len(columns)), len(labels), [None, data])
        return rows.cast(pa.binary())

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_distinct_bins(
            (bin_rows(*batch.columns) for batch in batches), block_rows
        )

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("count", "descending"), ("bins", "ascending")])
        bins = b"".join(rows["bins"].to_numpy())
        counts = rows["count"].to_numpy()
        columns = [rows["block"][:1], [bins], [counts[counts > 1].tobytes()]]
        return pa.table(columns, ["block", "bins", "copies"])

    partial_counts = vectors.select("vector", "label").mapInArrow(
        pre_aggregate, "bins binary, count long"
    )
    deduplicated_df = checkpoint(
        partial_counts.groupBy("bins").agg(F.sum("count").alias("count"))
    )
    n_blocks = max(MIN_BLOCKS, math.ceil(deduplicated_df.count() / block_rows))
    bucketed_df = deduplicated_df.withColumn(
        "block", pmod(xxhash64("bins"), lit(n_blocks)).cast("int")
    )
    blocks = bucketed_df.repartitionById(n_blocks, "block").groupBy("block")
    return checkpoint(
        blocks.applyInArrow(pack_block, "block int, bins binary, copies binary")
    )


def _count_distinct_bins(
    batches: Iterator[pa.Array], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct `bins` and their `count` for each chunk of about `n_rows` binned rows."""
    for first_batch in batches:
        buffer = [first_batch]
        n_buffered = len(first_batch)
        while n_buffered < n_rows and (next_batch := next(batches, None)) is not None:
            buffer.append(next_batch)
            n_buffered += len(next_batch)
        yield pa.record_batch(
            pa.chunked_array(buffer).value_counts().flatten(), ["bins", "count"]
        )


def _bootstrap_counts(
    n_rows: int, duplicate_counts: np.ndarray, seeds: list[int]
) -> np.ndarray:
    """Return one tree's bootstrap sample count for each deduplicated row of a block."""
    rng = np.random.default_rng(seeds)
    n_singletons = n_rows - len(duplicate_counts)
    random_ints = rng.bit_generator.random_raw(-(-n_singletons // 4)).view(np.uint16)[
        :n_singletons
    ]
    sample_counts = np.empty(n_rows, np.uint32)
    sample_counts[: len(duplicate_counts)] = rng.poisson(duplicate_counts)
    sample_counts[len(duplicate_counts) :] = _POISSON_LOOKUP.take(
        random_ints, mode="wrap"
    )
    return sample_counts


class _Patterns(NamedTuple):
    """A block's distinct combinations of class and binary features, such as one-hot categories.

    `bins` holds one representative row per pattern. `cells` holds each row's pattern ID, with the
    low byte reserved for the row's path code in the current tree.
    """

    features: list[int]
    bins: np.ndarray
    cells: np.ndarray


class _BinnedBlock:
    """One block of binned rows (class label last), reused to build histograms for many trees."""

    def __init__(self, bins: np.ndarray) -> None:
        self._columns = bins.T.copy()
        self._above: dict[tuple[int, int], np.ndarray] = {}
        self._cells: dict[int, np.ndarray] = {}

    def histogram(
        self,
        sample_counts: np.ndarray,
        path: list,
        feature_subsets: np.ndarray,
        n_classes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse histogram as the flat indices and sample counts of its non-zero cells.

        The dimensions are candidate feature, node below `path`, class and bin.
        """
        nodes, path_codes = self._below_top(sample_counts > 0, path[:_TOP_LEVELS])
        patterns = self._patterns if len(path) <= _TOP_LEVELS else None
        if patterns and len(patterns.bins) <= MAX_PATTERNS:
            counts = self._by_pattern(
                sample_counts, nodes, path_codes, feature_subsets, n_classes
            )
        else:
            counts = self._by_row(
                sample_counts,
                nodes,
                path_codes,
                path[_TOP_LEVELS:],
                feature_subsets,
                n_classes,
            )
        nonzero_cells = np.flatnonzero(counts > 0)
        return nonzero_cells, counts.take(nonzero_cells)

    @cached_property
    def _patterns(self) -> _Patterns | None:
        binary_features = np.flatnonzero(self._columns[:-1].max(1) <= 1).tolist()
        if not binary_features:
            return None
        rows = np.vstack(
            [np.packbits(self._columns[binary_features], axis=0), self._columns[-1]]
        ).T.copy()
        buffers = [None, pa.py_buffer(rows)]
        keys = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
        pattern_ids = keys.dictionary_encode().indices.to_numpy()
        row_indices = np.empty(pattern_ids.max() + 1, np.intp)
        row_indices[pattern_ids] = np.arange(len(rows))
        return _Patterns(
            binary_features,
            self._columns.T[row_indices],
            pattern_ids.astype("<i8") << _TOP_LEVELS,
        )

    def _by_pattern(
        self,
        sample_counts: np.ndarray,
        nodes: dict,
        path_codes: np.ndarray,
        feature_subsets: np.ndarray,
        n_classes: int,
    ) -> np.ndarray:
        """Build the histogram with a single aggregation by pattern for all binary features.

        Other features are counted only at the nodes where they are split candidates.
        """
        binary_features, bins, cells = self._patterns
        node_codes = np.array(list(nodes))
        joint_counts = np.zeros((len(bins), 2**_TOP_LEVELS), np.uint32)
        cells.view(np.uint8)[:: cells.itemsize] = path_codes
        np.add.at(joint_counts.ravel(), cells, sample_counts)
        joint_counts = joint_counts.take(node_codes, 1)
        counts = np.zeros((*feature_subsets.shape, n_classes, N_BINS), np.uint32)
        for label in range(n_classes):
            in_class = bins[:, -1] == label
            right = np.einsum(
                "ptn,pn->tn",
                bins[in_class].take(feature_subsets, 1),
                joint_counts[in_class],
            )
            counts[:, :, label, 0], counts[:, :, label, 1] = (
                joint_counts[in_class].sum(0) - right,
                right,
            )
        for feature in set(feature_subsets.ravel().tolist()).difference(
            binary_features
        ):
            slot, node = np.nonzero(feature_subsets == feature)
            rows = self._rows_of([nodes[code] for code in node_codes[node].tolist()])
            cells = self._class_and_bin(feature).take(rows, mode="wrap")
            cells |= path_codes.take(rows, mode="wrap")
            feature_counts = np.zeros((n_classes, N_BINS, 2**_TOP_LEVELS), np.uint32)
            np.add.at(
                feature_counts.ravel(),
                cells.astype(np.intp),
                sample_counts.take(rows, mode="wrap"),
            )
            counts[slot, node] = feature_counts.take(node_codes[node], 2).transpose(
                2, 0, 1
            )
        return counts

    def _by_row(
        self,
        sample_counts: np.ndarray,
        top_nodes: dict,
        path_codes: np.ndarray,
        path: list,
        feature_subsets: np.ndarray,
        n_classes: int,
    ) -> np.ndarray:
        """Route each sampled row down the rest of `path` and count it per candidate feature."""
        sampled_rows = self._rows_of(list(top_nodes.values()))
        node_ids = np.zeros(2**_TOP_LEVELS, np.intp)
        node_ids[list(top_nodes)] = np.arange(len(top_nodes))
        levels = [self._packed(*level) for level in path]
        counts = np.zeros(
            (len(feature_subsets), feature_subsets.shape[1] * n_classes * N_BINS),
            np.uint32,
        )
        offsets = feature_subsets.astype(np.intp) * len(sample_counts)
        for start in range(0, len(sampled_rows), _ROWS_IN_CACHE):
            rows = sampled_rows[start : start + _ROWS_IN_CACHE]
            rows, nodes = self._walk(rows, node_ids.take(path_codes.take(rows)), levels)
            base_cells = (nodes * n_classes + self._columns[-1].take(rows)) * N_BINS
            batch_sample_counts = sample_counts.take(rows).astype(np.uint32)
            for slot_counts, slot_offsets in zip(counts, offsets):
                cells = slot_offsets.take(nodes, mode="wrap")
                cells += rows
                np.add(base_cells, self._columns.take(cells, mode="wrap"), out=cells)
                np.add.at(slot_counts, cells, batch_sample_counts)
        return counts

    def _below_top(self, is_sampled: np.ndarray, path: list) -> tuple[dict, np.ndarray]:
        """Return a bitmap of sampled rows per node below the top levels, and each row's path code.

        Nodes are keyed by path code: one left/right bit per level. The code of a row that has
        already reached a leaf matches no node.
        """
        n_rows = len(is_sampled)
        sampled_bitmap = np.packbits(is_sampled)
        nodes = {0: sampled_bitmap}
        path_codes = np.zeros(n_rows, np.uint8)
        for features, split_bins in path:
            parents = nodes
            nodes = {}
            went_right = np.zeros_like(sampled_bitmap)
            for (code, rows), feature, split_bin in zip(
                parents.items(), features.tolist(), split_bins.tolist()
            ):
                if split_bin != NO_SPLIT:
                    right_rows = rows & self._rows_above(feature, split_bin)
                    went_right |= right_rows
                    rows ^= right_rows
                    nodes[2 * code], nodes[2 * code + 1] = rows, right_rows
            path_codes += path_codes
            path_codes += np.unpackbits(went_right, count=n_rows)
        return nodes, path_codes

    def _rows_of(self, nodes: list[np.ndarray]) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(reduce(np.bitwise_or, nodes)).view(bool))

    def _class_and_bin(self, feature: int) -> np.ndarray:
        if feature not in self._cells:
            cells = (
                self._columns[-1] * np.int32(N_BINS) + self._columns[feature]
            ) << _TOP_LEVELS
            self._cells[feature] = cells.astype(np.min_scalar_type(cells.max()))
        return self._cells[feature]

    def _rows_above(self, feature: int, split_bin: int) -> np.ndarray:
        if (feature, split_bin) not in self._above:
            self._above[feature, split_bin] = np.packbits(
                self._columns[feature] > split_bin
            )
        return self._above[feature, split_bin]

    def _packed(self, feature: np.ndarray, split_bin: np.ndarray) -> np.ndarray:
        """Pack a level's nodes, indexed from 1. Node 0 is a sink for rows that reached a leaf."""
        split_bin = np.append(np.uint8(NO_SPLIT), split_bin)
        first_child = np.where(
            split_bin != NO_SPLIT, 2 * (split_bin != NO_SPLIT).cumsum() - 1, 0
        )
        return pack_nodes(
            np.append(0, feature) * self._columns.shape[1], split_bin, first_child
        )

    def _walk(
        self, rows: np.ndarray, nodes: np.ndarray, levels: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the packed levels; return the rows that reach no leaf and their final nodes."""
        positions = nodes + 1
        for depth, level in enumerate(levels, start=1):
            positions = step_down(level, positions, self._columns, rows)
            if depth % _STEPS_BETWEEN_CHECKS == 0 or depth == len(levels):
                active = np.flatnonzero(positions > 0)
                rows = rows.take(active, mode="wrap")
                positions = positions.take(active, mode="wrap")
        return rows, positions - 1


def _find_best_splits(
    counts: np.ndarray, feature_subsets: np.ndarray, weights: np.ndarray, min_child: int
) -> _TreeLevel:
    """Find each node's lowest Gini impurity split, or `NO_SPLIT` if no valid split reduces it."""

    def purity(class_counts: np.ndarray) -> np.ndarray:
        weighted = class_counts * weights[:, None]
        return np.square(weighted).sum(2) / np.maximum(
            weighted.sum(2), np.finfo(float).tiny
        )

    left = counts.cumsum(3)
    nodes = np.arange(feature_subsets.shape[1])
    right = left[..., -1:] - left
    scores = (purity(left) + purity(right)) * (
        np.minimum(left.sum(2), right.sum(2)) >= min_child
    )
    slot, split_bin = np.divmod(
        scores.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(1), N_BINS
    )
    has_gain = scores[slot, nodes, split_bin] > purity(left[:1, :, :, -1:]).ravel() * (
        1 + 1e-12
    )
    child_counts = left[slot, nodes, :, split_bin], right[slot, nodes, :, split_bin]
    return _TreeLevel(
        feature_subsets[slot, nodes],
        np.where(has_gain, split_bin, NO_SPLIT).astype(np.int16),
        *child_counts,
    )
