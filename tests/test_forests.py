"""Tests for tree traversal and training against row-by-row Python reference implementations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from coppice.errors import InputError, ModelLoadError
from coppice.operators import deep_forest, training
from coppice.operators.deep_forest import grow_forest, row_hash, bootstrap_counts
from coppice.operators.leaf_masks import LeafMasks
from coppice.operators.packed_trees import PackedTrees
from coppice.operators.training import DEEP_FOREST_ROWS_SETTING, TrainingSet
from coppice.operators.trees import MAX_NODES_SETTING, Trees
from coppice.sources.artifacts import load_attachment, load_classifier, save_classifier
from coppice.tasks import BALANCED, BALANCED_SUBSAMPLE, FRAUD, SEED, ForestParams
from tests.odd_tables import make_stump
from tests.support import create_df, session_settings, collect_sorted_tuples

EXAMPLES_SCHEMA = "key bigint, label int, vector array<double>"

TOY_TASK = replace(FRAUD, key="id", label="label", numeric=("x",), categorical=("c",))


def create_examples_df(spark, vectors, labels):
    return create_df(
        spark, EXAMPLES_SCHEMA, zip(range(len(labels)), labels, map(list, vectors))
    )


def generate_noisy_examples(spark, size=400, width=4):
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 6, (size, width)).astype(float)
    labels = (vectors[:, 0] + rng.normal(0, 1.5, size) > 4.5).astype(int)
    return create_examples_df(spark, vectors, labels), vectors, labels


def get_bootstrap_counts(df, tree_index):
    hashes = [row[1] for row in collect_sorted_tuples(df.select("key", row_hash(SEED)))]
    return bootstrap_counts(np.array(hashes), tree_index)


def traverse_tree(nodes, vector):
    node, path = nodes[0], ()
    while node.get("shares") is None:
        branch = "low" if vector[node["feature"]] <= node["threshold"] else "high"
        node, path = nodes[node[branch]], (*path, branch)
    return path, node["shares"]


def test_value_equal_to_threshold_takes_low_branch():
    serialized_trees = [
        make_stump(1, 0.5, [1.0, 0.0], [0.2, 0.8]),
        [{"shares": [0.5, 0.5]}],
    ]
    trees = Trees.from_arrow(pa.array(serialized_trees))
    probabilities = trees.probabilities(np.array([[9, 0.5], [-9, 0.5000001]]))
    assert probabilities.tolist() == [[0.75, 0.25], [0.35, 0.65]]


def generate_random_tree(rng, max_depth):
    """Generate a serialized tree with thresholds repeated along its paths, so some leaves are unreachable."""
    nodes, depths = [], [0]
    while len(nodes) < len(depths):
        if depths[len(nodes)] == max_depth or rng.random() < 0.1:
            nodes.append({"shares": rng.dirichlet([1, 1, 1]).tolist()})
            continue
        depths += [depths[len(nodes)] + 1] * 2
        split = {
            "feature": int(rng.integers(1, 5)),
            "threshold": float(rng.integers(-3, 4)),
        }
        nodes.append(split | {"low": len(depths) - 1, "high": len(depths) - 2})
    return nodes


def test_leaf_masks_match_tree_traversal_exactly():
    rng = np.random.default_rng(0)
    serialized_trees = [
        generate_random_tree(rng, depth) for depth in (8, 0, 3, 9, 1, 6, 6)
    ]
    vectors = rng.choice([*range(-4, 5), 0.5, -0.0, np.inf, -np.inf, np.nan], (5000, 6))
    trees = Trees.from_arrow(pa.array(serialized_trees))
    expected = (
        sum(
            np.array([traverse_tree(nodes, vector)[1] for vector in vectors])
            for nodes in serialized_trees
        )
        / 7
    )

    assert (trees.probabilities(vectors) == expected).all()
    assert (LeafMasks.of(trees).probabilities(vectors) == expected).all()
    assert (
        LeafMasks.of(
            Trees.from_arrow(pa.array([generate_random_tree(rng, 16) for _ in "abc"]))
        )
        is None
    )


@pytest.mark.parametrize("depth, n_bytes", [(2, 1), (3, 1), (4, 2), (5, 4)])
def test_shallow_trees_use_minimal_mask_width(depth, n_bytes):
    rng = np.random.default_rng(0)
    trees = Trees.from_arrow(
        pa.array([generate_random_tree(rng, depth) for _ in range(20)])
    )
    scorer = LeafMasks.of(trees)
    vectors = rng.choice([*range(-4, 5), np.nan], (5000, 6))
    assert {masks[0].nbytes for masks in scorer.masks.values()} == {20 * n_bytes}
    assert (scorer.probabilities(vectors) == trees.probabilities(vectors)).all()


def test_packed_trees_match_tree_traversal_exactly():
    rng = np.random.default_rng(0)
    vectors = rng.choice([*range(-4, 5), 0.5, -0.0, np.inf, -np.inf, np.nan], (5000, 6))
    for depths in ((16, 0, 3, 12, 1), (0, 0)):
        trees = Trees.from_arrow(
            pa.array([generate_random_tree(rng, depth) for depth in (*depths, 5)])[
                : len(depths)
            ]
        )
        assert (
            PackedTrees.of(trees).probabilities(vectors) == trees.probabilities(vectors)
        ).all()


def test_packing_requires_threshold_ranks_to_fit_in_one_byte():
    def make_stumps(thresholds):
        return Trees.from_arrow(
            pa.array(
                [
                    make_stump(0, threshold, [1.0, 0], [0, 1.0])
                    for threshold in thresholds
                ]
            )
        )

    probabilities = PackedTrees.of(make_stumps(np.arange(255.0))).probabilities(
        np.array([[0.0], [255.0]])
    )
    assert probabilities.tolist() == [[1, 0], [0, 1]]
    assert (
        PackedTrees.of(make_stumps(np.arange(256.0)))
        is PackedTrees.of(make_stumps([np.nan]))
        is None
    )


def test_selects_best_split_using_per_tree_class_weights(spark):
    df, vectors, labels = generate_noisy_examples(spark, size=120, width=1)
    forest = grow_forest(df, 2, ForestParams(12, 1), None, SEED).to_arrow().to_pylist()
    for tree_index, nodes in enumerate(forest):
        sample_counts = get_bootstrap_counts(df, tree_index)
        weights = sample_counts / np.bincount(labels, sample_counts)[labels]

        def gini_impurity(threshold):
            child_masks = (vectors[:, 0] <= threshold, vectors[:, 0] > threshold)
            totals = [
                np.bincount(labels[mask], weights[mask], 2) for mask in child_masks
            ]
            return sum(
                total.sum() * (1 - np.square(total / total.sum()).sum())
                for total in totals
            )

        assert nodes[0]["threshold"] == min(range(5), key=gini_impurity)
    assert len({nodes[0]["threshold"] for nodes in forest}) > 1


def test_leaf_probabilities_match_weighted_bootstrap_sample(spark):
    df, vectors, labels = generate_noisy_examples(spark)
    trees = grow_forest(df, 2, ForestParams(3, 4, min_samples_split=30), None, SEED)
    forest = trees.to_arrow().to_pylist()
    for tree_index, nodes in enumerate(forest):
        sample_counts = get_bootstrap_counts(df, tree_index)
        weights = sample_counts / np.bincount(labels, sample_counts)[labels]
        row_leaves = [traverse_tree(nodes, vector) for vector in vectors]
        assert max(len(path) for path, _ in row_leaves) == 4
        for path, probabilities in dict(row_leaves).items():
            in_leaf = np.array([row_path == path for row_path, _ in row_leaves])
            totals = np.bincount(labels[in_leaf], weights[in_leaf], 2)
            assert probabilities == pytest.approx(totals / totals.sum())
            assert (
                sample_counts[
                    [
                        row_path[: len(path) - 1] == path[:-1]
                        for row_path, _ in row_leaves
                    ]
                ].sum()
                >= 30
            )
    expected = np.mean(
        [[traverse_tree(nodes, vector)[1] for vector in vectors] for nodes in forest],
        axis=0,
    )
    assert trees.probabilities(vectors) == pytest.approx(expected)


def test_forest_is_independent_of_partitioning_and_core_count(spark, monkeypatch):
    df, _, _ = generate_noisy_examples(spark)
    single_partition_forest = grow_forest(
        df.coalesce(1), 2, ForestParams(3, 3), [1, 1], SEED
    )
    monkeypatch.setattr(deep_forest, "cluster_cores", lambda df: 2)
    repartitioned_forest = grow_forest(
        df.repartition(5), 2, ForestParams(3, 3), [1, 1], SEED
    )
    assert repartitioned_forest.to_arrow() == single_partition_forest.to_arrow()


def test_unlimited_depth_trees_grow_until_pure_despite_constant_features(spark):
    labels = [i % 3 for i in range(6)] * 20
    vectors = [[0.0] * 8 + [float(i % 6)] for i in range(120)]
    trees = grow_forest(
        create_examples_df(spark, vectors, labels), 3, ForestParams(4, None), None, SEED
    )
    assert trees.probabilities(np.array(vectors)).tolist() == np.eye(3)[labels].tolist()


def test_trees_grow_fully_and_exceeding_node_limit_raises(spark):
    df, vectors, labels = generate_noisy_examples(spark)
    trees = grow_forest(df, 2, ForestParams(2, None), None, SEED)
    for tree_index, nodes in enumerate(trees.to_arrow().to_pylist()):
        rows_by_leaf = {}
        for row_index in np.flatnonzero(get_bootstrap_counts(df, tree_index)):
            rows_by_leaf.setdefault(
                traverse_tree(nodes, vectors[row_index])[0], []
            ).append(row_index)
        for leaf_rows in rows_by_leaf.values():
            assert (
                len(set(labels[leaf_rows])) == 1
                or len(np.unique(vectors[leaf_rows], axis=0)) == 1
            )

    with session_settings(spark, {MAX_NODES_SETTING: str(len(trees.tree) - 1)}):
        with pytest.raises(InputError, match="fewer rows"):
            grow_forest(df, 2, ForestParams(2, None), None, SEED)


def test_empty_or_unsplittable_samples_produce_single_leaf_trees(spark):
    df = create_examples_df(spark, [[1.0], [1.0]], [0, 1])
    trees = grow_forest(df, 2, ForestParams(40, None), None, SEED)
    assert {tuple(probabilities) for probabilities in trees.shares} == {
        (1, 0),
        (0, 1),
        (0.5, 0.5),
    }
    assert len(trees.tree) == 40


@pytest.fixture(scope="module")
def toy(spark):
    """Return a training set where 20% of rows with `c` = "b" are positive and all others are negative."""
    rows = [(n, 1.0, "b" if n < 100 else None, int(n < 20)) for n in range(400)]
    return TrainingSet(
        create_df(spark, "id bigint, x double, c string, label int", rows), TOY_TASK
    )


@pytest.mark.parametrize(
    "class_weight, flags", [(None, 0), (BALANCED, 1), (BALANCED_SUBSAMPLE, 1)]
)
def test_weighted_forests_predict_minority_class_before_and_after_reload(
    spark, toy, folder, class_weight, flags
):
    classifier = toy.fit_forest(ForestParams(20, 3, class_weight=class_weight))
    save_classifier(spark, classifier, folder)
    df = create_df(spark, "x double, c string", [(None, "b"), (5, None)])
    assert collect_sorted_tuples(classifier.score(df), "c", "prediction") == [
        (None, 0),
        ("b", flags),
    ]
    assert collect_sorted_tuples(
        load_classifier(spark, folder).score(df)
    ) == collect_sorted_tuples(classifier.score(df))


def test_deep_forest_records_bounded_stratified_sample(spark, toy, folder):
    with session_settings(spark, {DEEP_FOREST_ROWS_SETTING: "100"}):
        save_classifier(spark, toy.fit_forest(ForestParams(5, None)), folder)
    keys = [
        key
        for (key,) in collect_sorted_tuples(load_attachment(spark, folder, "fit_keys"))
    ]

    assert (len(set(keys)), sum(key < 20 for key in keys)) == (100, 5)
    assert (
        toy.fit_forest(ForestParams(1, None), deep_forest_rows=400).fit_keys.count()
        == 400
    )
    with session_settings(spark, {MAX_NODES_SETTING: "4"}), pytest.raises(
        ModelLoadError
    ):
        load_classifier(spark, folder)


def test_unlimited_depth_forest_trains_on_all_rows(spark, toy, folder, monkeypatch):
    monkeypatch.setattr(training, "DEFAULT_DEEP_FOREST_ROWS", 10)
    classifier = toy.fit_forest(ForestParams(20, None, class_weight=BALANCED))
    assert classifier.fit_keys is None and classifier.model.getMaxDepth() == 30

    save_classifier(spark, classifier, folder)
    df = create_df(spark, "x double, c string", [(None, "b"), (5, None)])
    scored_df = load_classifier(spark, folder).score(df)
    assert collect_sorted_tuples(scored_df, "c", "prediction") == [(None, 0), ("b", 1)]


def test_classifier_broadcasts_forest_once(spark, toy, monkeypatch):
    classifier = toy.fit_forest(ForestParams(2, None), deep_forest_rows=400)
    classifier.score(toy.rows)
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    assert classifier.score(toy.rows).count() == 400
