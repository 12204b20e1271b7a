"""Tests for histogram-based forests against row-by-row reference calculations and Spark ML."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from coppice.errors import InputError
from coppice.operators import large_forest, leaf_masks, training
from coppice.operators.large_forest import BinnedRows
from coppice.operators.training import TrainingSet
from coppice.operators.trees import MAX_NODES_SETTING, Trees
from coppice.plans import any_table, sweeps
from coppice.session import parallel_map
from coppice.sources.artifacts import load_classifier, save_classifier
from coppice.tasks import BALANCED, FRAUD, SEED, ForestParams
from tests.support import session_settings, collect_sorted_tuples
from tests.test_forests import create_examples_df, generate_noisy_examples

TASK = replace(FRAUD, key="id", label="label", numeric=("x", "y"), categorical=("c",))


def generate_noisy_rows(spark, n_rows):
    """Generate rows whose probability of a positive label increases with `x`."""
    x, y, noise = (f"pmod(xxhash64(id, {salt}), 1000) / 1000" for salt in range(3))
    label = f"int({x} + {noise} / 2 > 1) AS label"
    return spark.range(n_rows).selectExpr(
        "id", f"{x} AS x", f"{y} AS y", "string(id % 2) c", label
    )


def test_each_node_selects_best_valid_split_of_bootstrap_sample(spark):
    df, _, labels = generate_noisy_examples(spark, size=600, width=1)
    binned = BinnedRows(df, 600, [1, 3])
    class_weights = np.array([1, 3])
    forest = binned.fit(ForestParams(8, 3, 220), 3, SEED).to_arrow().to_pylist()
    blocks = binned.blocks.collect()
    values, classes = (
        np.frombuffer(b"".join(b.bins for b in blocks), np.uint8).reshape(-1, 2).T
    )
    duplicate_counts = [np.frombuffer(block.copies, np.int64) for block in blocks]
    assert len(values) + sum((counts - 1).sum() for counts in duplicate_counts) == len(
        labels
    )

    def check_subtree(nodes, node, sample_counts):
        def class_totals(mask):
            return np.bincount(classes, sample_counts * mask, 2) * class_weights

        def gini_impurity(threshold):
            child_totals = map(class_totals, (values <= threshold, values > threshold))
            return sum(
                totals.sum() * (1 - np.square(totals / totals.sum()).sum())
                for totals in child_totals
            )

        if node["shares"] is not None:
            assert node["shares"] == pytest.approx(
                class_totals(1) / class_totals(1).sum()
            )
            return
        thresholds = np.arange(5) + 0.5
        valid_thresholds = [
            t
            for t in thresholds
            if 110 <= sample_counts[values <= t].sum() <= sample_counts.sum() - 110
        ]
        assert node["threshold"] == min(valid_thresholds, key=gini_impurity)
        check_subtree(
            nodes, nodes[node["low"]], sample_counts * (values <= node["threshold"])
        )
        check_subtree(
            nodes, nodes[node["high"]], sample_counts * (values > node["threshold"])
        )

    for tree_index, nodes in enumerate(forest):
        sample_counts = [
            large_forest._bootstrap_counts(
                len(block.bins) // 2, counts, [SEED, tree_index, block.block, 2]
            )
            for block, counts in zip(blocks, duplicate_counts)
        ]
        assert len(nodes) > 1
        check_subtree(nodes, nodes[0], np.concatenate(sample_counts))


@pytest.mark.parametrize("depth", [0, 3, 8, 9, 14])
def test_block_histogram_matches_row_by_row_traversal(depth, monkeypatch):
    monkeypatch.setattr(large_forest, "_ROWS_IN_CACHE", 100)
    rng = np.random.default_rng(0)
    levels = []
    n_nodes = 1
    bins = rng.integers([32] * 6 + [3], size=(900, 7)).astype(np.uint8)
    for _ in range(depth):
        split_bins = np.where(
            np.arange(n_nodes) % 4 == 2, 255, rng.integers(8, 24, n_nodes)
        )
        levels.append((rng.integers(6, size=n_nodes), split_bins.astype(np.uint8)))
        n_nodes = 2 * np.count_nonzero(split_bins != 255)
    sample_counts = rng.poisson(1, 900)
    candidate_features = rng.integers(6, size=(2, n_nodes))
    expected = Counter()
    for row, count in zip(bins.tolist(), sample_counts):
        node = 0
        for features, split_bins in levels:
            if split_bins[node] == 255:
                break
            node = 2 * np.count_nonzero(split_bins[:node] != 255) + (
                row[features[node]] > split_bins[node]
            )
        else:
            for candidate_index, feature in enumerate(candidate_features[:, node]):
                expected[
                    ((candidate_index * n_nodes + node) * 3 + row[-1]) * 32
                    + row[feature]
                ] += count
    assert (
        dict(
            zip(
                *large_forest._BinnedBlock(bins).histogram(
                    sample_counts, levels, candidate_features, 3
                )
            )
        )
        == +expected
        != {}
    )


def test_bootstrap_counts_scale_with_duplicate_count():
    merged_counts, single_counts = large_forest._bootstrap_counts(
        200_000, np.full(100_000, 7), [0]
    ).reshape(2, -1)
    moments = (
        merged_counts.mean(),
        merged_counts.var(),
        single_counts.mean(),
        single_counts.var(),
    )
    assert moments == pytest.approx((7, 7, 1, 1), rel=0.02)


def test_forest_is_independent_of_partitioning_and_exceeding_node_limit_raises(spark):
    df, _, _ = generate_noisy_examples(spark)
    coalesced, repartitioned = (
        BinnedRows(input_df, 400, [1, 1])
        for input_df in (df.coalesce(1), df.repartition(5))
    )
    forests = [
        binned.fit(ForestParams(3, 4), 4, SEED).to_arrow()
        for binned in (coalesced, repartitioned)
    ]
    assert forests[0] == forests[1]
    with session_settings(spark, {MAX_NODES_SETTING: "2"}), pytest.raises(InputError):
        coalesced.fit(ForestParams(3, 1), 1, SEED)


def test_empty_or_unsplittable_samples_produce_single_leaf_trees(spark):
    binned = BinnedRows(create_examples_df(spark, [[1.0], [1.0]], [0, 1]), 2, [1, 1])
    trees = binned.fit(ForestParams(40, None), 30, SEED)
    assert len(trees.tree) == 40 and np.allclose(trees.shares.sum(1), 1)


def test_predictions_approximately_match_spark_ml(spark, monkeypatch):
    df = generate_noisy_rows(spark, 5000)
    params = ForestParams(100, 4, 4, BALANCED)
    training_set = TrainingSet(df, TASK)
    spark_ml_classifier = training_set.fit_forest(params)
    monkeypatch.setattr(training, "SPARK_ML_ROWS", 0)
    histogram_classifier = training_set.fit_forest(params)
    scored_df = histogram_classifier.score(
        spark_ml_classifier.score(df, suffix="_stock")
    )

    assert isinstance(histogram_classifier.model, Trees) and not isinstance(
        spark_ml_classifier.model, Trees
    )
    assert (
        scored_df.selectExpr("avg(abs(probability[1] - probability_stock[1]))").first()[
            0
        ]
        < 0.05
    )
    assert scored_df.filter("prediction <> prediction_stock").count() < 100


def test_deep_trees_on_large_inputs_train_without_spark_ml(spark, folder, monkeypatch):
    monkeypatch.setattr(training, "_Forest", None)
    df = generate_noisy_rows(spark, 12_000)
    classifier = TrainingSet(df, TASK).fit_forest(
        ForestParams(10, None, class_weight=BALANCED)
    )
    save_classifier(spark, classifier, folder)
    scored_df = load_classifier(spark, folder).score(df)
    assert (
        classifier.fit_keys is None
        and scored_df.filter("prediction = label").count() > 0.83 * 12_000
    )


@pytest.fixture
def as_if_many_rows(monkeypatch):
    monkeypatch.setattr(training, "SPARK_ML_ROWS", 0)
    monkeypatch.setattr(training, "_Forest", None)


@pytest.mark.usefixtures("as_if_many_rows")
def test_histogram_training_supports_multiclass_tables(spark, folder):
    df = generate_noisy_rows(spark, 600).selectExpr(
        "id", "x", "y", "string(int(3 * x)) AS kind"
    )
    results_df, scores_df = any_table.train_and_compare(df, "kind", ["id"], folder)
    assert (
        results_df.filter("is_best").first().accuracy >= 0.9
        and scores_df.count() == 600
    )


@pytest.mark.usefixtures("as_if_many_rows")
def test_histogram_training_supports_cross_validation(spark, folder):
    task = replace(TASK, candidates=(ForestParams(30, 4),))
    folds = sweeps.cross_validate(
        generate_noisy_rows(spark, 600), task, folder, n_folds=2
    ).collect()
    assert [row.n_test for row in folds] == [300, 300] and folds[0].mean_accuracy > 0.7
    assert len(load_classifier(spark, folder).model.roots) == 30


@pytest.mark.usefixtures("as_if_many_rows")
def test_synthetic_and_real_rows_have_equal_weight(spark):
    df = generate_noisy_rows(spark, 600).selectExpr(
        "id", "1d AS x", "1d AS y", "'a' AS c", "label"
    )
    forest = TrainingSet(df, TASK).oversampled().fit_forest(ForestParams(30, 2)).model
    assert forest.shares.mean(0) == pytest.approx([0.5, 0.5], abs=0.02)


@pytest.fixture
def levels_counted(monkeypatch):
    """Record the tree index each time histograms are computed for a tree level."""
    tree_indices = []
    original_next_level = BinnedRows._next_level

    def spy_next_level(self, trees, **kwargs):
        tree_indices.extend(trees)
        return original_next_level(self, trees, **kwargs)

    monkeypatch.setattr(BinnedRows, "_next_level", spy_next_level)
    return tree_indices


def test_forests_on_same_data_train_shared_trees_once(spark, levels_counted):
    df = generate_noisy_examples(spark)[0]
    forest_shapes = [(1, 1), (2, 2), (3, 1)]

    def fit(binned, shape):
        return binned.fit(ForestParams(*shape), shape[1], SEED).to_arrow()

    shared_binned = BinnedRows(df, 400, [1, 3])
    forests = parallel_map(
        spark, lambda shape: fit(shared_binned, shape), forest_shapes
    )
    assert sorted(levels_counted) == [0, 0, 1, 1, 2]
    assert forests == [
        fit(BinnedRows(df, 400, [1, 3]), shape) for shape in forest_shapes
    ]


@pytest.mark.usefixtures("as_if_many_rows")
def test_candidates_share_trees_within_a_fold_but_not_across_folds(
    spark, folder, levels_counted
):
    task = replace(TASK, candidates=(ForestParams(1, 1), ForestParams(2, 1)))
    sweeps.cross_validate(generate_noisy_rows(spark, 200), task, folder, n_folds=2)
    assert levels_counted.count(0) == 3


def test_histogram_skips_row_traversal_for_top_eight_levels(monkeypatch):
    monkeypatch.setattr(large_forest, "step_down", None)
    bins = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, count=9)
    levels = [
        (np.full(2**depth, depth), np.zeros(2**depth, np.uint8)) for depth in range(8)
    ]
    sample_counts = np.arange(1, 257)
    candidate_features = np.zeros((1, 256), int)
    cells, counts = large_forest._BinnedBlock(bins).histogram(
        sample_counts, levels, candidate_features, 1
    )
    assert (cells // 32).tolist() == list(range(256)) and (
        counts == sample_counts
    ).all()


@pytest.mark.usefixtures("as_if_many_rows")
def test_candidates_fitted_together_take_one_pass_per_level(spark, levels_counted):
    df = generate_noisy_rows(spark, 200)
    candidates = [ForestParams(1, 2), ForestParams(2, 2)]
    forests = TrainingSet(df, TASK).fit_forests(candidates)
    assert levels_counted == [0, 1, 0, 1]
    standalone_forest = TrainingSet(df, TASK).fit_forest(candidates[1])
    assert forests[1].model.to_arrow() == standalone_forest.model.to_arrow()


def test_memoized_scorer_scores_each_bin_combination_once_and_matches_traversal(
    spark, monkeypatch
):
    trees = BinnedRows(generate_noisy_examples(spark, width=3)[0], 400, [1, 3]).fit(
        ForestParams(9, 2), 2, SEED
    )
    masks = leaf_masks.LeafMasks.of(trees)
    scored_bins = []
    values = [*np.arange(-1, 7, 0.5), np.nan, np.inf]
    batches = np.random.default_rng(0).choice(values, (6, 300, 3))[
        [0, 0, 1, 2, 3, 4, 5]
    ]
    original_mean_shares = leaf_masks.LeafMasks._mean_shares

    def spy_mean_shares(self, bin_indices):
        scored_bins.extend(zip(*bin_indices))
        return original_mean_shares(self, bin_indices)

    monkeypatch.setattr(leaf_masks.LeafMasks, "_mean_shares", spy_mean_shares)
    memoized_score = masks.remembering()
    assert all(
        np.array_equal(memoized_score(batch), trees.probabilities(batch))
        for batch in batches
    )
    assert 0 < len(scored_bins) == len(set(scored_bins))
    monkeypatch.setattr(leaf_masks, "MAX_MEMO_BYTES", 0)
    assert np.array_equal(masks.remembering()(batches[0]), memoized_score(batches[0]))


def test_train_test_split_supports_column_pruning(spark, capsys):
    df = generate_noisy_rows(spark, 200)
    split_df = sweeps.split_train_test(df, TASK, stratified=False)
    split_df.filter("is_test").select("label").explain("formatted")
    assert "ReadSchema: struct<id:bigint,label:int>" in capsys.readouterr().out
    assert collect_sorted_tuples(split_df, *df.columns) == collect_sorted_tuples(df)


def test_count_distinct_bins_aggregates_duplicates_per_chunk():
    batches = [[b"a", b"b"], [b"a", b"a"], [b"b"], [b"b"]]
    partial_counts = large_forest._count_distinct_bins(map(pa.array, batches), 4)
    actual = [dict(zip(*counts.to_pydict().values())) for counts in partial_counts]
    assert actual == [{b"a": 3, b"b": 1}, {b"b": 2}]


@pytest.mark.parametrize("depth", [0, 3, 8])
def test_grouped_categorical_histogram_matches_row_by_row_counts(depth, monkeypatch):
    rng = np.random.default_rng(0)
    levels = []
    n_nodes = 1
    cardinalities = np.array([32, 2, 2, 5, 2, 2, 2, 32, 1, 1, 1, 2, 3])
    bins = rng.integers(cardinalities, size=(5003, 13)).astype(np.uint8)
    for _ in range(depth):
        features = rng.integers(8, size=n_nodes)
        split_bins = np.where(
            np.arange(n_nodes) % 5 == 2, 255, (cardinalities[features] - 1) // 2
        )
        levels.append((features, split_bins.astype(np.uint8)))
        n_nodes = 2 * np.count_nonzero(split_bins != 255)
    sample_counts = large_forest._bootstrap_counts(5003, np.full(9, 10**6), [0])
    candidate_features = rng.integers(12, size=(4, n_nodes))
    with monkeypatch.context() as patch:
        patch.setattr(large_forest._BinnedBlock, "_walk", None)
        actual = large_forest._BinnedBlock(bins).histogram(
            sample_counts, levels, candidate_features, 3
        )
    monkeypatch.setattr(large_forest, "MAX_PATTERNS", 0)
    assert np.array_equal(
        actual,
        large_forest._BinnedBlock(bins).histogram(
            sample_counts, levels, candidate_features, 3
        ),
    )
    assert actual[1].sum() > 0


def test_wide_trees_use_one_categorical_lookup_and_match_traversal(spark):
    rng = np.random.default_rng(0)
    cardinalities = [30, 2, 2, 30, 2, 2, 2, 2, 30]
    vectors = rng.integers(cardinalities, size=(3000, 9)).astype(float)
    df = create_examples_df(
        spark, vectors.tolist(), rng.integers(2, size=3000).tolist()
    )
    trees = BinnedRows(df, 3000, [1, 1]).fit(ForestParams(4, 8), 8, SEED)
    masks = leaf_masks.LeafMasks.of(trees)
    vectors[rng.random(vectors.shape) < 0.05] = np.nan
    assert masks.masks[0].shape[1] > 4 == len(masks._lookups(masks._gaps_of(vectors)))
    for batch in (vectors, vectors[:1]):
        assert np.array_equal(masks.probabilities(batch), trees.probabilities(batch))
