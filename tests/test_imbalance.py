"""Tests for SMOTE against a brute-force neighbour search, and for class imbalance strategies."""

import numpy as np
import pyarrow as pa
import pytest

from coppice.errors import InputError
from coppice.operators import oversampling
from coppice.plans import imbalance
from coppice.queries import preparation, training
from coppice.sources.frames import read_table
from coppice.sources.tables import Table
from tests.support import get_executed_plan, collect_sorted_tuples


def test_smote_interpolates_between_base_row_and_near_neighbour(
    spark, small, folder, monkeypatch
):
    monkeypatch.setattr(oversampling, "ROWS_PER_CELL", 300)
    transactions_df = read_table(spark, small, "card_transactions")
    synthetic_rows = sorted(imbalance.oversample(transactions_df, folder).collect())
    real_rows = (
        preparation.column_transform(spark, small).filter("is_fraud = 1").collect()
    )
    vectors_by_id = {row.txn_id: np.array(row.features) for row in real_rows}
    minority_vectors = np.array(list(vectors_by_id.values()))
    is_near = []
    for row in synthetic_rows:
        base = vectors_by_id[row.base_txn_id]
        neighbour = vectors_by_id[row.neighbour_txn_id]
        assert row.base_txn_id != row.neighbour_txn_id
        assert np.allclose(
            row.features, base + row.gap * (neighbour - base), rtol=0, atol=1e-6
        )
        fifth_neighbour_distance = np.sort(
            np.linalg.norm(minority_vectors - base, axis=1)
        )[5]
        is_near.append(
            np.linalg.norm(neighbour - base) <= fifth_neighbour_distance + 1e-9
        )

    assert np.mean(is_near) >= 0.95
    assert [row.synthetic_id for row in synthetic_rows] == list(
        range(len(synthetic_rows))
    )
    assert np.mean([row.gap for row in synthetic_rows]) == pytest.approx(0.5, abs=0.02)
    assert len({row.base_txn_id for row in synthetic_rows}) > 0.95 * len(real_rows)
    counts_df = (
        Table(spark, f"{folder}/balanced")
        .read()
        .groupBy("is_fraud", "is_synthetic")
        .count()
    )
    n_real = len(real_rows)
    n_synthetic = len(synthetic_rows)
    assert collect_sorted_tuples(counts_df) == [
        (0, False, n_real + n_synthetic),
        (1, False, n_real),
        (1, True, n_synthetic),
    ]


def create_skewed_vectors(spark, n_rows, n_partitions):
    """Create a DataFrame in which a third of the rows share the same vector."""
    df = spark.range(0, n_rows, numPartitions=n_partitions)
    return df.selectExpr(
        "id AS key", "1 AS label", "array(if(id % 3 = 0, 0d, id)) AS vector"
    )


def test_smote_handles_skewed_vectors_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(oversampling, "ROWS_PER_CELL", 64)
    synthetic_dfs = [
        oversampling.generate_smote_rows(
            create_skewed_vectors(spark, 300, n), {0: 400, 1: 300}
        )
        for n in (1, 7)
    ]
    rows = collect_sorted_tuples(synthetic_dfs[0])
    assert len(rows) == 100 and rows == collect_sorted_tuples(synthetic_dfs[1])
    assert all(
        vector == [0.0] for _, _, base_key, *_, vector in rows if base_key % 3 == 0
    )


def test_smote_skips_balanced_classes_and_rejects_undersized_classes(spark):
    assert oversampling.generate_smote_rows(
        create_skewed_vectors(spark, 6, 1), {0: 6, 1: 6}
    ).isEmpty()
    for class_counts in ({0: 9, 1: 5}, {1: 9}):
        with pytest.raises(InputError, match="at least 6 rows"):
            oversampling.generate_smote_rows(
                create_skewed_vectors(spark, 5, 1), class_counts
            )


def test_imbalance_strategies_improve_recall_on_same_test_set(spark, small):
    results = {
        row.remedy: row
        for row in training.compare_imbalance_remedies(spark, small).collect()
    }
    baseline = results.pop("none")

    assert set(results) == {"class_weight", "smote", "threshold"}
    for row in results.values():
        assert (row.tp + row.fn, row.fp + row.tn) == (
            baseline.tp + baseline.fn,
            baseline.fp + baseline.tn,
        )
        assert row.recall >= baseline.recall + 0.05 and row.roc_auc >= 0.87
    assert results["smote"].n_fit > baseline.n_fit == results["class_weight"].n_fit
    assert (
        results["threshold"].threshold < 0.5
        and results["threshold"].roc_auc == baseline.roc_auc
    )


def test_nearest_pivots_returns_all_ties():
    vectors = pa.array([[0.0, 0.0], [3.0, 3.0]])
    pivot_ids = pa.array([[7, 8, 9]] * 2)
    pivot_vectors = pa.array([[1.0, 0.0, 3.0, 4.0, 0.0, 1.0]] * 2)
    assert oversampling._nearest_pivots(
        vectors, pivot_ids, pivot_vectors
    ).to_pylist() == [[7, 9], [8]]


def test_cell_assignment_is_independent_of_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "ROWS_PER_CELL", 64)
    points_df = create_skewed_vectors(spark, 100, 3).withColumnRenamed("key", "row")
    expected = collect_sorted_tuples(oversampling._cells(points_df, 1), "row", "cell")
    monkeypatch.setattr(oversampling, "ROWS_PER_PART", 2)
    assert (
        len(expected) == 400
        and collect_sorted_tuples(oversampling._cells(points_df, 1), "row", "cell")
        == expected
    )


def test_reading_synthetic_rows_does_not_recompute_neighbours(spark):
    synthetic_df = oversampling.generate_smote_rows(
        create_skewed_vectors(spark, 30, 2), {0: 40, 1: 30}
    )
    assert "Arrow" not in get_executed_plan(synthetic_df)
