import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, desc, lit

from coppice.errors import InputError
from coppice.operators.splits import (
    assign_folds,
    first_test_rows,
    allocate_test_counts,
    shuffled_order,
    split,
)
from coppice.queries import preparation
from tests.support import create_df, run_sql, collect_sorted_tuples


def create_labels_df(spark, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return create_df(spark, "id bigint, label int", enumerate(labels))


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ([165, 135], [33, 27]),
        ([100, 100, 101], [20, 20, 21]),
        ([3, 3, 3], [1, 1, 0]),
        ([15], [3]),
    ],
)
def test_allocates_test_counts_per_class(sizes, quotas):
    assert list(allocate_test_counts(dict(enumerate(sizes)), 0.2).values()) == quotas


@settings(database=None)
@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=6))
def test_allocated_counts_sum_to_test_size_and_are_proportional(sizes):
    n_test = -(-sum(sizes) // 5)
    test_counts = allocate_test_counts(dict(enumerate(sizes)), 0.2)
    assert sum(test_counts.values()) == n_test
    assert all(
        test_counts[label] - size * n_test // sum(sizes) in (0, 1)
        for label, size in enumerate(sizes)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("sizes", [(9000, 2500, 2), (3, 3, 3)])
def test_split_holds_out_first_shuffled_rows_of_each_class(spark, sizes):
    df = create_labels_df(spark, *sizes)
    remaining_counts = allocate_test_counts(dict(enumerate(sizes)), 0.2)
    expected = []
    for row in df.orderBy(shuffled_order("id")).collect():
        expected.append((*row, remaining_counts[row.label] > 0))
        remaining_counts[row.label] -= 1
    assert collect_sorted_tuples(split(df, "id", "label")) == sorted(expected)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = create_labels_df(spark, 501).withColumn("id", concat(lit("file.csv:"), "id"))
    baseline = collect_sorted_tuples(split(df, "id"))
    assert sum(is_test for *_, is_test in baseline) == 101
    assert (
        collect_sorted_tuples(split(df.orderBy(desc("id")).repartition(3), "id"))
        == baseline
    )
    assert collect_sorted_tuples(split(df, "id", seed=43)) != baseline


def test_split_of_empty_input_is_empty(spark):
    assert split(create_labels_df(spark), "id", "label").isEmpty()


def test_split_rejects_invalid_input(spark):
    with pytest.raises(InputError, match="label = 1 has fewer than two rows"):
        split(create_labels_df(spark, 10, 1), "id", "label")
    with pytest.raises(InputError, match="at most 100 classes"):
        split(create_labels_df(spark, 300), "id", "id")
    with pytest.raises(InputError, match="between 0 and 1"):
        split(create_labels_df(spark, 10), "id", test_share=1)


def test_folds_are_balanced_overall_and_per_class(spark):
    rows = assign_folds(create_labels_df(spark, 1003, 52, 2), "id", "label").collect()
    for labels in ({0}, {1}, {2}, {0, 1, 2}):
        counts = Counter(row.fold for row in rows if row.label in labels)
        fold_sizes = [counts[fold] for fold in range(5)]
        assert (
            max(fold_sizes) - min(fold_sizes) <= 1 and sum(fold_sizes) == counts.total()
        )


def test_first_test_rows_follow_shuffled_order(spark):
    split_df = split(create_labels_df(spark, 20, 20), "id", "label")
    shuffled_ids = [
        row.id
        for row in split_df.filter("is_test").orderBy(shuffled_order("id")).collect()
    ]
    for limit in (5, 50):
        head_df = first_test_rows(split_df.repartition(4), "id", limit)
        assert collect_sorted_tuples(head_df, "row_no", "id") == list(
            enumerate(shuffled_ids[:limit], start=1)
        )


def test_holdout_split_has_exact_size_and_is_evenly_distributed(spark, small):
    test_flags = [
        is_test
        for _, _, is_test in collect_sorted_tuples(
            preparation.holdout_split(spark, small)
        )
    ]
    assert run_sql("SELECT count(*) FROM flower_samples", small)[1] == [
        (len(test_flags),)
    ]
    assert sum(test_flags) == math.ceil(len(test_flags) / 5)
    assert all(
        130 < sum(test_flags[start : start + 1000]) < 270
        for start in range(0, 5000, 500)
    )


def test_stratified_split_deduplicates_transactions(spark, odd):
    sql = "SELECT is_fraud, count(DISTINCT txn_id) FROM card_transactions GROUP BY is_fraud"
    class_sizes = {
        label: size for label, size in run_sql(sql, odd)[1] if label in (0, 1)
    }
    rows = preparation.stratified_split(spark, odd).collect()
    assert Counter(row.is_fraud for row in rows) == class_sizes
    assert Counter(row.is_fraud for row in rows if row.is_test) == allocate_test_counts(
        class_sizes, 0.2
    )
