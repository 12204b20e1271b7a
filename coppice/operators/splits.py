"""Train/test splits and folds with exact sizes, independent of partitioning and row order.

Rows are ordered randomly by a seeded hash of their key and split at exact ranks, without a global
sort. A histogram of the hashes locates the small bucket that contains each split boundary, and
only those buckets are ranked. Each boundary row's hash and key then become literals, and every
row is assigned to a split by comparing against them.

The key must be unique. Neither the key nor the stratification column may contain nulls.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from coppice.errors import InputError
from coppice.operators.ordering import with_row_numbers
from coppice.tasks import SEED, TEST_FRACTION

MAX_CLASSES = 100
BUCKET_BITS = 10


def shuffled_order(key: str, seed: int = SEED) -> Column:
    """Return a sort key that puts rows in a reproducible random order."""
    return struct(xxhash64(lit(seed), key).alias("draw"), col(key).alias("key"))


def allocate_test_counts(
    sizes: Mapping[Hashable, int], test_share: float
) -> dict[Hashable, int]:
    """Allocate `ceil(test_share * n)` test rows across classes by the largest remainder method.

    Ties go to the lower label.
    """
    return _allocate_counts(
        sizes, math.ceil(Fraction(str(test_share)) * sum(sizes.values()))
    )


def split(
    rows: DataFrame,
    key: str,
    stratify_col: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add an `is_test` column that is true for exactly `ceil(test_share * n)` random rows.

    If `stratify_col` is given, its class proportions are preserved in both splits.
    """
    if not 0 < test_share < 1:
        raise InputError(f"the test share must lie between 0 and 1, not {test_share}")
    index = _StratifiedHashIndex(rows, key, stratify_col, seed)
    singleton_classes = [label for label, size in index.sizes.items() if size < 2]
    if stratify_col and singleton_classes:
        raise InputError(
            f"cannot stratify: {stratify_col} = {singleton_classes[0]} has fewer than two rows"
        )
    quotas = allocate_test_counts(index.sizes, test_share)
    return rows.withColumn(
        "is_test", index.part({label: [n] for label, n in quotas.items()}) == 0
    )


def stratified_sample(
    rows: DataFrame, key: str, stratify_col: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return a stratified sample of exactly `sample_size` rows, or all rows if there are fewer."""
    index = _StratifiedHashIndex(rows, key, stratify_col, seed)
    quotas = _allocate_counts(index.sizes, min(sample_size, sum(index.sizes.values())))
    return rows.filter(index.part({label: [n] for label, n in quotas.items()}) == 0)


def assign_folds(
    rows: DataFrame,
    key: str,
    stratify_col: str | None = None,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a random zero-based `fold`; fold sizes differ by at most one, overall and per class."""
    if n_folds < 2:
        raise InputError("cross-validation needs at least two folds")
    index = _StratifiedHashIndex(rows, key, stratify_col, seed)
    boundaries, n_assigned = {}, 0
    for label, size in sorted(index.sizes.items()):
        # Allocate round-robin, starting each class at the fold where the previous one left off.
        fold_sizes = [
            len(range((fold - n_assigned) % n_folds, size, n_folds))
            for fold in range(n_folds)
        ]
        boundaries[label] = list(accumulate(fold_sizes[:-1]))
        n_assigned += size
    return rows.withColumn("fold", index.part(boundaries))


def first_test_rows(
    split_df: DataFrame, key: str, count: int, seed: int = SEED
) -> DataFrame:
    """Return the first `count` test rows in shuffled order, with a one-based `row_no`."""
    test_df = split_df.filter("is_test").select(
        shuffled_order(key, seed).alias("_order"), "*"
    )
    head_df = test_df.orderBy("_order").limit(count)
    return (
        head_df.agg(sort_array(collect_list(struct(*head_df.columns))).alias("head"))
        .select(posexplode("head").alias("position", "row"))
        .select((col("position") + 1).alias("row_no"), "row.*")
        .drop("_order")
    )


def _allocate_counts(sizes: Mapping[Hashable, int], count: int) -> dict[Hashable, int]:
    total = sum(sizes.values())
    quotas = {label: size * count // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * count % total), label)
    )
    for label in by_remainder[: count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


class _StratifiedHashIndex:
    """Per-class histograms of key hashes, used to look up rows by their rank in shuffled order."""

    def __init__(
        self, rows: DataFrame, key: str, stratify_col: str | None, seed: int
    ) -> None:
        self._label = col(stratify_col) if stratify_col else lit(0)
        self._order = shuffled_order(key, seed)
        self._cards = rows.select(
            self._label.alias("label"),
            shiftright(self._order["draw"], 64 - BUCKET_BITS).alias("bucket"),
            self._order["draw"].alias("draw"),
            col(key).alias("key"),
        )
        max_buckets = MAX_CLASSES << BUCKET_BITS
        bucket_counts = (
            self._cards.groupBy("label", "bucket")
            .count()
            .limit(max_buckets + 1)
            .collect()
        )
        self._histograms: dict[Hashable, dict[int, int]] = defaultdict(dict)
        for label, bucket, count in sorted(bucket_counts, key=lambda row: row.bucket):
            self._histograms[label][bucket] = count
        if None in self._histograms or len(self._histograms) > MAX_CLASSES:
            raise InputError(
                f"{stratify_col} must hold at most {MAX_CLASSES} classes and no null"
            )
        self.sizes = {
            label: sum(counts.values()) for label, counts in self._histograms.items()
        }

    def part(self, boundaries: Mapping[Hashable, Sequence[int]]) -> Column:
        """Return each row's zero-based split index; boundary `n` follows a class's first `n` rows."""
        ranks = [
            (label, rank)
            for label, class_ranks in boundaries.items()
            for rank in class_ranks
        ]
        locations = {
            boundary: self._spot(*boundary) for boundary in ranks if boundary[1] > 0
        }
        sort_keys = self._cards_at(set(locations.values()))
        split_index = lit(0)
        for label, class_ranks in boundaries.items():
            after_boundary_flags = [
                (
                    self._is_after(*sort_keys[locations[label, rank]]).cast("int")
                    if rank
                    else lit(1)
                )
                for rank in class_ranks
            ]
            split_index = when(
                self._label == label, sum(after_boundary_flags)
            ).otherwise(split_index)
        return split_index

    def _is_after(self, boundary_hash: int, key: Hashable) -> Column:
        row_hash = self._order["draw"]
        row_key = self._order["key"]
        return (row_hash > boundary_hash) | (
            (row_hash == boundary_hash) & (row_key > key)
        )

    def _spot(self, label: Hashable, rank: int) -> tuple[Hashable, int, int]:
        """Return (label, bucket, position within the bucket) for the row at `rank` in a class."""
        histogram = self._histograms[label]
        offsets = list(accumulate(histogram.values(), initial=0))
        index = bisect_left(offsets, rank) - 1
        return label, list(histogram)[index], rank - offsets[index]

    def _cards_at(self, locations: set[tuple]) -> dict[tuple, tuple]:
        """Look up the hash and key of the row at each location, ranking only the buckets needed."""
        if not locations:
            return {}
        _, buckets, positions = zip(*locations)
        candidates_df = self._cards.filter(col("bucket").isin(*buckets))
        ranked_df = with_row_numbers(
            candidates_df, ["label", "bucket"], ["draw", "key"], "place"
        )
        matches = ranked_df.filter(col("place").isin(*positions)).collect()
        return {
            (row.label, row.bucket, row.place): (row.draw, row.key) for row in matches
        }
