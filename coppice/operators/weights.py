"""Class weights that give every class the same total weight, overall or per bootstrap sample."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from coppice.errors import InputError
from coppice.operators.splits import MAX_CLASSES
from coppice.tasks import SEED

# The bootstrap draws each row Poisson(1) times, so rows can be sampled independently. These are the
# cumulative probabilities of 0, 1, 2, ... draws, up to where they reach 1 in double precision.
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(17))
)


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class present in the data."""
    sizes = dict(df.groupBy(label).count().limit(MAX_CLASSES + 1).collect())
    if len(sizes) > MAX_CLASSES:
        raise InputError(f"{label} holds more than {MAX_CLASSES} classes")
    return sizes


def balanced_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return the weight `n / (k * n_c)` per class, for `n` rows, `k` classes and class size `n_c`."""
    total = sum(sizes.values())
    return {label: total / (len(sizes) * size) for label, size in sizes.items()}


def class_weight_column(label: Column, weights: Mapping[int, float]) -> Column:
    """Return an expression that maps each row's label to its class weight."""
    cases = [when(label.eqNullSafe(value), weight) for value, weight in weights.items()]
    return coalesce(*cases, lit(None).cast("double"))


def with_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a `weight` column with each row's balanced class weight."""
    weights = balanced_weights(class_sizes(df, label))
    return df.withColumn("weight", class_weight_column(col(label), weights))


def bootstrap_count(key: Column, tree_id: Column, seed: int = SEED) -> Column:
    """Return a row's count in a tree's bootstrap sample, derived statelessly from a hash."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), key, tree_id), 11) / 2.0**53
    draws = when(uniform < POISSON_CDF[0], 0)
    for count, bound in enumerate(POISSON_CDF[1:], start=1):
        draws = draws.when(uniform < bound, count)
    return draws.otherwise(len(POISSON_CDF))


def per_tree_weights(
    df: DataFrame, key: str, label: str, n_trees: int, seed: int = SEED
) -> DataFrame:
    """Return the row count (`class_rows`), bootstrap `draws` and `weight` per tree and class.

    The samples are never materialized. Draws are aggregated map-side, so only one row per tree,
    class and partition is shuffled.
    """
    draw_counts_df = (
        df.select(key, label, explode(sequence(lit(0), lit(n_trees - 1))).alias("tree"))
        .groupBy("tree", label)
        .agg(
            F.count("*").alias("class_rows"),
            F.sum(bootstrap_count(col(key), col("tree"), seed)).alias("draws"),
        )
    )
    tree_window = Window.partitionBy("tree")
    n_sampled_classes = count_if(col("draws") > 0).over(tree_window)
    weight = try_divide(
        F.sum("draws").over(tree_window), n_sampled_classes * col("draws")
    )
    return draw_counts_df.withColumn("weight", weight)
