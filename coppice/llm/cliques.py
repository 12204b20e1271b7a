"""Find cliques of mutually similar sets without pairwise comparisons.

Take any `core` set of tokens. If two sets are missing `m` core tokens in total and have `e` extra
tokens in total, their intersection is at least `core - m` and their union at most `core + e`.
Their Jaccard similarity is at least `t` if `m + t * e <= (1 - t) * core`, so sets that each use at
most half of that budget form a clique.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    xxhash64,
)

from coppice.llm.documents import broadcast_if_small, checkpoint_and_release
from coppice.operators.relational import top_n_per_group
from coppice.sources.folders import checkpoint

# Sets sampled per group to pick its core. A poor sample shrinks the clique but never invalidates it.
CORE_SAMPLE_SIZE = 15


def build_clique_edges(
    sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `node, root, n_links` for the sets in each group's clique; `root` is its minimum node.

    `sets` has columns `node, weight, tokens`. `groups` is checkpointed and assigns some of the sets
    to groups as `node, grove`. `n_links` is the total weight of the other clique members. Sets
    outside the clique are omitted, but may still be similar to other sets.
    """
    groups = groups.select("node", "grove")
    grouped_sets = sets.join(broadcast_if_small(groups), "node")
    cores = broadcast_if_small(
        checkpoint(_find_core_tokens(sets, groups)), size("core")
    )
    overlap_stats = grouped_sets.join(cores, "grove").select(
        "node",
        "grove",
        "weight",
        size("tokens").cast("long").alias("size"),
        size("core").cast("long").alias("core_size"),
        size(array_intersect("tokens", "core")).alias("overlap"),
    )
    core_size = col("core_size")
    overlap = col("overlap")
    numerator, denominator = threshold.as_integer_ratio()
    cost = denominator * (core_size - overlap) + numerator * (col("size") - overlap)
    members = checkpoint_and_release(overlap_stats).filter(
        2 * cost <= (denominator - numerator) * core_size
    )

    totals = members.groupBy("grove").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    n_links = (col("total") - col("weight")).alias("n_links")
    with_totals = members.join(broadcast_if_small(checkpoint(totals)), "grove")
    return checkpoint(with_totals.select("node", "root", n_links))


def _find_core_tokens(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the tokens present in a majority of each group's sampled sets.

    A core is at most twice the size of the largest sampled set.
    """
    sample = top_n_per_group(groups, ["grove"], [xxhash64("node")], CORE_SAMPLE_SIZE)
    sample = sample.withColumn("n_voters", count("*").over(Window.partitionBy("grove")))
    return (
        sets.join(broadcast_if_small(checkpoint(sample)), "node")
        .select("grove", "n_voters", explode("tokens").alias("token"))
        .groupBy("grove", "n_voters", "token")
        .agg(count("*").alias("n_votes"))
        .filter(2 * col("n_votes") > col("n_voters"))
        .groupBy("grove")
        .agg(collect_list("token").alias("core"))
    )
