"""Exact Jaccard self-join of token sets, distributed across tasks as pairs of signature trees.

The join uses prefix filtering: with tokens sorted by ascending frequency, two similar sets must
share a prefix token. Sets with the same leading prefix token form a block (the `grove` column),
which is split into trees of bounded size. Trees are compared only if their blocks share a prefix
token, and each pair of sets is compared at most once. A tree pair emits one row per matched set
rather than one per matching pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from coppice.llm.arrays import lengths_to_offsets
from coppice.llm.cliques import build_clique_edges
from coppice.llm.components import connected_components
from coppice.llm.documents import broadcast_if_small, checkpoint_and_release, union_all
from coppice.llm.signature_trees import TokenSets, find_similar_pairs
from coppice.llm.texts import to_list_array
from coppice.operators.relational import join_lookup
from coppice.sources.folders import checkpoint

SETS_PER_TREE = 256
TOKENS_PER_TREE = 1 << 18

# A token's rank packs log2 of its frequency into the high bits, above this many bits of the token.
_TOKEN_BITS = 57


def min_required_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of tokens a set of this size shares with any similar set."""
    scaled = size.cast("long") * threshold.numerator + (threshold.denominator - 1)
    return call_function("div", scaled, lit(threshold.denominator))


def build_similarity_edges(
    sets: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return `node, root` edges that connect similar sets.

    `sets` is a materialized DataFrame of `node, weight, tokens`. With `count_links`, a node's
    `n_links` values sum to the total weight of all sets similar to it.

    Large groups of near-duplicates first go through a linear pass. The sets it resolves are not
    compared with each other again: those found to be connected or, with `count_links`, those
    proven to form a clique. Each unresolved set is compared with the whole group.
    """
    members = checkpoint_and_release(_build_prefixes(sets, threshold))
    blocks, prepass_edges = _groves(members), []
    skewed_blocks = blocks.filter(col("n_trees") > 2)
    if not skewed_blocks.isEmpty():
        skewed_members = checkpoint(_merge_skewed_blocks(members, skewed_blocks))
        if count_links:
            edges = roots = build_clique_edges(sets, skewed_members, threshold)
        else:
            merged_blocks = _groves(skewed_members)
            edges = _traverse(
                sets,
                skewed_members,
                merged_blocks,
                _build_ring_tree_pairs(merged_blocks),
                threshold,
            )
            roots = _find_large_components(edges)
        members = checkpoint(_reblock_by_component(members, roots))
        blocks, prepass_edges = _groves(members), [edges]
    remaining_edges = _traverse(
        sets, members, blocks, _build_tree_pairs(members, blocks, threshold), threshold
    )
    return union_all([*prepass_edges, remaining_edges])


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets whose prefix contains shared tokens, with the ranks of those tokens.

    A set's blocking key is the first token at the highest frequency level in its prefix. This
    skips rare tokens shared by chance, so near-duplicates land in the same block.
    """
    postings = sets.select("node", explode("tokens").alias("token"))
    level = floor(log2(count("*")))
    shared_tokens = (
        postings.groupBy("token").agg(level.alias("level")).filter(col("level") > 0)
    )
    rank = shiftleft("level", _TOKEN_BITS) + shiftrightunsigned(
        "token", 64 - _TOKEN_BITS
    )
    ranked = (
        join_lookup(postings, shared_tokens, ["token"], "inner")
        .groupBy("node")
        .agg(sort_array(collect_list(rank)).alias("ranks"))
        .join(sets.select("node", F.size("tokens").cast("long").alias("size")), "node")
    )
    prefix_length = (
        F.size("ranks") - min_required_overlap(col("size"), threshold) + 1
    ).cast("int")
    max_level = shiftright(element_at("prefix", -1), _TOKEN_BITS)
    block_key = F.filter(
        "prefix", lambda rank: shiftright(rank, _TOKEN_BITS) == max_level
    )[0]
    return (
        ranked.filter(prefix_length > 0)
        .select("node", "size", F.slice("ranks", 1, prefix_length).alias("prefix"))
        .withColumns({"grove": block_key, "is_settled": lit(False)})
    )


def _merge_skewed_blocks(members: DataFrame, skewed_blocks: DataFrame) -> DataFrame:
    """Return the members of skewed blocks and their related blocks, re-keyed to the largest one.

    Near-duplicates whose leading token was edited out form a separate block keyed by the next
    token, which also appears in the prefix of most sets in the main block.
    """
    skewed_blocks = skewed_blocks.select(
        "grove", struct("n_sets", "grove").alias("main")
    )
    block_mapping = checkpoint(
        members.join(broadcast_if_small(skewed_blocks), "grove")
        .select("main", explode("prefix").alias("rank"))
        .groupBy("main", "rank")
        .agg(count("*").alias("n_holders"))
        .filter(2 * col("n_holders") > col("main.n_sets"))
        .groupBy(col("rank").alias("grove"))
        .agg(F.max("main").alias("main"))
    )
    mapped_members = members.join(broadcast_if_small(block_mapping), "grove")
    return mapped_members.select("node", "size", "main.grove", "is_settled")


def _find_large_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for all nodes, roots included, in components big enough to fill a tree."""
    roots = connected_components(edges)
    large_components = checkpoint(
        roots.groupBy("root").count().filter(col("count") >= SETS_PER_TREE)
    )
    self_edges = large_components.select("root", col("root").alias("node"))
    return roots.join(
        broadcast_if_small(large_components), "root", "left_semi"
    ).unionByName(self_edges)


def _reblock_by_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Move each component to its own block, with a negative key that cannot collide with a rank."""
    block_keys = (
        roots.select("root")
        .distinct()
        .withColumn("own", -1 - monotonically_increasing_id())
    )
    resolved = roots.join(broadcast_if_small(checkpoint(block_keys)), "root").select(
        "node", "own"
    )
    updates = {"grove": coalesce("own", "grove"), "is_settled": col("own").isNotNull()}
    return members.join(resolved, "node", "left").withColumns(updates).drop("own")


def _groves(members: DataFrame) -> DataFrame:
    trees_needed = greatest(count("*") / SETS_PER_TREE, F.sum("size") / TOKENS_PER_TREE)
    return checkpoint(
        members.groupBy("grove").agg(
            count("*").alias("n_sets"),
            F.sum("size").alias("n_tokens"),
            least(ceil(trees_needed), count("*")).alias("n_trees"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            ((count("*") == 1) | F.max("is_settled")).alias("is_settled"),
        )
    )


def _build_tree_pairs(
    members: DataFrame, groves: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate `host, guest` tree pairs. `guest` is null for a tree's self-join.

    The guest tree is replicated to its host, so it comes from the block with fewer tokens.
    """
    postings = members.select("grove", explode("prefix").alias("rank")).distinct()
    postings = join_lookup(postings, groves, ["grove"], "inner")
    hosts, guests = (
        postings.select("rank", struct(*groves.columns).alias(side))
        for side in ("a", "b")
    )
    a, b = col("a"), col("b")
    is_same_block = a["grove"] == b["grove"]
    is_guest_smaller = array(b["n_tokens"], b["grove"]) < array(
        a["n_tokens"], a["grove"]
    )
    size_filter = least(a["largest"], b["largest"]) >= min_required_overlap(
        greatest(a["smallest"], b["smallest"]), threshold
    )
    pairs = hosts.join(guests, "rank").filter(
        is_same_block & ~a["is_settled"] | is_guest_smaller & size_filter
    )
    i, j = col("i"), col("j")
    max_guest_index = when(is_same_block, i).otherwise(b["n_trees"] - 1)
    return (
        pairs.select("a", "b", explode(sequence(lit(0), a["n_trees"] - 1)).alias("i"))
        .distinct()
        .withColumn("j", explode(sequence(lit(0), max_guest_index)))
        .select(
            _tree_key(a["grove"], i).alias("host"),
            when(~is_same_block | (i != j), _tree_key(b["grove"], j)).alias("guest"),
        )
    )


def _build_ring_tree_pairs(groves: DataFrame) -> DataFrame:
    """Pair each tree `i` in a block with the next tree in a ring and with tree `i // 2`.

    The `i // 2` edges keep paths short and keep the graph connected when a tree is empty.
    """
    block_key = col("grove")
    i = col("i")
    j = col("j")
    trees = groves.withColumn("i", explode(sequence(lit(0), col("n_trees") - 1)))
    neighbors = array_distinct(array((i + 1) % col("n_trees"), shiftright(i, 1)))
    pairs = trees.withColumn("j", explode(neighbors)).filter(i != j)
    return pairs.select(
        _tree_key(block_key, i).alias("host"), _tree_key(block_key, j).alias("guest")
    )


def _tree_key(grove: Column, tree_index: Column) -> Column:
    return struct(grove.alias("grove"), tree_index.alias("number"))


def _traverse(
    sets: DataFrame,
    members: DataFrame,
    groves: DataFrame,
    meetings: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    tree_key = _tree_key(col("grove"), pmod(xxhash64("node"), col("n_trees")))
    trees = (
        members.join(broadcast_if_small(groves.select("grove", "n_trees")), "grove")
        .select("node", tree_key.alias("tree"))
        .join(sets, "node")
        .groupBy("tree")
        .agg(collect_list(struct("node", "weight", "tokens")).alias("sets"))
    )
    cross_pairs = meetings.join(trees.toDF("guest", "guests"), "guest")
    self_pairs = meetings.filter(col("guest").isNull())
    tree_pairs = cross_pairs.unionByName(self_pairs, allowMissingColumns=True)
    tree_pairs = tree_pairs.join(trees.toDF("host", "hosts"), "host")

    @arrow_udf("array<struct<node long, root long, n_links long>>")
    def find_edges(hosts: pa.Array, guests: pa.Array) -> pa.Array:
        results = [
            _join_tree_pair(host.values, guest.values, threshold)
            for host, guest in zip(hosts, guests)
        ]
        columns = dict(
            zip(("node", "root", "n_links"), np.concatenate(results, axis=1))
        )
        return to_list_array(
            lengths_to_offsets([edges.shape[1] for edges in results]), columns
        )

    edges = tree_pairs.select(inline(find_edges("hosts", "guests")))
    return checkpoint(
        edges.groupBy("node", "root").agg(F.sum("n_links").alias("n_links"))
    )


def _join_tree_pair(
    hosts: pa.StructArray, guests: pa.StructArray | None, threshold: Fraction
) -> np.ndarray:
    """Return each matched node, its local component's minimum node and its total neighbor weight."""
    if guests is None:
        members, (src, dst) = hosts, find_similar_pairs(
            _to_token_sets(hosts), None, threshold
        )
    else:
        src, dst = find_similar_pairs(
            _to_token_sets(hosts), _to_token_sets(guests), threshold
        )
        members = pa.concat_arrays([hosts, guests])
        dst = dst + len(hosts)
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    nodes = members.field("node").to_numpy()
    roots = nodes.copy()
    n_links = np.zeros_like(nodes)
    np.add.at(n_links, src, members.field("weight").to_numpy()[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return np.stack([nodes, roots, n_links])[:, n_links > 0]


def _to_token_sets(members: pa.StructArray) -> TokenSets:
    tokens = members.field("tokens")
    return TokenSets(
        tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy().astype(np.int64)
    )
