import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.errors import InputError
from coppice.llm import documents as helpers
from coppice.llm import queries_sql, set_join, signature_trees
from coppice.llm.cliques import build_clique_edges
from coppice.llm.components import connected_components
from coppice.llm.jaccard import SimilarityConfig, similar_groups, remove_near_duplicates
from coppice.llm.queries import near_copy_groups
from coppice.llm.signature_trees import TokenSets, find_similar_pairs
from tests.llm import plain
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_tuples

token_sets_strategy = st.lists(
    st.sets(st.integers(0, 8), min_size=1), min_size=1, max_size=40
)


def pack_sets(sets):
    tokens = [token for token_set in sets for token in token_set]
    return TokenSets(np.array(tokens), np.array(list(map(len, sets))))


def generate_near_duplicates(seed, n_words, n_copies, max_edits):
    """Generate a base text and variants with a few word substitutions, insertions or deletions.

    Each variant is derived from either the base text or the previous variant.
    """
    rng = random.Random(seed)
    variants = [generate_words(seed, n_words)]
    for _ in range(n_copies):
        words = list(rng.choice([variants[0], variants[0], variants[-1]]))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = generate_words(rng.random(), pos % 2)
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.fixture(scope="module")
def texts():
    passage = " ".join(generate_words("passage", 60))
    corpus = EDGE_CASE_TEXTS * 2 + [
        "A b",
        "a  B",
        "b a",
        "a b a b a b a",
        "a b a b a b a b",
    ]
    corpus += generate_near_duplicates("hot", 80, 150, 3) + generate_near_duplicates(
        "long", 20_000, 2, 300
    )
    corpus += [
        text
        for n in range(40)
        for text in generate_near_duplicates(n, 5 + 3 * n, n % 5, 2)
    ]
    corpus += [f"{passage} {' '.join(generate_words(n, n))}" for n in range(40)]
    random.Random(0).shuffle(corpus)
    return corpus


@settings(deadline=None, database=None, derandomize=True)
@given(
    token_sets_strategy,
    st.none() | token_sets_strategy,
    st.fractions(Fraction(1, 9), 1, max_denominator=9),
)
def test_dual_tree_traversal_matches_brute_force(left, right, threshold):
    expected = [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right or left)
        if (right or i < j) and len(a & b) >= threshold * len(a | b)
    ]
    pairs = zip(
        *find_similar_pairs(pack_sets(left), right and pack_sets(right), threshold)
    )
    assert sorted(pair if right else tuple(sorted(pair)) for pair in pairs) == expected


def test_traversal_prunes_dissimilar_internal_nodes(monkeypatch):
    compared_nodes = []
    may_be_similar = signature_trees._may_be_similar

    def may_be_similar_spy(left, left_nodes, *args):
        compared_nodes.extend(left_nodes)
        return may_be_similar(left, left_nodes, *args)

    monkeypatch.setattr(signature_trees, "_may_be_similar", may_be_similar_spy)
    sets = pack_sets([range(10 * n, 10 * n + 10) for n in range(256)])
    assert len(find_similar_pairs(sets, sets, Fraction(4, 5))[0]) == 256
    assert len(compared_nodes) < 256**2 / 40


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "width, threshold, count_links", [(4, 0.85, True), (5, 0.8, False), (2, 0.3, True)]
)
def test_groups_and_degrees_match_brute_force_when_split_across_trees(
    spark, texts, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(set_join, "SETS_PER_TREE", 8)
    monkeypatch.setattr(set_join, "TOKENS_PER_TREE", 30_000)
    monkeypatch.setattr(helpers, "MAX_BROADCAST_ROWS", 10)
    result = similar_groups(
        create_documents_df(spark, texts),
        SimilarityConfig(width, threshold),
        count_links,
    )
    expected = plain.find_near_duplicate_groups(texts, width, threshold)
    assert collect_sorted_tuples(result) == [
        row[: len(result.columns)] for row in expected
    ]


def test_clique_contains_sets_within_half_max_distance_of_core(spark):
    core = list(range(40))
    near_sets = [core[4:], core[:-4], [*core, *range(50, 55)], [*core, *range(60, 65)]]
    far_sets = [core[:10] + core[15:], [*core, *range(70, 76)], [99]]
    rows = [
        (node, node + 1, tokens, 7) for node, tokens in enumerate(near_sets + far_sets)
    ]
    sets_df = create_df(
        spark, "node long, weight long, tokens array<long>, grove long", rows
    )
    edges = build_clique_edges(sets_df.drop("grove"), sets_df, Fraction(4, 5))
    assert collect_sorted_tuples(edges) == [(0, 0, 9), (1, 0, 8), (2, 0, 7), (3, 0, 6)]


@pytest.mark.parametrize("count_links", [True, False])
def test_large_near_duplicate_group_compares_few_tree_pairs(
    spark, monkeypatch, count_links
):
    words = generate_words("crowd", 120)
    pair_counts = []
    traverse = set_join._traverse
    edits = [(n, n % len(words)) for n in range(600)]
    variants = [
        " ".join([*words[:pos], f"edit{n}", *words[pos + 1 :]]) for n, pos in edits
    ]

    def traverse_spy(sets, members, groups, tree_pairs, threshold):
        pair_counts.append(tree_pairs.count())
        return traverse(sets, members, groups, tree_pairs, threshold)

    monkeypatch.setattr(set_join, "SETS_PER_TREE", 4)
    monkeypatch.setattr(set_join, "_traverse", traverse_spy)
    result = similar_groups(
        create_documents_df(spark, variants), count_links=count_links
    )
    assert set(collect_sorted_tuples(result.drop("doc_id", "n_shingles"))) == {
        (0, 599) if count_links else (0,)
    }
    assert sum(pair_counts) <= 2 * len(variants) / 4


def test_threshold_is_inclusive_and_edge_case_rows_are_kept_once(spark):
    def make_text(n_words, prefix):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    retained_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:3]]
    retained_texts += [
        make_text(21, "a"),
        make_text(21, "b"),
        make_text(26, "b"),
        make_text(24, "c"),
    ]
    docs = with_edge_case_rows(
        create_documents_df(
            spark, [*retained_texts, "X", make_text(25, "a"), make_text(20, "c")]
        )
    )
    expected = plain.with_conflicting_columns(
        create_documents_df(spark, retained_texts)
    )

    assert collect_sorted_tuples(remove_near_duplicates(docs)) == collect_sorted_tuples(
        expected
    )
    assert similar_groups(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(InputError):
        SimilarityConfig(threshold=0)


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(0).sample(range(1, 301), 300)
    edges = [
        *zip(nodes, nodes[1:]),
        *[(1500, leaf) for leaf in range(1000, 1100)],
        (7000, 7000),
    ]
    result = connected_components(
        create_df(spark, "root long, node long", map(sorted, edges))
    )
    expected = [(n, 1) for n in range(2, 301)] + [
        (n, 1000) for n in [*range(1001, 1100), 1500]
    ]
    assert collect_sorted_tuples(result, "node", "root") == expected


def test_query_matches_reference_sql(spark, small):
    assert_matches_sql(
        near_copy_groups(spark, small), queries_sql.NEAR_COPY_GROUPS, small
    )
