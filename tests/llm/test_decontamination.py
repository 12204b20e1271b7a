import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import decontamination, queries_sql
from coppice.llm.decontamination import compute_benchmark_overlap, remove_contaminated
from coppice.llm.queries import benchmark_contamination
from coppice.llm.wu_manber import PatternSet
from tests.llm import plain
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_matches_sql, create_df, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(1, 9), st.integers(1, 4), st.integers(0, 700), st.integers(0, 99))
def test_pattern_search_matches_brute_force(length, n_symbols, size, seed):
    source, text = np.split(
        np.random.default_rng(seed).integers(n_symbols, size=30 + size), [30]
    )
    starts = np.arange(0, 30 - length, 2)
    patterns = PatternSet(source, starts, starts, length)
    positions, matches = patterns.search(text)
    labels, match_indices = patterns.labels_of(matches)

    source, text = source.tolist(), text.tolist()
    expected = [
        (position, start)
        for position in range(size)
        for start in starts
        if text[position : position + length] == source[start : start + length]
    ]
    assert sorted(zip(positions[match_indices], labels)) == expected


def test_shift_table_skips_most_positions_in_unrelated_text(monkeypatch):
    patterns = PatternSet(np.arange(500), np.arange(488), np.arange(488), 13)
    hashed_positions = []
    block_hashes = patterns._block_hashes

    def block_hashes_spy(text, positions):
        hashed_positions.extend(positions)
        return block_hashes(text, positions)

    monkeypatch.setattr(patterns, "_block_hashes", block_hashes_spy)
    patterns.search(np.random.default_rng(0).integers(500, size=100_000))
    assert len(hashed_positions) < 11_000


@pytest.mark.parametrize("part_bytes", [10**6, 500])
def test_single_and_multi_pass_overlaps_match_brute_force(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(0)
    words = generate_words(0, 300)

    def sample_excerpt(max_words):
        start = rng.randrange(280)
        length = rng.randint(2, max_words)
        return rng.choice([" ", "_", ",\n"]).join(words[start : start + length])

    items = [(item_id, sample_excerpt(30)) for item_id in range(2, 14)]
    items += [
        items[0],
        (2, "É 😀"),
        (None, "ÜNÏ x"),
        (None, "X"),
        (20, None),
        (21, ""),
        (22, "?!"),
    ]
    texts = EDGE_CASE_TEXTS + [
        f"{sample_excerpt(40).upper()} {sample_excerpt(40)}" for _ in range(200)
    ]
    texts.append(" ".join(words * 300))
    result = compute_benchmark_overlap(
        create_documents_df(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
    )

    expected = list(plain.compute_benchmark_overlaps(texts, items))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result, "doc_id", "n_words", "n_hit", "item_ids"
        )
    ] == expected
    assert 50 < sum(n_hit > 0 for _, n_hit, _ in expected) < 200


def test_drops_rows_at_five_percent_overlap_and_keeps_edge_cases(spark):
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "two words")])
    texts = [*EDGE_CASE_TEXTS, "ends in two", "words begin it", "two words" + " a" * 39]
    docs = with_edge_case_rows(
        create_documents_df(spark, [*texts, "Two, words" + " a" * 38])
    )
    clean_docs = with_edge_case_rows(create_documents_df(spark, texts))

    assert collect_sorted_tuples(
        remove_contaminated(docs, benchmark)
    ) == collect_sorted_tuples(clean_docs)
    assert collect_sorted_tuples(
        remove_contaminated(docs, benchmark.limit(0))
    ) == collect_sorted_tuples(docs)
    assert compute_benchmark_overlap(docs, benchmark).count() == docs.count()
    assert compute_benchmark_overlap(
        create_documents_df(spark, []), benchmark
    ).isEmpty()


def test_query_matches_reference_sql(spark, small):
    result = benchmark_contamination(spark, small)
    assert_matches_sql(result, queries_sql.BENCHMARK_CONTAMINATION, small)
    assert not result.filter("contaminated").isEmpty()
