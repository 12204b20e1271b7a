"""Test each pipeline stage against a brute-force reference, and test the shared helpers."""

import pytest

import corpus_pipeline
from coppice.llm import documents as helpers
from coppice.llm.documents import deduplicate_by_doc_id
from coppice.sources.frames import read_table
from tests.llm import plain
from tests.llm.plain import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import get_executed_plan, create_df, collect_sorted_tuples


def test_each_stage_processes_full_output_of_previous_stage(
    spark, small, folder, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "work_folder", lambda spark, purpose: folder)
    pieces_df = corpus_pipeline.run(spark, small)
    raw_df = read_table(spark, small, "documents")
    stage_dfs = [
        spark.read.parquet(f"{folder}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == raw_df.schema for df in stage_dfs)
    non_toxic, deduplicated, decontaminated, redacted = (
        dict(collect_sorted_tuples(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = read_table(spark, small, "labels").filter("quality = 1").collect()
    assert sum(
        (row.doc_id in non_toxic) == bool(row.toxic) for row in labels
    ) <= 0.02 * len(labels)

    groups = plain.find_near_duplicate_groups(list(non_toxic.values()), 5, 0.8)
    assert list(deduplicated) == [
        doc_id for doc_id, group in zip(non_toxic, groups) if group[0] == group[2]
    ]

    benchmark_items = read_table(spark, small, "benchmark").collect()
    overlaps = plain.compute_benchmark_overlaps(deduplicated.values(), benchmark_items)
    clean_ids = [
        doc_id
        for doc_id, (size, n_hits, _) in zip(deduplicated, overlaps)
        if not n_hits or 20 * n_hits < size
    ]
    assert list(decontaminated) == list(redacted) == clean_ids
    assert len(clean_ids) < len(deduplicated) < len(non_toxic) < raw_df.count()

    changed_ids = [
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    ]
    assert changed_ids and changed_ids == [
        doc_id
        for doc_id in decontaminated
        if plain.secret_spans(decontaminated[doc_id])
    ]
    assert not any(map(plain.secret_spans, redacted.values()))
    assert [
        doc_id
        for (doc_id,) in collect_sorted_tuples(pieces_df.filter("piece = 0"), "doc_id")
    ] == clean_ids


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 200_000))]
    docs_df = with_edge_case_rows(create_documents_df(spark, texts))
    result_df = stage(spark, docs_df, tiny)

    if stage is corpus_pipeline.pack:
        assert collect_sorted_tuples(result_df.filter("piece = 0"), "doc_id") == [
            (n,) for n in range(len(texts))
        ]
    else:
        distinct_df = docs_df.dropna(subset="doc_id").distinct()
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
            distinct_df if stage is corpus_pipeline.drop_near_copies else docs_df
        )
        assert result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), tiny).isEmpty()


def test_deduplicate_by_doc_id_keeps_row_with_max_text(spark):
    rows = [(1, "a", "fr"), (1, "b", "de"), (1, None), (2, None), (None, "c")]
    deduplicated_df = deduplicate_by_doc_id(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "lang") == [
        (1, "b", "de"),
        (2, None, None),
    ]
    assert "Exchange" not in get_executed_plan(
        deduplicate_by_doc_id(create_documents_df(spark, ["a", "b"]))
    )


@pytest.mark.usefixtures("as_if_large")
def test_broadcast_if_small_respects_row_count_threshold(spark, monkeypatch):
    monkeypatch.setattr(helpers, "MAX_BROADCAST_ROWS", 10)
    for n_rows in (10, 11):
        joined_df = spark.range(100).join(
            helpers.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == (n_rows == 10)
