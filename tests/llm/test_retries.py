"""Test that results are unchanged when every task reading documents fails midway and is retried."""

import pytest
from pyspark import TaskContext

from coppice.llm.documents import resolve_tokenizer_path
from coppice.llm.jaccard import similar_groups
from coppice.llm.packing import PackingConfig, pack_documents
from coppice.llm.queries import PACKING_TOKENIZER
from coppice.llm.secret_scan import redact_secrets
from coppice.llm.sharding import HashRing, assign_shards
from coppice.sources import frames
from coppice.sources.frames import read_table
from tests.support import collect_sorted_tuples

OPERATORS = {
    "packing": lambda docs_df: pack_documents(
        docs_df, PackingConfig(resolve_tokenizer_path(PACKING_TOKENIZER))
    ),
    "sharding": lambda docs_df: assign_shards(docs_df, HashRing(3), key="text"),
    "secrets": redact_secrets,
    "groups": similar_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_output_is_unchanged_by_task_retries(spark, tiny, monkeypatch, name):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 20)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")
            yield batch.slice(20)

    docs_df = read_table(spark, tiny, "documents")
    expected = collect_sorted_tuples(OPERATORS[name](docs_df))
    monkeypatch.setattr(frames, "SMALL_BYTES_PER_CORE", 0)
    flaky_df = docs_df.repartition(3, "text").mapInArrow(
        fail_first_attempt, docs_df.schema
    )
    assert collect_sorted_tuples(OPERATORS[name](flaky_df)) == expected
