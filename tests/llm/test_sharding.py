import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from coppice.errors import InputError
from coppice.llm.queries import document_shards
from coppice.llm.sharding import HashRing, assign_shards, write_shards
from coppice.sources.frames import read_table
from tests.llm.plain import EDGE_CASE_TEXTS, create_documents_df, with_edge_case_rows
from tests.support import collect_sorted_tuples


def create_skewed_documents(spark, n_docs):
    """Create a documents DataFrame in which a third of the rows have the same text."""
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )


def count_contiguous_slots_per_shard(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return Counter({shard: len(slots) for shard, slots in slots_by_shard.items()})


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "ring", [HashRing(5, virtual_nodes=3), HashRing(5, virtual_nodes=3, slack=0.2)]
)
def test_assigns_key_to_first_clockwise_shard_with_capacity(spark, ring):
    position = xxhash64("text").alias("position")
    rows = assign_shards(
        create_skewed_documents(spark, 1003), ring, "text", [position]
    ).collect()
    loads = count_contiguous_slots_per_shard(rows)
    capacities = ring.capacities(1003)
    points, owners = ring.points()

    assert sorted(row.doc_id for row in rows) == list(range(1003))
    assert all(loads[shard] <= capacities[shard] for shard in loads)
    assert max(loads.values()) == (241 if ring.slack else 201)
    for row in rows:
        probe_order = np.roll(owners, -np.searchsorted(points, row.position)).tolist()
        assert all(
            loads[skipped] == capacities[skipped]
            for skipped in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_causes_near_minimal_reassignment(spark):
    docs_df = create_skewed_documents(spark, 20_000)
    before, after = (
        collect_sorted_tuples(assign_shards(docs_df, HashRing(n)), "doc_id", "shard")
        for n in (8, 9)
    )
    assert np.mean([old != new for old, new in zip(before, after)]) < 1.3 / 9


def test_writes_edge_case_rows_once_and_handles_empty_input(spark, folder):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    write_shards(
        with_edge_case_rows(create_documents_df(spark, texts)),
        HashRing(3),
        f"{folder}/shards",
    )
    written_df = spark.read.parquet(f"{folder}/shards")

    assert collect_sorted_tuples(written_df, "doc_id", "text") == list(enumerate(texts))
    assert count_contiguous_slots_per_shard(written_df.collect()) == {0: 3, 1: 3, 2: 2}
    assert assign_shards(create_documents_df(spark, []), HashRing(3)).isEmpty()
    with pytest.raises(InputError):
        HashRing(0)


def test_document_shards_balances_rows_and_colocates_duplicates(spark, small):
    rows = sorted(document_shards(spark, small).collect())
    docs = collect_sorted_tuples(
        read_table(spark, small, "documents"), "doc_id", "text"
    )

    digests = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    assert [row[:4] for row in rows] == digests
    assert count_contiguous_slots_per_shard(rows) == dict.fromkeys(
        range(8), len(docs) // 8
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in docs}
    )
