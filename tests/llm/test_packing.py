import random
import zlib
from itertools import combinations, groupby
from operator import length_hint

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coppice.llm import packing, tokenizing
from coppice.llm.bin_search import best_fit_decreasing, refine_packing
from coppice.llm.documents import resolve_tokenizer_path
from coppice.llm.packing import PackingConfig, pack_documents, build_sequences
from coppice.llm.queries import PACKING_TOKENIZER, packed_pieces
from coppice.sources.frames import read_table
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


def encode_token_bytes(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


def count_contiguous_sequences(pieces_df, capacity):
    placements = collect_sorted_tuples(pieces_df, "sequence_id", "offset", "length")
    for _, sequence_pieces in groupby(placements, lambda piece: piece[0]):
        _, offsets, lengths = zip(*sequence_pieces)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len({piece[0] for piece in placements})


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memo_bytes", [0, 10**6])
def test_encoder_matches_tokenizer_ids(monkeypatch, name, memo_bytes):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", memo_bytes)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\x1c\xa0\u0301'sJΣİ9.😀", "<|endoftext|>", "the", "'ll"]
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder._is_wordwise == (name == PACKING_TOKENIZER)
    for _ in range(3):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=12)) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_refine_packing_uses_fewer_bins_than_best_fit():
    sizes = np.array([5, 4, 3, 3, 3, 2])
    initial_bins = best_fit_decreasing(sizes, 10)
    assert np.bincount(initial_bins, sizes).tolist() == [9, 9, 2]
    assert np.bincount(refine_packing(sizes, initial_bins, 10), sizes).tolist() == [
        10,
        10,
    ]

    sizes = np.random.default_rng(0).integers(400, 1000, 2000)
    initial_bins = best_fit_decreasing(sizes, 2048)
    assert refine_packing(sizes, initial_bins, 2048).max() < 0.98 * initial_bins.max()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_refine_packing_stops_only_at_lower_bound_or_local_optimum(sizes):
    sizes = np.array(sizes)
    bins = refine_packing(sizes, np.arange(len(sizes)), 30)
    contents = [sizes[bins == bin_id].tolist() for bin_id in range(bins.max() + 1)]
    assert all(0 < sum(items) <= 30 for items in contents)
    underfull = [items for items in contents if sum(items) < 30]
    for a, b in combinations(
        underfull if (len(contents) - 1) * 30 >= sizes.sum() else [], 2
    ):
        for n_out, n_in in [(0, 1), (1, 0), (1, 1), (2, 1), (1, 2)]:
            for outgoing in combinations(a, n_out):
                for incoming in combinations(b, n_in):
                    delta = sum(incoming) - sum(outgoing)
                    assert (
                        not max(sum(a), sum(b))
                        < max(sum(a) + delta, sum(b) - delta)
                        <= 30
                    )


def test_packing_round_trips_edge_case_and_long_documents(spark, tokenizer):
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(n, n)) for n in [*range(40), 20_000]
    ]
    texts += ["a " * 63, "a " * 64, "same", "same", "z" * 50_000]
    config = PackingConfig(
        resolve_tokenizer_path(PACKING_TOKENIZER), capacity=64, group_size=1000
    )
    pieces_df = pack_documents(
        with_edge_case_rows(create_documents_df(spark, texts)), config
    ).cache()
    sequences = dict(
        collect_sorted_tuples(build_sequences(pieces_df), "sequence_id", "tokens")
    )

    count_contiguous_sequences(pieces_df, 64)
    restored = [b""] * len(texts)
    for doc_id, piece, start, length, _, sequence_id, offset in collect_sorted_tuples(
        pieces_df
    ):
        assert 4 * start == 4 * 64 * piece == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert restored == [encode_token_bytes(tokenizer, text) for text in texts]
    repartitioned_df = create_documents_df(spark, texts).repartition(3)
    assert collect_sorted_tuples(
        pack_documents(repartitioned_df, config)
    ) == collect_sorted_tuples(pieces_df)
    assert pack_documents(create_documents_df(spark, []), config).isEmpty()


def test_packed_pieces_is_within_one_sequence_of_lower_bound(spark, small, tokenizer):
    pieces_df = packed_pieces(spark, small).cache()
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, small, "documents"), "doc_id", "text"
    ):
        token_bytes = encode_token_bytes(tokenizer, text)
        for piece, start in enumerate(range(0, len(token_bytes), 8192)):
            chunk = token_bytes[start : start + 8192]
            expected.append(
                (doc_id, piece, start // 4, len(chunk) // 4, zlib.crc32(chunk))
            )
    assert (
        collect_sorted_tuples(
            pieces_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_contiguous_sequences(pieces_df, 2048)
        < sum(row[3] for row in expected) / 2048 + 2
    )


def test_full_encoder_cache_evicts_entries_for_new_words(monkeypatch, tokenizer):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    encoder = tokenizing.Encoder(tokenizer.to_str())
    for source in range(20):
        words = [f"w{source}x{i}" for i in range(100)]
        text = " ".join(words)
        for _ in range(4):
            ids, _ = encoder.encode(pa.array([text]))
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert set(words) <= set(encoder._words.to_pylist())
        assert encoder._words.nbytes + encoder._ids.nbytes < 20_000


def test_pack_partition_streams_batches_without_buffering_group():
    def make_batch(lengths, is_whole):
        return pa.record_batch(
            {"length": lengths, "is_whole": is_whole, "group": [1, 1]}
        )

    batches = iter(
        [
            make_batch([4, 7], [False, False]),
            make_batch([6, 4], [False, True]),
            make_batch([7, 6], [True, True]),
        ]
    )
    packed_batches = packing._pack_partition(batches, n_groups=3, capacity=10)
    assert next(packed_batches).to_pydict() == {
        "length": [4],
        "sequence_id": [4],
        "offset": [0],
    }
    assert length_hint(batches) == 1
    assert next(packed_batches).to_pydict() == {
        "length": [7, 6],
        "sequence_id": [1, 4],
        "offset": [0, 4],
    }
