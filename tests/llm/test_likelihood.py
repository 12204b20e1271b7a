import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from coppice.llm import likelihood
from coppice.llm.documents import resolve_tokenizer_path
from coppice.llm.lattice import END_PIECE, Lattice, Vocabulary, read_vocabulary
from coppice.llm.likelihood import score_documents
from coppice.llm.queries import SCORING_VOCABULARY, document_likelihoods
from coppice.sources.frames import read_table
from tests.llm import plain
from tests.llm.plain import EDGE_CASE_TEXTS, create_documents_df, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples

TOY_VOCABULARY = Vocabulary(
    {
        b" ": 9,
        b"a": 8,
        b"b": 7,
        b" a": 5,
        b"ab": 4,
        b"aba": 3,
        "é".encode(): 2,
        b"bb": 1,
    }
)


def enumerate_segmentations(vocabulary, data):
    """Return all segmentations of the bytes as tuples of piece IDs."""
    if not data:
        return [()]
    return [
        (piece_id, *suffix_ids)
        for piece_id, piece in enumerate(vocabulary.pieces, END_PIECE + 1)
        if data.startswith(piece)
        for suffix_ids in enumerate_segmentations(vocabulary, data[len(piece) :])
    ]


def compute_segmentation_probabilities(word, log_probs, vocabulary=TOY_VOCABULARY):
    segmentations = (
        enumerate_segmentations(vocabulary, f" {word}".encode())
        if word
        else [(END_PIECE,)]
    )
    return {
        piece_ids: math.exp(log_probs[list(piece_ids)].sum())
        for piece_ids in segmentations
    }


def compute_expected_piece_counts(word_counts, log_probs):
    piece_counts = np.zeros(len(log_probs))
    for word, count in word_counts.items():
        probs = compute_segmentation_probabilities(word, log_probs)
        for piece_ids, prob in probs.items():
            np.add.at(piece_counts, list(piece_ids), count * prob / sum(probs.values()))
    return piece_counts


def test_forward_algorithm_sums_over_all_segmentations():
    pretrained_vocabulary = read_vocabulary(resolve_tokenizer_path(SCORING_VOCABULARY))
    for vocabulary in (TOY_VOCABULARY, pretrained_vocabulary):
        words = ["ababba", "", "a", "béb", "😀", "there"]
        result = Lattice(vocabulary, pa.array(words)).log_likelihoods(vocabulary.prior)
        totals = [
            sum(
                compute_segmentation_probabilities(
                    word, vocabulary.prior, vocabulary
                ).values()
            )
            for word in words
        ]
        assert result == pytest.approx(np.log(totals))
        assert np.exp(vocabulary.prior).sum() == pytest.approx(1)


def test_very_long_word_does_not_underflow():
    (result,) = Lattice(TOY_VOCABULARY, pa.array(["z" * 50_000])).log_likelihoods(
        TOY_VOCABULARY.prior
    )
    space_log_prob, letter_log_prob = (
        TOY_VOCABULARY.prior[TOY_VOCABULARY.pieces.index(piece) + END_PIECE + 1]
        for piece in (b" ", b"z")
    )
    assert result == pytest.approx(space_log_prob + 50_000 * letter_log_prob)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_broadcast", [0, 3, 1000])
def test_scores_match_brute_force_regardless_of_broadcast_limit(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(likelihood, "MAX_BROADCAST_WORDS", n_broadcast)
    texts = [
        *EDGE_CASE_TEXTS,
        "aba BB\nabé aba",
        "ABA bab",
        "bb ab " * 100_000 + "z" * 40,
        "ab",
    ]
    docs = with_edge_case_rows(create_documents_df(spark, texts))
    result = score_documents(
        docs, TOY_VOCABULARY, col("doc_id") % 2 == 0, prior_pieces=10
    )

    held_out = [doc_id % 2 == 0 for doc_id in range(len(texts))]
    word_counts = [
        Counter([*plain.split_words(plain.lower(text)), ""]) for text in texts
    ]
    piece_counts = compute_expected_piece_counts(
        sum(word_counts[1::2], Counter()), TOY_VOCABULARY.prior
    ) + 10 * np.exp(TOY_VOCABULARY.prior)
    fitted_log_probs = np.log(piece_counts / piece_counts.sum() + 1e-300)

    def score(counts, log_probs):
        return sum(
            n
            * math.log10(sum(compute_segmentation_probabilities(w, log_probs).values()))
            for w, n in counts.items()
        )

    expected = [
        (
            i,
            held_out[i],
            *baseline,
            score(word_counts[i], fitted_log_probs),
            score(word_counts[i], TOY_VOCABULARY.prior),
        )
        for i, baseline in enumerate(plain.compute_word_model_scores(texts, held_out))
    ]
    assert_same_rows(result.collect(), expected)


def test_scores_fall_back_to_prior_without_training_rows(spark):
    (row,) = score_documents(
        create_documents_df(spark, ["ab a"]), TOY_VOCABULARY, lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    )
    assert row.score == pytest.approx(row.prior_score)
    assert score_documents(
        create_documents_df(spark, []), TOY_VOCABULARY, lit(False)
    ).isEmpty()


def test_query_model_generalizes_to_held_out_documents(spark, small):
    ids, texts = zip(
        *collect_sorted_tuples(read_table(spark, small, "documents"), "doc_id", "text")
    )
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in ids]
    rows = document_likelihoods(spark, small).collect()

    baselines = plain.compute_word_model_scores(texts, held_out)
    assert_same_rows(
        [row[:6] for row in rows], [(*a, *b) for *a, b in zip(ids, held_out, baselines)]
    )
    assert (
        np.mean([row.prior_score < row.score < 0 for row in rows if row.held_out])
        > 0.95
    )
