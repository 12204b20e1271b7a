"""Score documents by their marginal probability under a unigram model of subword pieces.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. No
piece spans two words, so the sum over all segmentations of a text is the product of those sums for
its words. The forward algorithm therefore runs once per distinct word in the corpus.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from coppice.llm.arrays import row_sums
from coppice.llm.documents import deduplicate_by_doc_id
from coppice.llm.lattice import NO_PIECE, Lattice, Vocabulary
from coppice.llm.shared import BroadcastHandle
from coppice.llm.texts import (
    CHUNK_BYTES,
    LOWERCASE_TRANSLATION,
    Columns,
    EncodedWords,
    to_list_array,
    map_text_chunks,
    apply_text_udf,
    lookup_vocabulary_indices,
    split_words,
)
from coppice.operators.relational import join_lookup
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small

WORD_SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 32

_END_TOKEN = ""
_SCORE_COLUMNS = ("n_known", "base_score", "score", "prior_score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    n_passes: int = 1,
    prior_pieces: float = 10_000,
) -> DataFrame:
    """Compute log10 probabilities for every document, training on those that are not `held_out`.

    - `prior_score` weights the segmentations by the vocabulary's prior.
    - `score` uses the weights after `n_passes` of expectation maximization over the training
      words, with the prior contributing `prior_pieces` pseudocounts. The set of pieces is fixed.
    - `base_score` is a word-level baseline, with `WORD_SMOOTHING` added to each count.

    Also returns `doc_id, held_out, n_tokens, n_known` (tokens seen in training) and `train_tokens`.
    A null or empty text has only the end token. With no training rows, `score` equals
    `prior_score`. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    docs = deduplicate_by_doc_id(docs).select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    docs = repartition_if_small(docs, "doc_id")
    word_counts = checkpoint(_count_words(docs))
    train_counts = word_counts.filter(col("n_train") > 0).select("word", "n_train")
    n_distinct, n_tokens = train_counts.agg(
        count("*"), coalesce(F.sum("n_train"), lit(0))
    ).first()

    broadcast_vocab = BroadcastHandle(docs.sparkSession, vocabulary)
    weights = vocabulary.prior
    for _ in range(n_passes):
        piece_counts = _compute_expected_counts(
            train_counts, broadcast_vocab, weights
        ) + prior_pieces * np.exp(vocabulary.prior)
        weights = np.insert(
            np.log(np.delete(piece_counts, NO_PIECE) / piece_counts.sum()),
            NO_PIECE,
            -np.inf,
        )

    smoothed_total = n_tokens + WORD_SMOOTHING * (n_distinct + 1)
    word_scores = _score_words(word_counts, broadcast_vocab, weights).withColumns(
        {
            "n_known": (col("n_train") > 0).cast("long"),
            "base_score": log10((col("n_train") + WORD_SMOOTHING) / smoothed_total),
        }
    )
    return _sum_token_scores(
        docs, checkpoint(word_scores.select("word", "n_all", *_SCORE_COLUMNS))
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "prior_score",
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    distinct, codes, offsets = split_words(texts, LOWERCASE_TRANSLATION)
    return EncodedWords(
        pa.concat_arrays([distinct, pa.array([_END_TOKEN], distinct.type)]),
        np.insert(codes, offsets[1:], len(distinct)),
        offsets + np.arange(len(offsets)),
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_chunk_words(texts: pa.Array, held_out: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        train_mask = np.repeat(~held_out.to_numpy(zero_copy_only=False), tokens.counts)
        return {
            "word": tokens.distinct,
            "n_train": np.bincount(
                tokens.codes[train_mask], minlength=len(tokens.distinct)
            ),
            "n_all": np.bincount(tokens.codes),
        }

    schema = "word string, n_train long, n_all long"
    partial_counts = map_text_chunks(
        count_chunk_words, schema, docs.select("text", "held_out"), 2 * CHUNK_BYTES
    )
    return partial_counts.groupBy("word").agg(*_sums(["n_train", "n_all"]))


def _compute_expected_counts(
    train_counts: DataFrame,
    vocabulary: BroadcastHandle[Vocabulary],
    weights: np.ndarray,
) -> np.ndarray:
    def run_e_step(words: pa.Array, word_counts: pa.Array) -> Columns:
        piece_counts = Lattice(vocabulary.value, words).expected_counts(
            weights, word_counts.to_numpy()
        )
        return {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    partial_counts = map_text_chunks(
        run_e_step, "piece int, uses double", train_counts, CHUNK_BYTES // 8
    )
    totals = partial_counts.groupBy("piece").agg(*_sums(["uses"])).toArrow()
    piece_counts = np.zeros(len(weights))
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts


def _score_words(
    counts: DataFrame, vocabulary: BroadcastHandle[Vocabulary], weights: np.ndarray
) -> DataFrame:
    def score_chunk(words: pa.Array, n_train: pa.Array, n_all: pa.Array) -> Columns:
        lattice = Lattice(vocabulary.value, words)
        return {
            "word": words,
            "n_train": n_train,
            "n_all": n_all,
            "score": lattice.log_likelihoods(weights) / math.log(10),
            "prior_score": lattice.log_likelihoods(vocabulary.value.prior)
            / math.log(10),
        }

    schema = "word string, n_train long, n_all long, score double, prior_score double"
    return map_text_chunks(
        score_chunk, schema, counts.select("word", "n_train", "n_all"), CHUNK_BYTES // 8
    )


def _collect_frequent_words(words: DataFrame) -> pa.RecordBatch:
    """Collect the most frequent short words, in whole log2 buckets, up to the broadcast limit."""
    frequency_bucket = floor(log2("n_all"))
    short_words = words.filter(octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    remaining_capacity = MAX_BROADCAST_WORDS
    selected_buckets = []
    for bucket, n_words in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= n_words
        if remaining_capacity >= 0:
            selected_buckets.append(bucket)
    frequent = (
        short_words.filter(frequency_bucket.isin(selected_buckets))
        .drop("n_all")
        .toArrow()
    )
    return pa.record_batch(
        {name: frequent[name].combine_chunks() for name in frequent.column_names}
    )


def _sum_token_scores(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Sum token scores per document.

    Frequent words would be hot join keys, so their scores are broadcast and summed map-side.
    Only the remaining words are shuffled for the join.
    """
    frequent_words = BroadcastHandle(docs.sparkSession, _collect_frequent_words(words))

    def sum_frequent_scores(texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        indices = lookup_vocabulary_indices(
            frequent_words.value["word"], tokens.distinct
        )
        rare_positions = np.flatnonzero((indices < 0)[tokens.codes])
        rare_words = tokens.distinct.take(tokens.codes[rare_positions])
        matched_scores = frequent_words.value.take(pa.array(indices, mask=indices < 0))
        return {
            "n_tokens": tokens.counts,
            "rare": to_list_array(
                np.searchsorted(rare_positions, tokens.bounds), rare_words
            ),
        } | {
            name: row_sums(
                matched_scores[name].fill_null(0).to_numpy()[tokens.codes],
                tokens.bounds,
            )
            for name in _SCORE_COLUMNS
        }

    schema = f"n_tokens long, rare array<string>, {words.select(*_SCORE_COLUMNS).schema.toDDL()}"
    partial_sums = docs.select(
        "doc_id",
        "held_out",
        apply_text_udf(sum_frequent_scores, schema, "text").alias("sums"),
    )
    partial_sums = checkpoint(partial_sums.select("doc_id", "held_out", "sums.*"))
    rare_tokens = partial_sums.select("doc_id", explode("rare").alias("word"))
    rare_scores = join_lookup(rare_tokens, words.drop("n_all"), ["word"], "inner").drop(
        "word"
    )
    return (
        partial_sums.drop("rare")
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.max("held_out").alias("held_out"), *_sums(["n_tokens", *_SCORE_COLUMNS]))
    )


def _sums(column_names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]
