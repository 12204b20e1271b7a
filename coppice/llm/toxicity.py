"""Predict toxicity categories with a classifier chain trained on labelled documents.

The sparse features are hashed terms (`cues`): words, and word prefixes, which match inflected forms
of a stem. The dense features are a text's ratios of uppercase letters, symbols and consecutively
repeated words.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    desc,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coppice.llm.arrays import (
    count_pairs,
    find_sorted,
    hash64,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
)
from coppice.llm.chains import Features, ChainClassifier, fit_chain, predict_chain
from coppice.llm.documents import broadcast_if_small, checkpoint_and_release
from coppice.llm.texts import (
    ALPHANUMERIC_TRANSLATION,
    CHUNK_BYTES,
    Columns,
    as_bytes,
    build_byte_mask,
    byte_hashes,
    to_list_array,
    map_text_chunks,
    apply_text_udf,
    split_words,
)
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small

THRESHOLD = 0.5
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
# Critical value of the G-test of independence between a term and a category, at p = 0.001.
MIN_G_STATISTIC = 10.83

_UPPERCASE_LETTERS = build_byte_mask(string.ascii_uppercase.encode())
_SYMBOLS = build_byte_mask(b"!#$%&*<>@|")
_N_RATIO_FEATURES = 3


@dataclass(frozen=True)
class ToxicityModel:
    categories: tuple[str, ...]
    cues: np.ndarray
    links: tuple[ChainClassifier, ...]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    terms_per_category: int = 2000,
    n_folds: int = 4,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a classifier chain on the binary `categories` columns of `labels`, in that order.

    Spark samples up to `max_rows` documents and selects the terms associated with each category;
    only their counts are collected. A null label excludes a document from that category only.
    Texts are deduplicated, and conflicting labels resolve to 1. A category with no positive
    examples is never predicted.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_aggs = [
        F.max(col(c).cast("int")).alias(name) for c, name in zip(categories, label_cols)
    ]
    doc_labels = (
        labels.dropna("all", subset=list(categories)).groupBy("doc_id").agg(*label_aggs)
    )
    sampled_labels = checkpoint_and_release(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_rows)
    )
    sample = checkpoint(
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .filter(col("text") != "")
        .groupBy("text")
        .agg(*[F.max(name).alias(name) for name in label_cols])
    )
    terms_by_category = _select_terms(sample, label_cols, terms_per_category)
    vocabulary = np.unique(np.concatenate(terms_by_category))
    features, table = _collect_features(sample, label_cols, vocabulary)
    classifiers = fit_chain(
        features,
        np.array([table[name].to_numpy() for name in label_cols], float),
        np.array([np.isin(vocabulary, terms) for terms in terms_by_category]),
        table["text_hash"].to_numpy() % n_folds,
    )
    return ToxicityModel(tuple(categories), vocabulary, tuple(classifiers))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `<category>_probability` for every row, even with a duplicate or null id.

    A null or empty text is scored like a text whose features are all zero.
    """
    scored = repartition_if_small(docs, "doc_id").select(
        "doc_id", _probabilities(model).alias("of")
    )
    probability_cols = [
        col("of")[name].alias(f"{name}_probability") for name in model.categories
    ]
    return scored.select("doc_id", *probability_cols)


def remove_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    rejected: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows where any `rejected` category exceeds the threshold, preserving all columns."""
    scored = repartition_if_small(docs, "doc_id").select(
        struct("*").alias("row"), _probabilities(model).alias("of")
    )
    is_toxic = reduce(
        lambda a, b: a | b, [col("of")[name] > threshold for name in rejected]
    )
    return scored.filter(~is_toxic).select("row.*")


def _hash_terms(words: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes, using 0 for prefix lengths that exceed the word."""
    data, offsets = as_bytes(words)
    hash_cumsum = np.cumulative_sum(byte_hashes(data, offsets), include_initial=True)
    starts = offsets[:-1, None]
    ends = offsets[1:, None]
    prefix_ends = starts + PREFIX_LENGTHS
    prefix_hashes = (
        hash_cumsum[np.minimum(prefix_ends, ends)] - hash_cumsum[starts]
    ) * (prefix_ends <= ends)
    return np.hstack(
        [hash64(hash_cumsum[ends] - hash_cumsum[starts]), prefix_hashes]
    ).view(np.int64)


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> Features:
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    doc_indices = words.owners()
    columns = find_sorted(vocabulary, _hash_terms(words.distinct))
    match_positions = np.flatnonzero((columns >= 0).any(1)[words.codes])
    columns = columns[words.codes[match_positions]]
    rows = np.repeat(doc_indices[match_positions], (columns >= 0).sum(1))
    rows, columns, counts = count_pairs(rows, columns[columns >= 0])
    # Sublinear length normalization: one match in a long text means little, but many still count.
    values = np.sqrt(counts / np.sqrt(1 + words.counts[rows] / 100))

    data, offsets = as_bytes(texts)
    n_bytes = np.maximum(np.diff(offsets), 100)
    is_repeat = ~(run_start_mask(words.codes) | run_start_mask(doc_indices))
    ratios = [
        row_sums(_UPPERCASE_LETTERS[data], offsets) / n_bytes,
        row_sums(_SYMBOLS[data], offsets) / n_bytes,
        row_sums(is_repeat, words.bounds) / np.maximum(words.counts, 20),
    ]
    return Features(rows, columns, values, np.sqrt(np.column_stack(ratios)))


def _select_terms(
    sample: DataFrame, label_cols: Sequence[str], limit: int
) -> list[np.ndarray]:
    """Select the terms most positively associated with each label, ranked by a G-test."""

    def count_doc_frequencies(texts: pa.Array, *labels: pa.Array) -> Columns:
        words = split_words(texts, ALPHANUMERIC_TRANSLATION)
        terms, columns = np.unique(_hash_terms(words.distinct), return_inverse=True)
        rows, codes, _ = count_pairs(words.owners(), words.codes)
        rows, columns, _ = count_pairs(rows[:, None], columns[codes])
        counts = {"cue": terms}
        for name, label in zip(label_cols, labels):
            for value in (0, 1):
                in_class = label.to_numpy(zero_copy_only=False)[rows] == value
                counts[f"{name}_{value}"] = np.bincount(
                    columns[in_class], minlength=len(terms)
                )
        return counts

    count_cols = [f"{name}_{value}" for name in label_cols for value in (0, 1)]
    schema = ", ".join(f"{name} long" for name in ["cue", *count_cols])
    partial_counts = map_text_chunks(
        count_doc_frequencies,
        schema,
        sample.select("text", *label_cols),
        CHUNK_BYTES // 2,
    )
    sums = [F.sum(count_col).alias(count_col) for count_col in count_cols]
    counts = partial_counts.filter(col("cue") != 0).groupBy("cue").agg(*sums)
    totals = sample.select(
        [array(*[count_if(col(n) == v) for v in (0, 1)]) for n in label_cols]
    )
    g_statistics = [
        _g_statistic(col(f"{name}_0"), col(f"{name}_1"), *class_counts).alias(name)
        for name, class_counts in zip(label_cols, totals.first())
    ]
    scored = counts.select("cue", *g_statistics)
    significant = checkpoint(
        scored.filter(array_max(array(*label_cols)) >= MIN_G_STATISTIC)
    )
    top_terms = [
        significant.filter(col(name) >= MIN_G_STATISTIC)
        .orderBy(desc(name), "cue")
        .limit(limit)
        for name in label_cols
    ]
    return [df.toArrow()["cue"].to_numpy() for df in top_terms]


def _g_statistic(
    negatives: Column, positives: Column, n_negative: int, n_positive: int
) -> Column:
    """Compute the G statistic of a term's 2x2 contingency table.

    The result is null unless the term occurs at a higher rate among positives.
    """

    def log_likelihood(a: Column, b: Column) -> Column:
        terms = [
            when(n > 0, n * log(try_divide(n, a + b))).otherwise(0.0) for n in (a, b)
        ]
        return terms[0] + terms[1]

    log_likelihood_ratio = (
        log_likelihood(negatives, positives)
        + log_likelihood(n_negative - negatives, n_positive - positives)
        - log_likelihood(lit(n_negative), lit(n_positive))
    )
    return when(
        positives * n_negative > negatives * n_positive, 2 * log_likelihood_ratio
    )


def _collect_features(
    sample: DataFrame, label_cols: Sequence[str], vocabulary: np.ndarray
) -> tuple[Features, pa.Table]:
    """Collect the sample's features, and its labels with `text_hash`, in a deterministic order."""

    def featurize(texts: pa.Array) -> Columns:
        batch_features = _extract_features(texts, vocabulary)
        rows = np.arange(len(texts) + 1)
        offsets = np.searchsorted(batch_features.rows, rows)
        return {
            "columns": to_list_array(offsets, batch_features.columns),
            "values": to_list_array(offsets, batch_features.values),
            "dense": to_list_array(
                rows * _N_RATIO_FEATURES, batch_features.dense.ravel()
            ),
        }

    schema = "columns array<int>, values array<double>, dense array<double>"
    featurized = sample.withColumn("found", apply_text_udf(featurize, schema, "text"))
    table = featurized.select(
        xxhash64("text").alias("text_hash"), *label_cols, "found.*"
    ).toArrow()
    table = table.sort_by("text_hash")
    columns, values, dense = (
        table[n].combine_chunks() for n in ("columns", "values", "dense")
    )
    features = Features(
        lengths_to_row_indices(columns.value_lengths().to_numpy()),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        dense.flatten().to_numpy().reshape(-1, _N_RATIO_FEATURES),
    )
    return features, table


def _probabilities(model: ToxicityModel) -> Column:
    def predict(texts: pa.Array) -> Columns:
        probabilities = predict_chain(
            model.links, _extract_features(texts, model.cues)
        ).round(9)
        return dict(zip(model.categories, probabilities.T))

    return apply_text_udf(
        predict, ", ".join(f"`{name}` double" for name in model.categories), "text"
    )
