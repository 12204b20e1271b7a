"""Identify languages with a recurrent network that classifies every byte of a text.

Each text is processed in full as consecutive fixed-size windows. This matches how the network is
trained, and lets a task batch thousands of windows regardless of text length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from coppice.errors import InputError
from coppice.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
)
from coppice.llm.gru import PADDING, BiGRUWeights, init_network, probabilities, train
from coppice.llm.texts import (
    LOWERCASE_TRANSLATION,
    Columns,
    as_bytes,
    to_list_array,
    apply_text_udf,
)
from coppice.operators.relational import top_n_per_group
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256
WINDOW_BYTES = 64
EXCERPT_BYTES = 512
INFERENCE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: BiGRUWeights


def fit_identifier(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    hidden_size: int = 16,
    n_steps: int = 200,
    seed: int = 42,
) -> LanguageIdentifier:
    """Train a model to predict `lang` from `text`, using one random excerpt per sampled row.

    At most `rows_per_language` rows are sampled per language. Rows with a null language or no
    letters are dropped, and duplicates count once. If no rows remain, the model predicts only
    `und`. Raises `InputError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang",
        "text",
        shiftrightunsigned(xxhash64("text", lit(seed)), 11).alias("draw"),
    )
    language_counts = checkpoint(
        labelled.groupBy("lang").agg(count_distinct("draw").alias("count"))
    )
    if language_counts.count() > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    text_bytes = col("text").cast("binary")
    text_hash = col("draw")
    start = text_hash % greatest(length(text_bytes) - EXCERPT_BYTES + 1, lit(1)) + 1
    # Downsample each language to roughly its limit first, so a dominant one cannot skew a task.
    # Oversample by more than six standard deviations to avoid falling below the limit by chance.
    oversample_size = rows_per_language + 6 * math.sqrt(rows_per_language) + 20
    excerpts = (
        labelled.join(broadcast(language_counts), "lang")
        .filter(text_hash / 2.0**53 * col("count") < oversample_size)
        .select(
            "lang",
            text_hash,
            substring(text_bytes, start.cast("int"), EXCERPT_BYTES).alias("excerpt"),
        )
    )
    sample = top_n_per_group(
        excerpts.distinct(), ["lang"], ["draw"], rows_per_language
    ).toArrow()
    if not len(sample):
        return LanguageIdentifier(
            (UNDETERMINED,), init_network(1, 1, np.random.default_rng(seed))
        )

    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    languages = sample["lang"].combine_chunks().dictionary_encode()
    windows, n_windows = _build_byte_windows(sample["excerpt"].combine_chunks())
    labels = languages.indices.to_numpy()[lengths_to_row_indices(n_windows)]
    network = train(windows.T, labels, hidden_size, n_steps, seed)
    return LanguageIdentifier(tuple(languages.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each row's language from its text alone and return `doc_id, lang_pred, score`.

    Rows with duplicate or null ids are retained. The score is the language's probability, averaged
    over all bytes. Ties go to the language that sorts first. A null text, or one with no letters,
    is `und` with score 0.
    """

    def predict_language(texts: pa.Array) -> Columns:
        windows, n_windows = _build_byte_windows(texts)
        window_scores = np.zeros((len(identifier.languages), len(windows)))
        for batch_slice, byte_probs in _predict_batches(identifier.network, windows):
            window_scores[:, batch_slice] = byte_probs.sum(1)
        text_scores = np.array(
            [
                row_sums(scores, lengths_to_offsets(n_windows))
                for scores in window_scores
            ]
        )
        return {
            "lang": pa.array(identifier.languages).take(text_scores.argmax(0)),
            "score": (text_scores.max(0) / np.maximum(text_scores.sum(0), 1)).round(6),
        }

    predictions = repartition_if_small(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id",
        _has_letter().alias("has_letter"),
        apply_text_udf(predict_language, "lang string, score double", "text").alias(
            "best"
        ),
    )
    is_known = col("has_letter") & (col("best.lang") != UNDETERMINED)
    return predictions.select(
        "doc_id",
        when(is_known, col("best.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_known, col("best.score")).otherwise(0.0).alias("score"),
    )


def detect_language_spans(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return `doc_id` and `spans`: UTF-8 byte ranges (`start, end, lang`) of one language each."""

    def predict_spans(texts: pa.Array) -> Columns:
        windows, _ = _build_byte_windows(texts)
        labels = np.zeros(windows.shape, np.int16)
        for batch_slice, byte_probs in _predict_batches(identifier.network, windows):
            labels[batch_slice] = byte_probs.argmax(0).T
        labels = labels[windows != PADDING]
        offsets = as_bytes(texts)[1]
        boundaries = np.union1d(np.flatnonzero(run_start_mask(labels)), offsets)
        span_offsets = np.searchsorted(boundaries, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        langs = pa.array(identifier.languages).take(labels[boundaries[:-1]])
        spans = {
            "start": boundaries[:-1] - text_starts,
            "end": boundaries[1:] - text_starts,
            "lang": langs,
        }
        return {"spans": to_list_array(span_offsets, spans)}

    prediction = apply_text_udf(
        predict_spans, "spans array<struct<start long, end long, lang string>>", "text"
    )
    return repartition_if_small(docs, "doc_id").select(
        "doc_id", prediction["spans"].alias("spans")
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows of ASCII-lowercased bytes and the number of windows per text."""
    data, offsets = as_bytes(texts)
    lengths = np.diff(offsets)
    n_windows = -(-lengths // WINDOW_BYTES)
    padded = np.full(n_windows.sum() * WINDOW_BYTES, PADDING, np.int16)
    positions = concat_ranges(
        lengths_to_offsets(n_windows)[:-1] * WINDOW_BYTES, lengths
    )
    padded[positions] = np.frombuffer(
        data.tobytes().translate(LOWERCASE_TRANSLATION), np.uint8
    )
    return padded.reshape(-1, WINDOW_BYTES), n_windows


def _predict_batches(
    network: BiGRUWeights, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + INFERENCE_BATCH_SIZE)
        yield batch_slice, probabilities(
            network, np.ascontiguousarray(windows[batch_slice].T, np.intp)
        )
