"""Filter documents using simple text metrics and per-language perplexity outlier detection.

Two models score each text. The word model gives gibberish and foreign text much higher perplexity
than prose. The word-shape model gives spam, tables and repetitive text much lower perplexity, and
word salad much higher.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    percentile,
)

from coppice.errors import InputError
from coppice.llm.arrays import (
    count_pairs,
    sort_hashes,
    hash64,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    window_hashes,
)
from coppice.llm.documents import deduplicate_by_doc_id, union_all
from coppice.llm.kneser_ney import (
    MAX_ORDER,
    ModelPart,
    estimate_model,
    iter_model_parts,
)
from coppice.llm.shared import BroadcastHandle
from coppice.llm.texts import (
    Columns,
    EncodedWords,
    as_bytes,
    build_byte_mask,
    map_text_chunks,
    apply_text_udf,
    split_words,
)
from coppice.llm.word_classes import WordClasses
from coppice.llm.word_model import compute_held_out_log_probabilities
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8
ENTRIES_PER_PART = 4_000_000

_SYMBOLS = build_byte_mask(b"#*$%&|<>")
_UTF8_START_BYTES = ~build_byte_mask(bytes(range(0x80, 0xC0)))
_STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for quality filtering.

    The accepted band extends `fence` interquartile ranges of log perplexity beyond the quartiles,
    and by at least a factor of `margin`, so low-variance languages are not over-filtered.
    `words_per_language` is the number of words that the shape model keeps verbatim.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    order: int = 3
    words_per_language: int = 128
    fence: float = 3.0
    margin: float = 2.0

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER:
            raise InputError(f"the order of the model must be 1 to {MAX_ORDER}")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `TEXT_METRICS`, `base_failed, kept` and two perplexities per document.

    `perplexity, band_low, band_high` come from a word model of the document's `lang`, whose counts
    exclude the document and its duplicates. The same columns with the prefix `shape_` come from
    a model of common words and word shapes, trained on all documents.

    `base_failed` means too few words, or too many in repeated 8-grams. The bands are computed from
    the remaining documents, which are kept if both perplexities are within their bands, inclusive.
    The word model's band starts at 1, the minimum perplexity: good prose with many near-duplicates
    has low word perplexity, so only the shape model rejects text for being too predictable.

    A null text has no words and fails, and a null `lang` is treated as a separate language. A
    language has no band if all its documents fail. Rows with a null id are dropped and the rest
    are deduplicated by id.
    """
    docs = repartition_if_small(
        deduplicate_by_doc_id(docs.select("doc_id", "text", "lang")), "doc_id"
    )
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    word_scores = compute_held_out_log_probabilities(docs, rules.order)
    shape_scores = _compute_shape_log_probabilities(docs, rules)
    scored = checkpoint(
        docs.select("doc_id", "lang", compute_text_metrics("text").alias("measures"))
        .select("doc_id", "lang", "measures.*")
        .join(word_scores, "doc_id")
        .join(shape_scores, "doc_id")
        .withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .withColumn("perplexity", exp(-col("log_probability") / (n_words + 1)))
        .withColumn(
            "shape_perplexity", exp(-col("shape_log_probability") / (n_words + 1))
        )
    )
    # Safe to broadcast: one row per language, and `WordClasses` has checked the language count.
    bands = broadcast(
        _compute_perplexity_bands(scored.filter(~col("base_failed")), rules)
    )
    in_word_band = col("perplexity").between(col("band_low"), col("band_high"))
    in_shape_band = expr("shape_perplexity BETWEEN shape_band_low AND shape_band_high")
    return scored.join(bands, col("lang").eqNullSafe(col("band_lang")), "left").select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        (~col("base_failed") & in_word_band & in_shape_band).alias("kept"),
        "perplexity",
        "band_low",
        "band_high",
        "shape_perplexity",
        "shape_band_low",
        "shape_band_high",
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the `TEXT_METRICS` for a text, splitting words on ASCII whitespace.

    The metrics count words, code points in words, characters in `#*$%&|<>`, non-blank lines that
    duplicate an earlier line, and words covered by a repeated 8-gram.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        words = split_words(texts)
        data, offsets = as_bytes(words.distinct)

        def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
            return row_sums(
                row_sums(byte_mask[data], offsets)[words.codes], words.bounds
            )

        return {
            "n_words": words.counts,
            "word_chars": count_matching_bytes(_UTF8_START_BYTES),
            "n_symbols": count_matching_bytes(_SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
        }

    return apply_text_udf(
        compute_metrics, ", ".join(f"{name} long" for name in TEXT_METRICS), text
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    row_indices = lengths_to_row_indices(lines.value_lengths().to_numpy())[has_word]
    codes = lines.values.dictionary_encode().indices.to_numpy()[has_word]
    row_indices, _, counts = count_pairs(row_indices, codes)
    return np.bincount(row_indices, counts - 1, len(texts))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    hashes = window_hashes(hash64(words.owners() << 32 | words.codes), REPEAT_WINDOW)[
        starts
    ]
    order, sorted_hashes = sort_hashes(hashes)
    duplicate_indices = np.flatnonzero(np.diff(sorted_hashes) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return row_sums(is_covered, words.bounds)


def _compute_shape_log_probabilities(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `doc_id, shape_log_probability`, scanning the texts once per model part."""
    spark, order = docs.sparkSession, rules.order
    word_classes = WordClasses(docs, rules.words_per_language)
    broadcast_classes = BroadcastHandle(spark, word_classes)

    def count_ngrams(texts: pa.Array, langs: pa.Array) -> Columns:
        ngrams, counts = np.unique(
            broadcast_classes.value.grams(texts, langs, order)[0], return_counts=True
        )
        return {"gram": ngrams, "n": counts}

    def score_with_part(model_part: BroadcastHandle[ModelPart]) -> DataFrame:
        def score_texts(texts: pa.Array, langs: pa.Array) -> Columns:
            ngrams, offsets = broadcast_classes.value.grams(texts, langs, order)
            return {
                "log": row_sums(model_part.value.log_probabilities(ngrams), offsets)
            }

        log_prob = apply_text_udf(score_texts, "log double", "text", "lang")["log"]
        return checkpoint(docs.select("doc_id", log_prob.alias("log")))

    partial_counts = map_text_chunks(
        count_ngrams, "gram long, n long", docs.select("text", "lang")
    )
    entries = checkpoint(
        estimate_model(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")), order)
    )
    parts = iter_model_parts(entries, order, word_classes.n_symbols, ENTRIES_PER_PART)
    partial_scores = union_all(
        [score_with_part(BroadcastHandle(spark, part)) for part in parts]
    )
    return partial_scores.groupBy("doc_id").agg(
        F.sum("log").alias("shape_log_probability")
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    _, word_high = _compute_iqr_bounds("perplexity", rules)
    shape_low, shape_high = _compute_iqr_bounds("shape_perplexity", rules)
    return scored.groupBy(col("lang").alias("band_lang")).agg(
        lit(1.0).alias("band_low"),
        word_high.alias("band_high"),
        shape_low.alias("shape_band_low"),
        shape_high.alias("shape_band_high"),
    )


def _compute_iqr_bounds(
    perplexity_col: str, rules: QualityRules
) -> tuple[Column, Column]:
    """Return lower and upper perplexity bounds based on the IQR of log perplexity.

    Rounding leaves a few thousand values per language, which are counted before the shuffle.
    """
    quantized = F.round(log(perplexity_col) * _STEPS_PER_NAT)
    quartiles = percentile(quantized, [0.25, 0.75])
    q1 = quartiles[0] / _STEPS_PER_NAT
    q3 = quartiles[1] / _STEPS_PER_NAT
    tolerance = greatest(rules.fence * (q3 - q1), lit(math.log(rules.margin)))
    return exp(q1 - tolerance), exp(q3 + tolerance)
