"""Interpolated modified Kneser-Ney models, estimated in Spark and queried via sorted hash arrays.

Smoothing follows Chen and Goodman (1998). An n-gram is packed into one integer: a language id, then
its symbols, with the most recent in the lowest bits. Symbol ids start at 1. Zeroing the oldest
symbol gives the backoff n-gram, and zeroing the most recent gives the context.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    shiftleft,
    shiftright,
    stack,
    when,
)

from coppice.errors import InputError
from coppice.llm.arrays import (
    factorize_hashes,
    find_sorted,
    sort_hashes,
    hash64,
    concat_ranges,
)
from coppice.llm.documents import union_all
from coppice.sources.folders import checkpoint

SYMBOL_BITS = 10
MAX_ORDER = 5
START, END, FIRST_FREE_SYMBOL = 1, 2, 3

_SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
_LANGUAGE_SHIFT = MAX_ORDER * SYMBOL_BITS


def pack_grams(
    symbols: np.ndarray, offsets: np.ndarray, languages: np.ndarray, order: int
) -> np.ndarray:
    """Return the packed n-grams ending at each symbol of each text, including its `END` marker."""
    counts = np.diff(offsets) + 1
    history = np.insert(symbols.astype(np.int64), offsets[1:], END)
    positions = concat_ranges(0, counts)
    ngrams = np.repeat(languages.astype(np.int64) << _LANGUAGE_SHIFT, counts) | history
    for lag in range(1, order):
        history = np.where(positions < lag, START, np.roll(history, 1))
        ngrams |= history << (lag * SYMBOL_BITS)
    return ngrams


def estimate_model(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the model's `key, value` entries from the highest-order `gram, n` counts.

    An n-gram's value is its discounted probability given its context. A context's value is its
    backoff weight: the probability mass left for the next lower order. Lower orders use
    continuation counts, the number of distinct contexts in which an n-gram occurs.
    """
    ngram, n = col("gram"), col("n")
    context = ngram.bitwiseAND(~_SYMBOL_MASK)
    # A context has at most one row per symbol, so window partitions stay small.
    context_window = Window.partitionBy(context)
    entries = []
    for length in range(order, 0, -1):
        counts = checkpoint(counts)
        discounted = counts.withColumn("discount", _build_discount_column(counts))
        total = F.sum(n).over(context_window)
        probs = discounted.select(
            ngram,
            ((n - col("discount")) / total).alias("share"),
            when(ngram == F.min(ngram).over(context_window), context).alias("context"),
            (
                F.sum(col("discount").cast("decimal(20,15)")).over(context_window)
                / total
            ).alias("rest"),
        )
        pairs = stack(lit(2), "gram", "share", "context", col("rest").cast("double"))
        entries.append(probs.select(pairs.alias("key", "value")).dropna())
        backoff_ngram = ngram.bitwiseAND(_backoff_mask(length)).alias("gram")
        counts = counts.groupBy(backoff_ngram).agg(count("*").alias("n"))
    return union_all(entries)


def iter_model_parts(
    entries: DataFrame, order: int, n_symbols: int, max_entries: int
) -> Iterator["ModelPart"]:
    """Yield the materialized entries in parts of at most `max_entries`, plus replicated unigrams.

    Every lookup for an n-gram is either a unigram or in the slice keyed by its language and previous
    symbol. Parts hold whole slices, so their log probabilities sum to those of the full model.
    """
    prev_symbol = shiftright("key", SYMBOL_BITS).bitwiseAND(_SYMBOL_MASK)
    slice_key = shiftleft(shiftright("key", _LANGUAGE_SHIFT), SYMBOL_BITS) + prev_symbol
    starts, remaining_capacity = [0], max_entries
    for slice_id, size in sorted(
        entries.filter(prev_symbol > 0).groupBy(slice_key).count().collect()
    ):
        if size > max_entries:
            raise InputError(
                f"one word has {size:,} n-grams; lower the order or the vocabulary"
            )
        if size > remaining_capacity:
            starts = [*starts, slice_id]
            remaining_capacity = max_entries
        remaining_capacity -= size
    for start, end in pairwise([*starts, 1 << 62]):
        part_entries = entries.filter(
            (prev_symbol == 0) | slice_key.between(start, end - 1)
        ).toArrow()
        yield ModelPart(part_entries, range(start, end), order, n_symbols)


class ModelPart:
    """A model shard that scores a range of slices, stored as sorted key hashes and their values."""

    def __init__(
        self, entries: pa.Table, slices: range, order: int, n_symbols: int
    ) -> None:
        hashes = hash64(entries["key"].to_numpy())
        sort_indices = np.argsort(hashes)
        self._hashes = hashes[sort_indices]
        self._values = entries["value"].to_numpy()[sort_indices]
        self._slices = slices
        self._order = order
        self._n_symbols = n_symbols

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each n-gram's last symbol; 0 if in another part."""
        ngrams, codes = _factorize_ngrams(ngrams)
        slice_ids = (ngrams >> _LANGUAGE_SHIFT << SYMBOL_BITS) + (
            ngrams >> SYMBOL_BITS & _SYMBOL_MASK
        )
        in_part = (slice_ids >= self._slices.start) & (slice_ids < self._slices.stop)
        log_probs = np.zeros(len(ngrams))
        log_probs[in_part] = np.log(self._probabilities(ngrams[in_part], self._order))
        return log_probs[codes]

    def _probabilities(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        if not length:
            return np.full(len(ngrams), 1 / self._n_symbols)
        backoff_ngrams, codes = _factorize_ngrams(ngrams & _backoff_mask(length))
        backoff_probs = self._probabilities(backoff_ngrams, length - 1)[codes]
        return (
            self._value(ngrams, 0.0)
            + self._value(ngrams & ~_SYMBOL_MASK, 1.0) * backoff_probs
        )

    def _value(self, keys: np.ndarray, default: float) -> np.ndarray:
        # Search in ascending order for CPU cache locality.
        sort_indices, hashes = sort_hashes(hash64(keys))
        positions = find_sorted(self._hashes, hashes)
        values = np.full(len(keys), default)
        values[sort_indices[positions >= 0]] = self._values[positions[positions >= 0]]
        return values


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to 0.5, 1 and 1.5 when the data is too sparse for a valid estimate.
    """
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return [0.5, 1.0, 1.5]


def _build_discount_column(counts: DataFrame) -> Column:
    language = shiftright("gram", _LANGUAGE_SHIFT).cast("int")
    histograms = counts.groupBy(language).agg(
        *[count_if(col("n") == k) for k in range(1, 5)]
    )
    discounts_by_language = {
        language_id: estimate_discounts(histogram)
        for language_id, *histogram in histograms.collect()
    }
    discount_table = np.zeros((max(discounts_by_language, default=0) + 1, 3))
    for language_id, discounts in discounts_by_language.items():
        discount_table[language_id] = discounts
    return lit(discount_table.ravel())[
        3 * language + least("n", lit(3)).cast("int") - 1
    ]


def _factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, codes, unique_indices = factorize_hashes(hash64(ngrams))
    return ngrams[unique_indices], codes


def _backoff_mask(length: int) -> int:
    return ~(_SYMBOL_MASK << ((length - 1) * SYMBOL_BITS))
