"""Score each text with a leave-one-out, word-level modified Kneser-Ney model of its language.

Each n-gram is a 64-bit hash of its language and words, and none are pruned. Texts are stored as
blocks of dictionary-encoded words. Counts are aggregated in one exchange per n-gram length, longest
first: the block chosen for an n-gram contributes its counts to its context and its backoff n-gram.
Once all totals are known, each block subtracts a text's own counts so they cannot inflate its score.

Blocks and sums share one table bucketed by block, so neither is shuffled once it is stored. A large
exchange runs in waves, each covering a key range, so only one wave is on disk at a time.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from coppice.llm.arrays import (
    lengths_to_offsets,
    factorize_hashes,
    sort_hashes,
    hash64,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
    window_hashes,
)
from coppice.llm.documents import checkpoint_and_release
from coppice.llm.key_sums import (
    REQUEST_SCHEMA,
    KeySumExchange,
    BlockSums,
    compress_ints,
    decompress_ints,
)
from coppice.llm.kneser_ney import END, START, estimate_discounts
from coppice.llm.texts import (
    Columns,
    as_bytes,
    byte_hashes,
    map_text_chunks,
    split_words,
)
from coppice.sources.buckets import bucketed_table
from coppice.sources.frames import cluster_cores

KEYS_PER_PART = 1_000_000
CONTEXT_WINDOW_WORDS = 8
# More waves need less disk but more passes. Contexts are aggregated when many sums are already stored.
WAVES, CONTEXT_WAVES = 2, 3

_BLOCK_SCHEMA = """block long, n_symbols long, ids binary, languages binary, sizes binary,
    words binary, codes binary"""
_BLOCK_WITH_SUMS_SCHEMA = (
    f"{_BLOCK_SCHEMA}, length int, part long, sums binary, is_chosen binary"
)
_SPACE = ord(" ")
# Discounts are estimated from the number of n-grams with each of these counts (counts of counts).
_DISCOUNT_COUNTS = np.arange(1, 5)


def compute_held_out_log_probabilities(docs: DataFrame, order: int) -> DataFrame:
    """Return `doc_id, log_probability` over each text's words and end symbol; ids must be unique.

    An n-gram is counted once per distinct context window: the `CONTEXT_WINDOW_WORDS` words up to
    its end, or the text's first words. Each text is scored with its windows held out, even if other
    texts contain them, so neither duplicates nor the shared parts of near-duplicates inflate its
    score. The final backoff is a uniform distribution over the `lang`'s words and the end symbol.
    """
    texts = docs.select("text", col("doc_id").cast("long"), xxhash64("lang"))
    with bucketed_table(docs.sparkSession, _BLOCK_WITH_SUMS_SCHEMA, "block") as table:
        table.append(map_text_chunks(_encode_block, _BLOCK_SCHEMA, texts))
        n_symbols = table.rows().agg(F.sum("n_symbols")).first()[0] or 0
        n_partitions = max(
            n_cores := cluster_cores(docs), -(-n_symbols // KEYS_PER_PART)
        )
        exchange = KeySumExchange(n_partitions, np.min_scalar_type(n_symbols))

        def map_blocks(
            func: Callable[[_Block], pa.Table], schema: str, sums_filter: Column
        ) -> DataFrame:
            blocks = (
                table.rows()
                .filter(col("length").isNull() | sums_filter)
                .groupBy("block")
            )
            return blocks.applyInArrow(
                lambda rows: func(_Block(rows, exchange)), schema
            )

        for length in range(order + 1, -1, -1):
            max_waves = WAVES if length >= order else min(CONTEXT_WAVES, length + 1)
            n_waves = min(max_waves, n_partitions // n_cores)
            for wave in pairwise(
                n_partitions * n // n_waves for n in range(n_waves + 1)
            ):
                build_requests = partial(
                    _Block.requests, length=length, order=order, wave=range(*wave)
                )
                replies = exchange.replies(
                    map_blocks(
                        build_requests, REQUEST_SCHEMA, col("length") == length + 1
                    )
                )
                table.append(table.gathered(replies).withColumn("length", lit(length)))
        score_block = partial(_Block.scores, order=order)
        schema = "doc_id long, log_probability double"
        return checkpoint_and_release(map_blocks(score_block, schema, lit(True)))


def _encode_block(texts: pa.Array, ids: pa.Array, languages: pa.Array) -> Columns:
    words = split_words(texts)
    # Give frequent words small codes and sort ties by word, which compresses best.
    word_counts = pa.table({"n": np.bincount(words.codes), "word": words.distinct})
    sort_order = pc.sort_indices(
        word_counts, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    data, offsets = as_bytes(words.distinct.take(sort_order))
    arrays = {
        "ids": ids.to_numpy(),
        "languages": hash64(languages.to_numpy()),
        "sizes": words.counts.astype(np.int64),
        "words": np.insert(data, offsets[1:], _SPACE),
        "codes": np.argsort(sort_order).astype(np.int32).take(words.codes),
    }
    columns = {name: pa.array([compress_ints(array)]) for name, array in arrays.items()}
    return {
        "block": ids[:1],
        "n_symbols": pa.array([len(words.codes) + len(texts)]),
        **columns,
    }


def _hash_words(word_bytes: np.ndarray) -> np.ndarray:
    """Hash each word in a byte array of space-terminated words."""
    ends = np.flatnonzero(word_bytes == _SPACE)
    offsets = np.append(0, ends + 1)
    hashes = byte_hashes(word_bytes, offsets)
    return row_sums(hashes, offsets) - hashes[ends]


class _DocumentNgrams(NamedTuple):
    """The distinct (text, n-gram) pairs for one n-gram length, with their corpus-wide sums."""

    places: np.ndarray
    ending_at: np.ndarray
    sums: np.ndarray
    tallies_of_text: np.ndarray


class _Block:
    """A batch of texts, each wrapped in start and end symbols, and the known sums for their keys.

    An n-gram's sums are its count and, below the highest order, statistics of the n-grams that
    extend it: the total of each count's excess over 3, and how many have a count of 1, 2 and 3+.
    """

    def __init__(self, rows: pa.Table, exchange: KeySumExchange) -> None:
        self._rows, self._exchange = rows, exchange
        block_row = rows.filter(rows["length"].is_null())
        self._ids = decompress_ints(block_row["ids"], np.int64)
        self._languages = decompress_ints(block_row["languages"], np.uint64)
        sizes = decompress_ints(block_row["sizes"], np.int64) + 2
        self._bounds = lengths_to_offsets(sizes)
        self._owners = lengths_to_row_indices(sizes).astype(np.int32)
        self._offsets = concat_ranges(0, sizes)
        word_hashes = _hash_words(decompress_ints(block_row["words"], np.uint8))
        self._symbols = np.full(len(self._owners), END, np.uint64)
        self._symbols[self._bounds[:-1]] = START
        is_after_start = self._offsets > 0
        self._symbols[is_after_start & np.roll(is_after_start, -1)] = word_hashes.take(
            decompress_ints(block_row["codes"], np.int32)
        )

    def requests(self, length: int, order: int, wave: range) -> pa.Table:
        """Build this block's partial counts of one n-gram length for the partitions in `wave`.

        When `length` exceeds `order`, the keys are context windows instead of n-grams.
        """
        hashes = self._passages() if length > order else self._keys(length)
        partitions = self._exchange.parts(hashes)
        wave_positions = np.flatnonzero(
            (partitions >= wave.start) & (partitions < wave.stop)
        )
        keys, codes, _ = factorize_hashes(hashes.take(wave_positions))
        if length > order:
            # Context windows need no counts; only which block is chosen matters.
            return self._exchange.requests(self._ids[0], keys, [np.zeros(len(keys))])
        # Keys from other waves share a sentinel code, whose count is dropped.
        position_codes = np.full(len(hashes), len(keys), np.int32)
        position_codes[wave_positions] = codes

        def count_by_key(
            codes: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(codes, weights, len(keys) + 1)[:-1]

        higher_order = self._sums(length + 1)
        if length == order:
            positions = _unique_indices(self._passages())[higher_order.is_chosen]
            position_codes[self._bounds[:-1]] = len(keys)
            counts = [count_by_key(position_codes.take(positions))]
        else:
            positions = _unique_indices(self._keys(length + 1))
            is_counted = (
                higher_order.is_chosen
                & (higher_order.values[:, 0] > 0)
                & (positions < len(self._owners))
            )
            positions, n = positions.compress(is_counted), higher_order.values[
                :, 0
            ].compress(is_counted)
            contexts, counts_of_counts = position_codes.take(
                positions - 1
            ), self._tally(self._owners.take(positions), n)
            counts_of_counts_by_key = count_by_key(
                position_codes[len(self._owners) :], counts_of_counts.ravel()
            )
            in_wave = contexts < len(keys)
            contexts, n = contexts.compress(in_wave), n.compress(in_wave)
            counts = [
                count_by_key(position_codes.take(positions)) + counts_of_counts_by_key,
                count_by_key(contexts, np.maximum(n, 3) - 3),
            ]
            counts += [
                count_by_key(contexts.compress(mask))
                for mask in (n == 1, n == 2, n > 2)
            ]
        return self._exchange.requests(self._ids[0], keys, counts)

    def scores(self, order: int) -> pa.Table:
        """Compute the log probability of each text. Requires the sums for all n-gram lengths."""
        probs = np.zeros(len(self._owners))
        weights = np.ones(len(self._owners))
        ngrams = self._own_grams(order)
        positions = _unique_indices(self._passages() + hash64(self._owners))
        positions = positions[self._offsets[positions] > 0]
        held_out_counts = np.bincount(
            ngrams.ending_at[positions], minlength=len(ngrams.places)
        )
        for length in range(order - 1, -1, -1):
            lower_order = self._own_grams(length)
            discounted_probs, backoff_weights = self._held_out(
                ngrams, lower_order, held_out_counts
            )
            probs += weights * discounted_probs.take(ngrams.ending_at)
            weights *= backoff_weights.take(ngrams.ending_at)
            # The lower-order continuation count drops only if no other text has the longer n-gram.
            removed_positions = ngrams.places[
                (held_out_counts > 0) & (held_out_counts == ngrams.sums[:, 0])
            ]
            held_out_counts = np.bincount(
                lower_order.ending_at[removed_positions],
                minlength=len(lower_order.places),
            )
            ngrams = lower_order
        # The empty n-gram's count is the size of the vocabulary.
        probs += weights / ngrams.sums[ngrams.ending_at, 0]
        log_probs = np.where(self._offsets > 0, np.log(probs), 0.0)
        return pa.table(
            {"doc_id": self._ids, "log_probability": row_sums(log_probs, self._bounds)}
        )

    def _held_out(
        self,
        ngrams: _DocumentNgrams,
        lower_order: _DocumentNgrams,
        held_out_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return discounted probabilities and backoff weights, excluding `held_out_counts`."""
        doc_indices = self._owners[ngrams.places]
        contexts = lower_order.ending_at[ngrams.places - 1]
        full_counts = ngrams.sums[:, 0].astype(np.int64)
        train_counts = full_counts - held_out_counts
        counts_of_counts = (
            lower_order.tallies_of_text
            - self._tally(doc_indices, full_counts)
            + self._tally(doc_indices, train_counts)
        )
        discounts = np.array(
            [[0.0, *estimate_discounts(row)] for row in counts_of_counts.tolist()]
        )
        full_discounts, train_discounts = (
            discounts.take(4 * doc_indices + np.minimum(n, 3))
            for n in (full_counts, train_counts)
        )

        context_sums = lower_order.sums.take(contexts, 0)
        total = (
            context_sums[:, 1]
            + context_sums[:, 2]
            + 2 * context_sums[:, 3]
            + 3 * context_sums[:, 4]
        )
        total = total - np.bincount(contexts, held_out_counts).take(contexts)
        backoff_mass = np.einsum(
            "ij,ij->i", context_sums[:, 2:], discounts[:, 1:].take(doc_indices, 0)
        )
        backoff_mass -= np.bincount(contexts, full_discounts - train_discounts)[
            contexts
        ]
        divisor = np.maximum(total, 1)
        return (train_counts - train_discounts) / divisor, np.where(
            total > 0, backoff_mass / divisor, 1.0
        )

    def _tally(self, texts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        n_bins = len(_DISCOUNT_COUNTS) + 2
        bins = texts * n_bins + np.minimum(counts, n_bins - 1).astype(np.int64)
        return np.bincount(bins, minlength=len(self._ids) * n_bins).reshape(-1, n_bins)[
            :, _DISCOUNT_COUNTS
        ]

    def _hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram ending at each symbol, truncated at the start of its text."""
        hashes = self._languages.repeat(np.diff(self._bounds))
        for _ in range(length):
            contexts = np.roll(hashes, 1)
            contexts[self._bounds[:-1]] = self._languages
            hashes = hash64(contexts ^ self._symbols)
        return hashes

    def _passages(self) -> np.ndarray:
        """Hash each symbol's context window together with its position in that window."""
        prefix_lengths = np.minimum(np.diff(self._bounds), CONTEXT_WINDOW_WORDS + 1)
        prefix_positions = concat_ranges(self._bounds[:-1], prefix_lengths)
        symbols = self._symbols + self._hashes(0)
        hashes = window_hashes(
            np.pad(symbols, (CONTEXT_WINDOW_WORDS - 1, 0)), CONTEXT_WINDOW_WORDS
        )
        prefix_hashes = hashes[self._bounds[:-1] + prefix_lengths - 1]
        # For a text shorter than the window, the window would overlap the previous text.
        short_text_hashes = row_sums(
            hash64(symbols[prefix_positions] ^ hash64(self._offsets[prefix_positions])),
            lengths_to_offsets(prefix_lengths),
        )
        prefix_hashes = np.where(
            prefix_lengths > CONTEXT_WINDOW_WORDS, prefix_hashes, short_text_hashes
        )
        distance_to_end = (prefix_lengths - 1).repeat(prefix_lengths) - self._offsets[
            prefix_positions
        ]
        hashes[prefix_positions] = prefix_hashes.repeat(
            prefix_lengths
        ) + distance_to_end.astype(np.uint64)
        return hash64(hashes)

    def _keys(self, length: int) -> np.ndarray:
        """Return `_hashes`, followed by the counts-of-counts keys for each text's language."""
        counts_of_counts_keys = hash64(
            hash64(self._languages)[:, None] + _DISCOUNT_COUNTS.astype(np.uint64)
        )
        return np.append(self._hashes(length), counts_of_counts_keys)

    def _own_grams(self, length: int) -> _DocumentNgrams:
        keys = self._keys(length)
        sums = self._sums(length).values
        n_symbols = len(self._owners)
        # The sort is stable, so equal keys from the same text are adjacent.
        order, keys = sort_hashes(keys)
        codes = run_start_mask(keys).cumsum() - 1
        is_ngram = order < n_symbols
        counts_of_counts_codes = codes[~is_ngram][np.argsort(order[~is_ngram])].reshape(
            -1, len(_DISCOUNT_COUNTS)
        )
        order, codes = order[is_ngram], codes[is_ngram]
        is_first = run_start_mask(codes) | run_start_mask(self._owners.take(order))
        ending_at = np.empty(n_symbols, np.int32)
        ending_at[order] = is_first.cumsum(dtype=np.int32) - 1
        ngram_sums = sums.take(codes.compress(is_first), 0)
        counts_of_counts = sums[counts_of_counts_codes, 0]
        return _DocumentNgrams(
            order.compress(is_first),
            ending_at,
            ngram_sums,
            counts_of_counts.astype(np.int64),
        )

    def _sums(self, length: int) -> BlockSums:
        return self._exchange.read(
            self._rows.filter(pc.equal(self._rows["length"], length))
        )


def _unique_indices(hashes: np.ndarray) -> np.ndarray:
    """Return one index per distinct hash, sorted by hash."""
    order, sorted_hashes = sort_hashes(hashes)
    return order.compress(run_start_mask(sorted_hashes))
