"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of symbols."""

import numpy as np

from coppice.llm.arrays import (
    hash64,
    concat_ranges,
    lengths_to_row_indices,
    window_hashes,
)

LANE_LENGTH = 256


class PatternSet:
    """A set of labelled patterns `symbols[start:start + length]`, given by their start offsets.

    The shift table `shifts` maps the hash of a text window's last block to how far the search can
    skip. On a zero shift, that hash selects a bucket of patterns by suffix, the hash of the first
    block filters the bucket, and the remaining candidates are verified symbol by symbol.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, labels: np.ndarray, length: int
    ) -> None:
        self.symbols, self.length = symbols, length
        self.block = min(3, (length + 1) // 2)
        self.table_bits = min(24, (16 * length * len(starts)).bit_length())

        keys = self._keys(symbols, starts)
        order = np.lexsort((window_hashes(hash64(symbols), length)[starts], keys))
        starts = starts[order]
        is_first = np.concatenate(
            [[True], ~self._equal(symbols, starts[1:], starts[:-1])]
        )
        self.starts = starts[is_first]
        self.keys = keys[order][is_first]
        self.labels = labels[order]
        self.label_bounds = np.flatnonzero([*is_first, True])

        max_shift = length - self.block + 1
        self.shifts = np.full(
            1 << self.table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self.shifts[self._block_hashes(symbols, self.starts + offset)] = (
                max_shift - 1 - offset
            )

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, including overlapping ones."""
        candidates = self._stops(text)
        keys = self._keys(text, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        positions = candidates[lengths_to_row_indices(bucket_sizes)]
        pattern_ids = concat_ranges(bucket_starts, bucket_sizes)
        is_match = self._equal(text, positions, self.starts[pattern_ids])
        return positions[is_match], pattern_ids[is_match]

    def labels_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all labels of the given patterns and, for each, its index into `pattern_ids`."""
        label_starts = self.label_bounds[pattern_ids]
        counts = self.label_bounds[pattern_ids + 1] - label_starts
        return self.labels[concat_ranges(label_starts, counts)], lengths_to_row_indices(
            counts
        )

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Find candidate starts (zero shift), scanning the text in lanes with one cursor each."""
        n_starts = len(text) - self.length + 1
        cursors = np.arange(0, n_starts, LANE_LENGTH)
        ends = np.minimum(cursors + LANE_LENGTH, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hashes(text, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _block_hashes(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(positions), np.int64)
        for offset in range(self.block):
            packed = (packed << 21) + text[positions + offset]
        return (hash64(packed) >> (64 - self.table_bits)).astype(np.int64)

    def _keys(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(text, starts + self.length - self.block)
        return suffix_hashes << self.table_bits | self._block_hashes(text, starts)

    def _equal(
        self, text: np.ndarray, positions: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(positions), bool)
        for offset in range(self.length):
            is_equal &= (
                text[positions + offset] == self.symbols[pattern_starts + offset]
            )
        return is_equal
