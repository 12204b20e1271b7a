"""NumPy helpers for hashing and for ragged arrays, stored as flat values with row offsets."""

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][is_non_empty])
    sums = np.zeros(len(is_non_empty), non_empty_sums.dtype)
    sums[is_non_empty] = non_empty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable `argsort` of unsigned 64-bit hashes, and the sorted hashes.

    Sorting with the index packed into the low bits is faster, and rarely needs a second sort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        return order[permutation], sorted_hashes[permutation]
    return order, sorted_hashes


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, the inverse indices and the first-occurrence indices."""
    order, sorted_hashes = sort_hashes(hashes)
    is_first = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.intp)
    codes[order] = is_first.cumsum() - 1
    return sorted_hashes[is_first], codes, order[is_first]


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, and their counts."""
    packed, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return packed >> 32, packed & 0xFFFFFFFF, counts


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, indexed by its start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return hash64(combined)
