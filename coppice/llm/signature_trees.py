"""Signature trees over bounded lists of sets, joined by dual-tree traversal.

Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. Every
token that the two lists can share gets a dedicated bit, so the number of bits two nodes share is
an upper bound on the overlap of any two sets below them. At the leaves it is the exact overlap.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from coppice.llm.arrays import lengths_to_row_indices

FAN_OUT = 4
WORDS_PER_BATCH = 1 << 20


class TokenSets(NamedTuple):
    """Non-empty sets of distinct tokens, flattened into a single array."""

    tokens: np.ndarray
    sizes: np.ndarray


class TreeLevel(NamedTuple):
    """The nodes at one level of a tree. The children of node `i` start at index `FAN_OUT * i`."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def find_similar_pairs(
    left: TokenSets, right: TokenSets | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs whose Jaccard similarity is at least `threshold`.

    If `right` is None, self-join `left` and return each pair once.
    """
    sides = [left] if right is None else [left, right]
    sort_orders = [np.argsort(side.sizes, kind="stable") for side in sides]
    trees = [
        [TreeLevel(bitmaps[order], side.sizes[order], side.sizes[order])]
        for side, bitmaps, order in zip(sides, _build_bitmaps(sides), sort_orders)
    ]
    while any(len(tree[0].bitmaps) > 1 for tree in trees):
        trees = [[_build_parent_level(tree[0]), *tree] for tree in trees]

    left_idx = right_idx = np.zeros(1, np.int64)
    for depth, (left_level, right_level) in enumerate(zip(trees[0], trees[-1])):
        if depth:
            left_idx, right_idx = _expand_child_pairs(
                left_idx, right_idx, left_level, right_level
            )
        if right is None:
            left_idx, right_idx = (
                left_idx[left_idx <= right_idx],
                right_idx[left_idx <= right_idx],
            )
        is_candidate = _may_be_similar(
            left_level, left_idx, right_level, right_idx, threshold
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    if right is None:
        left_idx, right_idx = (
            left_idx[left_idx != right_idx],
            right_idx[left_idx != right_idx],
        )
    return sort_orders[0][left_idx], sort_orders[-1][right_idx]


def _build_bitmaps(sides: list[TokenSets]) -> list[np.ndarray]:
    """Build each side's bitmaps: one row of 64-bit words per set, with one bit per shared token."""
    tokens = np.concatenate([side.tokens for side in sides])
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    codes_by_side = np.split(codes, [len(sides[0].tokens)])
    left_counts = np.bincount(codes_by_side[0], minlength=len(counts))
    is_shared = (
        counts > 1 if len(sides) == 1 else (left_counts > 0) & (left_counts < counts)
    )
    code_to_bit = np.cumsum(is_shared) - 1
    n_words = is_shared.sum() // 64 + 1

    bitmaps = []
    for side, side_codes in zip(sides, codes_by_side):
        rows = lengths_to_row_indices(side.sizes)[is_shared[side_codes]]
        bits = code_to_bit[side_codes][is_shared[side_codes]]
        words = np.zeros(len(side.sizes) * n_words, np.uint64)
        np.add.at(
            words, rows * n_words + (bits >> 6), 1 << (bits & 63).astype(np.uint64)
        )
        bitmaps.append(words.reshape(-1, n_words))
    return bitmaps


def _build_parent_level(level: TreeLevel) -> TreeLevel:
    child_offsets = np.arange(0, len(level.bitmaps), FAN_OUT)
    return TreeLevel(
        np.bitwise_or.reduceat(level.bitmaps, child_offsets),
        np.minimum.reduceat(level.smallest, child_offsets),
        np.maximum.reduceat(level.largest, child_offsets),
    )


def _expand_child_pairs(
    ours: np.ndarray, theirs: np.ndarray, left_level: TreeLevel, right_level: TreeLevel
) -> tuple[np.ndarray, np.ndarray]:
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    ours = (FAN_OUT * ours[:, None] + left_offsets).ravel()
    theirs = (FAN_OUT * theirs[:, None] + right_offsets).ravel()
    in_bounds = (ours < len(left_level.bitmaps)) & (theirs < len(right_level.bitmaps))
    return ours[in_bounds], theirs[in_bounds]


def _may_be_similar(
    left: TreeLevel,
    ours: np.ndarray,
    right: TreeLevel,
    theirs: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check whether each pair's Jaccard upper bound (max overlap / min union) meets `threshold`."""
    overlap = np.minimum(left.largest[ours], right.largest[theirs])
    batch_size = WORDS_PER_BATCH // left.bitmaps.shape[1] + 1
    for start in range(0, len(ours), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = left.bitmaps.take(ours[batch], 0) & right.bitmaps.take(
            theirs[batch], 0
        )
        overlap[batch] = np.minimum(
            overlap[batch], np.bitwise_count(shared_bits).sum(1, np.int64)
        )
    size_sums = np.maximum(left.smallest[ours], overlap) + np.maximum(
        right.smallest[theirs], overlap
    )
    return threshold.denominator * overlap >= threshold.numerator * (
        size_sums - overlap
    )
