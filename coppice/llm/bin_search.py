"""Bin packing for a bounded group of items: best-fit decreasing, refined by local search."""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np

from coppice.llm.arrays import concat_ranges, lengths_to_row_indices

_EMPTY_CANDIDATE = (0, -1, -1)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the tightest-fitting bin and return each item's bin ID."""
    bin_ids = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        i = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(i) if i < len(open_bins) else (capacity, len(open_bins))
        )
        insort(open_bins, (free_space - size, bin_id))
        bin_ids[item] = bin_id
    return bin_ids


def refine_packing(sizes: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange items between underfull bins; return each item's bin ID, numbered consecutively.

    An exchange moves one item, or swaps one for one or two for one, and must increase the sum of
    squared bin loads. This shifts load from lighter bins to heavier ones until the former are
    empty. The search stops when no exchange helps or the bin count reaches its lower bound.
    """
    search = _LocalSearch(sizes, bin_ids, capacity)
    min_bins = -(-sizes.sum() // capacity)
    while np.count_nonzero(search.fills) > min_bins and search.sweep():
        pass
    return np.unique(search.bins, return_inverse=True)[1]


class _LocalSearch:
    """Local search over `(size, first item, second item)` candidates; a single item is repeated."""

    def __init__(self, sizes: np.ndarray, bin_ids: np.ndarray, capacity: int) -> None:
        self.sizes = sizes.tolist()
        self.bins = bin_ids.copy()
        self.capacity = capacity
        self.fills = np.bincount(bin_ids, sizes).astype(np.int64)
        self.contents = [[] for _ in self.fills]
        for item, bin_id in enumerate(bin_ids.tolist()):
            self.contents[bin_id].append(item)

    def sweep(self) -> bool:
        """Apply the best exchanges per underfull bin, fullest first; return whether any applied."""
        underfull = [
            b for b in np.argsort(-self.fills, kind="stable") if self._is_underfull(b)
        ]
        candidates = np.array(
            sorted(c for b in underfull for c in self._offers(b))
        ).T.copy()
        improved = False
        for target_bin in underfull:
            while self._is_underfull(target_bin) and self._exchange(
                target_bin, candidates
            ):
                improved = True
        return improved

    def _is_underfull(self, bin_id: int) -> bool:
        return 0 < self.fills[bin_id] < self.capacity

    def _offers(self, bin_id: int) -> list[tuple[int, int, int]]:
        """Return the bin's exchange candidates: at most one single item and one pair per size."""
        by_size: dict[int, list[int]] = {}
        for item in self.contents[bin_id]:
            by_size.setdefault(self.sizes[item], []).append(item)
        items = [item for group in by_size.values() for item in group[:2]]
        pairs = {
            self.sizes[a] + self.sizes[b]: (a, b) for a, b in combinations(items, 2)
        }
        singles = [(size, group[0], group[0]) for size, group in by_size.items()]
        return singles + [(size, *pair) for size, pair in pairs.items()]

    def _exchange(self, target_bin: int, candidates: np.ndarray) -> bool:
        """Apply the highest-gain exchange that increases the target bin's load, if there is one."""
        target_candidates = np.array([_EMPTY_CANDIDATE, *self._offers(target_bin)]).T
        free_space = self.capacity - self.fills[target_bin]
        low, high = np.searchsorted(
            candidates[0],
            [target_candidates[0], target_candidates[0] + free_space],
            "right",
        )
        outgoing = target_candidates[:, lengths_to_row_indices(high - low)]
        incoming = candidates[:, concat_ranges(low, high - low)]
        source_bins = self.bins[incoming[1]]
        is_available = (source_bins == self.bins[incoming[2]]) & (
            self.fills[source_bins] < self.capacity
        )
        has_single = (outgoing[1] == outgoing[2]) | (incoming[1] == incoming[2])
        load_delta = incoming[0] - outgoing[0]
        gains = load_delta * (
            self.fills[target_bin] + load_delta - self.fills[source_bins]
        )
        gains *= is_available & has_single & (source_bins != target_bin)
        if gains.max(initial=0) == 0:
            return False
        best_index = gains.argmax()
        self._move(incoming[1:, best_index], target_bin)
        self._move(outgoing[1:, best_index], source_bins[best_index])
        return True

    def _move(self, items: np.ndarray, target_bin: int) -> None:
        for item in sorted(set(items[items >= 0].tolist())):
            source_bin, self.bins[item] = self.bins[item], target_bin
            self.contents[source_bin].remove(item)
            self.contents[target_bin].append(item)
            self.fills[source_bin] -= self.sizes[item]
            self.fills[target_bin] += self.sizes[item]
