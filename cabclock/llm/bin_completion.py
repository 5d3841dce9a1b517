"""Bin completion (Korf, 2002): branch and bound over whole bins instead of single items.

Each node takes the largest remaining item and tries the undominated completions of its bin, fullest
first. A branch is pruned when it wastes too much capacity to improve on the incumbent.
Best-fit decreasing provides the initial incumbent. It also completes the current branch in search
of a better one whenever the backtrack count doubles and when the step limit is reached.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[list[int]]


def pack(sizes: Sequence[int], capacity: int, max_steps: float = math.inf) -> Bins:
    """Pack items into bins. Each size must be positive and at most ``capacity``.

    The bin count is optimal if the search finishes within ``max_steps``, and never exceeds
    that of best-fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    bins, by_residual, residual_mask = (
        [],
        defaultdict(list),
        0,
    )  # Bit r: a bin has r units free.
    for size in sorted(sizes, reverse=True):
        if residual_mask >> size:
            residual = size + _lowest_bit(residual_mask >> size)
            best_bin = by_residual[residual].pop()
            if not by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        by_residual[residual - size].append(best_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth bound, which counts unfillable gaps beside large items as waste."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    gaps = np.arange((capacity + 1) // 2)
    waste = np.cumsum(gaps * (counts[capacity - gaps] - counts[gaps])).max()
    return -(-(sum(sizes) + int(waste)) // capacity)


class _StepLimitExceeded(Exception):
    pass


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: float) -> None:
        self._sizes = sizes
        self._capacity = capacity
        self._steps_left = max_steps
        self._counts = [0] * (capacity + 1)
        self._present = 0  # Bit s is set while an item of size s is unassigned.
        for size in sizes:
            self._put_back(size)
        self._incumbent = best_fit_decreasing(sizes, capacity)
        # Remaining waste budget for the current branch to use one bin fewer than the incumbent.
        self._spare = (len(self._incumbent) - 1) * capacity - sum(sizes)

    def run(self) -> Bins:
        lower_bound = bin_count_lower_bound(self._sizes, self._capacity)
        branch: Bins = []
        stack, backtracks = [self._fillings()], 0
        try:
            while stack and len(self._incumbent) > lower_bound:
                del branch[len(stack) - 1 :]
                if (completion := next(stack[-1], None)) is None:
                    stack.pop()
                    backtracks += 1
                    if backtracks.bit_count() == 1:
                        self._finish_by_best_fit(branch)
                    continue
                branch.append(completion)
                if self._present:
                    stack.append(self._fillings())
                else:
                    self._offer(list(branch))
        except _StepLimitExceeded:
            self._finish_by_best_fit(branch)
        return self._incumbent

    def _finish_by_best_fit(self, branch: Bins) -> None:
        remaining = Counter(self._sizes) - Counter(
            size for items in branch for size in items
        )
        self._offer(branch + best_fit_decreasing(remaining.elements(), self._capacity))

    def _offer(self, bins: Bins) -> None:
        if len(bins) < len(self._incumbent):
            self._spare -= (len(self._incumbent) - len(bins)) * self._capacity
            self._incumbent = bins

    def _fillings(self) -> Iterator[list[int]]:
        """Yield completions of the largest item's bin, reserving items and waste until resumed."""
        largest = self._present.bit_length() - 1
        self._take(largest)
        residual, waste = self._capacity - largest, 0
        while waste <= min(residual, self._spare):
            for subset in self._subsets(residual - waste):
                if waste <= self._spare and not self._is_dominated(subset, waste):
                    self._spare -= waste
                    yield [largest, *subset]
                    self._spare += waste
            waste += 1
        self._put_back(largest)

    def _subsets(self, target: int) -> Iterator[list[int]]:
        """Yield each multiset of unassigned items that sums to ``target``, larger items first."""
        subset, max_size = [], target
        while True:
            self._steps_left -= 1
            if self._steps_left < 0:
                raise _StepLimitExceeded
            if target == 0:
                yield subset
            size = (self._present & ((2 << min(max_size, target)) - 1)).bit_length() - 1
            # At least target / size more items are needed, so that many of the smallest must fit.
            if size > 0 and -(-target // size) * _lowest_bit(self._present) <= target:
                self._take(size)
                subset.append(size)
                target, max_size = target - size, size
            elif subset:
                self._put_back(size := subset.pop())
                target, max_size = target + size, size - 1
            else:
                return

    def _is_dominated(self, items: list[int], waste: int) -> bool:
        """Check if an unassigned item can be added or replace several items or one smaller item."""
        single_sums = multi_sums = 0  # Bit s: one item, or multiple items, sum to s.
        for size in items:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        replacements = _dilate_bits(multi_sums, waste + 1) | _dilate_bits(
            (1 | single_sums) << 1, waste
        )
        return bool(replacements & self._present)

    def _take(self, size: int) -> None:
        self._counts[size] -= 1
        if not self._counts[size]:
            self._present ^= 1 << size

    def _put_back(self, size: int) -> None:
        self._counts[size] += 1
        self._present |= 1 << size


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` set bits starting at its position."""
    covered = 1
    while covered < width:
        bits |= bits << min(covered, width - covered)
        covered *= 2
    return bits if width else 0
