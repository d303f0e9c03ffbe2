"""Compute a bin-packing plan for sequences from a histogram of piece lengths.

Runtime and plan size scale with sequence capacity, not corpus size: each pattern is computed once and repeated until
one of its lengths is exhausted.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The piece ``lengths`` in one sequence, and the number of ``sequences`` that use this layout."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly the given number of pieces of each length.

    In descending length order, each piece is combined with one, two or three others that exactly fill the remaining
    capacity. Pieces with no exact fit are packed afterwards using best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    inventory = _PieceInventory(counts, capacity)
    exact = []
    residuals = {}
    while longest := inventory.longest():
        lengths = _find_exact_fit(inventory, longest, capacity)
        if lengths:
            needed = Counter(lengths)
            exact.append(
                PackingPattern(
                    lengths,
                    min(int(inventory.counts[size]) // n for size, n in needed.items()),
                )
            )
            for size, n in needed.items():
                inventory.change(size, -n * exact[-1].sequences)
        else:
            residuals[longest] = int(inventory.counts[longest])
            inventory.change(longest, -residuals[longest])
    return exact + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are batched."""
    bins = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(gap // length, remaining)
            n_sequences = min(pattern.sequences, remaining // per_bin)
            insort(
                bins,
                (
                    gap - per_bin * length,
                    PackingPattern(pattern.lengths + (length,) * per_bin, n_sequences),
                ),
            )
            if n_sequences < pattern.sequences:
                insort(
                    bins,
                    (
                        gap,
                        PackingPattern(
                            pattern.lengths, pattern.sequences - n_sequences
                        ),
                    ),
                )
            remaining -= per_bin * n_sequences
    return [pattern for _, pattern in bins if pattern.lengths]


class _PieceInventory:
    """Available piece counts by length, with an index of the sums of one, two or three available lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        # ways[n][total]: the number of ordered n-tuples of available lengths that sum to total.
        self.ways = np.zeros((4, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def longest(self) -> int:
        return int(np.flatnonzero(self.counts).max(initial=0))

    def change(self, length: int, delta: int) -> None:
        """Adjust the count for ``length``. If its availability changes, update the index by binomial expansion."""
        sign = int(self.counts[length] + delta > 0) - int(self.counts[length] > 0)
        self.counts[length] += delta
        for n, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))) if sign else ():
            for k, coefficient in enumerate(coefficients, 1):
                self.ways[n, k * length :] += (
                    sign**k * coefficient * self.ways[n - k, : -k * length]
                )

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the lengths of the fewest available pieces (at most three) that sum to ``gap``, or None."""
        if gap == 0 or self.ways[1, gap]:
            return (gap,) if gap else ()
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, ...] | None:
        """Return the pair of lengths summing to ``gap`` that can be formed most often, or None.

        Ties go to the most balanced pair, which reserves short pieces for small gaps.
        """
        if not self.ways[2, gap]:
            return None
        shorter = np.arange(gap // 2, 0, -1)
        n_pairs = np.minimum(
            self.counts[shorter], self.counts[gap - shorter]
        ) // np.where(2 * shorter == gap, 2, 1)
        best_length = int(shorter[n_pairs.argmax()])
        return (gap - best_length, best_length) if n_pairs.any() else None

    def _triple(self, gap: int) -> tuple[int, ...] | None:
        if not self.ways[3, gap]:
            return None
        candidates = np.arange(-(-gap // 3), gap)
        candidates = candidates[
            (self.counts[candidates] > 0) & (self.ways[2, gap - candidates] > 0)
        ]
        for length in candidates[
            np.argsort(-self.counts[candidates], kind="stable")
        ].tolist():
            self.counts[length] -= 1
            pair = self._pair(gap - length)
            self.counts[length] += 1
            if pair:
                return length, *pair
        return None


def _find_exact_fit(
    inventory: _PieceInventory, longest: int, capacity: int
) -> tuple[int, ...] | None:
    """Return piece lengths, starting with ``longest``, that exactly fill a sequence, or None.

    If the gap is too large to fill with a complement, more pieces are first added greedily to reduce it.
    """
    selected, gap = [], capacity
    while True:
        selected.append(longest)
        inventory.change(longest, -1)
        gap -= longest
        complement = inventory.complement(gap)
        longest = inventory.longest()
        if complement is not None or not 0 < 2 * longest < gap:
            break
    for length in selected:
        inventory.change(length, 1)
    return None if complement is None else (*selected, *complement)
