"""One-dimensional cutting stock by column generation, over a histogram of piece sizes.

A pattern says how many pieces of each size fill one bin. The linear program finds how
often to use each pattern so that all pieces have a place in the fewest bins; new
patterns are priced by a knapsack over the program's dual values. The work depends on
the number of different sizes, never on the number of pieces.
"""

from __future__ import annotations

import numpy as np

Pattern = tuple[tuple[int, int], ...]

GAP = 1e-3


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of ``sizes`` of at most ``capacity`` with the greatest total value: counts and value."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            totals = best[room - sizes[:fits]] + values[:fits]
            item = int(totals.argmax())
            if totals[item] > best[room] + 1e-12:
                best[room], last[room] = totals[item], item
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], counts


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, within ``GAP`` of the linear program's optimum."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse, used = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    for _ in range(40 * len(sizes)):
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + GAP:
            break
        direction = inverse @ pattern
        ratios = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        used = np.maximum(used - step * direction, 0)
        used[leaving] = step
        patterns[:, leaving] = pattern
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
    return patterns, used


def fill_bins(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of (size, count) pairs and their whole numbers of bins; every piece has exactly one place.

    The linear program's counts are rounded down; what is left, a few pieces per
    size, goes into bins by largest size first.
    """
    sizes = np.array(sorted(size for size, n in histogram.items() if n), dtype=int)
    if not len(sizes):
        return []
    left = np.array([histogram[size] for size in sizes])
    bins: dict[Pattern, int] = {}

    def use(counts: np.ndarray, times: int) -> None:
        pattern = tuple((int(sizes[i]), int(counts[i])) for i in np.flatnonzero(counts))
        bins[pattern] = bins.get(pattern, 0) + times

    patterns, used = fractional_patterns(sizes, left.astype(float), capacity)
    for column in np.argsort(-used):
        counts = patterns[:, column].astype(int)
        times = min(int(used[column] + 1e-6), int((left[counts > 0] // counts[counts > 0]).min()))
        if times > 0:
            left = left - times * counts
            use(counts, times)
    while left.any():
        counts, room = np.zeros(len(sizes), dtype=int), capacity
        for i in np.flatnonzero(left)[::-1]:
            counts[i] = min(left[i], room // sizes[i])
            room -= counts[i] * sizes[i]
        times = int((left[counts > 0] // counts[counts > 0]).min())
        left = left - times * counts
        use(counts, times)
    return list(bins.items())
