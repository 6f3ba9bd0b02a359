"""The cutting-stock problem over a histogram of lengths, by column generation.

A pattern says how many pieces of each length share one sequence. The linear program over
patterns starts from one-length patterns; a knapsack over the current dual prices finds the
pattern that improves it most, until none improves it noticeably. Whole uses of the optimal patterns are kept
and the few pieces left by rounding are packed largest first.
"""

from __future__ import annotations

import numpy as np

#: The search for patterns ends once their number is within this share of the least possible.
GAP = 0.002
ROUNDING = 1e-7
MAX_PIVOTS = 20_000


def best_pattern(length: np.ndarray, price: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pattern within ``capacity`` whose pieces' prices sum highest."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(length, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if fits := fitting[room]:
            sums = value[room - length[:fits]] + price[:fits]
            i = int(sums.argmax())
            if sums[i] > value[room]:
                value[room], choice[room] = sums[i], i
    pattern, room = np.zeros(len(length)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(length[choice[room]])
    return float(value[capacity]), pattern


def solve_patterns(length: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often the linear program uses each, fractions included."""
    most = (capacity // length).astype(float)
    patterns, inverse, uses = np.diag(most), np.diag(1 / most), demand / most
    for _ in range(MAX_PIVOTS):
        price = inverse.sum(axis=0)
        gain, pattern = best_pattern(length, price, capacity)
        if gain <= 1 + GAP:
            break
        change = inverse @ pattern
        limit = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(limit.argmin())
        step = limit[leaves]
        uses = np.maximum(uses - step * change, 0)
        uses[leaves] = step
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        patterns[:, leaves] = pattern
    return patterns.astype(np.int64), uses


def pack_histogram(length: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pattern, times used) so that each length is placed exactly ``demand`` times.

    ``length`` holds distinct values from 1 to ``capacity`` in ascending order.
    """
    if not len(length):
        return []
    patterns, uses = solve_patterns(length, demand.astype(float), capacity)
    out, left = [], demand.astype(np.int64).copy()
    for i in np.argsort(-uses, kind="stable"):
        pattern = patterns[:, i]
        placed = pattern > 0
        times = min(int(uses[i] + ROUNDING), int((left[placed] // pattern[placed]).min()))
        if times > 0:
            out.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(int(left[i]), room // int(length[i]))
            room -= int(pattern[i] * length[i])
        placed = pattern > 0
        times = int((left[placed] // pattern[placed]).min())
        out.append((pattern, times))
        left -= pattern * times
    return out
