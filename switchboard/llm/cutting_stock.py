"""Cutting stock: fill bins of one capacity with items of many sizes, using few bins.

A pattern says how many items of each size share a bin.  Column generation
finds good patterns without listing them all: a linear program over the
patterns so far prices each size, a knapsack over those prices finds the
pattern that would help most, and it joins until none helps noticeably.  All
of it works on the histogram of sizes, whose length is the capacity however
many items there are.
"""

from __future__ import annotations

import numpy as np

# Stop once the bins are proven to be within this share of the linear program's best.
GAP = 1e-3


def knapsack(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits: its value and how many of each size it takes."""
    worth = np.full(capacity, -np.inf)
    worth[sizes - 1] = values
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)  # size taken last; 0: the room is left empty
    for room in range(1, capacity + 1):
        with_one = worth[:room] + best[room - 1 :: -1]
        top = with_one.argmax()
        if with_one[top] > best[room - 1] + 1e-12:
            best[room], last[room] = with_one[top], top + 1
        else:
            best[room] = best[room - 1]
    taken, room = np.zeros(capacity + 1, dtype=np.int64), capacity
    while room > 0:
        taken[last[room]] += 1
        room -= max(last[room], 1)
    return best[capacity], taken[sizes]


def generate_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, as the linear program's fractions."""
    count = len(sizes)
    patterns = np.diag(capacity // sizes).astype(np.int64)  # to begin with, one size for each bin
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        value, pattern = knapsack(prices, sizes, capacity)
        if value <= 1 + GAP:
            return patterns, used
        enters = inverse @ pattern
        limits = np.full(count, np.inf)
        np.divide(used, enters, out=limits, where=enters > 1e-9)
        leaves = int(limits.argmin())
        step = limits[leaves]
        used = np.maximum(used - step * enters, 0)
        used[leaves] = step
        patterns[:, leaves] = pattern
        inverse[leaves] /= enters[leaves]
        others = enters.copy()
        others[leaves] = 0
        inverse -= np.outer(others, inverse[leaves])


def fill_largest_first(left: np.ndarray, sizes: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns for the few items that rounding leaves over: always the largest size that still fits."""
    out, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        taken = pattern > 0
        times = int((left[taken] // pattern[taken]).min())
        left -= times * pattern
        out.append((pattern, times))
    return out


def cut_stock(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many bins use each, covering ``demand`` exactly.

    ``demand[s]`` is the number of items of size ``s``, 0 to ``capacity``; a
    pattern counts items by size in the same way.
    """
    sizes = np.flatnonzero(demand)
    sizes = sizes[sizes > 0]
    if not len(sizes):
        return []
    wanted = demand[sizes].astype(np.int64)
    patterns, used = generate_patterns(sizes, wanted.astype(float), capacity)
    whole = np.floor(used + 1e-6).astype(np.int64)
    # Rounding noise must not use more items of a size than there are.
    while (over := patterns @ whole > wanted).any():
        whole[np.flatnonzero((patterns[over] > 0).any(axis=0) & (whole > 0))[0]] -= 1
    plan = [(patterns[:, i], int(n)) for i, n in enumerate(whole) if n]
    plan += fill_largest_first(wanted - patterns @ whole, sizes, capacity)
    out = []
    for pattern, times in plan:
        full = np.zeros(capacity + 1, dtype=np.int64)
        full[sizes] = pattern
        out.append((full, times))
    return out
