"""Edit distances between many short texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts on the left that are compared with all on the right at once.
ROWS = 64


def _by_length(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places of the texts that have it, and their characters in columns."""
    lengths = np.array([len(t) for t in texts])
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        points = [ord(c) for i in places for c in texts[i]]
        yield places, np.array(points, dtype=np.uint32).reshape(len(places), n).T


def edit_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Levenshtein distance of every text on the left from every one on the right, each side of one length and in columns."""
    kind = np.min_scalar_type(len(left) + len(right) + 1)
    shape = (left.shape[1], right.shape[1])
    above = [np.full(shape, j, dtype=kind) for j in range(len(right) + 1)]
    for i, ours in enumerate(left, 1):
        row = [np.full(shape, i, dtype=kind)]
        for j, theirs in enumerate(right, 1):
            cell = np.minimum(above[j], row[-1])
            cell += 1
            row.append(np.minimum(cell, above[j - 1] + (ours[:, None] != theirs).view(np.uint8), out=cell))
        above = row
    return above[-1]


def best_similarities(ours: Sequence[str], theirs: Sequence[str]) -> np.ndarray:
    """For each of our texts, the highest 1 - distance / longer length to any of theirs; none of either may be empty."""
    best = np.zeros(len(ours))
    others = list(_by_length(theirs))
    for places, left in _by_length(ours):
        for _, right in others:
            longer = max(len(left), len(right))
            for at in range(0, len(places), ROWS):
                nearest = edit_distances(left[:, at : at + ROWS], right).min(axis=1)
                some = places[at : at + ROWS]
                best[some] = np.maximum(best[some], 1 - nearest / longer)
    return best
