"""A cover tree for inner products with whole-number vectors.

One more component lifts all vectors to the same length, so they lie on a
sphere and a high inner product means a small angle.  Each level of the tree
covers its vectors with narrower caps than the one above.  A cap's centre and
width bound the inner product of everything below it with any query.  Queries
go down the tree together, so that bounds and scores are products of matrices.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

# Nodes with this many vectors or fewer are leaves.
LEAF = 64
# Width of a level's caps, as a share of the level above.
NARROWER = 0.75
# Children of a node.  Where vectors lie in all directions, more would be nodes of a single vector each.
CHILDREN = 16
# Leaves that each query reads first, to learn how good a score has to be.
FIRST = 4
# Scores beyond the range of a bigint count as its limits.
MOST = 2**63 - 1
# Stands for a score that isn't known or doesn't count.
NONE = -MOST - 1


@dataclass
class Window:
    """The ``k`` best scores from ``low`` to ``high`` among vectors with the query's label or, unless ``same``, another.

    Ties go to the lower id, then to the lower row.
    """

    low: int
    high: int
    k: int
    same: bool
    best: list[tuple[int, int, int]] = field(default_factory=list)

    def offer(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        new = zip(scores.tolist(), ids.tolist(), rows.tolist())
        self.best = sorted([*self.best, *new], key=lambda s: (-s[0], s[1], s[2]))[: self.k]


class CoverTree:
    """Nodes in rows of arrays: the centre's place, the cap's half angle, and either children or vectors from ``first`` to ``end``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.rows, self.labels = vectors, ids, rows, labels
        plain = vectors.astype(np.float64)
        squares = (plain**2).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0.0))) or 1.0
        lift = np.sqrt(np.maximum(self.length**2 - squares, 0.0))
        self.on_sphere = np.column_stack([plain, lift]) / self.length
        self.centre, self.angle, self.first, self.end, self.leaf = [], [], [], [], []
        self.order: list[np.ndarray] = []
        self._build()
        if self.order:  # a leaf's vectors side by side
            order = np.concatenate(self.order)
            self.vectors, self.ids, self.rows, self.labels = vectors[order], ids[order], rows[order], labels[order]
        self.plain = self.vectors.astype(np.float64)
        self.angle, self.leaf = np.array(self.angle), np.array(self.leaf, dtype=bool)
        self.first, self.end = np.array(self.first, dtype=np.int64), np.array(self.end, dtype=np.int64)
        self.directions = self.on_sphere[np.array(self.centre, dtype=np.int64)]

    def _cover(self, members: np.ndarray, centre: int, far: np.ndarray, radius: float) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Centres further apart than ``radius``, each with its nearest members and their distances.

        All members lie within ``radius`` of their centre, unless that takes more than CHILDREN of them.
        """
        centres, nearest = [centre], np.zeros(len(members), dtype=np.int64)
        while far.max() > radius and len(centres) < CHILDREN:
            at = int(np.argmax(far > radius))  # any that isn't covered yet
            centres.append(int(members[at]))
            new = np.sqrt(np.maximum(2 - 2 * self.on_sphere[members] @ self.on_sphere[members[at]], 0.0))
            new[at] = 0.0
            closer = new < far
            nearest[closer] = len(centres) - 1
            far = np.minimum(far, new)
        by_centre = np.argsort(nearest, kind="stable")
        parts = np.split(by_centre, np.searchsorted(nearest[by_centre], np.arange(1, len(centres))))
        return [(c, members[part], far[part]) for c, part in zip(centres, parts) if len(part)]

    def _build(self) -> None:
        if not len(self.vectors):
            return
        start = np.sqrt(np.maximum(2 - 2 * self.on_sphere @ self.on_sphere[0], 0.0))
        level = [(0, np.arange(len(self.vectors)), start)]
        held = 0
        while level:
            below, nodes = [], len(self.centre) + len(level)
            for centre, members, far in level:
                widest = float(far.max())
                self.centre.append(centre)
                # The chord's angle, with room for rounding.
                self.angle.append(2 * np.arcsin(min(1.0, widest / 2)) + 1e-7)
                # Copies of one vector can't be parted and need not be.
                leaf = len(members) <= LEAF or widest < 1e-7
                self.leaf.append(leaf)
                if leaf:
                    self.order.append(members)
                    self.first.append(held)
                    held += len(members)
                    self.end.append(held)
                else:
                    children = self._cover(members, centre, far, NARROWER * widest)
                    self.first.append(nodes + len(below))
                    below += children
                    self.end.append(nodes + len(below))
            level = below

    def _exact(self, at: slice, queries: np.ndarray, reach: float) -> np.ndarray:
        """Inner products of neighbouring vectors with queries, all of which ``reach`` bounds, without rounding or overflow."""
        if reach < 2**52:
            return (self.plain[at] @ queries.T.astype(np.float64)).astype(np.int64)
        if reach < 2**62:
            return self.vectors[at] @ queries.T
        return np.clip(self.vectors[at].astype(object) @ queries.T.astype(object), -MOST, MOST).astype(np.int64)

    def _reached(self, queries: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that may hold a score from ``low`` to ``high``, and the most that each query can score there (if it can't, -inf)."""
        reach = sizes * self.length
        room = 1e-6 * reach + 1e-3
        towards = np.column_stack([queries / np.where(sizes > 0, sizes, 1.0)[:, None], np.zeros(len(queries))]).T
        nodes, leaves, bounds = np.zeros(1, dtype=np.int64), [], []
        while len(nodes):
            angle, width = np.arccos(np.clip(self.directions[nodes] @ towards, -1.0, 1.0)), self.angle[nodes][:, None]
            most = reach * np.cos(np.maximum(angle - width, 0.0)) + room
            least = reach * np.cos(np.minimum(angle + width, np.pi)) - room
            most[(most < low) | (least > high)] = -np.inf
            met = (most > -np.inf).any(axis=1)
            leaf = self.leaf[nodes]
            leaves.append(nodes[met & leaf])
            bounds.append(most[met & leaf])
            inner = nodes[met & ~leaf]
            nodes = np.concatenate([np.arange(a, b) for a, b in zip(self.first[inner], self.end[inner])] or [inner])
        found = np.concatenate(leaves)
        order = np.argsort(self.first[found])
        return found[order], np.concatenate(bounds)[order]

    def search_all(self, queries: np.ndarray, own_rows: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
                   k: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best scores in each window of each query, but for the query's own row.

        ``low`` and ``high`` have a row for each query and a column for each
        window; ``same`` asks for the query's label, otherwise for others.
        Returns the numbers of queries and windows, and the vectors' places in
        the tree with their scores.  Leaves are skipped if no window reaches
        between their bounds or what is found is already better.
        """
        if not len(self.centre) or not len(queries):
            return (np.zeros(0, dtype=np.int64),) * 4
        sizes = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        least, most = low.min(axis=1), high.max(axis=1)
        # The kth score below this is enough for all windows that aren't empty.
        lowest_end = np.where(low <= high, high, MOST).min(axis=1)[:, None]
        leaves, bounds = self._reached(queries, sizes, least, most)
        first, end = self.first[leaves], self.end[leaves]
        scores = np.full((len(queries), len(self.vectors)), NONE)
        barred = ((self.labels == labels[:, None]) != same) | (self.rows == own_rows[:, None])

        def read(need: np.ndarray) -> np.ndarray:
            """Score the leaves that queries need, and tell what a score has to reach to change the result."""
            # Leaves side by side that the same queries need are one product.
            parts = np.flatnonzero((need[1:] != need[:-1]).any(axis=1) | (first[1:] != end[:-1])) + 1
            for a, b in pairwise([0, *parts.tolist(), len(need)]):
                who = np.flatnonzero(need[a]) if b else []
                if len(who):
                    at = slice(int(first[a]), int(end[b - 1]))
                    scores[who, at] = self._exact(at, queries[who], float(sizes[who].max()) * self.length).T
            np.copyto(scores, NONE, where=barred)
            if scores.shape[1] < k:
                return least
            kth = np.partition(np.where(scores <= lowest_end, scores, NONE), -k, axis=1)[:, -k]
            return np.maximum(least, kth)

        if len(leaves) > FIRST:
            need = np.zeros(bounds.shape, dtype=bool)
            np.put_along_axis(need, np.argpartition(-bounds, FIRST, axis=0)[:FIRST], True, axis=0)
            least = read(need & (bounds > -np.inf))
        least = read((bounds >= least) & (bounds > -np.inf))

        query, place = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
        score = scores[query, place]
        order = np.lexsort((self.rows[place], self.ids[place], -score, query))
        query, place, score = query[order], place[order], score[order]
        found = []
        for window in range(low.shape[1]):
            fits = np.flatnonzero((score >= low[query, window]) & (score <= high[query, window]))
            rank = np.arange(len(fits)) - np.searchsorted(query[fits], query[fits])
            best = fits[rank < k]
            found.append((query[best], np.full(len(best), window), place[best], score[best]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def search(self, query: np.ndarray, own_row: int, label: int, windows: list[Window]) -> None:
        """Add to every window what the tree has for it, but for the query's own row."""
        for w in windows:
            *_, place, score = self.search_all(
                query[None], np.array([own_row]), np.array([label]), np.array([[w.low]]), np.array([[w.high]]), w.k, w.same)
            w.offer(score, self.ids[place], self.rows[place])
