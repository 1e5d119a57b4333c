"""Burkhard-Keller trees of 64-bit codes, searched by Hamming distance.

A child hangs on its parent by an edge that carries their distance. If a code is
within ``radius`` of a query that is ``d`` away from a node, the triangle inequality
puts it below an edge between ``d - radius`` and ``d + radius``, so a search follows only
those. Many trees are built and searched side by side, each step for all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Pairs of a query and a tree node that a search looks at in one go, at most (but for one query's own).
BLOCK_PAIRS = 2_000_000


class Forest:
    """One tree for each value of ``trees`` over its ``codes``, which must differ within a tree."""

    def __init__(self, codes: np.ndarray, trees: np.ndarray):
        order = np.argsort(trees, kind="stable")
        self.codes, trees = codes[order].astype(np.uint64), trees[order]
        _, begin, tree, self._sizes = np.unique(trees, return_index=True, return_inverse=True, return_counts=True)
        self._tree, self._roots = tree, begin
        parent = begin[tree]
        waiting = np.flatnonzero(parent != np.arange(len(codes)))
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            above = parent[waiting]
            edge, first, which = np.unique(
                above * 65 + self._distance(waiting, above), return_index=True, return_inverse=True
            )
            child = waiting[first]
            edges.append(edge)
            children.append(child)
            parent[waiting] = child[which]
            waiting = waiting[child[which] != waiting]
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self._edges, self._children = edges[order], children[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.codes[a] ^ self.codes[b]).astype(np.int64)

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of pairs (positions in ``codes``) within ``radius`` in the same tree, each pair once."""
        work = np.cumsum(self._sizes[self._tree])
        begin = 0
        while begin < len(self.codes):
            done = work[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(work, done + BLOCK_PAIRS, "right")))
            query = np.arange(begin, end)
            node = self._roots[self._tree[query]]
            while len(query):
                distance = self._distance(query, node)
                hit = (distance <= radius) & (node < query)
                if hit.any():
                    yield query[hit], node[hit]
                follow = []
                for step in range(-radius, radius + 1):
                    edge = node * 65 + distance + step
                    at = np.minimum(np.searchsorted(self._edges, edge), max(len(self._edges) - 1, 0))
                    ok = (distance + step > 0) & (distance + step < 65)
                    ok &= self._edges[at] == edge if len(self._edges) else False
                    follow.append((query[ok], self._children[at[ok]] if len(self._edges) else query[ok]))
                query, node = (np.concatenate(x) for x in zip(*follow))
            begin = end


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b`` pair by pair; ``parent`` leads from each element to its group's smallest."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return parent
        np.minimum.at(parent, high[apart], low[apart])
        while True:
            above = parent[parent]
            if (above == parent).all():
                break
            parent = above
