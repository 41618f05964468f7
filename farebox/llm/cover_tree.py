"""Cover trees over a block of vectors, and dual-tree maximum inner product search (MIPS).

The trees follow Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), with small subtrees
collapsed into leaves that are scored by a single matrix multiplication. The node-pair bound is from Curtin and Ram,
"Dual-Tree Fast Exact Max-Kernel Search" (2014).
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from farebox.llm import batches

_RADIUS_SHRINK_FACTOR = 1.3
_LEAF_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9
_LEAST_SCORE = -(2**63)
_GREATEST_SCORE = 2**63 - 1


class CoverTree:
    """A tree of nested bounding balls. A node's children cover its points with balls that are smaller by a constant
    factor and do not contain each other's centres.

    The root is node 0. ``points`` and ``ids`` are reordered so that each node maps to a contiguous range.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray) -> None:
        self.points, self.ids = points.copy(), ids.copy()
        nodes, queue = [], deque([(0, len(points))])
        while queue:
            start, size = queue.popleft()
            centre = self.points[start].copy()
            radius = np.linalg.norm(
                self.points[start : start + size] - centre, axis=1
            ).max()
            child_sizes = (
                self._split(slice(start, start + size), radius)
                if size > _LEAF_SIZE
                else []
            )
            nodes.append(
                (
                    start,
                    size,
                    centre,
                    radius,
                    len(nodes) + len(queue) + 1,
                    len(child_sizes),
                )
            )
            queue.extend(
                zip(start + batches.lengths_to_offsets(child_sizes), child_sizes)
            )
        columns = map(np.array, zip(*nodes))
        (
            self.starts,
            self.sizes,
            self.centres,
            self.radii,
            self.first_child,
            self.child_counts,
        ) = columns
        self.norms = np.linalg.norm(self.centres, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the child node indices of the given nodes."""
        return batches.concat_ranges(self.first_child[nodes], self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all ``points`` in the subtrees of the given nodes."""
        return batches.concat_ranges(self.starts[nodes], self.sizes[nodes])

    def _split(self, span: slice, radius: float) -> list[int]:
        """Partition a node's points in place by child, with each centre first, and return the child sizes."""
        shifted = self.points[span] - self.points[span.start]
        sq_norms = np.einsum("ij,ij->i", shifted, shifted)
        unassigned = np.ones(len(shifted), bool)
        balls = []
        for centre in range(len(shifted)):
            if unassigned[centre]:
                in_ball = unassigned & (
                    sq_norms - 2 * (shifted @ shifted[centre]) + sq_norms[centre]
                    < (radius / _RADIUS_SHRINK_FACTOR) ** 2
                )
                in_ball[centre] = True
                unassigned &= ~in_ball
                balls.append(np.flatnonzero(in_ball))
        balls.sort(key=len, reverse=True)
        order = np.concatenate(balls)
        self.points[span], self.ids[span] = (
            self.points[span][order],
            self.ids[span][order],
        )
        child_sizes = [0]
        for ball in balls:
            if child_sizes[-1] and child_sizes[-1] + len(ball) > _LEAF_SIZE:
                child_sizes.append(0)
            child_sizes[-1] += len(ball)
        return child_sizes


class Matches(NamedTuple):
    """Scored (query, vector) pairs. Queries are identified by their row in the query tree, and vectors by id."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class DualTreeSearch:
    """Top-``k`` inner product search that excludes each query's own id. Vector components must be integer-valued.

    ``floors`` holds a lower bound on each query's k-th best score. A node pair is pruned when its upper bound is
    below the smallest lower bound among its queries. ``scored`` counts the inner products computed.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.floors = np.full(len(queries.ids), _LEAST_SCORE)
        self.scored = 0
        self._fits_doubles = (queries.norms[0] + queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        ) < 2.0**52

    def matches(self) -> Iterator[Matches]:
        """Yield the top-k matches for each leaf of the query tree."""
        return self._descend(0, np.array([0]))

    def _descend(self, query_node: int, data_nodes: np.ndarray) -> Iterator[Matches]:
        """Traverse both trees from ``query_node`` and ``data_nodes``, expanding the nodes with the larger radius."""
        query_rows = self.queries.members([query_node])
        query_children = self.queries.children([query_node])
        while True:
            if len(query_children):
                self._raise_floors(query_node, query_rows, data_nodes)
            data_nodes = data_nodes[
                self._bounds(query_node, data_nodes) >= self.floors[query_rows].min()
            ]
            is_larger = self.data.radii[data_nodes] >= (
                self.queries.radii[query_node] if len(query_children) else 0
            )
            if not (
                expand_mask := is_larger & (self.data.child_counts[data_nodes] > 0)
            ).any():
                break
            data_nodes = np.concatenate(
                [data_nodes[~expand_mask], self.data.children(data_nodes[expand_mask])]
            )
        if not len(query_children):
            yield self._scan_leaves(query_rows, data_nodes)
        for child in query_children:
            yield from self._descend(child, data_nodes)

    def _bounds(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return an inner product upper bound per node pair from its centres and radii, with a rounding tolerance."""
        query_norm = self.queries.norms[query_node]
        query_radius = self.queries.radii[query_node]
        data_norms = self.data.norms[data_nodes]
        data_radii = self.data.radii[data_nodes]
        margin = (query_norm + query_radius) * (data_norms + data_radii) * (
            1 + _ROUNDING_TOLERANCE
        ) - query_norm * data_norms
        return np.maximum(
            self.data.centres[data_nodes] @ self.queries.centres[query_node] + margin,
            float(_LEAST_SCORE),
        )

    def _raise_floors(
        self, query_node: int, query_rows: np.ndarray, data_nodes: np.ndarray
    ) -> None:
        """Tighten the lower bounds with a sample from the top-scoring nodes, so pruning can start above the leaves."""
        top_nodes = data_nodes[
            np.argsort(
                self.data.centres[data_nodes] @ -self.queries.centres[query_node]
            )
        ][: self.k + 1]
        if len(sample := self.data.members(top_nodes)[: _LEAF_SIZE + self.k]) >= self.k:
            kth_scores = np.partition(
                self._scores(query_rows, sample), -self.k, axis=1
            )[:, -self.k]
            self.floors[query_rows] = np.maximum(self.floors[query_rows], kth_scores)

    def _scan_leaves(self, query_rows: np.ndarray, leaves: np.ndarray) -> Matches:
        """Score leaves best-first in batches of doubling size, pruning the rest as the lower bounds tighten.

        Upper bounds are computed per query, treating each one as a ball of radius 0.
        """
        centre_scores = self.queries.points[query_rows] @ self.data.centres[leaves].T
        padded_radii = (
            self.data.radii[leaves]
            + (self.data.radii[leaves] + self.data.norms[leaves]) * _ROUNDING_TOLERANCE
        )
        upper_bounds = centre_scores + np.outer(
            np.linalg.norm(self.queries.points[query_rows], axis=1), padded_radii
        )
        upper_bounds = np.maximum(upper_bounds, float(_LEAST_SCORE))
        top_k = Matches(*np.zeros((3, 0), np.int64))
        pending = np.argsort(-centre_scores.max(axis=0))
        batch_size = 2
        while len(
            pending := pending[
                (upper_bounds[:, pending] >= self.floors[query_rows, None]).any(axis=0)
            ]
        ):
            data_rows = self.data.members(leaves[pending[:batch_size]])
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            scores = self._scores(query_rows, data_rows)
            not_self = self.queries.ids[query_rows, None] != self.data.ids[data_rows]
            row_idx, col_idx = np.nonzero(
                not_self & (scores >= self.floors[query_rows, None])
            )
            top_k = self._merged(
                top_k,
                Matches(
                    query_rows[row_idx],
                    self.data.ids[data_rows[col_idx]],
                    scores[row_idx, col_idx],
                ),
            )
        return top_k

    def _merged(self, current: Matches, candidates: Matches) -> Matches:
        """Merge matches, keeping the top ``k`` per query and updating its lower bound to the k-th best score."""
        query_rows, ids, scores = map(np.concatenate, zip(current, candidates))
        order = np.lexsort((ids, ~scores, query_rows))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth_idx = order[ranks == self.k - 1]
        top_k_idx = order[ranks < self.k]
        self.floors[query_rows[kth_idx]] = scores[kth_idx]
        return Matches(query_rows[top_k_idx], ids[top_k_idx], scores[top_k_idx])

    def _scores(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using Python ints if doubles would round. Self-matches get the lowest score."""
        left = self.queries.points[query_rows]
        right = self.data.points[data_rows].T
        if self._fits_doubles:
            scores = (left @ right).astype(np.int64)
        else:
            to_python_int = np.frompyfunc(int, 1, 1)
            scores = (
                (to_python_int(left) @ to_python_int(right))
                .clip(_LEAST_SCORE, _GREATEST_SCORE)
                .astype(np.int64)
            )
        self.scored += scores.size
        scores[self.queries.ids[query_rows, None] == self.data.ids[data_rows]] = (
            _LEAST_SCORE
        )
        return scores
