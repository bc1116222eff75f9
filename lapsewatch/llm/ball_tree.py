"""Batched exact maximum inner product search using a ball tree (Ram and Gray, 2012)."""

from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import sizes_to_offsets

NO_SCORE = np.iinfo(np.int64).min

_LEAF_SIZE = 256
# Doubles represent every integer up to this value exactly.
_MAX_EXACT_FLOAT_INT = 2.0**53
_ROUNDING_MARGIN = 1e-9


class TopKResults(NamedTuple):
    """Running top-k ``scores`` and ``ids`` for each query, with shape (num_queries, k), sorted best first."""

    scores: np.ndarray
    ids: np.ndarray

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask, one row per query, of candidates that outrank the kth result. Ties go to the lower ID."""
        kth_scores = self.scores[query_idx, -1:]
        kth_ids = self.ids[query_idx, -1:]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top-k results in place. ``scores`` has one row per query."""
        rows, cols = np.nonzero(self.beaten_by(query_idx, scores, ids))
        updated_idx, candidate_counts = np.unique(query_idx[rows], return_counts=True)
        k = self.scores.shape[1]
        all_scores = np.concatenate(
            [self.scores[updated_idx].ravel(), scores[rows, cols]]
        )
        all_ids = np.concatenate([self.ids[updated_idx].ravel(), ids[cols]])
        order = np.lexsort(
            [
                all_ids,
                ~all_scores,
                np.concatenate([np.repeat(updated_idx, k), query_idx[rows]]),
            ]
        )
        top_k_idx = order[
            sizes_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            all_scores[top_k_idx],
            all_ids[top_k_idx],
        )


class BallTree(NamedTuple):
    """Ball tree over integer-valued points, stored in tree order.

    Node ``n`` covers the index range ``extents[n]``, and its children are nodes 2n+1 and 2n+2.
    """

    points: np.ndarray
    ids: np.ndarray
    extents: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lowest_ids: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, leaf_points: int = _LEAF_SIZE
    ) -> "BallTree":
        """Build the tree by repeated median splits along the axis between two distant pivot points."""
        id_order = np.argsort(ids)
        points, ids = points[id_order], ids[id_order]
        num_internal_nodes = 2 ** ((len(points) - 1) // leaf_points).bit_length() - 1
        extents, balls = [(0, len(points))], []
        for node in range(2 * num_internal_nodes + 1):
            start, end = extents[node]
            node_points = points[start:end]
            centre = node_points.mean(axis=0)
            distances = _norms(node_points - centre)
            balls.append((centre, distances.max(), ids[start:end].min()))
            if node < num_internal_nodes:
                left_pivot = node_points[distances.argmax()]
                right_pivot = node_points[_norms(node_points - left_pivot).argmax()]
                order = np.argsort(
                    node_points @ (right_pivot - left_pivot), kind="stable"
                )
                points[start:end], ids[start:end] = (
                    node_points[order],
                    ids[start:end][order],
                )
                extents += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(points, ids, np.array(extents), *map(np.array, zip(*balls)))

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` in place with this tree's points, excluding self-matches by ID.

        Each query visits the child with the higher upper bound first and prunes nodes whose bound cannot
        beat its current kth result. Returns the number of query-point inner products computed.
        """
        norms = _norms(queries)

        def compute_upper_bounds(node: int, query_idx: np.ndarray) -> np.ndarray:
            radius = self.radii[node] + _ROUNDING_MARGIN * (
                self.radii[node] + _norms(self.centres[node])
            )
            return np.maximum(
                np.floor(
                    queries[query_idx] @ self.centres[node] + norms[query_idx] * radius
                ),
                NO_SCORE,
            )

        def visit(node: int, query_idx: np.ndarray, bounds: np.ndarray) -> int:
            query_idx = query_idx[
                top_k.beaten_by(query_idx, bounds[:, None], self.lowest_ids[node])[:, 0]
            ]
            if not len(query_idx):
                return 0
            left, right = 2 * node + 1, 2 * node + 2
            if left >= len(self.extents):
                leaf = slice(*self.extents[node])
                scores = _inner_products(queries[query_idx], self.points[leaf])
                scores[query_ids[query_idx, None] == self.ids[leaf]] = NO_SCORE
                top_k.offer(query_idx, scores, self.ids[leaf])
                return scores.size
            left_bounds = compute_upper_bounds(left, query_idx)
            right_bounds = compute_upper_bounds(right, query_idx)
            left_first = left_bounds >= right_bounds
            num_products = visit(left, query_idx[left_first], left_bounds[left_first])
            num_products += visit(right, query_idx, right_bounds)
            return num_products + visit(
                left, query_idx[~left_first], left_bounds[~left_first]
            )

        all_query_idx = np.arange(len(queries))
        return visit(0, all_query_idx, compute_upper_bounds(0, all_query_idx))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, clamping values that would overflow int64."""
    if _norms(queries).max() * _norms(points).max() < _MAX_EXACT_FLOAT_INT:
        return (queries @ points.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(queries) @ to_python_int(points).T, NO_SCORE + 1, ~NO_SCORE
    ).astype(np.int64)
