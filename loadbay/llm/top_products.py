"""Blockwise top-k inner product search for a batch of queries, with ties broken by the smaller id."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Well above the relative floating-point error between two summation orders of the same inner product.
_ROUNDING_TOLERANCE = 1e-11
_BLOCK_ROWS = 1024


def top_k_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    probes: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return the top ``k`` probed vectors for each query, excluding self-matches.

    Each probe pairs row indices of ``queries`` with row indices of ``vectors``. Matrix products are only used to
    select candidates. Final scores are summed in component order, so identical vectors tie regardless of position.
    """
    eligible = _first_duplicates_mask(ids, vectors, k + 1)
    margin = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    top_scores = np.full((len(queries), k), -np.inf)
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query_rows, vector_rows in probes:
        vector_rows = vector_rows[eligible[vector_rows]]
        for start in range(0, len(vector_rows), _BLOCK_ROWS):
            rows = vector_rows[start : start + _BLOCK_ROWS]
            scores = np.where(
                query_ids[query_rows, None] == ids[rows],
                -np.inf,
                queries[query_rows] @ vectors[rows].T,
            )
            top_scores[query_rows] = np.partition(
                np.hstack([top_scores[query_rows], scores]), -k, axis=1
            )[:, -k:]
            query_idx, vec_idx = np.nonzero(
                scores > (top_scores[query_rows, 0] - margin[query_rows])[:, None]
            )
            candidates.append(
                (query_rows[query_idx], rows[vec_idx], scores[query_idx, vec_idx])
            )
    query_idx, vec_idx, approx_scores = map(np.concatenate, zip(*candidates))
    is_candidate = approx_scores > (top_scores[:, 0] - margin)[query_idx]
    query_idx, vec_idx = query_idx[is_candidate], vec_idx[is_candidate]

    scores = sum(
        queries[query_idx, component] * vectors[vec_idx, component]
        for component in range(queries.shape[1])
    )
    order = np.lexsort((ids[vec_idx], -scores, query_idx))
    order = order[_positions_in_runs(query_idx[order]) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[order]],
            "vec_id": ids[vec_idx[order]],
            "score": scores[order],
        }
    )


def _first_duplicates_mask(
    ids: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return a mask of the ``count`` smallest ids in each group of identical vectors. Larger ids lose every tie."""
    row_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.itemsize * vectors.shape[1]}")
        .ravel()
    )
    _, group_ids = np.unique(row_bytes, return_inverse=True)
    order = np.lexsort((ids, group_ids))
    mask = np.zeros(len(ids), bool)
    mask[order] = _positions_in_runs(group_ids[order]) < count
    return mask


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
