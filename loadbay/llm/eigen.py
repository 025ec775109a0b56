"""Mixed-precision eigendecomposition of a symmetric matrix: solved in float32, refined in float64.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition" (2018).
It uses only matrix products and converges quadratically. Because it divides by the gaps between eigenvalues,
it cannot separate those that float32 failed to resolve. As in part II of that work (2019), each such cluster
is solved again on its own subspace, shifted and scaled to widen its gaps.
"""

import numpy as np

# Eigenvalues are clustered when their gap is within this multiple of the float32 solution's error.
_CLUSTER_MARGIN = 10
# A correction of this size leaves an error of its square, which is below float64 precision.
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 12


def refined_eigh(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvector columns, each with its largest-magnitude entry positive."""
    if not matrix.size:
        return np.zeros(0), np.zeros((0, 0))
    vectors = _eigenvectors(matrix)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order], vectors[:, descending_order]


def _eigenvectors(matrix: np.ndarray) -> np.ndarray:
    identity = np.eye(len(matrix))
    shifted = (matrix + matrix.T) / 2 - np.median(np.diag(matrix)) * identity
    if not shifted.any():
        return identity
    shifted /= np.abs(shifted).max()
    values, vectors = (
        array.astype(np.float64) for array in np.linalg.eigh(shifted.astype(np.float32))
    )
    clusters = _cluster_eigenvalues(shifted, values, vectors)
    for _ in range(_MAX_ITERATIONS):
        correction = _correction(shifted, vectors, apart=clusters[:, None] != clusters)
        vectors += vectors @ correction
        for cluster in np.flatnonzero(np.bincount(clusters) > 1):
            basis = vectors[:, clusters == cluster]
            vectors[:, clusters == cluster] = basis @ _eigenvectors(
                basis.T @ shifted @ basis
            )
        if np.abs(correction).max() < _CONVERGENCE_TOLERANCE:
            return vectors
    raise np.linalg.LinAlgError("The refinement of the eigenvectors did not converge.")


def _cluster_eigenvalues(
    matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return a cluster label for each of the ascending ``values``, grouping those this solution cannot resolve."""
    orthogonality_error = np.eye(len(matrix)) - vectors.T @ vectors
    residual = vectors.T @ matrix @ vectors - np.diag(values)
    error = 2 * (
        np.linalg.norm(residual, 2)
        + np.abs(values).max() * np.linalg.norm(orthogonality_error, 2)
    )
    return np.cumsum(
        np.diff(values, prepend=values[0])
        > _CLUSTER_MARGIN * max(error, np.finfo(np.float32).eps)
    )


def _correction(
    matrix: np.ndarray, vectors: np.ndarray, apart: np.ndarray
) -> np.ndarray:
    """Compute E such that X + XE is orthogonal and diagonalises the matrix where the ``apart`` mask is true."""
    orthogonality_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(orthogonality_error))
    # Keep the symmetric and skew-symmetric parts separate so that rounding in a narrow gap cannot break orthogonality.
    coupling = projected + (values + values[:, None]) / 2 * orthogonality_error
    return orthogonality_error / 2 + np.divide(
        coupling,
        values - values[:, None],
        out=np.zeros_like(orthogonality_error),
        where=apart,
    )
