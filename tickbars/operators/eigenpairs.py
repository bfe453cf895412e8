"""Compute the leading eigenpairs of a distributed symmetric matrix with LOBPCG (Knyazev, 2001).

Each iteration is one pass over the matrix rows, without a shuffle. Only a few vectors are sent to
the executors: the current estimates, their residuals, and the previous iteration's estimates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Extra vectors keep clustered eigenvalues from slowing convergence.
_OVERSAMPLING_VECTORS = 9


def leading_eigenpairs(
    matrix: DataFrame,
    size: int,
    n_eigenpairs: int,
    tolerance: float = 1e-8,
    max_steps: int = 1_000,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n_eigenpairs`` largest eigenvalues and their orthonormal vectors as columns.

    ``matrix`` holds one ``row`` per ``position`` from 1 to ``size`` and should be materialized.
    Iteration stops once no residual exceeds ``tolerance`` times the largest eigenvalue. Raises
    ``ArithmeticError`` if it does not converge within ``max_steps``.
    """
    n_vectors = min(n_eigenpairs + _OVERSAMPLING_VECTORS, size)
    basis, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((size, n_vectors)))
    for _ in range(max_steps):
        products = _multiply(matrix, basis)
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:n_vectors]
        coefficients = coefficients[:, ::-1][:, :n_vectors]
        eigenvectors = basis @ coefficients
        residuals = products @ coefficients - eigenvectors * eigenvalues
        if (
            np.abs(residuals[:, :n_eigenpairs]).max()
            <= tolerance * np.abs(eigenvalues).max()
        ):
            return eigenvalues[:n_eigenpairs], eigenvectors[:, :n_eigenpairs]
        basis, _ = np.linalg.qr(
            np.hstack([eigenvectors, residuals, basis[:, :n_vectors]])
        )
    raise ArithmeticError(f"The eigenvectors did not converge in {max_steps} steps")


def _multiply(matrix: DataFrame, vectors: np.ndarray) -> np.ndarray:
    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["row"].flatten().to_numpy().reshape(-1, len(vectors))
            yield pa.record_batch(
                {"position": batch["position"], "row": list(block @ vectors)}
            )

    indexed_rows = matrix.select("position", "row")
    products = indexed_rows.mapInArrow(
        multiply_batches, "position long, row array<double>"
    ).toArrow()
    return np.stack(products.sort_by("position")["row"].to_numpy())
