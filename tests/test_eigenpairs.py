"""Compare the distributed eigensolver with NumPy's full eigendecomposition."""

import numpy as np
import pytest

from tests.helpers import create_df
from tickbars.operators.eigenpairs import leading_eigenpairs

NOISE = np.corrcoef(np.random.default_rng(0).normal(size=(150, 60)))
MATRICES = {
    "close_eigenvalues": NOISE,
    "equal_eigenvalues": np.kron(np.eye(5), np.ones((10, 10))),
    "rank_one": np.ones((50, 50)),
    "fewer_rows_than_asked_for": np.array([[1.0, -0.5], [-0.5, 1.0]]),
}


def create_matrix_df(spark, matrix: np.ndarray):
    rows = list(enumerate(matrix.tolist(), 1))[::-1]
    return create_df(spark, rows, "position long, row array<double>").coalesce(2)


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_returns_largest_eigenvalues_with_orthonormal_eigenvectors(spark, matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(
        create_matrix_df(spark, matrix), len(matrix), 3
    )
    assert np.allclose(eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:3])
    assert np.allclose(matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-6)
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)))


def test_raises_if_solver_does_not_converge(spark):
    with pytest.raises(ArithmeticError, match="did not converge"):
        leading_eigenpairs(create_matrix_df(spark, NOISE), len(NOISE), 3, max_steps=2)
