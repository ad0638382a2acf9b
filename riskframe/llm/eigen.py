"""The leading eigenpairs of a covariance matrix (Golub and Van Loan, "Matrix Computations", ch. 8).

Householder reflections reduce the matrix to tridiagonal form, bisection on Sturm counts finds only
the requested eigenvalues, and inverse iteration finds their eigenvectors. A tridiagonal matrix is
represented by its ``diagonal`` and ``off_diag`` (off-diagonal) entries.
"""

import numpy as np

# Inverse iteration loses orthogonality when eigenvalues are closer than this fraction of the matrix
# norm, so eigenvectors within such a cluster are reorthogonalised.
CLUSTER_GAP = 1e-3

_EPSILON = np.finfo(float).eps
_BISECTION_STEPS = 64
_INVERSE_ITERATIONS = 4


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` largest eigenvalues of a symmetric matrix and their eigenvectors.

    Eigenvalues are in descending order. Eigenvectors are unit-length columns whose
    largest-magnitude entry is positive.
    """
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off_diag, reflectors = tridiagonalise(matrix / scale)
    values = largest_eigenvalues(diagonal, off_diag, count)
    vectors = inverse_iteration(diagonal, off_diag, values)
    for reflector in reversed(reflectors):
        trailing_rows = vectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    return values * scale, vectors * np.sign(largest_entries)


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors that produce it.

    A Householder vector of length k acts on the last k coordinates.
    """
    reduced, reflectors = np.array(matrix, float), []
    for step in range(1, len(reduced) - 1):
        column = reduced[step:, step - 1]
        submatrix = reduced[step:, step:]
        if np.linalg.norm(column[1:]) <= _EPSILON**2:
            continue
        alpha = -np.copysign(np.linalg.norm(column), column[0])
        reflector = np.append(column[0] - alpha, column[1:])
        reflector /= np.linalg.norm(reflector)
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= (
            2 * np.column_stack([reflector, update]) @ np.stack([update, reflector])
        )
        column[0] = alpha
        reflectors.append(reflector)
    return reduced.diagonal(), reduced.diagonal(-1), reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diag: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift, using the negative pivots of the shifted matrix."""
    squares = np.append(0, off_diag**2)
    min_pivot = np.finfo(float).tiny * max(squares.max(), 1)
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for entry, square in zip(diagonal, squares):
        pivots = entry - shifts - square / pivots
        pivots[np.abs(pivots) < min_pivot] = min_pivot
        counts += pivots < 0
    return counts


def largest_eigenvalues(
    diagonal: np.ndarray, off_diag: np.ndarray, count: int
) -> np.ndarray:
    """Find the ``count`` largest eigenvalues, in descending order, by vectorised bisection."""
    high = np.full(count, 2 * _tridiagonal_norm(diagonal, off_diag))
    low = -high
    n_below = len(diagonal) - 1 - np.arange(count)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        is_above = sturm_counts(diagonal, off_diag, middle) > n_below
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return low


def inverse_iteration(
    diagonal: np.ndarray, off_diag: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return orthonormal eigenvectors as columns, for descending eigenvalues that may repeat."""
    norm = _tridiagonal_norm(diagonal, off_diag)
    rng = np.random.default_rng(0)
    vectors = np.zeros((len(diagonal), len(values)))
    cluster_start = 0
    shift = np.inf
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * norm:
            cluster_start = i
        # Keep shifts distinct; equal shifts would amplify the same dominant direction every time.
        shift = min(value, shift - 10 * _EPSILON * norm)
        vector = rng.standard_normal(len(diagonal))
        cluster_basis = vectors[:, cluster_start:i]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - shift, off_diag, vector, _EPSILON * norm
            )
            # The second Gram-Schmidt pass removes the rounding error left by the first.
            vector -= cluster_basis @ (vector @ cluster_basis)
            vector -= cluster_basis @ (vector @ cluster_basis)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return vectors


def _tridiagonal_norm(diagonal: np.ndarray, off_diag: np.ndarray) -> float:
    """Return an upper bound on the magnitude of every eigenvalue."""
    return np.abs(diagonal).max() + 2 * np.abs(off_diag).max(initial=0)


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diag: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve by Gaussian elimination with partial pivoting. The matrix is near-singular by design."""

    def clamp_pivot(row: tuple) -> tuple:
        return row if abs(row[0]) >= min_pivot else (min_pivot, *row[1:])

    # Each row holds three entries starting at the pivot column, followed by its right-hand side.
    padded = [*off_diag.tolist(), 0.0]
    current, upper = (diagonal[0], padded[0], 0.0, rhs[0]), []
    for next_row in zip(padded, diagonal[1:].tolist(), padded[1:], rhs[1:].tolist()):
        if abs(next_row[0]) > abs(current[0]):
            current, next_row = next_row, current
        upper.append(clamp_pivot(current))
        factor = next_row[0] / upper[-1][0]
        first, second, row_rhs = (next_row[i] - factor * current[i] for i in (1, 2, 3))
        current = first, second, 0.0, row_rhs
    solution = [0.0, 0.0]
    for pivot, second, third, row_rhs in reversed([*upper, clamp_pivot(current)]):
        solution.append(
            (row_rhs - second * solution[-1] - third * solution[-2]) / pivot
        )
    return np.array(solution[:1:-1])
