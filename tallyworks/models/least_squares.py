"""Iterative solver for sparse normal equations, with a convergence check."""

import numpy as np

# Residual tolerance in multiples of machine epsilon, relative to the right-hand side.
_ROUNDING_UNITS = 1000


class ConvergenceError(ArithmeticError):
    """Raised when the solver reaches its iteration limit without meeting the tolerance."""


def solve_normal_equations(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    rhs: np.ndarray,
    max_iterations: int | None = None,
) -> np.ndarray:
    """Solve a sparse system in coordinate (COO) format using conjugate gradients.

    The matrix may be singular. Diagonal (Jacobi) preconditioning and extended precision let a level
    with one observation be fitted as accurately as one with billions.
    """
    rhs = rhs.astype(np.longdouble)
    tolerance = _ROUNDING_UNITS * np.finfo(rhs.dtype).eps * np.abs(rhs).max()
    diagonal = np.bincount(row_indices, values * (row_indices == col_indices))

    def matvec(vector: np.ndarray) -> np.ndarray:
        product = np.zeros_like(rhs)
        np.add.at(product, row_indices, values * vector[col_indices])
        return product

    solution = 0 * rhs
    direction = 0 * rhs
    residual = rhs
    rho = np.inf
    for _ in range(max_iterations or 100 + 20 * len(rhs)):
        if np.abs(residual).max() <= tolerance:
            # The updated residual drifts from the true one. Recompute it and restart if too large.
            residual, rho = rhs - matvec(solution), np.inf
            if np.abs(residual).max() <= 10 * tolerance:
                return solution.astype(float)
        preconditioned_residual = residual / diagonal
        previous_rho = rho
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / previous_rho * direction
        matvec_direction = matvec(direction)
        step_size = rho / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
    raise ConvergenceError(
        f"the normal equations are still off by {np.abs(residual).max():.3g}"
    )
