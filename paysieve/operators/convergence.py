"""Iteration limit for algorithms that run to convergence. It only guards against infinite loops; reaching it raises."""

SAFETY_LIMIT = 1000


class ConvergenceError(RuntimeError):
    """Raised when an iterative method reaches ``SAFETY_LIMIT``."""


def require_convergence(method: str, iterations: int) -> None:
    """Raise :class:`ConvergenceError` if ``iterations`` has reached ``SAFETY_LIMIT``."""
    if iterations >= SAFETY_LIMIT:
        raise ConvergenceError(
            f"{method} has not converged after {iterations} iterations"
        )
