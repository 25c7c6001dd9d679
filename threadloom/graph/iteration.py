"""Iteration limit shared by all fixed-point loops."""

from collections.abc import Iterator


class ConvergenceError(RuntimeError):
    """Raised when an iterative job reaches its iteration limit without converging."""


def iterations(max_iterations: int, job_name: str) -> Iterator[int]:
    """Yield indices from 0 and raise ``ConvergenceError`` at the limit, so a loop cannot return a partial result."""
    yield from range(max_iterations)
    raise ConvergenceError(
        f"{job_name} did not finish within {max_iterations} iterations"
    )
