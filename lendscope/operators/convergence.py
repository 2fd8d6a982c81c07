"""Convergence warnings for iterative fits that reach their iteration limit."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """Issued when a fit stops before converging. Its result is the best found so far."""


def warn_unconverged(fit_name: str, num_iterations: int) -> None:
    """Emit a ``ConvergenceWarning``, which a warnings filter can turn into an error."""
    warnings.warn(
        f"{fit_name} did not converge in {num_iterations} steps.",
        ConvergenceWarning,
        stacklevel=3,
    )
