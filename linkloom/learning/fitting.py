"""Shared convergence handling for model training: an iteration limit and a non-convergence warning."""

from __future__ import annotations

import warnings

# Iteration limit for fits that never converge. Typical fits converge well before reaching it.
MAX_FITTING_STEPS = 1000


class NotConvergedWarning(RuntimeWarning):
    """Issued when a model is used even though training did not converge within the tolerance."""


def warn_not_converged(model_name: str, tolerance: float, steps: int) -> None:
    warnings.warn(
        f"{model_name} is not within {tolerance} after {steps} steps",
        NotConvergedWarning,
        stacklevel=2,
    )
