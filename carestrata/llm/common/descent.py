"""Gradient descent for the small models that are fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def optimize_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update `weights` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from `rate` over the second half of the steps.
    """
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1.0, 2 * (steps - step + 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
