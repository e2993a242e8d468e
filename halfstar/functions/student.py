"""Quantiles of Student's t distribution, with support for non-integer degrees of freedom."""

import math

import numpy as np

_N_NODES = 128
_N_STEPS = 100


def t_quantile(probability: float, df: float) -> float:
    """Return the inverse CDF of the t distribution at ``probability``, for ``df >= 1`` degrees of freedom.

    With ``angle = atan(t / sqrt(df))``, the density is proportional to ``cos(angle) ** (df - 1)``. Gaussian quadrature
    integrates that to full precision, and the integral is concave, so Newton's method from 0 never overshoots.
    """
    if not 0 < probability < 1 or df < 1:
        raise ValueError(
            f"there is no quantile {probability} at {df} degrees of freedom"
        )
    nodes, weights = np.polynomial.legendre.leggauss(_N_NODES)
    target_area = (
        (probability - 0.5)
        * math.sqrt(math.pi)
        * math.exp(math.lgamma(df / 2) - math.lgamma((df + 1) / 2))
    )
    angle = 0.0
    for _ in range(_N_STEPS):
        current_area = angle / 2 * weights @ np.cos(angle * (nodes + 1) / 2) ** (df - 1)
        angle += (target_area - current_area) / math.cos(angle) ** (df - 1)
    return math.sqrt(df) * math.tan(angle)
