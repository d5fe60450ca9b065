"""Estimates for areas with few units, which borrow strength from the other areas.

Each area has a direct estimate with a known error variance.  A linear trend over
all areas is fitted, together with how much areas differ from it beyond their
errors.  The smaller an area's error is beside that, the more its own figure counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trend(NamedTuple):
    """``intercept + slope * x``, and the variance of areas around it."""
    intercept: float
    slope: float
    between: float


def _line(direct: np.ndarray, x: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """The weighted least-squares line and its weighted sum of squared residuals."""
    w = weights / weights.sum()
    mean_x, mean_y = w @ x, w @ direct
    slope = float((w * (x - mean_x)) @ (direct - mean_y) / ((w * (x - mean_x)) @ (x - mean_x)))
    rest = direct - mean_y - slope * (x - mean_x)
    return float(mean_y - slope * mean_x), slope, float(weights @ rest ** 2)


def area_trend(direct: np.ndarray, variance: np.ndarray, x: np.ndarray) -> Trend | None:
    """The trend and the variance between areas at which the residuals are as large as expected.

    That variance is 0 if the areas differ by no more than their errors.  None for
    fewer than three areas, a variance of 0, or equal ``x`` in all areas.
    """
    if len(direct) < 3 or not (variance > 0).all() or np.ptp(x) <= 1e-12 * np.abs(x).max():
        return None
    expected = len(direct) - 2

    def excess(between: float) -> float:
        return _line(direct, x, 1 / (between + variance))[2] - expected

    low, high = 0.0, float(variance.max())
    if excess(0.0) > 0:
        while excess(high) > 0:
            low, high = high, 2 * high
        while low < (middle := (low + high) / 2) < high:  # until no number lies between
            low, high = (middle, high) if excess(middle) > 0 else (low, middle)
    intercept, slope, _ = _line(direct, x, 1 / (low + variance))
    return Trend(intercept, slope, low)
