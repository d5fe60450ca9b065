"""Lognormal distribution of amounts that are only known to lie in brackets.

With z = a * ln(limit) - b, the logarithm of a bracket's probability is concave in
(a, b), so Newton steps reach the maximum of the likelihood from anywhere.  All
amounts of a bracket contribute alike: the fit needs one total weight per bracket.
"""

from __future__ import annotations

import math
from typing import NamedTuple, Sequence

import numpy as np


def normal_between(low: float, high: float) -> float:
    """The probability that a standard normal value lies between two limits, exact in both tails."""
    if low > 0:
        low, high = -high, -low
    return max(0.0, (math.erfc(-high / math.sqrt(2)) - math.erfc(-low / math.sqrt(2))) / 2)


class Lognormal(NamedTuple):
    """Mean and standard deviation of the amounts' logarithms."""
    mu: float
    sigma: float

    def _z(self, amount: float) -> float:
        return (math.log(amount) - self.mu) / self.sigma if amount > 0 else -math.inf

    def between(self, low: float, high: float) -> float:
        return normal_between(self._z(low), self._z(high))

    def mean_between(self, low: float, high: float) -> float:
        """The expected amount, given that it lies between two limits."""
        inside = normal_between(self._z(low) - self.sigma, self._z(high) - self.sigma)
        return math.exp(self.mu + self.sigma ** 2 / 2) * inside / self.between(low, high)

    def share_below(self, amount: float, low: float, high: float) -> float:
        """The probability of less than ``amount``, given a value between two limits."""
        return self.between(low, min(max(amount, low), high)) / self.between(low, high)


def has_finite_fit(weights: Sequence[float]) -> bool:
    """Whether brackets from 0 to infinity with these total weights have a most likely distribution.

    One bracket alone, or two neighbours, are best matched by ever narrower
    distributions; the two outer brackets alone by ever wider ones.
    """
    used = [i for i, w in enumerate(weights) if w > 0]
    return len(used) > 2 or (len(used) == 2 and used[1] - used[0] > 1 and used != [0, len(weights) - 1])


def fit_lognormal(limits: Sequence[float], weights: Sequence[float]) -> Lognormal | None:
    """The lognormal distribution that makes the brackets' weights most likely.

    Bracket ``i`` reaches from ``limits[i - 1]`` to ``limits[i]``; the first starts
    at 0 and the last is open.  None without a finite maximum.
    """
    if not has_finite_fit(weights):
        return None
    logs = np.log(np.asarray(limits, dtype=float))
    middle, share = logs.mean(), np.asarray(weights, dtype=float) / sum(weights)
    # Limits count from their middle; the outer ones add nothing to any derivative.
    low, high = np.append(0.0, logs - middle), np.append(logs - middle, 0.0)
    open_low, open_high = np.arange(len(low)) == 0, np.arange(len(low)) == len(low) - 1

    def derivatives(a: float, b: float) -> tuple[float, np.ndarray, np.ndarray]:
        z_low, z_high = a * low - b, a * high - b
        inside = np.array([normal_between(-math.inf if o else x, math.inf if p else y)
                           for x, y, o, p in zip(z_low, z_high, open_low, open_high)])
        if a <= 0 or (inside[share > 0] <= 0).any():
            return -math.inf, np.zeros(2), np.eye(2)
        total, slope, bend = 0.0, np.zeros(2), np.zeros((2, 2))
        d_low, d_high = (np.where(o, 0.0, np.exp(-z ** 2 / 2) / math.sqrt(2 * math.pi)) for z, o in ((z_low, open_low), (z_high, open_high)))
        for i in np.flatnonzero(share > 0):
            towards_low, towards_high = np.array([low[i], -1.0]), np.array([high[i], -1.0])
            first = (towards_high * d_high[i] - towards_low * d_low[i]) / inside[i]
            second = (np.outer(towards_low, towards_low) * z_low[i] * d_low[i]
                      - np.outer(towards_high, towards_high) * z_high[i] * d_high[i]) / inside[i]
            total += share[i] * math.log(inside[i])
            slope += share[i] * first
            bend += share[i] * (second - np.outer(first, first))
        return total, slope, bend

    at = np.array([1.0, 0.0])
    value, slope, bend = derivatives(*at)
    for _ in range(200):
        step, part = -np.linalg.solve(bend, slope), 1.0
        while part > 1e-12 and derivatives(*(at + part * step))[0] < value:
            part /= 2
        if part <= 1e-12:
            break  # no step improves the likelihood any more
        at = at + part * step
        value, slope, bend = derivatives(*at)
        if np.abs(part * step).max() <= 1e-14 * np.abs(at).max():
            break
    return Lognormal(float(middle + at[1] / at[0]), float(1 / at[0]))
