"""Incomes estimated from brackets."""

import math
import os

import numpy as np
import pytest

from weightwise.operators.brackets import Lognormal, fit_lognormal
from weightwise.plans.childcare_income import BRACKET_LIMITS, run_care_burden_estimated_income

EDGES = [0, *BRACKET_LIMITS, math.inf]


def likelihood(mu, sigma, weights):
    below = [0.0, *[0.5 * (1 + math.erf((math.log(x) - mu) / sigma / math.sqrt(2))) for x in BRACKET_LIMITS], 1.0]
    return sum(w * math.log(max(b - a, 1e-300)) for w, a, b in zip(weights, below, below[1:]) if w)


def test_fit_recovers_a_known_distribution():
    true = Lognormal(11.1, 0.8)
    found = fit_lognormal(BRACKET_LIMITS, [true.between(a, b) for a, b in zip(EDGES, EDGES[1:])])
    assert found == pytest.approx(true, rel=1e-10)


@pytest.mark.parametrize("used,finite", [([], False), ([3], False), ([3, 4], False), ([0, 1], False), ([0, 11], False),
                                         ([0, 2], True), ([9, 11], True), ([0, 5, 11], True), ([0, 1, 2], True), ([10, 11, 0], True)])
def test_which_brackets_have_a_best_fit(used, finite):
    weights = [float(i in used) * (1 + i % 3) for i in range(12)]
    found = fit_lognormal(BRACKET_LIMITS, weights)
    assert (found is not None) == finite
    if finite:
        best = likelihood(*found, weights)
        for mu, sigma in ((1e-4, 0), (-1e-4, 0), (0, 1e-4), (0, -1e-4), (1, 0), (0, 1)):
            assert likelihood(found.mu + mu, found.sigma + sigma, weights) < best
