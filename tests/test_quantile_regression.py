"""Quantile regression against the best line through rows, and against known losses."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from weightwise.operators.quantile_regression import quantile_regression
from weightwise.plans.cps import run_cps_real_income
from weightwise.plans.cps_regression import run_childcare_burden_regression


def loss(b, x, y, w, q):
    rest = y - x @ b
    return np.average(np.where(rest >= 0, q * rest, (q - 1) * rest), weights=w)


@pytest.mark.parametrize("seed", range(4))
def test_against_every_line_through_two_rows(spark, seed):
    """Some best line always passes through as many rows as there are coefficients."""
    draw = np.random.default_rng(seed)
    n = 25
    at, w = draw.integers(0, 12, n).astype(float), draw.integers(1, 9, n).astype(float)
    y = 3 + 2 * at + draw.standard_cauchy(n)
    x = np.column_stack([np.ones(n), at])
    lines = [np.linalg.solve(x[list(p)], y[list(p)]) for p in itertools.combinations(range(n), 2) if at[p[0]] != at[p[1]]]
    found = quantile_regression(spark.createDataFrame(list(zip(w.tolist(), y.tolist(), at.tolist())), "w double, y double, x double"),
                                F.col("y"), {"x": F.col("x")}, "w", (0.5, 0.9)).collect()
    for q in (0.5, 0.9):
        best = min(loss(b, x, y, w, q) for b in lines)
        b = np.array([r.estimate for r in found if r.quantile == q])
        assert best * (1 - 1e-12) <= loss(b, x, y, w, q) <= best * (1 + 1e-4)
        assert all(r.loss == pytest.approx(loss(b, x, y, w, q)) for r in found if r.quantile == q)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_burden_regression_is_at_the_minimum(spark, data_root, name):
    d = os.path.join(data_root, name)
    families = spark.read.parquet(f"{d}/cps_asec.parquet").toPandas().merge(run_cps_real_income(spark, d).toPandas()[["cpsidp", "real_income"]])
    families = families[(families.pernum == 1) & (families.asecwth > 0) & (families.nchlt5 > 0) & (families.spmchxpns > 0) & (families.real_income > 0)]
    x = np.column_stack([np.ones(len(families)), np.log(families.real_income), families.famsize])
    y, w = (100 * families.spmchxpns / families.ftotval).to_numpy(), families.asecwth.to_numpy()
    found = run_childcare_burden_regression(spark, d).collect()
    assert len(found) == 6 and {r.n for r in found} == {len(families)}
    for q in (0.5, 0.9):
        b = np.array([next(r.estimate for r in found if (r.quantile, r.term) == (q, t)) for t in ("intercept", "log_income", "famsize")])
        reached = loss(b, x, y, w, q)
        assert next(r.loss for r in found if r.quantile == q) == pytest.approx(reached)
        # Whatever passes through three rows near the plane is no better.
        near = np.argsort(np.abs(y - x @ b))[:24]
        for p in itertools.combinations(near, 3):
            if abs(np.linalg.det(x[list(p)])) > 1e-9:
                assert loss(np.linalg.solve(x[list(p)], y[list(p)]), x, y, w, q) >= reached * (1 - 1e-4)


@pytest.mark.parametrize("rows,expected", [([], None), ([(1.0, 5.0, 2.0)], 0.0), ([(1.0, 1.0, 1.0), (1.0, 2.0, 2.0), (2.0, 3.0, 3.0)], 0.0),
                                           ([(1.0, 0.0, 4.0), (3.0, 8.0, 4.0)], 1.0)])
def test_few_rows_and_constant_predictors(spark, rows, expected):
    found = quantile_regression(spark.createDataFrame(rows, "w double, y double, x double"), F.col("y"), {"x": F.col("x")}, "w", (0.5,)).collect()
    assert [r.term for r in found] == ["intercept", "x"] and all(r.n == len(rows) for r in found)
    assert all((r.loss is None and r.estimate is None) if expected is None else r.loss == pytest.approx(expected, abs=2e-4) for r in found)
