"""Regression of giving, state estimates and household changes against plain recomputation."""

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from weightwise.operators.logistic import logistic_regression
from weightwise.operators.small_area import area_trend
from weightwise.plans import ce_giving_models
from weightwise.plans.ce_giving import run_giving_features


def units(spark, folder):
    return run_giving_features(spark, folder).toPandas()


def best_logit(x, y, w):
    """Newton steps on all rows at once, and the sandwich errors."""
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        bread = np.linalg.inv((x * (w * p * (1 - p))[:, None]).T @ x)
        b = b + bread @ (x.T @ (w * (y - p)))
    scores = x * (w * (y - p))[:, None]
    return b, np.sqrt(np.diag(bread @ scores.T @ scores @ bread))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_giving_odds_against_all_rows_at_once(spark, data_root, name):
    d = os.path.join(data_root, name)
    found = {r.term: r for r in ce_giving_models.run_giving_odds(spark, d).collect()}
    about = spark.read.parquet(f"{d}/ce_interviews.parquet").select("newid", "fam_type").dropDuplicates(["newid"]).toPandas()
    ages = spark.read.parquet(f"{d}/ce_reference_persons.parquet").dropDuplicates(["newid"]).toPandas()
    rows = units(spark, d).merge(about, on="newid").merge(ages, on="newid")
    rows = rows[(rows.finlwt21 > 0) & (rows.fincbtxm > 0) & rows.age_ref.notna()]
    types = sorted(rows.fam_type.unique())[1:]
    x = np.column_stack([np.ones(len(rows)), np.log(rows.fincbtxm), rows.age_ref, *[rows.fam_type == t for t in types]]).astype(float)
    y, w = (rows.total > 0).to_numpy(float), rows.finlwt21.to_numpy()
    assert list(found) == ["intercept", "log_income", "age", *[f"fam_type_{t}" for t in types]]
    assert {r.n for r in found.values()} == {len(rows)}
    apart = any(len(set(y[rows.fam_type == t])) < 2 for t in rows.fam_type.unique())
    if apart:  # nobody, or everybody, of some type gives
        assert all(r.estimate is None and r.odds_ratio is None and r.std_error is None for r in found.values())
    else:
        b, errors = best_logit(x, y, w / w.mean())
        assert [r.estimate for r in found.values()] == pytest.approx(b.tolist(), rel=1e-6, abs=1e-8)
        assert [r.odds_ratio for r in found.values()] == pytest.approx(np.exp(b).tolist(), rel=1e-6)
        assert [r.std_error for r in found.values()] == pytest.approx(errors.tolist(), rel=1e-6)


@pytest.mark.parametrize("rows", [[], [(1.0, 0, 1.0), (2.0, 1, 1.0)], [(1.0, 0, 3.0), (2.0, 0, 4.0)], [(1.0, 0, 1.0), (1.0, 1, 2.0), (5.0, 1, 3.0)],
                                  [(1.0, 0, 1.0), (1.0, 0, 2.0), (1.0, 1, 2.0), (1.0, 1, 3.0)]])
def test_no_estimate_without_a_finite_best_fit(spark, rows):
    found = logistic_regression(spark.createDataFrame(rows, "w double, y int, x double"), F.col("y"), {"x": F.col("x")}, "w").collect()
    assert [tuple(r) for r in found] == [(t, len(rows), None, None, None) for t in ("intercept", "x")]


def test_two_groups_give_their_own_odds(spark):
    """With one 0/1 predictor the estimates are the groups' log odds; weights only matter relative to each other."""
    rows = [(2.0, 1, 0), (6.0, 0, 0), (9.0, 1, 1), (3.0, 0, 1)]
    for scale in (1.0, 1e6):
        df = spark.createDataFrame([(w * scale, y, x) for w, y, x in rows], "w double, y int, x int")
        found = [r.estimate for r in logistic_regression(df, F.col("y"), {"x": F.col("x")}, "w").collect()]
        assert found == pytest.approx([math.log(2 / 6), math.log(9 / 3) - math.log(2 / 6)])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_state_model_against_its_equations(spark, data_root, name):
    d = os.path.join(data_root, name)
    found = {r.state: r for r in ce_giving_models.run_giving_state_model(spark, d).collect()}
    names = spark.read.parquet(f"{d}/state_names.parquet").toPandas()
    assert found.keys() == set(names.state)
    rows = units(spark, d)
    rows["state"] = [int(s) if s and s.strip() else -1 for s in rows.state]
    rows = rows[(rows.finlwt21 > 0) & (rows.pct_of_income >= 0) & (rows.pct_of_income < 2) & rows.state.isin(names.state)]
    rows["y"] = 100 * rows.pct_of_income
    parts = {s: (g.finlwt21.to_numpy(), g.y.to_numpy(), g.fincbtxm.to_numpy()) for s, g in rows.groupby("state")}
    direct = np.array([np.average(y, weights=w) for w, y, _ in parts.values()])
    income = np.array([np.average(i, weights=w) for w, _, i in parts.values()])
    within = sum((w * (y - m) ** 2).sum() for (w, y, _), m in zip(parts.values(), direct)) / rows.finlwt21.sum()
    v = np.array([within * (w ** 2).sum() / w.sum() ** 2 for w, _, _ in parts.values()])

    def fitted(a):
        x, weight = np.column_stack([np.ones(len(v)), income / income.mean()]), np.sqrt(1 / (a + v))
        trend = x @ np.linalg.lstsq(x * weight[:, None], direct * weight, rcond=None)[0]
        return ((direct - trend) ** 2 / (a + v)).sum(), trend
    low, high = 0.0, 1e6
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if fitted(middle)[0] > len(v) - 2 else (low, middle)
    trend = fitted(low)[1]
    for s, n, m, a, t in zip(parts, (len(p[0]) for p in parts.values()), direct, low / (low + v), trend):
        assert (found[s].n, found[s].direct) == (n, pytest.approx(m))
        assert (found[s].reliance, found[s].estimate) == (pytest.approx(a, abs=1e-9), pytest.approx(a * m + (1 - a) * t))
        assert min(m, t) - 1e-9 <= found[s].estimate <= max(m, t) + 1e-9
    assert all(tuple(r)[2:] == (0, None, None, None) for s, r in found.items() if s not in parts)


def test_areas_that_allow_no_trend():
    three = np.array([1.0, 2.0, 4.0])
    assert area_trend(three[:2], three[:2], three[:2]) is None and area_trend(three, 0 * three, three) is None
    assert area_trend(three, three, np.full(3, 7.0)) is None
    assert area_trend(three, np.full(3, 100.0), three).between == 0
    exact = area_trend(np.array([0.0, 5.0, 1.0]), np.full(3, 0.1), np.array([1.0, 2.0, 3.0]))
    assert exact.between + 0.1 == pytest.approx((2 / 3) * 4.5 ** 2)  # residuals -1.5, 3, -1.5 with one degree of freedom


def interviews(seed):
    """Made-up households with up to four interviews, some missing in between and some without a weight."""
    draw = np.random.default_rng(seed)
    ids = [10 * h + i for h in range(120) for i in (2, 3, 4, 5) if draw.random() < 0.6]
    return pd.DataFrame({"newid": ids, "finlwt21": draw.choice([np.nan, 0.0, 1.0, 2.5], len(ids), p=[0.1, 0.1, 0.4, 0.4]),
                         "fincbtxm": draw.choice([0.0, 100.0, 200.0, -50.0], len(ids)), "total": draw.choice([-5.0, 0.0, 0.0, 10.0, 70.0], len(ids))})


@pytest.mark.parametrize("name", ["sf0.01", "odd", 1, 2])
def test_household_changes_against_loops(spark, data_root, name):
    if isinstance(name, str):
        d = os.path.join(data_root, name)
        rows, found = units(spark, d), ce_giving_models.run_household_giving_changes(spark, d)
    else:
        rows = interviews(name)
        features = spark.createDataFrame(rows.sample(frac=1, random_state=1).astype(object).where(rows.notna(), None).values.tolist(),
                                         "newid long, finlwt21 double, fincbtxm double, total double")
        found = ce_giving_models.household_giving_changes(features)
        assert found.where("changes > 5").count() == 4
    found = {r.income_change: r for r in found.collect()}
    households = defaultdict(list)
    for r in rows.sort_values("newid").itertuples():
        households[r.newid // 10].append(r)
    steps = [(h, b.finlwt21, b.fincbtxm - a.fincbtxm, a.total, b.total) for h, rows in households.items()
             for a, b in zip(rows, rows[1:]) if b.finlwt21 > 0]

    def share(part, whole):
        return pytest.approx(part / whole) if whole else None
    for change, sign in {"fell": -1, "same": 0, "rose": 1, "all": None}.items():
        some = [s for s in steps if sign is None or np.sign(s[2]) == sign]
        row = found[change]
        assert (row.households, row.changes) == (len({s[0] for s in some}), len(some))
        assert row.mean_change == share(sum(w * (b - a) for _, w, _, a, b in some), sum(s[1] for s in some))
        assert row.pct_started == share(100 * sum(w for _, w, _, a, b in some if a <= 0 < b), sum(w for _, w, _, a, _ in some if a <= 0))
        assert row.pct_stopped == share(100 * sum(w for _, w, _, a, b in some if b <= 0 < a), sum(w for _, w, _, a, _ in some if a > 0))
        assert row.slope == share(sum(w * i * (b - a) for _, w, i, a, b in some), sum(w * i * i for _, w, i, _, _ in some))
    assert len(found) == 4


def test_no_interviews_no_changes(spark):
    empty = spark.createDataFrame([], "newid long, finlwt21 double, fincbtxm double, total double")
    rows = ce_giving_models.household_giving_changes(empty).collect()
    assert sorted(map(tuple, rows)) == [(c, 0, 0, None, None, None, None) for c in ("all", "fell", "rose", "same")]
