"""The two-sample test queries against a brute-force recomputation.

Each test's samples are rebuilt from the raw tables with DuckDB, and every
statistic (counts, means, t, Welch df, p-value, interval) is recomputed with
numpy.  The p-value and the critical value come from integrating the Student t
density numerically, independently of the library's own distribution code.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest

from sql_compare import duck_query
from weightwise.plans import ce_food, ce_giving


def _t_central_mass(q, df, steps=200_000):
    """Probability that a Student t variable with ``df`` degrees of freedom lies in [-q, q]."""
    if q == 0:
        return 0.0
    x = np.linspace(0.0, q, steps + 1)
    logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    f = np.exp(logc - (df + 1) / 2 * np.log1p(x * x / df))
    h = q / steps
    return 2 * h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())


def _p_two_sided(t, df):
    return max(0.0, 1.0 - _t_central_mass(abs(t), df))


def _critical(df, level=0.95):
    lo, hi = 0.0, 1.0
    while _t_central_mass(hi, df) < level:
        hi *= 2
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if _t_central_mass(mid, df) < level else (lo, mid)
    return (lo + hi) / 2


def _finish(n1, n2, m1, m2, v1, v2, interval=True):
    out = {"n1": n1, "n2": n2, "mean1": m1, "mean2": m2,
           "t": None, "df": None, "p_value": None, "se": None}
    if interval:
        out.update(ci_low=None, ci_high=None)
    if n1 < 2 or n2 < 2:
        return out
    a, b = v1 / n1, v2 / n2
    if a + b <= 0:
        return out
    se = math.sqrt(a + b)
    t = (m1 - m2) / se
    df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
    out.update(t=t, df=df, p_value=_p_two_sided(t, df), se=se)
    if interval:
        half = _critical(df) * se
        out.update(ci_low=m1 - m2 - half, ci_high=m1 - m2 + half)
    return out


def _welch(x1, x2):
    x1, x2 = np.asarray(x1, float), np.asarray(x2, float)
    m1 = float(x1.mean()) if len(x1) else None
    m2 = float(x2.mean()) if len(x2) else None
    v1 = float(x1.var(ddof=1)) if len(x1) > 1 else None
    v2 = float(x2.var(ddof=1)) if len(x2) > 1 else None
    return _finish(len(x1), len(x2), m1, m2, v1, v2)


def _weighted(x1, w1, x2, w2):
    def moments(x, w):
        x, w = np.asarray(x, float), np.asarray(w, float)
        if len(x) == 0:
            return 0, None, None
        m = float((w * x).sum() / w.sum())
        v = len(x) / (len(x) - 1) * float((w * (x - m) ** 2).sum() / w.sum()) if len(x) > 1 else None
        return len(x), m, v
    n1, m1, v1 = moments(x1, w1)
    n2, m2, v2 = moments(x2, w2)
    out = _finish(n1, n2, m1, m2, v1, v2, interval=False)
    out["difference"] = None if m1 is None or m2 is None else m1 - m2
    return out


def _close(got, want, rel, abs_tol):
    if want is None or (isinstance(want, float) and math.isnan(want)):
        return got is None
    return got is not None and math.isclose(got, want, rel_tol=rel, abs_tol=abs_tol)


def _check(row, expected):
    for col, want in expected.items():
        if col not in row.asDict():
            continue
        got = row[col]
        if col in ("n1", "n2"):
            assert got == want, (col, got, want)
        elif col == "p_value":
            assert _close(got, want, 1e-6, 1e-8), (col, got, want)
        else:
            assert _close(got, want, 1e-7, 1e-9), (col, got, want)


def _samples(data_dir, sql):
    """Rows (key, sample, x[, w]) of the test, before invalid values are dropped."""
    return duck_query(data_dir, sql)


def _valid(frame):
    x = frame["x"].astype(float)
    return frame[np.isfinite(x)]


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_giving_tests(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = _samples(d, f"""WITH f AS ({ce_giving.GIVING_FEATURES_SQL})
        SELECT 'top_vs_middle' AS test,
               CASE WHEN inc_quint = 'q5' THEN 1 WHEN inc_quint IN ('q2', 'q3', 'q4') THEN 2 END
                 AS sample, pct_of_income AS x FROM f
        UNION ALL
        SELECT 'metro', CASE WHEN smsastat = 1 THEN 1 WHEN smsastat = 2 THEN 2 END,
               pct_of_income FROM f""")
    got = {r.test: r for r in ce_giving.run_giving_tests(spark, d).collect()}
    assert set(got) == {"top_vs_middle", "metro"}
    v = _valid(rows)
    for test, r in got.items():
        g = v[v["test"] == test]
        _check(r, _welch(g[g["sample"] == 1]["x"], g[g["sample"] == 2]["x"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_food_tests(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = _samples(d, f"""WITH t AS (
          SELECT *, CASE WHEN inc_hrs1 IS NULL OR inc_hrs2 IS NULL THEN 1 ELSE 2 END AS sample,
                 groc_travel + groc_home + fah AS all_food
          FROM ({ce_food.FOOD_FEATURES_SQL}) WHERE fam_type IN (2, 3))
        SELECT 'fah_share_of_food' AS test, fam_size, sample,
               CASE WHEN all_food <> 0 THEN fah / all_food END AS x
        FROM t WHERE fam_size BETWEEN 3 AND 7
        UNION ALL
        SELECT 'fah_share_of_income', NULL, sample,
               CASE WHEN fincbtxm <> 0 THEN fah * 12e0 / fincbtxm END FROM t
        UNION ALL
        SELECT 'income', NULL, sample, fincbtxm::DOUBLE FROM t""")
    got = {(r.test, r.fam_size): r for r in ce_food.run_food_tests(spark, d).collect()}
    keys = {(t, None if pd.isna(s) else int(s)) for t, s in zip(rows["test"], rows["fam_size"])}
    assert set(got) == keys
    v = _valid(rows)
    for (test, size), r in got.items():
        g = v[v["test"] == test]
        g = g[g["fam_size"].isna()] if size is None else g[g["fam_size"] == size]
        _check(r, _welch(g[g["sample"] == 1]["x"], g[g["sample"] == 2]["x"]))


def test_integrated_t_distribution_known_values():
    # Two-sided p-values and critical values from printed t tables.
    assert _p_two_sided(2.228, 10) == pytest.approx(0.05, abs=1e-4)
    assert _critical(10) == pytest.approx(2.228, abs=1e-3)
    assert _critical(1) == pytest.approx(12.706, abs=1e-3)
    assert _p_two_sided(0.0, 5) == 1.0
