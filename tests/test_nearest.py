"""Nearest matches against comparing every pair."""

import os
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weightwise.operators.nearest import nearest_mean
from weightwise.plans import ce_food
from weightwise.plans.ce_food_matching import run_food_matched_families
from weightwise.plans.panel_imputation import PURPOSES, run_panel_giving_imputed

SCHEMA = "k int, x double, v double"


def nearest(at, pool):
    """Mean of the nearest ones' values, and how far they are."""
    pool = [(x, v) for x, v in pool if x is not None and v is not None]
    if not pool or at is None:
        return (sum(v for _, v in pool) / len(pool) if pool else None), None
    gap = min(abs(x - at) for x, _ in pool)
    some = [v for x, v in pool if abs(x - at) == gap]
    return sum(some) / len(some), gap


places = st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.one_of(st.none(), st.integers(-6, 9).map(float)), st.integers(0, 50).map(float)), max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(asked=places, pool=places, buckets=st.sampled_from([1, 2, 7]))
def test_any_rows(spark, asked, pool, buckets):
    found = nearest_mean(spark.createDataFrame(asked, SCHEMA), spark.createDataFrame(pool, SCHEMA), ["k"], "x", "v", buckets).collect()
    assert len(found) == len(asked)
    for r in found:
        mean, gap = nearest(r.x, [(x, v) for k, x, v in pool if k == r.k])
        assert (r.match, r.gap) == (None if mean is None else pytest.approx(mean), gap)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matched_families(spark, data_root, name):
    d = os.path.join(data_root, name)
    food = ce_food.run_food_features(spark, d).toPandas()
    food = food[food.fam_type.isin([2, 3]) & (food.finlwt21 > 0)]
    families, others = [], defaultdict(list)
    for _, months in food.groupby("newid"):
        one, total = months.iloc[0], (months.groc_travel + months.groc_home + months.fah).sum()
        if total > 0:
            share = months.fah.sum() / total
            if one[["inc_hrs1", "inc_hrs2"]].isna().any():
                families.append((one.fam_size, one.fincbtxm, one.finlwt21, share))
            else:
                others[one.fam_size].append((one.fincbtxm, share))
    found = {r.fam_size: r for r in run_food_matched_families(spark, d).collect()}
    assert found.keys() == {None, *[f[0] for f in families]}
    for size, row in found.items():
        some = [(w, share, *nearest(income, others[s])) for s, income, w, share in families if size in (None, s)]
        pairs = [m for m in some if m[2] is not None]
        assert (row.n, row.unmatched) == (len(some), len(some) - len(pairs))
        total = sum(m[0] for m in pairs)
        want = [sum(m[0] * x for m, x in zip(pairs, xs)) / total if pairs else None for xs in
                ([m[1] for m in pairs], [m[2] for m in pairs], [m[1] - m[2] for m in pairs], [m[3] for m in pairs])]
        assert [row.share_sahp, row.share_match, row.difference, row.income_gap] == [None if v is None else pytest.approx(v) for v in want]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_imputed_panel_giving(spark, data_root, name):
    d = os.path.join(data_root, name)
    families = [r for r in spark.read.parquet(f"{d}/psid_families.parquet").collect() if r.er66001 is not None and r.er71040 in (1, 5)]
    donors = {item: [(r.er71426, r[amount]) for r in families
                     if r.er71040 == 1 and r[item] == 1 and r[amount] is not None and 0 < r[amount] < 999998] for item, amount in PURPOSES.items()}
    found = {r.family_id: tuple(r)[1:] for r in run_panel_giving_imputed(spark, d).collect()}
    assert len(found) == len(families) and len(PURPOSES) == 11
    for r in families:
        given_to = [(r[amount], item) for item, amount in PURPOSES.items() if r.er71040 == 1 and r[item] == 1]
        stated = sum(a for a, _ in given_to if a is not None and 0 < a < 999998)
        filled = [nearest(r.er71426, donors[item])[0] for a, item in given_to if a is None or not 0 < a < 999998]
        imputed = None if None in filled else sum(filled)
        assert found[r.family_id] == (pytest.approx(stated), len(filled), None if imputed is None else pytest.approx(imputed),
                                      None if imputed is None else pytest.approx(stated + imputed))
