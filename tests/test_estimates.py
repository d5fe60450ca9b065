"""Regression, calibration, inequality, sampling errors, daily profiles and CSV deliveries,
against reference SQL, brute force and results worked out by hand."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_expected_rows import table
from weightwise.operators.calibrate import calibrated_weights
from weightwise.operators.inequality import weighted_spread
from weightwise.operators.regression import clustered_regression
from weightwise.plans import ce_calibration, ce_food, ce_ledger
from weightwise.sources.deliveries import load_deliveries


def test_regression_against_least_squares(spark, medium_dir):
    food = ce_food.run_food_features(spark, medium_dir)
    found = {r.term: r for r in ce_food.food_away_regression(food).collect()}
    rows = food.toPandas()
    total = rows.groc_travel + rows.groc_home + rows.fah
    rows = rows[rows.fam_type.isin([2, 3]) & (rows.fincbtxm > 0) & (rows.finlwt21 > 0) & (total > 0)]
    y, w = (rows.fah / total[rows.index]).to_numpy(), rows.finlwt21.to_numpy()
    x = np.column_stack([np.ones(len(rows)), rows.inc_hrs1.isna() | rows.inc_hrs2.isna(), rows.fam_size, np.log(rows.fincbtxm)]).astype(float)
    b = np.linalg.lstsq(x * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
    scores = x * (w * (y - x @ b))[:, None]
    scores = np.array([scores[rows.newid == u].sum(axis=0) for u in rows.newid.unique()])
    bread = np.linalg.inv(x.T @ (x * w[:, None]))
    errors = np.sqrt(np.diag(bread @ scores.T @ scores @ bread))
    for term, estimate, error in zip(["intercept", "sahp", "fam_size", "log_income"], b, errors):
        assert (found[term].n, found[term].estimate, found[term].std_error) == (len(rows), pytest.approx(estimate), pytest.approx(error))


@pytest.mark.parametrize("rows", [[], [(1, 1.0, 2.0, 3.0), (1, 2.0, 2.0, 4.0), (2, 1.0, 2.0, 9.0)]])
def test_regression_without_rows_or_with_dependent_predictors(spark, rows):
    df = spark.createDataFrame(rows, "c int, w double, x double, y double")
    found = clustered_regression(df, F.col("y"), {"one": F.lit(1), "x": F.col("x")}, "w", "c").collect()
    assert [tuple(r) for r in found] == [("one", len(rows), None, None, None), ("x", len(rows), None, None, None)]


def test_calibrated_weights_reach_the_population(spark, medium_dir):
    found = ce_calibration.run_weight_calibration(spark, medium_dir).toPandas()
    people = spark.read.parquet(os.path.join(medium_dir, "cps_asec.parquet")).where("year = 2022 AND pernum = 1").toPandas()
    assert found.newid.is_unique and (found.weight > 0).all()
    have = found.assign(f=found.income_from.fillna(0)).groupby("f").weight.sum()
    bounds = np.array([1, 10000, 25000, 50000, 75000, 100000, 200000])
    want = people.asecwth.groupby(people.ftotval.map(lambda x: max(bounds[bounds <= x], default=0))).sum()
    assert have.to_dict() == pytest.approx({k: want[k] for k in have.index})


def test_calibration_by_hand(spark):
    units = spark.createDataFrame([(1, 1, None, 1.0), (2, 1, 5, 1.0), (3, 2, 5, 2.0), (4, 3, 5, 4.0)], "id int, a int, b int, w double")
    people = spark.createDataFrame([(1, None, 6.0), (1, 5, 2.0), (2, 5, 4.0), (9, 7, 5.0)], "a int, b int, p double")
    found = {r.id: r.weight for r in calibrated_weights(units, "w", people, "p", ["a", "b"], rounds=1).collect()}
    # Sizes: 1 -> 4 each, 2 -> 4, 3 unknown, so still 4. Then incomes: none -> 6, and 5 -> 12 becomes 6.
    assert found == {1: 6.0, 2: 2.0, 3: 2.0, 4: 2.0}


def test_spread_against_all_pairs(spark):
    random = np.random.default_rng(5)
    x, w = random.integers(-20, 200, 400).astype(float), random.integers(1, 9, 400).astype(float)
    rows = [("a", float(v), float(u)) for v, u in zip(x, w)]
    df = spark.createDataFrame([*rows, ("b", -3.0, 2.0), ("b", 3.0, 2.0), (None, 7.0, 1.0), ("a", None, 1.0), ("a", 5.0, 0.0)], "g string, x double, w double")
    found = {r.g: r for r in weighted_spread(df, "x", "w", ["g"], buckets=7, accuracy=20).collect()}
    a, mean = found["a"], (x * w).sum() / w.sum()
    gini = (w[:, None] * w * abs(x[:, None] - x)).sum() / (2 * mean * w.sum() ** 2)
    ordered = np.sort(np.repeat(x, w.astype(int) * 5))  # every fifth of a unit on its own
    fifth = len(ordered) // 5
    assert (a.n, a.mean, a.gini) == (400, pytest.approx(mean), pytest.approx(gini))
    assert a.bottom == pytest.approx(100 * ordered[:fifth].sum() / ordered.sum())
    assert a.top == pytest.approx(100 * ordered[-fifth:].sum() / ordered.sum())
    assert a.p50 == ordered[(len(ordered) + 1) // 2 - 1]
    assert tuple(found["b"]) == ("b", 2, 0.0, -3.0, -3.0, 3.0, None, None, None)
    assert tuple(found[None]) == (None, 1, 7.0, 7.0, 7.0, 7.0, 0.0, pytest.approx(20.0), pytest.approx(20.0))  # one member counts in part


def write(folder, name, text):
    (folder / name).mkdir()
    (folder / name / "part.csv").write_text(text)
    return str(folder / name)


def test_deliveries_with_misfits(spark, tmp_path):
    paths = {"a": write(tmp_path, "a", "state,S_NAMES\n1, x \n01,\nn/a,y\n1, x \n,z\n"), "b": write(tmp_path, "b", "s_names,state\nw,3\nw,3,4\n")}
    loaded, aside = load_deliveries(spark, paths, "state_names")
    assert sorted(map(str, map(tuple, loaded.collect()))) == sorted(map(str, [(1, " x "), (1, None), (1, " x "), (None, "z"), (3, "w")]))
    assert sorted(map(tuple, aside.collect())) == [("a", "n/a,y"), ("b", "w,3,4")]


@pytest.mark.parametrize("header", ["state", "state,s_names,more", "state,s_nam"])
def test_deliveries_with_other_columns(spark, tmp_path, header):
    with pytest.raises(ValueError, match="other columns"):
        load_deliveries(spark, {"a": write(tmp_path, "a", header + "\n")}, "state_names")


def test_a_hot_unit_is_split_in_the_ledger_join(spark, capsys):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    units = table(spark, "ce_interviews", [{"newid": i, "finlwt21": 1.0} for i in range(50)])
    lines = spark.range(0, 60000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, id % 50, 7L) AS newid", "1 AS ucc", "rand(1) AS cost")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = ce_ledger.weighted_lines(units, lines)
        assert len(joined.collect()) == 60000
        joined.explain()
        assert "skew=true" in capsys.readouterr().out
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
