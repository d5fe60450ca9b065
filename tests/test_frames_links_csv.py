"""Housekeeping helpers, links and the CSV source/sink on small hand-made tables."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from weightwise.operators.estimate import category_totals, two_level_mean
from weightwise.operators.frames import (balanced_panel, case_columns, drop_empty_columns,
                                         in_range, panel_wave, union_by_name)
from weightwise.operators.link import join_lookup
from weightwise.operators.tabulate import pivot_crosstab, row_percentages, weighted_incidence
from weightwise.session import work_root
from weightwise.sources.lookups import INFLATION_TO_2022, inflation_factors
from weightwise.sources.text import export_reports, read_csv, write_csv


def test_union_by_name_matches_case_and_rejects_other_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "NEWID long, COST double")
    b = spark.createDataFrame([(3.0, 4)], "cost double, newid long")
    stacked = union_by_name([a, b])
    assert sorted(stacked.columns) == ["cost", "newid"]
    assert sorted(r.newid for r in stacked.collect()) == [1, 4]
    c = spark.createDataFrame([(5, 1.0, 1)], "newid long, cost double, extra int")
    with pytest.raises(ValueError):
        union_by_name([a, c])
    with pytest.raises(ValueError):
        case_columns(spark.createDataFrame([(1, 2)], "A int, a int"))


def test_empty_columns_and_waves(spark):
    df = spark.createDataFrame([(1, 10, None, None), (2, None, 5, None), (3, 11, 6, None)],
                               "id int, w1 int, w2 int, never int")
    assert drop_empty_columns(df).columns == ["id", "w1", "w2"]
    wave = panel_wave(df, "w1")
    assert wave.columns == ["id", "w1", "w2"] and wave.count() == 2
    assert [r.id for r in balanced_panel(df, ["w1", "w2"]).collect()] == [3]


def test_ranges(spark):
    df = spark.createDataFrame([(0.0,), (1.999,), (2.0,), (None,), (float("inf"),), (float("nan"),)], "x double")
    assert df.where(in_range("x", 0, 2)).count() == 2


def test_lookup(spark):
    facts = spark.createDataFrame([(2010, 100.0), (2009, 50.0)], "year int, ftotval double")
    looked = join_lookup(facts, inflation_factors(spark), ["year"], rows_bound=len(INFLATION_TO_2022))
    assert {r.year: r.factor for r in looked.collect()} == {2010: 1.402, 2009: None}
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    big = join_lookup(facts, inflation_factors(spark), ["year"], rows_bound=10 ** 9)
    assert big.count() == 2


def test_category_totals_null_rules_and_two_level_mean(spark):
    ledger = spark.createDataFrame(
        [(1, 10, 5.0), (1, 10, None), (1, 20, 3.0), (2, 20, None), (2, 30, 9.0)],
        "newid long, ucc int, cost double")
    t = {r.newid: r for r in category_totals(
        ledger, ["newid"], "ucc", "cost", {"a": [10], "b": [20]},
        nulls={"a": "propagate", "b": "skip"}, fill=0.0).collect()}
    assert (t[1].a, t[1].b) == (0.0, 3.0)
    assert (t[2].a, t[2].b) == (0.0, 0.0)
    units = spark.createDataFrame([(1, 2.0), (2, 1.0)], "newid long, w double")
    detail = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 60.0)], "newid long, minutes double")
    m = two_level_mean(detail, ["newid"], "minutes", units, "w").first()
    assert m.wtd_mean_minutes == pytest.approx((2 * 30 + 60) / 3) and m.n == 2


def test_crosstab_and_incidence(spark):
    rows = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("b", "x", 2.0), ("b", None, 9.0)],
                                 "r string, c string, w double")
    cells = pivot_crosstab(rows, ["r"], "c", {"x": "x", "y": "y", "z": "z"}, weight="w")
    pct = {r.r: (r.x, r.y, r.z) for r in row_percentages(cells, ["x", "y", "z"]).collect()}
    assert pct["a"] == pytest.approx((25.0, 75.0, 0.0)) and pct["b"] == pytest.approx((100.0, 0.0, 0.0))
    inc = {r.r: r.pct for r in weighted_incidence(rows, ["r"], F.col("c") == "x", "w").collect()}
    assert inc == {"a": 25.0, "b": 100.0}


def test_csv_reports_round_trip(spark):
    df = spark.createDataFrame([("q1", 1.5, None), (None, 2.0, 3)], "g string, v double, n int")
    path = f"{work_root(spark)}/csv-test-{uuid.uuid4().hex[:8]}"
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, "g string, v double, n int")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "g,v,n" and "NA" in text
    summary = export_reports({"small": df}).collect()
    assert summary[0].report == "small" and summary[0].rows == 2 and summary[0].columns == 3
