"""Operator definitions checked on small hand-made samples with known answers.

Sample X is (10, 20, 30, 40) with weights (1, 1, 2, 4); sample Y is
(5, 10, 15, 20, 25) with weights (3, 1, 1, 1, 4).
"""

import math

import pytest
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_left_closed, bin_right_closed
from weightwise.functions.recode import any_of_columns, normalize_rate_unit, sentinel_to_null
from weightwise.functions.scalars import ratio, round_half_even, row_sum_skip_missing
from weightwise.operators.estimate import weighted_mean_agg
from weightwise.operators.quantile import weighted_quantiles

X = [(10.0, 1.0), (20.0, 1.0), (30.0, 2.0), (40.0, 4.0)]
Y = [(5.0, 3.0), (10.0, 1.0), (15.0, 1.0), (20.0, 1.0), (25.0, 4.0)]


@pytest.fixture
def xy(spark):
    rows = [(1, x, w) for x, w in X] + [(2, y, w) for y, w in Y]
    return spark.createDataFrame(rows, "s int, x double, w double")


def test_weighted_mean_null_rules(spark):
    df = spark.createDataFrame(X + [(None, 8.0)], "x double, w double")
    row = df.agg(weighted_mean_agg("x", "w", "propagate").alias("p"),
                 weighted_mean_agg("x", "w", "skip").alias("s")).first()
    assert row.p is None
    assert row.s == pytest.approx(31.25)


@pytest.mark.parametrize("buckets", [1, 2, 64])
def test_weighted_quantile_inverse_cdf(spark, buckets):
    df = spark.createDataFrame(X, "x double, w double")
    got = {r.prob: r.quantile for r in
           weighted_quantiles(df, "x", "w", (0.25, 0.5, 0.75), buckets=buckets).collect()}
    assert got == {0.25: 20.0, 0.5: 30.0, 0.75: 40.0}


def test_weighted_quantile_interpolated(spark):
    df = spark.createDataFrame(X, "x double, w double")
    got = {r.prob: r.quantile for r in
           weighted_quantiles(df, "x", "w", (0.25, 0.5, 0.75), method="interpolated",
                              buckets=2).collect()}
    assert got[0.25] == pytest.approx(27.5)
    assert got[0.5] == pytest.approx(35.0)
    assert got[0.75] == pytest.approx(40.0)


def test_infinite_ratios_stay_in_the_median(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (5, 0), (5, 0), (0, 0)], "a int, b int")
    shares = df.select(ratio("a", "b").alias("r"), F.lit(1.0).alias("w"))
    med = weighted_quantiles(shares, "r", "w").first().quantile
    assert med == pytest.approx(0.3)


def test_weighted_quantile_ignores_bad_weights_and_is_scale_free(spark):
    rows = [(float(i % 37), float(1 + i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows + [(1000.0, None), (2000.0, 0.0), (3000.0, -2.0)], "x double, w double")
    scaled = df.withColumn("w", F.col("w") * 7.5)
    a = {r.prob: r.quantile for r in weighted_quantiles(df, "x", "w", (0.1, 0.5, 0.9, 1.0), buckets=8).collect()}
    b = {r.prob: r.quantile for r in weighted_quantiles(scaled, "x", "w", (0.1, 0.5, 0.9, 1.0), buckets=3).collect()}
    assert a == b
    # brute force over the pooled distinct values
    pooled = {}
    for x, w in rows:
        pooled[x] = pooled.get(x, 0.0) + w
    total = sum(pooled.values())
    for p, q in a.items():
        cum = 0.0
        for x in sorted(pooled):
            cum += pooled[x]
            if cum >= p * total - 1e-9:
                assert q == x
                break


def test_grouped_quantiles_keep_null_group(spark):
    rows = [("a", 1.0, 1.0), ("a", 2.0, 1.0), ("a", 3.0, 1.0), (None, 7.0, 1.0), (None, 9.0, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double, w double")
    got = {r.g: r.quantile for r in weighted_quantiles(df, "x", "w", (0.5,), ["g"], buckets=4).collect()}
    assert got == {"a": 2.0, None: 9.0}


def test_bins_closed_sides(spark):
    df = spark.createDataFrame([(0.0,), (0.2,), (1.0,)], "r double")
    breaks, labels = [0, 0.2, 0.4, 0.6, 0.8, 1], ["q1", "q2", "q3", "q4", "q5"]
    left = [r.b for r in df.select(bin_left_closed("r", breaks, labels).alias("b")).collect()]
    right = [r.b for r in df.select(bin_right_closed("r", breaks, labels).alias("b")).collect()]
    assert left == ["q1", "q2", None]
    assert right == [None, "q1", "q5"]


def test_any_of_keeps_unknown(spark):
    df = spark.createDataFrame([(1, None), (5, None), (5, 5)], "a int, b int")
    got = [r.f for r in df.select(any_of_columns(["a", "b"], lambda c: c == 1).alias("f")).collect()]
    assert got == [True, None, False]


def test_sentinels_and_rate_units_and_rounding(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (999998.0,), (999999.0,)], "x double")
    assert [r.y for r in df.select(sentinel_to_null("x").alias("y")).collect()] == [None, 50.0, 999998.0, None]
    units = spark.createDataFrame([(u,) for u in range(1, 8)], "u int")
    fees = [r.f for r in units.select(normalize_rate_unit("u", F.lit(104.0), F.lit(10), F.lit(3)).alias("f")).collect()]
    assert fees == [1040.0, 312.0, 104.0, 52.0, 24.0, 2.0, None]
    halves = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r.y for r in halves.select(round_half_even("x", 0).alias("y")).collect()] == [0.0, 2.0, 2.0]
    pairs = spark.createDataFrame([(1.0, None), (None, None)], "a double, b double")
    assert [r.s for r in pairs.select(row_sum_skip_missing("a", "b").alias("s")).collect()] == [1.0, 0.0]


def test_concat_key_and_cast_code(spark):
    from weightwise.functions.scalars import cast_code, concat_key
    df = spark.createDataFrame([(101, 5, " 6"), (102, 12, ""), (103, None, "x1")], "id long, mo int, st string")
    got = [(r.k, r.s) for r in df.select(concat_key("id", "mo").alias("k"), cast_code("st").alias("s")).collect()]
    assert got == [("1015", 6), ("10212", None), ("103", None)]


def test_hot_group_is_spread_over_many_buckets(spark):
    from weightwise.operators._ranges import assign_buckets
    # a third of all rows in one group, with many distinct values
    rows = [("hot", float(i)) for i in range(3000)] + [(f"g{i % 50}", float(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, x double")
    b = assign_buckets(df, ["g"], "x", 64, 2000)
    sizes = [r["count"] for r in b.where("g = 'hot'").groupBy("_b").count().collect()]
    assert len(sizes) >= 48 and max(sizes) <= 3 * 3000 / 64


def test_weighted_summary_matches_single_operators(spark):
    from weightwise.operators.summary import weighted_summary
    rows = [("a", 10.0, 1.0, 1.0), ("a", 20.0, None, 1.0), ("a", 30.0, 5.0, 2.0), ("b", 40.0, 2.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double, w double")
    got = {(r.g, r.measure): r for r in
           weighted_summary(df, ["g"], {"x": "x", "y": "y"}, "w", probs=(0.5, 0.9)).collect()}
    ax = got[("a", "x")]
    assert ax.n == 3 and ax.mean == pytest.approx(20.0) and ax.wtd_mean == pytest.approx(22.5)
    assert ax.q50 == 20.0 and ax.q90 == 30.0
    ay = got[("a", "y")]
    assert ay.mean == pytest.approx(3.0) and ay.wtd_mean == pytest.approx(11.0 / 3) and ay.q50 == 5.0
