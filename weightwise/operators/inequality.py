"""Spread of a weighted distribution: percentiles, Gini coefficient, shares of the bottom and top.

Equal values are pooled, then accumulated in range buckets (see ``_ranges``), so a
group with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weightwise.operators._ranges import assign_buckets, null_safe_join
from weightwise.operators.quantile import DEFAULT_ACCURACY, DEFAULT_BUCKETS
from weightwise.session import stage_table


def weighted_spread(df: DataFrame, value: str, weight: str, keys: Sequence[str],
                    percentiles: Sequence[int] = (10, 50, 90), tail: int = 20,
                    buckets: int = DEFAULT_BUCKETS, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group: ``n`` rows, ``mean``, ``p<percentile>``, ``gini``, ``bottom`` and ``top``.

    A percentile is the smallest value whose cumulative weight reaches that part of
    the group's weight.  ``gini`` is half the mean difference between two members,
    relative to the mean.  ``bottom`` and ``top`` are the percent of the group's sum
    held by the ``tail`` percent of weight with the smallest and largest values; a
    value on the boundary counts in part.  These three are null unless the mean is
    positive.  Rows with a null value or a weight that is not positive are left out.
    """
    keys = list(keys)
    x, w = F.col("_x"), F.col("_w")
    rows = df.select(*keys, F.col(value).cast("double").alias("_x"), F.col(weight).cast("double").alias("_w"))
    pooled = (rows.where(x.isNotNull() & ~F.isnan(x) & (w > 0)).groupBy(*keys, "_x")
              .agg(F.sum("_w").alias("_w"), F.count(F.lit(1)).alias("_n")))
    pooled = assign_buckets(stage_table(pooled, "spread_values"), keys, "_x", buckets, accuracy)

    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    totals = pooled.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bw"), F.sum(w * x).alias("_bs"))
    totals = totals.select(*keys, "_b", _or_zero(F.sum("_bw").over(earlier)).alias("_w_off"),
                           _or_zero(F.sum("_bs").over(earlier)).alias("_s_off"),
                           F.sum("_bw").over(group).alias("_w_all"))

    smaller = Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    placed = pooled.withColumns({"_w_in": _or_zero(F.sum("_w").over(smaller)),
                                 "_s_in": _or_zero(F.sum(w * x).over(smaller))})
    placed = null_safe_join(placed, totals, keys, extra=["_b"])
    below, everything = F.col("_w_off") + F.col("_w_in"), F.col("_w_all")
    reached = below + w
    part = everything * tail / 100
    in_bottom = F.greatest(F.lit(0.0), F.least(w, part - below))
    in_top = F.greatest(F.lit(0.0), F.least(w, reached - (everything - part)))
    result = placed.groupBy(*keys).agg(
        F.sum("_n").alias("n"), F.sum("_w").alias("_w"), F.sum(w * x).alias("_s"),
        *[F.min(F.when(reached * 100 >= everything * p, x)).alias(f"p{p}") for p in percentiles],
        F.sum(w * (x * below - F.col("_s_off") - F.col("_s_in"))).alias("_apart"),
        F.sum(x * in_bottom).alias("_bottom"), F.sum(x * in_top).alias("_top"))
    positive = F.col("_s") > 0
    return result.select(
        *keys, "n", (F.col("_s") / w).alias("mean"), *[f"p{p}" for p in percentiles],
        F.when(positive, F.col("_apart") / (F.col("_s") * w)).alias("gini"),
        F.when(positive, 100 * F.col("_bottom") / F.col("_s")).alias("bottom"),
        F.when(positive, 100 * F.col("_top") / F.col("_s")).alias("top"))


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0.0))
