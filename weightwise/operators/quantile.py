"""Exact weighted quantiles per group.

Definition (inverse weighted CDF): the quantile at probability ``p`` is the
smallest value ``x`` whose cumulative weight, in ascending value order, is at
least ``p`` times the group's total weight.  Rows with a null value, or a null
or non-positive weight, are ignored; equal values pool their weights.  The
result does not change when all weights are scaled by a constant.

An ``interpolated`` method is also offered: weights are treated as frequencies
and the value at position ``1 + (W - 1) p`` is interpolated linearly.

The work is spread over range buckets (see ``_ranges``), so a group holding a
third of all rows is still split across many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightwise.operators._ranges import GROUP, assign_buckets, null_safe_join, with_group_key
from weightwise.session import stage_table

DEFAULT_BUCKETS = 64
DEFAULT_ACCURACY = 2000


def _weighted_distinct(df: DataFrame, value: str, weight: str | None, keys: list[str]) -> DataFrame:
    x = F.col(value).cast("double")
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    base = df.select(*[F.col(k) for k in keys], x.alias("_x"), w.alias("_w"))
    base = base.where(F.col("_x").isNotNull() & ~F.isnan("_x")
                      & F.col("_w").isNotNull() & (F.col("_w") > 0))
    return base.groupBy(*keys, "_x").agg(F.sum("_w").alias("_w"))


def _pooled(df: DataFrame, value: str, weight: str | None, keys: list[str], buckets: int,
            accuracy: int, stage: bool) -> tuple[DataFrame, DataFrame]:
    """Pooled distinct values ``(keys, _x, _w)`` with their range bucket ``_b``, and the
    bucket table: offset ``_off`` (weight of earlier buckets), end ``_end`` and group
    total ``_tot``.

    With ``stage`` the pooled values are written once to the shared work folder,
    as split points, bucket totals and the final look-up all read them.
    """
    d = _weighted_distinct(df, value, weight, keys)
    if stage:
        d = stage_table(d, "quantile_values")
    d = assign_buckets(d, keys, "_x", buckets, accuracy)
    before = (Window.partitionBy(*keys).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    bt = (d.groupBy(*keys, "_b").agg(F.sum("_w").alias("_btot"))
          .withColumn("_off", F.coalesce(F.sum("_btot").over(before), F.lit(0.0)))
          .withColumn("_end", F.col("_off") + F.col("_btot"))
          .withColumn("_tot", F.max("_end").over(Window.partitionBy(*keys))))
    return d, bt


def _values_at(d: DataFrame, bt: DataFrame, keys: list[str], target: F.Column,
               names: list[str], out: str) -> DataFrame:
    """The smallest value whose cumulative weight reaches ``target``, per row of ``bt``'s ``names``.

    Exactly one bucket of a group has ``_off < target <= _end`` (the first also
    takes 0); only the values of such buckets are sorted and accumulated.  If
    rounding leaves none of them at the target, the bucket's largest value is it.
    """
    t = bt.withColumn("_t", target)
    crossing = t.where((F.col("_end") >= F.col("_t"))
                       & ((F.col("_off") < F.col("_t")) | (F.col("_off") == 0)))
    wanted = crossing.select(*keys, "_b", "_off").distinct()
    inside = Window.partitionBy(*keys, "_b")
    running = inside.orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (null_safe_join(d, wanted, keys, extra=["_b"])
            .withColumn("_run", F.col("_off") + F.sum("_w").over(running))
            .withColumn("_last", F.max("_x").over(inside)).drop("_off"))
    return (null_safe_join(rows, crossing.select(*keys, "_b", "_t", *names), keys, extra=["_b"])
            .where((F.col("_run") >= F.col("_t")) | (F.col("_x") == F.col("_last")))
            .groupBy(*keys, "_t", *names).agg(F.min("_x").alias(out)))


def weighted_quantiles(df: DataFrame, value: str, weight: str | None = None,
                       probs: Sequence[float] = (0.5,), keys: Sequence[str] = (),
                       prob_col: str = "prob", out: str = "quantile",
                       method: str = "inverse_cdf",
                       buckets: int = DEFAULT_BUCKETS,
                       accuracy: int = DEFAULT_ACCURACY, stage: bool = True) -> DataFrame:
    """One row per (group, probability) with the weighted quantile of ``value``.

    Groups without any usable row produce no row; join the result to the groups
    to report them as null.  ``stage`` writes the pooled values once (see
    ``_pooled``); turn it off only for inputs that are cheap to recompute.
    """
    if method == "interpolated":
        return _interpolated_quantiles(df, value, weight, probs, keys, prob_col, out,
                                       buckets, accuracy, stage)
    if method != "inverse_cdf":
        raise ValueError(f"unknown method {method!r}")
    df, gkeys = with_group_key(df, keys)
    d, bt = _pooled(df, value, weight, gkeys, buckets, accuracy, stage)
    bt = bt.withColumn("_p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    result = (_values_at(d, bt, gkeys, F.col("_p") * F.col("_tot"), ["_p"], out)
              .drop("_t").withColumnRenamed("_p", prob_col))
    return result.drop(GROUP) if not keys else result


def weighted_median(df: DataFrame, value: str, weight: str | None = None,
                    keys: Sequence[str] = (), out: str = "median", **kw) -> DataFrame:
    """Weighted median per group: one row per group with usable rows."""
    return weighted_quantiles(df, value, weight, (0.5,), keys, out=out, **kw).drop("prob")


def _interpolated_quantiles(df, value, weight, probs, keys, prob_col, out, buckets, accuracy,
                            stage):
    """Weights as frequencies; linear interpolation at position ``h = 1 + (W - 1) p``.

    Value ``k`` of the sorted expansion (1-based) is the smallest x whose
    cumulative weight reaches ``k``; the answer blends the values at
    ``floor(h)`` and ``ceil(h)``.
    """
    df, gkeys = with_group_key(df, keys)
    d, bt = _pooled(df, value, weight, gkeys, buckets, accuracy, stage)
    h = F.lit(1.0) + (F.col("_tot") - 1.0) * F.col("_p")
    lo = F.greatest(F.floor(h).cast("double"), F.lit(1.0))
    hi = F.greatest(F.least(F.ceil(h).cast("double"), F.col("_tot")), lo)
    bt = (bt.withColumn("_p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
          .withColumn("_h", h)
          .withColumn("_end_kind", F.explode(F.array(
              F.struct(F.lit("lo").alias("kind"), lo.alias("pos")),
              F.struct(F.lit("hi").alias("kind"), hi.alias("pos"))))))
    bt = bt.withColumns({"_kind": F.col("_end_kind.kind"), "_pos": F.col("_end_kind.pos")})
    picked = _values_at(d, bt, gkeys, F.col("_pos"), ["_p", "_h", "_kind"], "_v")
    res = picked.groupBy(*gkeys, "_p", "_h").agg(
        F.max(F.when(F.col("_kind") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_kind") == "lo", F.col("_t"))).alias("_tlo"),
        F.max(F.when(F.col("_kind") == "hi", F.col("_v"))).alias("_vhi"))
    frac = F.col("_h") - F.col("_tlo")
    frac = F.when(frac < 0, 0.0).when(frac > 1, 1.0).otherwise(frac)
    result = res.select(*gkeys, F.col("_p").alias(prob_col),
                        (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias(out))
    return result.drop(GROUP) if not keys else result
