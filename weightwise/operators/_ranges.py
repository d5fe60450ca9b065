"""Shared machinery for exact order statistics without a single-task window.

A global rank or a weighted quantile needs values in sorted order within a
group.  A window partitioned only by the group puts a whole group (possibly a
third of all rows) into one task.  Instead:

1. collapse equal values first (one row per group and distinct value, with the
   summed weight or count), so a hot value costs one row;
2. take approximate split points per group from ``percentile_approx`` (a
   mergeable sketch, aggregated map-side);
3. give every distinct value the number of its range bucket, by a binary search
   over the group's sorted split points;
4. accumulate inside each ``(group, bucket)`` window, and add per-bucket offsets
   computed from the (small) table of bucket totals.

Split points only steer how the work is balanced; the result is exact for any
split points.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightwise.session import stage_table

GROUP = "_grp"


def with_group_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Use a constant group key when there are no keys, so every step is an equi-join."""
    if keys:
        return df, list(keys)
    return df.withColumn(GROUP, F.lit(0)), [GROUP]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner", extra: Sequence[str] = ()) -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (a null group is a group).

    ``extra`` are further join columns compared with plain equality.
    """
    l, r = left.alias("_l"), right.alias("_r")
    conds = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    conds += [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in extra]
    cond = reduce(lambda a, b: a & b, conds)
    shared = set(keys) | set(extra)
    right_cols = [F.col(f"_r.{c}") for c in right.columns if c not in shared]
    return l.join(r, cond, how).select(F.col("_l.*"), *right_cols)


def assign_buckets(distinct: DataFrame, keys: Sequence[str], value: str, buckets: int,
                   accuracy: int, out: str = "_b") -> DataFrame:
    """Add the range-bucket number of ``value`` within its group to ``distinct`` rows.

    The split points are written, so that adaptive execution can split a large
    group's rows in the join with them.
    """
    if buckets <= 1:
        return distinct.withColumn(out, F.lit(0))
    fracs = [i / buckets for i in range(1, buckets)]
    splits = distinct.groupBy(*keys).agg(
        F.percentile_approx(value, fracs, accuracy).alias("_splits"))
    found = null_safe_join(distinct, stage_table(splits, "splits"), keys).withColumn(out, F.lit(0))
    step = 1 << ((buckets - 1).bit_length() - 1)
    while step:  # binary search for the number of split points below the value
        below = F.get("_splits", F.col(out) + (step - 1)) < F.col(value)
        found = found.withColumn(out, F.col(out) + F.when(below, step).otherwise(0))
        step //= 2
    return found.drop("_splits")
