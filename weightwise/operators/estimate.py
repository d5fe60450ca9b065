"""Aggregate estimators: sums, means, weighted counts and means, category totals.

Survey analyses distinguish two treatments of missing values:

- ``skip``: rows with a missing value (or weight) are left out;
- ``propagate``: any missing value in the group makes the estimate missing.

Builders named ``*_agg`` return aggregate ``Column`` expressions for use inside
``groupBy(...).agg(...)``, so several estimates share one pass and one shuffle.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightwise.functions.scalars import ColumnOrName, col


def _all_present(*cols: Column) -> Column:
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    return cond


def sum_agg(x: ColumnOrName, nulls: str = "skip", empty: float | None = None) -> Column:
    """Sum; ``propagate`` gives null when any value is null.  ``empty`` replaces a null result."""
    x = col(x)
    s = F.sum(x)
    if nulls == "propagate":
        s = F.when(F.count(F.lit(1)) == F.count(x), s)
    return s if empty is None else F.coalesce(s, F.lit(empty))


def mean_agg(x: ColumnOrName, nulls: str = "skip") -> Column:
    """Unweighted mean."""
    x = col(x)
    m = F.avg(x)
    if nulls == "propagate":
        m = F.when(F.count(F.lit(1)) == F.count(x), m)
    return m


def weighted_count_agg(w: ColumnOrName) -> Column:
    """Estimated population: the sum of weights, nulls skipped, 0 when none."""
    return F.coalesce(F.sum(col(w)), F.lit(0.0))


def weighted_mean_agg(x: ColumnOrName, w: ColumnOrName, nulls: str = "skip",
                      where: Column | None = None) -> Column:
    """Weighted mean sum(w*x)/sum(w), both sums over the same rows.

    ``nulls``:
      - ``skip``: rows with a null value or weight are left out;
      - ``propagate``: null when any row has a null value or weight;
      - ``weight``: null when any row has a null weight; null values are left out.
    ``where`` restricts the rows considered, so several conditional means can
    share one aggregation.  Zero weights add nothing to the numerator, even for
    infinite values.
    """
    x, w = col(x).cast("double"), col(w).cast("double")
    considered = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    used = considered & _all_present(x, w)
    num = F.sum(F.when(used & (w != 0), w * x).when(used, F.lit(0.0)))
    den = F.sum(F.when(used, w))
    m = F.try_divide(num, den)
    if nulls == "propagate":
        m = F.when(F.count(F.when(considered, 1)) == F.count(F.when(used, 1)), m)
    elif nulls == "weight":
        m = F.when(F.count(F.when(considered, 1)) == F.count(F.when(considered, w)), m)
    elif nulls != "skip":
        raise ValueError(f"unknown null rule {nulls!r}")
    return m


def category_totals(ledger: DataFrame, keys: Sequence[str], code: str, amount: str,
                    categories: Mapping[str, Sequence[int]], nulls: Mapping[str, str] | str = "skip",
                    fill: float | None = 0.0, extra_filter: Column | None = None) -> DataFrame:
    """One total per category per key, from one scan and one aggregation of the ledger.

    A category is a set of codes.  With ``nulls='propagate'`` a null amount makes
    that category's total missing (then ``fill`` replaces it).  Only lines of the
    listed codes are read, so the code filter reaches the Parquet scan.
    """
    all_codes = sorted({c for codes in categories.values() for c in codes})
    rows = ledger.where(F.col(code).isin(all_codes))
    if extra_filter is not None:
        rows = rows.where(extra_filter)
    aggs = []
    for name, codes in categories.items():
        rule = nulls if isinstance(nulls, str) else nulls.get(name, "skip")
        in_cat = F.col(code).isin(list(codes))
        s = F.sum(F.when(in_cat, F.col(amount)))
        if rule == "propagate":
            s = F.when(F.count(F.when(in_cat, 1)) == F.count(F.when(in_cat, F.col(amount))), s)
        if fill is not None:
            s = F.coalesce(s, F.lit(fill))
        aggs.append(s.cast("double").alias(name))
    return rows.groupBy(*keys).agg(*aggs)


def two_level_mean(detail: DataFrame, unit_keys: Sequence[str], value: str, units: DataFrame,
                   weight: str, group: Sequence[str] = (), nulls: str = "propagate") -> DataFrame:
    """Sum detail rows per unit, attach unit attributes, then weighted mean over units."""
    per_unit = detail.groupBy(*unit_keys).agg(sum_agg(value, nulls).alias(value))
    joined = per_unit.join(units, list(unit_keys), "inner")
    return joined.groupBy(*group).agg(
        weighted_mean_agg(value, weight, nulls).alias(f"wtd_mean_{value}"),
        F.count(F.lit(1)).alias("n"))
