"""Cross-tabulations: weighted cells, pivots with declared columns, row percentages.

Pivot values are always declared, so the output schema never depends on the
data, and a category absent from the data still gets its (zero) column.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightwise.functions.scalars import round_half_even


def pivot_crosstab(df: DataFrame, rows: Sequence[str], column: str,
                   categories: Mapping[str, object], weight: str | None = None,
                   fill: float | None = None) -> DataFrame:
    """Weighted cell totals, long to wide: one output column per declared category.

    ``categories`` maps output column name to the category value.  Written as
    conditional sums in one aggregation (no separate pivot pass).  Absent cells
    are null unless ``fill`` is given.
    """
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    aggs = []
    for name, value in categories.items():
        cell = F.sum(F.when(F.col(column) == F.lit(value), w))
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill))
        aggs.append(cell.alias(name))
    return df.groupBy(*rows).agg(*aggs)


def row_percentages(df: DataFrame, columns: Sequence[str], digits: int | None = None) -> DataFrame:
    """Zero-fill the cells and scale each row to 100.

    With ``digits``, each share of the row total is rounded half to even first
    and then multiplied by 100.
    """
    filled = df.fillna(0.0, subset=list(columns))
    total = reduce(lambda a, b: a + b, [F.col(c) for c in columns])
    out = []
    for c in df.columns:
        if c in columns:
            share = F.try_divide(F.col(c), total)
            if digits is not None:
                share = round_half_even(share, digits)
            out.append((share * 100.0).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out)


def weighted_incidence(df: DataFrame, keys: Sequence[str], flag: Column, weight: str) -> DataFrame:
    """Weight of units with and without a flag, and the percentage with it, per group.

    Returns keys, weight_yes, weight_no, pct (0 or 100 when one side is empty,
    null only when the group has no weight at all).
    """
    w = F.col(weight).cast("double")
    agg = df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(flag, w)), F.lit(0.0)).alias("weight_yes"),
        F.coalesce(F.sum(F.when(~flag, w)), F.lit(0.0)).alias("weight_no"))
    total = F.col("weight_yes") + F.col("weight_no")
    return agg.withColumn("pct", F.try_divide(F.col("weight_yes") * 100.0, total))
