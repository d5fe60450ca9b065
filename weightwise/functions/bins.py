"""Binning of numbers into labelled intervals.

One builder covers left-closed ``[a, b)``, right-closed ``(a, b]`` and open-ended
threshold ladders.  Values outside every interval, and nulls, get null.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weightwise.functions.scalars import ColumnOrName, col


def _interval_tests(x: Column, breaks: Sequence[float], closed: str, include_lowest: bool):
    tests = []
    n = len(breaks) - 1
    for i in range(n):
        lo, hi = F.lit(breaks[i]), F.lit(breaks[i + 1])
        if closed == "left":
            t = (x >= lo) & (x < hi)
            if include_lowest and i == n - 1:
                t = (x >= lo) & (x <= hi)
        elif closed == "right":
            t = (x > lo) & (x <= hi)
            if include_lowest and i == 0:
                t = (x >= lo) & (x <= hi)
        else:
            raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
        tests.append(t)
    return tests


def default_labels(breaks: Sequence[float], closed: str = "left") -> list[str]:
    """Interval labels in the usual ``[a,b)`` / ``(a,b]`` notation."""
    def fmt(v):
        return str(int(v)) if float(v).is_integer() else repr(float(v))
    if closed == "left":
        return [f"[{fmt(a)},{fmt(b)})" for a, b in zip(breaks[:-1], breaks[1:])]
    return [f"({fmt(a)},{fmt(b)}]" for a, b in zip(breaks[:-1], breaks[1:])]


def bin_values(x: ColumnOrName, breaks: Sequence[float], labels: Sequence | None = None,
               closed: str = "left", include_lowest: bool = False) -> Column:
    """Label of the interval holding ``x``; null outside all intervals or for null ``x``."""
    if len(breaks) < 2:
        raise ValueError("need at least two breaks")
    if list(breaks) != sorted(breaks):
        raise ValueError("breaks must be increasing")
    labels = list(labels) if labels is not None else default_labels(breaks, closed)
    if len(labels) != len(breaks) - 1:
        raise ValueError("one label per interval")
    x = col(x)
    expr = None
    for t, lab in zip(_interval_tests(x, breaks, closed, include_lowest), labels):
        expr = F.when(t, F.lit(lab)) if expr is None else expr.when(t, F.lit(lab))
    return expr


def bin_left_closed(x: ColumnOrName, breaks: Sequence[float], labels: Sequence | None = None) -> Column:
    return bin_values(x, breaks, labels, closed="left")


def bin_right_closed(x: ColumnOrName, breaks: Sequence[float], labels: Sequence | None = None,
                     include_lowest: bool = False) -> Column:
    return bin_values(x, breaks, labels, closed="right", include_lowest=include_lowest)


def bin_ordinal(x: ColumnOrName, breaks: Sequence[float], closed: str = "left",
                include_lowest: bool = False) -> Column:
    """1-based interval number, for sorting bins in level order."""
    return bin_values(x, breaks, list(range(1, len(breaks))), closed, include_lowest)


def bin_bounds(x: ColumnOrName, breaks: Sequence[float], closed: str = "left") -> Column:
    """Struct ``(lo, hi)`` of the interval holding ``x``; null outside."""
    bounds = [F.struct(F.lit(float(a)).alias("lo"), F.lit(float(b)).alias("hi"))
              for a, b in zip(breaks[:-1], breaks[1:])]
    x = col(x)
    expr = None
    for t, b in zip(_interval_tests(x, breaks, closed, False), bounds):
        expr = F.when(t, b) if expr is None else expr.when(t, b)
    return expr


def bin_open_ended(x: ColumnOrName, thresholds: Sequence[float], labels: Sequence) -> Column:
    """Threshold ladder: ``labels[i]`` for ``x < thresholds[i]``, the last label above all.

    Null ``x`` gives null.
    """
    if len(labels) != len(thresholds) + 1:
        raise ValueError("one more label than thresholds")
    x = col(x)
    expr = None
    for t, lab in zip(thresholds, labels[:-1]):
        cond = x < F.lit(t)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.when(x.isNotNull(), F.lit(labels[-1]))
