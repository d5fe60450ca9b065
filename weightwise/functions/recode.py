"""Recoding and cleaning of coded survey answers.

Survey answers carry in-band codes (1 yes, 5 no, -9 refused, 999999 missing...).
These builders turn them into flags, labels and clean numbers while keeping
three-valued logic: an unknown test gives an unknown result, never the
``else`` branch.
"""

from __future__ import annotations

from functools import reduce
from typing import Any, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weightwise.functions.scalars import ColumnOrName, col

_PASS = object()


def conditional_flag(test: Column, yes: Any = True, no: Any = False) -> Column:
    """Two-way choice; an unknown test gives null (no ``otherwise``)."""
    return F.when(test, F.lit(yes)).when(~test, F.lit(no))


def recode_values(x: ColumnOrName, mapping: Mapping[Any, Any], default: Any = _PASS) -> Column:
    """Map codes to values; other codes pass through unchanged, or take ``default``."""
    x = col(x)
    expr = None
    for code, value in mapping.items():
        cond = x.isNull() if code is None else (x == F.lit(code))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return x if default is _PASS else F.lit(default)
    return expr.otherwise(x if default is _PASS else F.lit(default))


def classify_priority(rules: Sequence[tuple[Column, Any]], fallback: Any) -> Column:
    """First rule whose test is true wins; an unknown test stops the chain as null."""
    expr = None
    for test, label in rules:
        if expr is None:
            expr = F.when(test.isNull(), F.lit(None)).when(test, F.lit(label))
        else:
            expr = expr.when(test.isNull(), F.lit(None)).when(test, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def classify_exclusive(flags: Mapping[str, Column], none_label: str, multiple_label: str) -> Column:
    """Label a set of flags: ``none_label`` when none is set, the flag's own label
    when exactly one is set, ``multiple_label`` otherwise; null if any flag is null."""
    items = list(flags.items())
    n_set = reduce(lambda a, b: a + b, [c.cast("int") for _, c in items])
    any_null = reduce(lambda a, b: a | b, [c.isNull() for _, c in items])
    expr = F.when(any_null, F.lit(None)).when(n_set == 0, F.lit(none_label))
    for label, c in items:
        expr = expr.when((n_set == 1) & c, F.lit(label))
    return expr.otherwise(F.lit(multiple_label))


def sentinel_to_null(x: ColumnOrName, missing: Column | None = None,
                     zero_missing: bool = True, above: float | None = 999998) -> Column:
    """Make in-band missing codes null: 0 (optionally) and values above ``above``."""
    x = col(x)
    bad = F.lit(False)
    if zero_missing:
        bad = bad | (x == 0)
    if above is not None:
        bad = bad | (x > F.lit(above))
    if missing is not None:
        bad = bad | missing
    return F.when(~bad, x)


def clamp_values(x: ColumnOrName, lo: Any = None, hi: Any = None) -> Column:
    """Floor at ``lo`` and cap at ``hi``; nulls stay null."""
    x = col(x)
    expr = None
    if lo is not None:
        expr = F.when(x < F.lit(lo), F.lit(lo))
    if hi is not None:
        expr = F.when(x > F.lit(hi), F.lit(hi)) if expr is None else expr.when(x > F.lit(hi), F.lit(hi))
    return x if expr is None else expr.otherwise(x)


def propagate_skip(item: ColumnOrName, gate: ColumnOrName, gate_no: Any = 5, no: Any = 5) -> Column:
    """Copy a "no" on a gate question into a follow-up item."""
    return F.when(col(gate) == F.lit(gate_no), F.lit(no)).otherwise(col(item))


def any_of_columns(cols: Iterable[ColumnOrName], pred) -> Column:
    """Three-valued OR of ``pred(c)`` over the columns (true / null / false)."""
    return reduce(lambda a, b: a | b, [pred(col(c)) for c in cols])


def all_of_columns(cols: Iterable[ColumnOrName], pred) -> Column:
    """Three-valued AND of ``pred(c)`` over the columns."""
    return reduce(lambda a, b: a & b, [pred(col(c)) for c in cols])


def missingness_flag(*cols: ColumnOrName) -> Column:
    """True when any of the columns is missing."""
    return reduce(lambda a, b: a | b, [col(c).isNull() for c in cols])


def normalize_rate_unit(unit: ColumnOrName, cost: ColumnOrName,
                        hours: ColumnOrName, days: ColumnOrName) -> Column:
    """Weekly cost from a price per unit.

    Unit codes: 1 per hour (x weekly hours), 2 per day (x days per week),
    3 per week, 4 per two weeks (/2), 5 per month (x 12/52), 6 per year (/52);
    any other code gives null.
    """
    unit, cost = col(unit), col(cost).cast("double")
    return (
        F.when(unit == 1, cost * col(hours))
        .when(unit == 2, cost * col(days))
        .when(unit == 3, cost)
        .when(unit == 4, cost / F.lit(2.0))
        .when(unit == 5, cost * F.lit(12.0) / F.lit(52.0))
        .when(unit == 6, cost / F.lit(52.0))
    )
