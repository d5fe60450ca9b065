"""Scalar column expressions: ratios, rounding, row sums, casts.

All builders return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation and work under ANSI mode.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

POS_INF = float("inf")
NEG_INF = float("-inf")


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` where ``x/0`` is +/-Infinity by the sign of ``x`` and ``0/0`` is null.

    Infinite shares must survive into medians (dropping them would move the
    median), so a plain ``try_divide`` is not enough.
    """
    a, b = col(a), col(b)
    return (
        F.when(b == 0, F.when(a > 0, F.lit(POS_INF)).when(a < 0, F.lit(NEG_INF)))
        .otherwise(F.try_divide(a.cast("double"), b.cast("double")))
    )


def guarded_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b``, missing when ``b`` is 0."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def rescale(x: ColumnOrName, factor: float) -> Column:
    """Change period or unit, e.g. quarterly to yearly (x 4) or minutes to hours."""
    return col(x).cast("double") * F.lit(float(factor))


def poverty_ratio(income: ColumnOrName, size: ColumnOrName,
                  base: float = 13590.0, step: float = 4720.0) -> Column:
    """Income over a size-adjusted poverty line ``base + step * (size - 1)``."""
    line = F.lit(float(base)) + F.lit(float(step)) * (col(size) - 1).cast("double")
    return F.try_divide(col(income).cast("double"), line)


def round_half_even(x: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, by scaling, ``rint`` and unscaling."""
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def row_sum_skip_missing(*cols: ColumnOrName) -> Column:
    """Sum across columns ignoring missing values; all missing gives 0."""
    return reduce(lambda acc, c: acc + F.coalesce(col(c).cast("double"), F.lit(0.0)),
                  cols, F.lit(0.0))


def row_sum_strict(*cols: ColumnOrName) -> Column:
    """Sum across columns; any missing value gives missing."""
    return reduce(lambda acc, c: acc + col(c), [col(c) for c in cols])


def concat_key(*cols: ColumnOrName) -> Column:
    """One string key from several columns, pasted without separator."""
    return F.concat_ws("", *[col(c).cast("string") for c in cols])


def cast_code(x: ColumnOrName, to: str = "int") -> Column:
    """Read a code stored as text as a number; blanks and bad text become null."""
    return F.trim(col(x)).try_cast(to)


def coalesce_columns(*cols: ColumnOrName) -> Column:
    """First non-missing of the columns."""
    return F.coalesce(*[col(c) for c in cols])


def nan_to_null(x: ColumnOrName) -> Column:
    """NaN counts as missing in the survey conventions."""
    x = col(x)
    return F.when(~F.isnan(x), x)


def is_finite(x: ColumnOrName) -> Column:
    """True for values that are neither missing, NaN nor +/-Infinity."""
    x = col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(POS_INF))


def all_columns(cols: Iterable[str]) -> list[Column]:
    return [F.col(c) for c in cols]
