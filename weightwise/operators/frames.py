"""Survey conventions for columns and rows: half-open ranges, case-insensitive stacking, empty columns."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightwise.functions.scalars import ColumnOrName, col


def case_columns(df: DataFrame, upper: bool = False) -> DataFrame:
    """Lower-case (or upper-case) all column names; two names that collide are an error."""
    new = [c.upper() if upper else c.lower() for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide when case is ignored: {df.columns}")
    return df.toDF(*new)


def in_range(x: ColumnOrName, lo: float, hi: float) -> Column:
    """``lo <= x < hi`` (``between`` would include ``hi``)."""
    x = col(x)
    return (x >= F.lit(lo)) & (x < F.lit(hi))


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, int]:
    """Non-null count of every column, from one aggregation (one row to the driver)."""
    columns = list(columns or df.columns)
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Remove columns that are missing in every row (``keep`` are always kept)."""
    counts = non_null_counts(df)
    return df.select(*[c for c in df.columns if c in keep or counts[c] > 0])


def panel_wave(df: DataFrame, marker: str, keep: Sequence[str] = ()) -> DataFrame:
    """Units present in a wave (marker not null), without the wave's empty columns."""
    return drop_empty_columns(df.where(F.col(marker).isNotNull()), keep)


def balanced_panel(df: DataFrame, markers: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Units present in every wave, without columns empty for all of them."""
    return drop_empty_columns(df.dropna(how="any", subset=list(markers)), keep)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates.

    Names are matched case-insensitively; a table whose column set differs from
    the first one's is an error.
    """
    if not frames:
        raise ValueError("nothing to stack")
    aligned = [case_columns(f) for f in frames]
    first = set(aligned[0].columns)
    for i, f in enumerate(aligned[1:], start=1):
        if set(f.columns) != first:
            raise ValueError(f"table {i} has columns {sorted(set(f.columns) ^ first)} "
                             "that the first table does not share")
    return reduce(lambda a, b: a.unionByName(b), aligned)


def ordered_report(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort a finished (small) report by its keys, missing keys last."""
    return df.orderBy(*[col(c).asc_nulls_last() for c in order])
