"""Linking facts to small lookups, broadcast only when their size is known to be small."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def join_lookup(fact: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left",
                rows_bound: int | None = None,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add columns from a small lookup.

    The lookup is broadcast only when ``rows_bound`` (a known bound) or its
    counted size is at most ``max_broadcast_rows``; otherwise it is a shuffle join.
    """
    n = rows_bound if rows_bound is not None else lookup.count()
    side = F.broadcast(lookup) if n <= max_broadcast_rows else lookup
    return fact.join(side, list(on), how)
