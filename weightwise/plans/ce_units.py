"""Consumer Expenditure building blocks shared by the giving and food analyses.

The interview table is one row per consumer-unit interview (``newid``) but is
re-delivered in part, so exact repeats are removed by key.  Grouping by
``newid`` also hash-partitions the units by ``newid``, which the later join
with the per-unit ledger totals (grouped by the same key) reuses without
another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_values
from weightwise.functions.scalars import cast_code

# Income quintiles and deciles of the supplied income rank, left-closed [a, b).
QUINTILE_BREAKS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
QUINTILE_LABELS = ["q1", "q2", "q3", "q4", "q5"]
DECILE_BREAKS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
DECILE_LABELS = ["d1", "d2", "d3", "d4", "d5", "d6", "d7", "d8", "d9", "d10"]
# Quintiles of a computed percent rank, with a top break above 1 so rank 1 is q5.
RANK_QUINTILE_BREAKS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.01]


def consumer_units(interviews: DataFrame) -> DataFrame:
    """One row per distinct ``newid`` (re-delivered interview rows are identical copies)."""
    return interviews.dropDuplicates(["newid"])


def income_quintile(rank_col: str = "inc_rank") -> F.Column:
    return bin_values(F.col(rank_col), QUINTILE_BREAKS, QUINTILE_LABELS)


def income_decile(rank_col: str = "inc_rank") -> F.Column:
    return bin_values(F.col(rank_col), DECILE_BREAKS, DECILE_LABELS)


def state_code(state_col: str = "state") -> F.Column:
    """State as delivered (may be padded with a space, empty or missing) as an integer."""
    return cast_code(F.col(state_col), "int")


def lines_with_units(ledger: DataFrame, units: DataFrame, unit_cols: list[str]) -> DataFrame:
    """Every ledger line joined to its unit's interview; lines without one are dropped."""
    return ledger.join(units.select("newid", *unit_cols), "newid", "inner")
