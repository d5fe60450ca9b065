"""A table of giving households that can be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.operators.disclosure import further_hidden
from weightwise.plans.ce_giving import giving_features
from weightwise.plans.ce_units import QUINTILE_LABELS, state_code
from weightwise.sources.tables import read_table

#: A figure that rests on fewer givers, but on some, is not published.
LEAST_GIVERS = 10


def giving_release_table(features: DataFrame, states: DataFrame) -> DataFrame:
    """Giving households by state and income quintile, with all totals, where small figures are hidden.

    A null state or quintile stands for all.  Figures that rest on one to nine givers
    are 'small'.  'extra' ones are hidden too, as the totals would otherwise reveal
    a small one; totals and large figures are shown first where there is a choice.
    Figures without givers are 0 and shown.
    """
    givers = (features.where((F.col("total") > 0) & (F.col("finlwt21") > 0) & F.col("inc_quint").isNotNull())
              .select(state_code("state").alias("state"), "inc_quint", "finlwt21").join(F.broadcast(states.select("state")), "state"))
    # One row per state and quintile reaches this program, as many as the fixed table of states allows.
    cells = {(r[0], r[1]): (r[2], r[3]) for r in
             givers.groupBy("state", "inc_quint").agg(F.count(F.lit(1)), F.sum("finlwt21")).collect()}
    rows, columns = [None, *(r[0] for r in states.select("state").orderBy("state").collect())], [None, *QUINTILE_LABELS]
    figures = {}
    for row in rows:
        for column in columns:
            some = [cells[c] for c in cells if row in (None, c[0]) and column in (None, c[1])]
            figures[row, column] = sum(n for n, _ in some), float(sum(w for _, w in some))
    small = {cell for cell, (n, _) in figures.items() if 0 < n < LEAST_GIVERS}
    others = sorted((cell for cell, (n, _) in figures.items() if n >= LEAST_GIVERS),
                    key=lambda cell: (-cell.count(None), -figures[cell][1], str(cell)))
    extra = further_hidden(small, others)

    def status(cell: tuple) -> str:
        return "small" if cell in small else "extra" if cell in extra else "shown"
    return features.sparkSession.createDataFrame(
        [(*cell, status(cell), w if status(cell) == "shown" else None) for cell, (_, w) in figures.items()],
        "state int, inc_quint string, status string, households double")


def run_giving_release_table(spark: SparkSession, data_dir: str) -> DataFrame:
    features = giving_features(read_table(spark, data_dir, "ce_interviews"), read_table(spark, data_dir, "ce_expenditures"))
    return giving_release_table(features, read_table(spark, data_dir, "state_names"))
