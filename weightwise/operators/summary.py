"""Several statistics of several measures in one grouped table.

The measures are stacked into long form (group keys, measure, value) with one
``explode``, so every statistic is computed by one aggregation and one
quantile job for all measures together, however many measures there are.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightwise.operators._ranges import null_safe_join
from weightwise.operators.estimate import mean_agg, weighted_mean_agg
from weightwise.operators.quantile import weighted_quantiles


def stack_measures(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str],
                   weight: str, measure_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Long form: one row per input row and measure, with the keys and the weight."""
    cells = [F.struct(F.lit(name).alias(measure_col),
                      (F.col(c) if isinstance(c, str) else c).cast("double").alias(value_col))
             for name, c in measures.items()]
    return (df.select(*[F.col(k) for k in keys], F.col(weight).alias("_w"),
                      F.explode(F.array(*cells)).alias("_m"))
            .select(*keys, "_w", f"_m.{measure_col}", f"_m.{value_col}"))


def weighted_summary(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str],
                     weight: str, nulls: str = "skip", probs: Sequence[float] = (0.5,)) -> DataFrame:
    """Per (group, measure): n, mean, weighted mean and weighted quantiles (median by default).

    ``nulls`` is the missing-value rule of the means (``skip`` or ``propagate``);
    quantiles always ignore missing values and non-positive weights.  Quantile
    columns are named ``q<percent>`` (``q50`` for the median).
    """
    long = stack_measures(df, keys, measures, weight)
    gkeys = [*keys, "measure"]
    stats = long.groupBy(*gkeys).agg(
        F.count(F.lit(1)).alias("n"),
        mean_agg("value", nulls).alias("mean"),
        weighted_mean_agg("value", "_w", nulls).alias("wtd_mean"))
    qs = weighted_quantiles(long, "value", "_w", probs, gkeys, out="_q")
    wide = qs.groupBy(*gkeys).agg(*[
        F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("_q"))).alias(f"q{round(p * 100):g}")
        for p in probs])
    return null_safe_join(stats, wide, gkeys, how="left")
