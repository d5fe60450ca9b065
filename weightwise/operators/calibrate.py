"""Calibrating survey weights to known population totals (raking).

All units of one cell, that is with the same classes, are scaled alike.  So the
rounds run on one row per cell, however many units there are.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightwise.operators._ranges import null_safe_join


def rake_cells(sample: np.ndarray, population: np.ndarray, classes: Sequence[np.ndarray], rounds: int) -> np.ndarray:
    """Scale the cells' sample weights to the population's totals, by one kind of class after the other."""
    scaled = sample.astype(float)
    for _ in range(rounds):
        for codes in classes:
            have, want = np.bincount(codes, scaled), np.bincount(codes, population)
            scaled = scaled * np.divide(want, have, out=np.ones_like(have), where=(want > 0) & (have > 0))[codes]
    return scaled


def calibrated_weights(units: DataFrame, unit_weight: str, population: DataFrame, population_weight: str,
                       classes: Sequence[str], rounds: int = 50, out: str = "weight") -> DataFrame:
    """Add ``out``: the unit's weight after ``rounds`` scalings to the population's total in each class.

    ``classes`` are columns of both tables with few values each, as all their
    combinations meet in one task; null is a class too.  A class without positive
    population weight is not scaled.  ``units`` need positive weights.
    """
    classes, zero = list(classes), F.lit(0.0)
    cells = (units.select(*classes, F.col(unit_weight).alias("_sample"), zero.alias("_population"))
             .unionByName(population.select(*classes, zero.alias("_sample"), F.col(population_weight).alias("_population")))
             .groupBy(*classes).agg(F.sum("_sample").alias("_sample"), F.sum("_population").alias("_population")))

    def factors(table: pd.DataFrame) -> pd.DataFrame:
        codes = [pd.factorize(table[c], use_na_sentinel=False)[0] for c in classes]
        sample = table["_sample"].to_numpy()
        scaled = rake_cells(sample, table["_population"].fillna(0.0).to_numpy(), codes, rounds)
        used = sample > 0
        return table.loc[used, classes].assign(_factor=scaled[used] / sample[used])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cells.schema if f.name in classes)
    found = cells.groupBy().applyInPandas(factors, f"{schema}, _factor double")
    return (null_safe_join(units, found, classes)
            .withColumn(out, F.col(unit_weight) * F.col("_factor")).drop("_factor"))
