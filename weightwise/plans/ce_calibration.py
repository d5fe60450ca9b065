"""Weights of the expenditure survey that agree with the income supplement's population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.functions.recode import clamp_values
from weightwise.operators.calibrate import calibrated_weights
from weightwise.plans.ce_units import consumer_units
from weightwise.sources.tables import read_table

CALIBRATION_YEAR = 2022
LARGEST_SIZE = 7
#: Lower bounds of the income classes; lower incomes are a class without a bound.
INCOME_FROM = [1, 10000, 25000, 50000, 75000, 100000, 200000]


def _classes(size: str, income: str) -> dict[str, Column]:
    reached = F.greatest(F.lit(None).cast("int"), *[F.when(F.col(income) >= b, b) for b in INCOME_FROM])
    return {"size_grp": clamp_values(size, hi=LARGEST_SIZE).cast("int"), "income_from": reached}


def weight_calibration(interviews: DataFrame, cps: DataFrame, year: int = CALIBRATION_YEAR) -> DataFrame:
    """Each unit's weight, scaled so that family sizes and incomes are as frequent as in the population.

    ``interviews`` of the year with a positive weight are scaled to the families of
    ``cps``, one record each, by family size and by income class.
    """
    units = (consumer_units(interviews.where((F.col("qintrvyr") == year) & (F.col("finlwt21") > 0)))
             .withColumns(_classes("fam_size", "fincbtxm")).select("newid", "size_grp", "income_from", "finlwt21"))
    families = cps.where((F.col("year") == year) & (F.col("pernum") == 1)).withColumns(_classes("famsize", "ftotval"))
    return calibrated_weights(units, "finlwt21", families, "asecwth", ["size_grp", "income_from"])


def run_weight_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return weight_calibration(read_table(spark, data_dir, "ce_interviews"), read_table(spark, data_dir, "cps_asec"))
