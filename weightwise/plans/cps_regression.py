"""How income and family size go with typical and with heavy childcare burdens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.operators.quantile_regression import quantile_regression
from weightwise.plans.cps import real_income
from weightwise.sources.tables import read_table

QUANTILES = (0.5, 0.9)


def childcare_burden_regression(cps: DataFrame) -> DataFrame:
    """The median and the 90th percentile of the childcare burden, by log real income and family size.

    Over families of all years with a child under five, childcare costs, and positive
    income and weight.  The burden is childcare cost as a percentage of income.
    """
    families = cps.where((F.col("pernum") == 1) & (F.col("asecwth") > 0) & (F.col("nchlt5") > 0) & (F.col("spmchxpns") > 0))
    incomes = real_income(families).where(F.col("real_income") > 0).select("cpsidp", "real_income")
    rows = families.join(incomes, "cpsidp")
    return quantile_regression(rows, 100 * F.col("spmchxpns") / F.col("ftotval"),
                               {"log_income": F.log("real_income"), "famsize": F.col("famsize")}, "asecwth", QUANTILES)


def run_childcare_burden_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return childcare_burden_regression(read_table(spark, data_dir, "cps_asec"))
