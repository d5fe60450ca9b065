"""The burden of childcare fees when household income is only known as a bracket."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.operators.brackets import fit_lognormal
from weightwise.plans.childcare import BURDEN_THRESHOLD, care_features
from weightwise.session import stage_table
from weightwise.sources.tables import read_table

#: Incomes at which household income brackets 1 to 12 meet.
BRACKET_LIMITS = [10000, 20000, 30000, 40000, 50000, 60000, 75000, 100000, 150000, 200000, 250000]
WEEKS = 52


def care_burden_estimated_income(features: DataFrame) -> DataFrame:
    """Income and fee burden by income bracket, from an estimated distribution of incomes.

    Incomes follow the lognormal distribution under which the children's brackets
    are most likely.  ``mean_income`` is the expected income within the bracket,
    ``share_over_20`` the payers' mean probability that a year's fees exceed a fifth
    of income.  Payers use a centre or a nanny and pay something.  The row without
    a bracket is for all children.  Without a most likely distribution (children in
    one bracket only, or two next to each other) both estimates are null.

    Children are counted by bracket and fee first, so the probabilities are worked
    out once per different fee.
    """
    pays = ~F.col("parent_only") & (F.col("total_fees") > 0) & (F.col("center") | F.col("nanny"))
    pooled = stage_table(
        features.where((F.col("fewt") > 0) & F.col("ttlhhinc").between(1, len(BRACKET_LIMITS) + 1))
        .groupBy("ttlhhinc", F.when(pays, F.col("total_fees")).cast("double").alias("fee"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fewt").alias("w")), "care_fees")
    weights = {r["ttlhhinc"]: r["w"] for r in pooled.groupBy("ttlhhinc").agg(F.sum("w").alias("w")).collect()}
    brackets = range(1, len(BRACKET_LIMITS) + 2)
    limits = dict(zip(brackets, zip([0, *BRACKET_LIMITS], [*BRACKET_LIMITS, math.inf])))
    fit = fit_lognormal(BRACKET_LIMITS, [weights.get(b, 0.0) for b in brackets])

    @F.pandas_udf("double")
    def over(bracket: pd.Series, fee: pd.Series) -> pd.Series:
        return pd.Series([fit.share_below(f * WEEKS / BURDEN_THRESHOLD, *limits[b]) if fit and f > 0 else None
                          for b, f in zip(bracket, fee)], dtype=float)

    mean = F.create_map(*[F.lit(x) for b in weights for x in (b, fit.mean_between(*limits[b]))]) if fit else None
    rows = pooled.withColumns({"over": over("ttlhhinc", "fee"), "mean": mean[F.col("ttlhhinc")] if fit else F.lit(None).cast("double")})
    payer = F.col("fee").isNotNull()
    estimates = [F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                 F.try_divide(F.sum(F.col("w") * F.col("mean")), F.sum("w")).alias("mean_income"),
                 F.coalesce(F.sum(F.when(payer, F.col("n"))), F.lit(0)).alias("payers"),
                 F.try_divide(F.sum(F.when(payer, F.col("w") * F.col("over"))), F.sum(F.when(payer, F.col("w")))).alias("share_over_20")]
    everyone = rows.agg(*estimates).select(F.lit(None).cast("int").alias("ttlhhinc"), "*")
    return rows.groupBy("ttlhhinc").agg(*estimates).unionByName(everyone)


def run_care_burden_estimated_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return care_burden_estimated_income(care_features(read_table(spark, data_dir, "ecpp_children")))
