"""Giving explained: by characteristics of the unit, for every state, and within households over time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weightwise.functions.scalars import is_finite
from weightwise.operators.frames import in_range
from weightwise.operators.logistic import logistic_regression
from weightwise.operators.small_area import area_trend
from weightwise.plans.ce_giving import giving_features
from weightwise.plans.ce_units import state_code
from weightwise.session import stage_table
from weightwise.sources.tables import read_table

#: How a household's income changed, by the sign of the difference.
INCOME_CHANGES = {-1: "fell", 0: "same", 1: "rose"}


def giving_odds(features: DataFrame, reference_persons: DataFrame) -> DataFrame:
    """How income, age and family type together change the odds of giving anything.

    A weighted logistic regression over units with a positive weight and income and
    a reference person of known age.  ``features`` carries ``fam_type``; its smallest
    value among these units is what the other types are compared with.  All
    estimates are null where there is no unique finite best fit, as when nobody
    of some family type gives.
    """
    ages = reference_persons.where(F.col("age_ref").isNotNull()).dropDuplicates(["newid"]).select("newid", "age_ref")
    units = stage_table(
        features.where((F.col("finlwt21") > 0) & (F.col("fincbtxm") > 0)).join(ages, "newid")
        .select("finlwt21", "age_ref", "fam_type", F.log("fincbtxm").alias("log_income"),
                (F.col("total") > 0).cast("int").alias("gives")), "giving_odds")
    types = sorted(r[0] for r in units.select("fam_type").distinct().collect())
    predictors = {"log_income": F.col("log_income"), "age": F.col("age_ref"),
                  **{f"fam_type_{t}": (F.col("fam_type") == t).cast("int") for t in types[1:]}}
    return logistic_regression(units, F.col("gives"), predictors, "finlwt21")


def giving_state_model(features: DataFrame, states: DataFrame) -> DataFrame:
    """Giving as a percentage of income for every state, steadied by a trend over all states.

    ``direct`` is the state's own weighted mean.  The trend predicts it from the
    state's mean income.  ``reliance`` is how far ``estimate`` follows ``direct``
    instead of the trend: the more, the smaller the error of the state's own figure
    is beside the differences between states.  Units whose giving is 0 to under
    twice their quarterly income count, as in the plain report by state.
    """
    w, y = F.col("finlwt21"), 100 * F.col("pct_of_income")
    usable = (w > 0) & is_finite(F.col("pct_of_income")) & in_range("pct_of_income", 0, 2)
    units = stage_table(features.where(usable).select(state_code("state").alias("state"), "finlwt21", "fincbtxm", y.alias("y"))
                        .join(F.broadcast(states.select("state")), "state"), "state_units")
    per_state = units.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), (F.sum(w * F.col("y")) / F.sum(w)).alias("direct"),
        (F.sum(w * F.col("fincbtxm")) / F.sum(w)).alias("income"), (F.sum(w * w) / F.sum(w) ** 2).alias("spread"),
        (F.max("y") > F.min("y")).alias("varies"))
    # One row per state reaches this program, as many as the fixed table of states has.
    found = per_state.collect()
    means = F.broadcast(units.sparkSession.createDataFrame([(r["state"], r["direct"]) for r in found], "state int, direct double"))
    within = units.join(means, "state").agg(F.sum(w * (F.col("y") - F.col("direct")) ** 2) / F.sum(w)).first()[0]
    trend = None
    if any(r["varies"] for r in found):
        direct, income, spread = (np.array([r[c] for r in found], dtype=float) for c in ("direct", "income", "spread"))
        trend = area_trend(direct, within * spread, income)

    def estimated(r) -> tuple:
        if trend is None:
            return r["state"], r["n"], r["direct"], None, None
        reliance = trend.between / (trend.between + within * r["spread"])
        return r["state"], r["n"], r["direct"], reliance, reliance * r["direct"] + (1 - reliance) * (trend.intercept + trend.slope * r["income"])

    table = units.sparkSession.createDataFrame([estimated(r) for r in found], "state int, n bigint, direct double, reliance double, estimate double")
    return (states.select("state", "s_names").join(F.broadcast(table), "state", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))


def household_giving_changes(features: DataFrame) -> DataFrame:
    """How a household's giving changes from one interview to its next, by how its income changed.

    The last digit of ``newid`` numbers a household's interviews.  A change counts
    with the weight of the later interview, which must be positive.  ``slope`` is the
    change in giving per dollar of change in income; comparing households only with
    themselves, it leaves out all that lasts.  ``pct_started`` is among changes of
    households that did not give before, ``pct_stopped`` among those that did.
    """
    household, w = Window.partitionBy("household").orderBy("newid"), F.col("finlwt21")
    steps = (features.select(F.expr("newid div 10").alias("household"), "newid", "finlwt21", "fincbtxm", "total")
             .withColumns({"before": F.lag("total").over(household), "d_income": F.col("fincbtxm") - F.lag("fincbtxm").over(household)})
             .where((w > 0) & F.col("before").isNotNull()))
    gave, gives, d_income, d_giving = F.col("before") > 0, F.col("total") > 0, F.col("d_income"), F.col("total") - F.col("before")
    sums = {"changes": F.lit(1), "w": w, "moved": w * d_giving, "not_before": F.when(~gave, w), "started": F.when(~gave & gives, w),
            "before": F.when(gave, w), "stopped": F.when(gave & ~gives, w), "both": w * d_income * d_giving, "square": w * d_income ** 2}
    change = F.create_map(*[F.lit(x) for pair in INCOME_CHANGES.items() for x in pair])[F.signum("d_income").cast("int")]
    # Summed by household first, which needs no further shuffle, each household counts once.
    per_household = (steps.select("household", F.explode(F.array(change, F.lit("all"))).alias("income_change"),
                                  *[F.coalesce(c, F.lit(0)).alias(name) for name, c in sums.items()])
                     .groupBy("household", "income_change").agg(*[F.sum(name).alias(name) for name in sums]))
    found = per_household.groupBy("income_change").agg(F.count(F.lit(1)).alias("households"), *[F.sum(name).alias(name) for name in sums])
    rows = features.sparkSession.createDataFrame([(c,) for c in (*INCOME_CHANGES.values(), "all")], "income_change string")
    return rows.join(found, "income_change", "left").select(
        "income_change", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("households", "changes")],
        F.try_divide("moved", "w").alias("mean_change"), (100 * F.try_divide("started", "not_before")).alias("pct_started"),
        (100 * F.try_divide("stopped", "before")).alias("pct_stopped"), F.try_divide("both", "square").alias("slope"))


# Jobs over a folder of survey tables ------------------------------------------------

def _features(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return giving_features(read_table(spark, data_dir, "ce_interviews"), read_table(spark, data_dir, "ce_expenditures"),
                           extra_columns=extra)


def run_giving_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_odds(_features(spark, data_dir, "fam_type"), read_table(spark, data_dir, "ce_reference_persons"))


def run_giving_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_state_model(_features(spark, data_dir), read_table(spark, data_dir, "state_names"))


def run_household_giving_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_giving_changes(_features(spark, data_dir))
