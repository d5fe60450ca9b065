"""Who gives, and how sure that is: giving over the life course, and sampling errors of giving.

Both start from the unit table of ``ce_giving`` and need one aggregation of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_open_ended
from weightwise.operators.estimate import weighted_mean_agg
from weightwise.operators.frames import in_range
from weightwise.plans.ce_giving import GIVING_FEATURES_SQL, giving_features
from weightwise.sources.tables import read_table

AGE_BREAKS = [25, 35, 45, 55, 65, 75]
AGE_LABELS = ["under 25", "25-34", "35-44", "45-54", "55-64", "65-74", "75 and over"]
#: Units are dealt to so many groups, each left out once to see how much the estimates move.
REPLICATES = 50


def giving_by_age(features: DataFrame, reference_persons: DataFrame) -> DataFrame:
    """Percent giving and giving's share of income by age group of the reference person.

    Units without a weight are left out; those of unknown age are a group of their
    own.  The share is a weighted mean over units that give from 0 to under twice
    their quarterly income.
    """
    ages = reference_persons.dropDuplicates(["newid"]).select("newid", "age_ref")
    units = features.where(F.col("finlwt21").isNotNull()).join(ages, "newid", "left")
    gives = F.when(F.col("total") > 0, 100.0).otherwise(0.0)
    return units.groupBy(bin_open_ended("age_ref", AGE_BREAKS, AGE_LABELS).alias("age_group")).agg(
        F.count(F.lit(1)).alias("n"),
        weighted_mean_agg(gives, "finlwt21").alias("pct_giving"),
        (100 * weighted_mean_agg("pct_of_income", "finlwt21", where=in_range("pct_of_income", 0, 2))).alias("income_share"))


def giving_error_margins(features: DataFrame) -> DataFrame:
    """Mean giving, percent giving and giving's share of income, with 95% intervals.

    For all units and for each income quintile.  The standard error is a delete-one-
    group jackknife: a household's interviews are always in the same group, and each
    estimate is repeated without each group.  Units are summed by quintile and group
    first, so the repetitions run on a few hundred rows.  An estimate that cannot be
    made without some group has no error.
    """
    w = F.col("finlwt21")
    household = F.expr("newid div 10")
    sums = ["_n", "_w", "_giving", "_givers", "_income"]
    cells = (features.where(w.isNotNull())
             .groupBy("inc_quint", F.pmod(household, F.lit(REPLICATES)).cast("int").alias("_group"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(w).alias("_w"), F.sum(w * F.col("total")).alias("_giving"),
                  F.sum(F.when(F.col("total") > 0, w).otherwise(0.0)).alias("_givers"),
                  F.sum(w * F.col("fincbtxm") / 4).alias("_income")))
    domains = F.array(F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("inc_quint")),
                      F.struct(F.lit("quintile").alias("grouping"), F.col("inc_quint").alias("inc_quint")))
    tagged = cells.select("_group", *sums, F.explode(domains).alias("_d")).select("_group", *sums, "_d.*")

    # Group -1 does not exist: leaving it out gives the estimate itself.
    repeated = tagged.withColumn("_without", F.explode(F.sequence(F.lit(-1), F.lit(REPLICATES - 1))))
    kept = F.col("_group") != F.col("_without")
    repeated = repeated.groupBy("grouping", "inc_quint", "_without").agg(
        *[F.sum(F.when(kept, F.col(c)).otherwise(0)).alias(c) for c in sums])
    measures = {"mean_giving": F.try_divide("_giving", "_w"), "pct_giving": 100 * F.try_divide("_givers", "_w"),
                "income_share": 100 * F.try_divide("_giving", "_income")}
    long = repeated.select("grouping", "inc_quint", "_without", "_n", F.explode(F.array(
        *[F.struct(F.lit(name).alias("measure"), e.alias("_e")) for name, e in measures.items()])).alias("_m"))
    long = long.select("grouping", "inc_quint", "_without", "_n", "_m.*")

    keys = ["grouping", "inc_quint", "measure"]
    whole = F.col("_without") == -1
    long = long.withColumn("estimate", F.max(F.when(whole, F.col("_e"))).over(Window.partitionBy(*keys)))
    squares = F.sum(F.when(~whole, (F.col("_e") - F.col("estimate")) ** 2))
    complete = F.count(F.when(~whole, F.col("_e"))) == REPLICATES
    found = long.groupBy(*keys, "estimate").agg(
        F.max(F.when(whole, F.col("_n"))).alias("n"),
        F.when(complete, F.sqrt(squares * (REPLICATES - 1) / REPLICATES)).alias("std_error"))
    margin = 1.96 * F.col("std_error")
    return found.select(*keys, "n", "estimate", "std_error", (F.col("estimate") - margin).alias("ci_low"),
                        (F.col("estimate") + margin).alias("ci_high"))


# Jobs over a folder of survey tables ------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_features(read_table(spark, data_dir, "ce_interviews"), read_table(spark, data_dir, "ce_expenditures"))


def run_giving_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_by_age(_features(spark, data_dir), read_table(spark, data_dir, "ce_reference_persons"))


def run_giving_error_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_error_margins(_features(spark, data_dir))


# Reference SQL (DuckDB, over the raw tables) ----------------------------------------

GIVING_BY_AGE_SQL = f"""WITH f AS ({GIVING_FEATURES_SQL}),
u AS (SELECT f.*, CASE WHEN age_ref < 25 THEN 'under 25' WHEN age_ref < 35 THEN '25-34' WHEN age_ref < 45 THEN '35-44'
        WHEN age_ref < 55 THEN '45-54' WHEN age_ref < 65 THEN '55-64' WHEN age_ref < 75 THEN '65-74'
        WHEN age_ref >= 75 THEN '75 and over' END AS age_group
      FROM f LEFT JOIN (SELECT DISTINCT newid, age_ref FROM ce_reference_persons) USING (newid)
      WHERE finlwt21 IS NOT NULL)
SELECT age_group, count(*) AS n,
  100e0 * coalesce(sum(finlwt21) FILTER (WHERE total > 0), 0) / nullif(sum(finlwt21), 0) AS pct_giving,
  100e0 * sum(finlwt21 * pct_of_income) FILTER (WHERE pct_of_income >= 0 AND pct_of_income < 2)
    / nullif(sum(finlwt21) FILTER (WHERE pct_of_income >= 0 AND pct_of_income < 2), 0) AS income_share
FROM u GROUP BY age_group"""

GIVING_ERROR_MARGINS_SQL = f"""WITH f AS ({GIVING_FEATURES_SQL}),
u AS (SELECT finlwt21 AS w, total, fincbtxm, newid // 10 % {REPLICATES} AS g, unnest(['all', 'quintile']) AS grouping,
             unnest([NULL, inc_quint]) AS inc_quint FROM f WHERE finlwt21 IS NOT NULL),
r AS (SELECT grouping, inc_quint, k, count(*) AS rows,
        sum(CASE WHEN g <> k THEN w ELSE 0 END) AS w, sum(CASE WHEN g <> k THEN w * total ELSE 0 END) AS giving,
        sum(CASE WHEN g <> k AND total > 0 THEN w ELSE 0 END) AS givers,
        sum(CASE WHEN g <> k THEN w * fincbtxm / 4 ELSE 0 END) AS income
      FROM u, (SELECT range AS k FROM range(-1, {REPLICATES})) GROUP BY grouping, inc_quint, k),
e AS (SELECT grouping, inc_quint, k, rows, unnest(['mean_giving', 'pct_giving', 'income_share']) AS measure,
        unnest([giving / nullif(w, 0), 100e0 * givers / nullif(w, 0), 100e0 * giving / nullif(income, 0)]) AS e FROM r),
s AS (SELECT a.grouping, a.inc_quint, a.measure, a.rows AS n, a.e AS estimate,
        CASE WHEN count(b.e) = {REPLICATES}
             THEN sqrt({REPLICATES - 1}e0 / {REPLICATES} * sum((b.e - a.e) * (b.e - a.e))) END AS std_error
      FROM e a JOIN e b ON a.grouping = b.grouping AND a.measure = b.measure AND a.k = -1 AND b.k >= 0
                       AND a.inc_quint IS NOT DISTINCT FROM b.inc_quint GROUP BY ALL)
SELECT *, estimate - 1.96e0 * std_error AS ci_low, estimate + 1.96e0 * std_error AS ci_high FROM s"""
