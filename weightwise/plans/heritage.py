"""Historical time diaries: mothers' weekly work hours in two eras and in every wave.

Usable responses (positive weight) of mothers (sex 2, family status 1 or 2)
are split into an early era (before 1998, labelled 1975) and a late era
(labelled 2000).  Hour codes are recoded ("hours vary" as 10, "60 or more" as
80) before negative missing codes are dropped; employment status 2 joins 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_open_ended
from weightwise.functions.recode import recode_values
from weightwise.operators.estimate import weighted_mean_agg
from weightwise.sources.tables import read_table

ERA_SPLIT_YEAR = 1998
ERA_LABELS = [1975, 2000]
# Weekly hours codes: -4 "hours vary" counts as 10, 61 "60 or more" as 80.
HOURS_RECODE = {-4: 10, 61: 80}
EMPLOYMENT_RECODE = {2: 1}
MOTHER_SEX = 2
MOTHER_FAMILY_STATUS = [1, 2]


def mothers_hours(respondents: DataFrame) -> DataFrame:
    """Usable mothers' rows with era, recoded employment status and recoded weekly hours.

    Keeps positive weights, sex 2 and family status 1 or 2; rows whose
    recoded hours are a negative missing code are dropped.
    """
    rows = respondents.where((F.col("recwght") > 0) & (F.col("sex") == MOTHER_SEX)
                             & F.col("famstat").isin(MOTHER_FAMILY_STATUS))
    rows = rows.select(
        "country", "year", "recwght",
        bin_open_ended(F.col("year"), [ERA_SPLIT_YEAR], ERA_LABELS).alias("era"),
        recode_values("empstat", EMPLOYMENT_RECODE).alias("empstat"),
        recode_values("wkhrs", HOURS_RECODE).alias("wkhrs"))
    return rows.where(F.col("wkhrs") >= 0)


def work_hours_by_era(respondents: DataFrame) -> DataFrame:
    """Unweighted mean weekly work hours of mothers by era and employment status."""
    return mothers_hours(respondents).groupBy("era", "empstat").agg(
        F.avg("wkhrs").alias("mean_hours"), F.count(F.lit(1)).alias("n"))


def work_hours_by_wave(respondents: DataFrame) -> DataFrame:
    """Mothers' weekly work hours per country and survey year (every wave, not two eras).

    Same selection and recodes as the era report; per (country, year): ``n``,
    unweighted ``mean_hours`` and ``wtd_mean_hours`` weighted by ``recwght``.
    """
    return mothers_hours(respondents).groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("wkhrs").alias("mean_hours"),
        weighted_mean_agg("wkhrs", "recwght").alias("wtd_mean_hours"))


def run_work_hours_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_hours_by_era(read_table(spark, data_dir, "heritage_respondents"))


def run_work_hours_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_hours_by_wave(read_table(spark, data_dir, "heritage_respondents"))


# Reference SQL (DuckDB, over the raw tables) ----------------------------------------

WORK_HOURS_BY_ERA_SQL = f"""WITH m AS (
  SELECT CASE WHEN year < {ERA_SPLIT_YEAR} THEN {ERA_LABELS[0]} ELSE {ERA_LABELS[1]} END AS era,
         CASE WHEN empstat = 2 THEN 1 ELSE empstat END AS empstat,
         CASE WHEN wkhrs = -4 THEN 10 WHEN wkhrs = 61 THEN 80 ELSE wkhrs END AS wkhrs
  FROM heritage_respondents WHERE recwght > 0 AND sex = 2 AND famstat IN (1, 2))
SELECT era, empstat, avg(wkhrs) AS mean_hours, count(*) AS n FROM m WHERE wkhrs >= 0
GROUP BY era, empstat"""

WORK_HOURS_BY_WAVE_SQL = f"""WITH m AS (
  SELECT country, year, recwght,
         CASE WHEN wkhrs = -4 THEN 10 WHEN wkhrs = 61 THEN 80 ELSE wkhrs END AS wkhrs
  FROM heritage_respondents WHERE recwght > 0 AND sex = 2 AND famstat IN (1, 2))
SELECT country, year, count(*) AS n, avg(wkhrs) AS mean_hours,
       sum(recwght * wkhrs) / sum(recwght) AS wtd_mean_hours
FROM m WHERE wkhrs >= 0 GROUP BY country, year"""
