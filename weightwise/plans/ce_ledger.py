"""Ledger-wide and unit-wide Consumer Expenditure estimates.

These jobs read the whole ledger or unit table: weighted medians per category
code (one category holds a tenth of all lines, so the quantile work is split by
value range, not by category), weighted population spending per reference
month, exact weighted income percentiles, and a rebuilt income rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_left_closed, bin_open_ended
from weightwise.operators._ranges import null_safe_join
from weightwise.operators.estimate import weighted_mean_agg
from weightwise.operators.quantile import weighted_quantiles
from weightwise.operators.rank import percent_rank
from weightwise.plans import sql_parts as sql
from weightwise.plans.ce_units import (QUINTILE_LABELS, RANK_QUINTILE_BREAKS, consumer_units,
                                       lines_with_units)
from weightwise.session import stage_table
from weightwise.sources.tables import read_table


def weighted_lines(interviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger lines (repeats kept) with their unit's weight; no unit, weight or cost: dropped.

    The distinct units are written first: joined with a written table, a unit
    with very many lines can be split over tasks by adaptive execution.
    """
    units = stage_table(consumer_units(interviews).select("newid", "finlwt21"), "units")
    lines = lines_with_units(ledger, units, ["finlwt21"])
    return lines.where(F.col("finlwt21").isNotNull() & F.col("cost").isNotNull())


def ledger_category_medians(interviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per category code: lines, summed weight, weighted mean and weighted median cost.

    The joined lines are pooled once by (category, cost): the pooled table is
    small whatever the ledger size, is written once, and feeds both the sums
    and the quantile, so the ledger is scanned and joined a single time.
    """
    lines = weighted_lines(interviews, ledger).select("ucc", "cost", "finlwt21")
    pooled = stage_table(lines.groupBy("ucc", "cost").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("finlwt21").alias("_w"),
        F.sum(F.when(F.col("finlwt21") > 0, F.col("finlwt21"))).alias("_wpos")), "ledger_pooled")
    stats = pooled.groupBy("ucc").agg(
        F.sum("_n").alias("lines"),
        F.sum("_w").alias("weight"),
        F.try_divide(F.sum(F.col("_w") * F.col("cost")), F.sum("_w")).alias("wtd_mean"))
    medians = weighted_quantiles(pooled, "cost", "_wpos", (0.5,), ["ucc"], out="wtd_median",
                                 stage=False).drop("prob")
    return stats.join(medians, "ucc", "left").select("ucc", "lines", "weight", "wtd_mean", "wtd_median")


def monthly_spending_estimates(interviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Weighted population spending per (reference year, month, category), with reporting units.

    Lines count in the month they refer to.  They are first aggregated by unit,
    month and category, which shrinks units with very many lines before the join
    with the weights and makes the count of units exact.
    """
    keys = ["ref_yr", "ref_mo", "ucc"]
    per_unit = (ledger.where(F.col("ref_mo").isNotNull() & F.col("cost").isNotNull()).groupBy("newid", *keys)
                .agg(F.count(F.lit(1)).alias("_lines"), F.sum("cost").alias("_cost")))
    units = consumer_units(interviews).where(F.col("finlwt21").isNotNull()).select("newid", "finlwt21")
    per_unit = per_unit.join(units, "newid").withColumn("_wcost", F.col("finlwt21") * F.col("_cost"))
    return per_unit.groupBy(*keys).agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("units"),
        F.sum("_cost").alias("cost_sum"),
        F.sum("_wcost").alias("weighted_total"))


def weighted_quantile_curve(interviews: DataFrame, value: str = "fincbtxm",
                            weight: str = "finlwt21") -> DataFrame:
    """Weighted percentiles 1..99 of a unit-level value over all units, exact."""
    units = consumer_units(interviews).where(F.col(weight) > 0)
    probs = [q / 100.0 for q in range(1, 100)]
    res = weighted_quantiles(units, value, weight, probs, (), out="value")
    return res.select(F.round(F.col("prob") * 100).cast("int").alias("q"), "value")


def income_rank_quintiles(interviews: DataFrame) -> DataFrame:
    """Each unit's income rank rebuilt from income (ties share a rank), its quintile, and
    the quintile of the supplied rank for comparison."""
    units = stage_table(consumer_units(interviews).select("newid", "fincbtxm", "inc_rank"), "units")
    ranked = percent_rank(units, "fincbtxm", out="rank")
    return ranked.select(
        "newid", "fincbtxm", "rank",
        bin_left_closed(F.col("rank"), RANK_QUINTILE_BREAKS, QUINTILE_LABELS).alias("quint"),
        bin_left_closed(F.col("inc_rank"), RANK_QUINTILE_BREAKS, QUINTILE_LABELS).alias("supplied_quint"))


def calendar_year_spending(interviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Mean yearly spending per unit by calendar year, income quintile and category.

    An interview covers the three months before it, so a unit counts in a year's
    population with the twelfth parts it covers.  Only years whose twelve months are
    all covered are reported.  All lines of a year count, whatever their month; a
    null cost counts as 0.  Lines are summed by unit before they meet the weights,
    which shrinks units with very many lines.
    """
    units = (consumer_units(interviews).where(F.col("finlwt21").isNotNull())
             .select("newid", "finlwt21", "qintrvyr", "qintrvmo",
                     bin_open_ended("inc_rank", [0.2, 0.4, 0.6, 0.8], QUINTILE_LABELS).alias("inc_quint")))
    interview = F.col("qintrvyr") * 12 + F.col("qintrvmo") - 1
    months = (units.select("finlwt21", "inc_quint", F.explode(F.sequence(interview - 3, interview - 1)).alias("_month"))
              .groupBy("inc_quint", "_month").agg(F.sum("finlwt21").alias("_w"))
              .withColumn("year", F.floor(F.col("_month") / 12).cast("int")))
    months = stage_table(months, "covered_months")
    whole = (months.groupBy("year").agg(F.count_distinct("_month").alias("_months"))
             .where(F.col("_months") == 12).select("year"))
    population = months.groupBy("year", "inc_quint").agg((F.sum("_w") / 12).alias("population"))

    per_unit = (ledger.groupBy("newid", F.col("ref_yr").alias("year"), "ucc")
                .agg(F.sum(F.coalesce("cost", F.lit(0.0))).alias("_cost")).join(whole, "year"))
    spending = (per_unit.join(units.select("newid", "finlwt21", "inc_quint"), "newid")
                .groupBy("year", "inc_quint", "ucc").agg(F.sum(F.col("finlwt21") * F.col("_cost")).alias("spending")))
    return (null_safe_join(spending, population, ["year", "inc_quint"], how="left")
            .withColumn("population", F.coalesce("population", F.lit(0.0)))
            .select("year", "inc_quint", "ucc", "population", "spending",
                    F.try_divide("spending", "population").alias("mean_spending")))


# Jobs over a folder of survey tables ------------------------------------------------

def run_ledger_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_category_medians(read_table(spark, data_dir, "ce_interviews"),
                                   read_table(spark, data_dir, "ce_expenditures"))


def run_monthly_spending_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_spending_estimates(read_table(spark, data_dir, "ce_interviews"),
                                      read_table(spark, data_dir, "ce_expenditures"))


def run_weighted_quantile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_quantile_curve(read_table(spark, data_dir, "ce_interviews"))


def run_income_rank_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_rank_quintiles(read_table(spark, data_dir, "ce_interviews"))


def run_calendar_year_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_year_spending(read_table(spark, data_dir, "ce_interviews"),
                                  read_table(spark, data_dir, "ce_expenditures"))


# Reference SQL (DuckDB, over the raw tables) ----------------------------------------

_WEIGHTED_LINES_SQL = """lines AS (
  SELECT e.newid, e.ucc, e.cost, e.ref_yr, e.ref_mo, u.finlwt21
  FROM ce_expenditures e JOIN (SELECT DISTINCT newid, finlwt21 FROM ce_interviews) u USING (newid)
  WHERE u.finlwt21 IS NOT NULL AND e.cost IS NOT NULL)"""

LEDGER_CATEGORY_MEDIANS_SQL = f"""WITH {_WEIGHTED_LINES_SQL},
stats AS (SELECT ucc, count(*) AS lines, sum(finlwt21) AS weight,
                 sum(finlwt21 * cost) / sum(finlwt21) AS wtd_mean FROM lines GROUP BY ucc),
med AS ({sql.weighted_median('lines', ['ucc'], 'cost', 'finlwt21', 'wtd_median')})
SELECT s.ucc, s.lines, s.weight, s.wtd_mean, m.wtd_median FROM stats s LEFT JOIN med m USING (ucc)"""

MONTHLY_SPENDING_ESTIMATES_SQL = f"""WITH {_WEIGHTED_LINES_SQL}
SELECT ref_yr, ref_mo, ucc, count(*) AS lines, count(DISTINCT newid) AS units,
       sum(cost) AS cost_sum, sum(finlwt21 * cost) AS weighted_total
FROM lines WHERE ref_mo IS NOT NULL GROUP BY ref_yr, ref_mo, ucc"""

WEIGHTED_QUANTILE_CURVE_SQL = """WITH u AS (
  SELECT fincbtxm AS x, sum(finlwt21) AS w
  FROM (SELECT DISTINCT newid, fincbtxm, finlwt21 FROM ce_interviews)
  WHERE finlwt21 > 0 AND fincbtxm IS NOT NULL GROUP BY fincbtxm),
c AS (SELECT x, sum(w) OVER (ORDER BY x ROWS UNBOUNDED PRECEDING) AS cw,
             sum(w) OVER () AS tw FROM u),
q AS (SELECT range AS q FROM range(1, 100))
SELECT q.q::INTEGER AS q, min(c.x) AS value FROM q JOIN c ON c.cw >= (q.q / 100e0) * c.tw
GROUP BY q.q"""

CALENDAR_YEAR_SPENDING_SQL = """WITH u AS (
  SELECT DISTINCT newid, finlwt21 AS w, qintrvyr * 12 + qintrvmo - 1 AS im,
    CASE WHEN inc_rank < 0.2e0 THEN 'q1' WHEN inc_rank < 0.4e0 THEN 'q2' WHEN inc_rank < 0.6e0 THEN 'q3'
         WHEN inc_rank < 0.8e0 THEN 'q4' WHEN inc_rank IS NOT NULL THEN 'q5' END AS inc_quint
  FROM ce_interviews WHERE finlwt21 IS NOT NULL),
m AS (SELECT inc_quint, w, im - k AS mo, (im - k) // 12 AS year FROM u, (VALUES (1), (2), (3)) t(k)),
y AS (SELECT year FROM m GROUP BY year HAVING count(DISTINCT mo) = 12),
p AS (SELECT year, inc_quint, sum(w) / 12 AS population FROM m GROUP BY ALL),
s AS (SELECT e.ref_yr AS year, u.inc_quint, e.ucc, sum(u.w * coalesce(e.cost, 0)) AS spending
      FROM ce_expenditures e JOIN u USING (newid) WHERE e.ref_yr IN (SELECT year FROM y) GROUP BY ALL)
SELECT s.year, s.inc_quint, s.ucc, coalesce(p.population, 0) AS population, s.spending,
       s.spending / nullif(p.population, 0) AS mean_spending
FROM s LEFT JOIN p ON s.year = p.year AND s.inc_quint IS NOT DISTINCT FROM p.inc_quint"""

_RANK_QUINTILE = sql.bins("{x}", RANK_QUINTILE_BREAKS, QUINTILE_LABELS)

INCOME_RANK_QUINTILES_SQL = f"""WITH u AS (SELECT DISTINCT newid, fincbtxm, inc_rank FROM ce_interviews),
n AS (SELECT count(fincbtxm) AS n FROM u),
r AS (SELECT u.newid, u.fincbtxm, u.inc_rank,
        CASE WHEN u.fincbtxm IS NOT NULL AND n.n > 1 THEN
          (SELECT count(*) FROM u v WHERE v.fincbtxm < u.fincbtxm)::DOUBLE / (n.n - 1) END AS rank
      FROM u, n)
SELECT newid, fincbtxm, rank, {_RANK_QUINTILE.replace('{x}', 'rank')} AS quint,
       {_RANK_QUINTILE.replace('{x}', 'inc_rank')} AS supplied_quint
FROM r"""
