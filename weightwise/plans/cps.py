"""Childcare cost burden in the income-supplement extract.

Every record of the analysis year is ranked by its size-adjusted poverty
ratio (an exact global percent rank, computed before any other filter).
Reports give the weighted median childcare share of income per percentile and
a crosstab of burden bands within poverty-ratio quintiles, both written as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_right_closed
from weightwise.functions.scalars import poverty_ratio, ratio, round_half_even
from weightwise.operators._ranges import null_safe_join
from weightwise.operators.estimate import weighted_mean_agg
from weightwise.operators.frames import ordered_report
from weightwise.operators.inequality import weighted_spread
from weightwise.operators.link import join_lookup
from weightwise.operators.quantile import weighted_quantiles
from weightwise.operators.rank import percent_rank, percentile_curve
from weightwise.operators.tabulate import pivot_crosstab, row_percentages
from weightwise.plans import sql_parts as sql
from weightwise.sources.lookups import INFLATION_TO_2022, inflation_factors
from weightwise.session import stage_table
from weightwise.sources.text import write_report_csv
from weightwise.sources.tables import read_table

ANALYSIS_YEAR = 2022
QUINTILE_BREAKS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
QUINTILE_NAMES = ["First quintile", "Second quintile", "Third quintile", "Fourth quintile",
                  "Fifth quintile"]
# Childcare cost as a share of family income, right-closed (a, b].
BURDEN_BREAKS = [-1.0, 0.0, 0.05, 0.1, 0.15, 0.2, 9999999999.0]
BURDEN_COLUMNS = ["none", "lt_5", "p5_10", "p10_15", "p15_20", "gt_20"]


def ranked_year(cps: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    """Records of ``year`` with poverty ratio ``ppl`` and its global percent rank ``ppl_rank``."""
    rows = cps.where(F.col("year") == F.lit(year)).withColumn(
        "ppl", poverty_ratio("ftotval", "famsize"))
    return percent_rank(rows, "ppl", out="ppl_rank")


def poverty_ratio_rank(cps: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    return ranked_year(cps, year).select("cpsidp", "ppl", "ppl_rank")


def childcare_burden_curve(cps: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    """Per percentile group of the poverty ratio: 100 x weighted median childcare share."""
    rows = (ranked_year(cps, year)
            .where((F.col("spmchxpns") > 0) & (F.col("nchlt5") > 0) & (F.col("ppl") > 0))
            .withColumn("share", ratio("spmchxpns", "ftotval"))
            .withColumn("ptile_grp", round_half_even(F.col("ppl_rank"), 2)))
    rows = stage_table(rows.select("ppl_rank", "ptile_grp", "share", "asecwth"), "burden_curve")
    med = percentile_curve(rows, "ppl_rank", "share", "asecwth", digits=2, out="_m", stage=False)
    counts = rows.groupBy("ptile_grp").agg(F.count(F.lit(1)).alias("n"))
    out = null_safe_join(counts, med, ["ptile_grp"], how="left")
    return out.select("ptile_grp", (F.lit(100.0) * round_half_even(F.col("_m"), 3)).alias("median_pct"),
                      "n")


def childcare_burden_crosstab(cps: DataFrame, year: int = ANALYSIS_YEAR) -> DataFrame:
    """Row percentages of six burden bands within poverty-ratio quintiles (weight ``spmwt``)."""
    rows = (ranked_year(cps, year)
            .where((F.col("nchlt5") > 0) & (F.col("ftotval") > 0))
            .withColumn("share", F.coalesce(ratio("spmchxpns", "ftotval"), F.lit(0.0)))
            .withColumn("income_quint", bin_right_closed(F.col("ppl_rank"), QUINTILE_BREAKS,
                                                         QUINTILE_NAMES))
            .withColumn("band", bin_right_closed(F.col("share"), BURDEN_BREAKS, BURDEN_COLUMNS)))
    cells = pivot_crosstab(rows, ["income_quint"], "band", {c: c for c in BURDEN_COLUMNS},
                           weight="spmwt", fill=0.0)
    pct = row_percentages(cells, BURDEN_COLUMNS, digits=3)
    return ordered_report(pct, [quintile_order()])


def quintile_order() -> F.Column:
    """Quintiles in level order (missing last when sorted ascending, nulls last)."""
    pos = F.array_position(F.array(*[F.lit(q) for q in QUINTILE_NAMES]), F.col("income_quint"))
    return F.when(pos > 0, pos)


def real_income(cps: DataFrame) -> DataFrame:
    """Family income in 2022 dollars by the fixed yearly adjustment factors."""
    factors = inflation_factors(cps.sparkSession)
    joined = join_lookup(cps.select("cpsidp", "year", "ftotval"), factors, ["year"], "left",
                         rows_bound=len(INFLATION_TO_2022))
    return joined.select("cpsidp", "year", "ftotval", "factor",
                         (F.col("ftotval") * F.col("factor")).alias("real_income"))


def childcare_burden_by_year(cps: DataFrame) -> DataFrame:
    """Trend of the childcare burden over all survey years.

    Records of paying families with a child under 5 and positive income, on the
    person grain and household weight ``asecwth`` of the burden curve.  Per
    year: ``n`` records, ``median_pct`` (100 x weighted median cost share of
    income), ``pct_above_20`` (weighted percent with a share above 0.2) and
    ``real_cost_mean`` (weighted mean cost in 2022 dollars; null for years
    without an adjustment factor).  The selected records are written once and
    feed both the means and the median.
    """
    rows = (cps.where((F.col("spmchxpns") > 0) & (F.col("nchlt5") > 0) & (F.col("ftotval") > 0))
            .select("year", "spmchxpns", "ftotval", "asecwth"))
    rows = join_lookup(rows, inflation_factors(cps.sparkSession), ["year"], "left",
                       rows_bound=len(INFLATION_TO_2022))
    rows = stage_table(rows.select(
        "year", "asecwth", (F.col("spmchxpns") / F.col("ftotval")).alias("share"),
        (F.col("spmchxpns") * F.col("factor")).alias("real_cost")), "burden_rows")
    above = F.when(F.col("share") > 0.2, 1.0).otherwise(0.0)
    stats = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * weighted_mean_agg(above, "asecwth")).alias("pct_above_20"),
        weighted_mean_agg("real_cost", "asecwth").alias("real_cost_mean"))
    med = weighted_quantiles(rows, "share", "asecwth", (0.5,), ["year"], out="_m").drop("prob")
    out = stats.join(med, "year", "left")
    return out.select("year", "n", (F.lit(100.0) * F.col("_m")).alias("median_pct"), "pct_above_20",
                      "real_cost_mean")


def income_inequality(cps: DataFrame) -> DataFrame:
    """Spread of family income by year, in 2022 dollars.

    One record per family (its first person) with a positive weight; negative
    incomes count.  Per year: families, mean, 10th, 50th and 90th percentile, Gini
    coefficient, and the percent of all income held by the poorest and the richest
    fifth.  Years without an adjustment factor are left out.
    """
    families = cps.where((F.col("pernum") == 1) & (F.col("asecwth") > 0)).select("year", "ftotval", "asecwth")
    families = join_lookup(families, inflation_factors(cps.sparkSession), ["year"], "inner",
                           rows_bound=len(INFLATION_TO_2022))
    families = families.withColumn("income", F.col("ftotval") * F.col("factor"))
    return (weighted_spread(families, "income", "asecwth", ["year"], percentiles=(10, 50, 90), tail=20)
            .withColumnsRenamed({"mean": "mean_income", "bottom": "bottom_fifth", "top": "top_fifth"}))


# Jobs over a folder of survey tables ------------------------------------------------

def run_poverty_ratio_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return poverty_ratio_rank(read_table(spark, data_dir, "cps_asec"))


def run_childcare_burden_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The burden curve, also written as a CSV report."""
    return write_report_csv(childcare_burden_curve(read_table(spark, data_dir, "cps_asec")),
                            "childcare_burden_curve", order=["ptile_grp"])


def run_childcare_burden_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The burden crosstab, also written as a CSV report in quintile order."""
    return write_report_csv(childcare_burden_crosstab(read_table(spark, data_dir, "cps_asec")),
                            "childcare_burden_crosstab", order=[quintile_order()])


def run_childcare_burden_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return childcare_burden_by_year(read_table(spark, data_dir, "cps_asec"))


def run_cps_real_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return real_income(read_table(spark, data_dir, "cps_asec"))


def run_income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_inequality(read_table(spark, data_dir, "cps_asec"))


# Reference SQL (DuckDB, over the raw tables) ----------------------------------------

_RANKED_YEAR_SQL = f"""y AS (
  SELECT *, ftotval::DOUBLE / (13590e0 + 4720e0 * (famsize - 1)) AS ppl
  FROM cps_asec WHERE year = {ANALYSIS_YEAR}),
n AS (SELECT count(ppl) AS n FROM y),
ranked AS (
  SELECT y.*, CASE WHEN y.ppl IS NOT NULL AND n.n > 1 THEN
    (SELECT count(*) FROM y z WHERE z.ppl < y.ppl)::DOUBLE / (n.n - 1) END AS ppl_rank
  FROM y, n)"""

POVERTY_RATIO_RANK_SQL = f"""WITH {_RANKED_YEAR_SQL}
SELECT cpsidp, ppl, ppl_rank FROM ranked"""

CPS_REAL_INCOME_SQL = "WITH f(year, factor) AS (VALUES " + ", ".join(
    f"({y}, {v!r}e0)" for y, v in INFLATION_TO_2022.items()) + """)
SELECT c.cpsidp, c.year, c.ftotval, f.factor, c.ftotval * f.factor AS real_income
FROM cps_asec c LEFT JOIN f USING (year)"""

INCOME_INEQUALITY_SQL = "WITH f(year, factor) AS (VALUES " + ", ".join(
    f"({y}, {v!r}e0)" for y, v in INFLATION_TO_2022.items()) + """),
x AS (SELECT c.year, c.ftotval * f.factor AS x, sum(c.asecwth) AS w, count(*) AS n
      FROM cps_asec c JOIN f USING (year) WHERE c.pernum = 1 AND c.asecwth > 0 AND c.ftotval IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY year ORDER BY x) AS cw, sum(w * x) OVER (PARTITION BY year ORDER BY x) AS cs,
             sum(w) OVER (PARTITION BY year) AS tw FROM x),
s AS (SELECT year, sum(n)::BIGINT AS n, sum(w * x) AS total, any_value(tw) AS tw,
        min(x) FILTER (WHERE cw >= 0.1e0 * tw) AS p10, min(x) FILTER (WHERE cw >= 0.5e0 * tw) AS p50,
        min(x) FILTER (WHERE cw >= 0.9e0 * tw) AS p90, sum(w * (x * cw - cs)) AS apart,
        sum(x * greatest(0, least(w, 0.2e0 * tw - (cw - w)))) AS bottom,
        sum(x * greatest(0, least(w, cw - 0.8e0 * tw))) AS top
      FROM c GROUP BY year)
SELECT year, n, total / tw AS mean_income, p10, p50, p90,
  CASE WHEN total > 0 THEN apart / (total * tw) END AS gini,
  CASE WHEN total > 0 THEN 100e0 * bottom / total END AS bottom_fifth,
  CASE WHEN total > 0 THEN 100e0 * top / total END AS top_fifth
FROM s"""

CHILDCARE_BURDEN_BY_YEAR_SQL = "WITH f(year, factor) AS (VALUES " + ", ".join(
    f"({y}, {v!r}e0)" for y, v in INFLATION_TO_2022.items()) + f"""),
rows AS (SELECT c.year, c.asecwth, c.spmchxpns / c.ftotval AS share, c.spmchxpns * f.factor AS real_cost
         FROM cps_asec c LEFT JOIN f USING (year)
         WHERE c.spmchxpns > 0 AND c.nchlt5 > 0 AND c.ftotval > 0),
s AS (SELECT year, count(*) AS n,
        100e0 * (sum(asecwth * CASE WHEN share > 0.2 THEN 1e0 ELSE 0e0 END) / nullif(sum(asecwth), 0))
          AS pct_above_20,
        sum(asecwth * real_cost) / nullif(sum(asecwth) FILTER (WHERE real_cost IS NOT NULL), 0)
          AS real_cost_mean
      FROM rows GROUP BY year),
med AS ({sql.weighted_median('rows', ['year'], 'share', 'asecwth', 'm')})
SELECT s.year, s.n, 100e0 * med.m AS median_pct, s.pct_above_20, s.real_cost_mean
FROM s LEFT JOIN med ON s.year = med.year"""

CHILDCARE_BURDEN_CURVE_SQL = f"""WITH {_RANKED_YEAR_SQL},
rows AS (SELECT round_even(ppl_rank * 100e0, 0) / 100e0 AS ptile_grp,
                spmchxpns / ftotval AS share, asecwth
         FROM ranked WHERE spmchxpns > 0 AND nchlt5 > 0 AND ppl > 0),
med AS ({sql.weighted_median('rows', ['ptile_grp'], 'share', 'asecwth', 'm')}),
cnt AS (SELECT ptile_grp, count(*) AS n FROM rows GROUP BY ptile_grp)
SELECT cnt.ptile_grp, 100e0 * (round_even(med.m * 1000e0, 0) / 1000e0) AS median_pct, cnt.n
FROM cnt LEFT JOIN med ON cnt.ptile_grp IS NOT DISTINCT FROM med.ptile_grp"""

CHILDCARE_BURDEN_CROSSTAB_SQL = f"""WITH {_RANKED_YEAR_SQL},
rows AS (
  SELECT {sql.bins('ppl_rank', QUINTILE_BREAKS, QUINTILE_NAMES, 'right')} AS income_quint,
         {sql.bins('coalesce(' + sql.ratio('spmchxpns', 'ftotval') + ', 0e0)', BURDEN_BREAKS,
                   BURDEN_COLUMNS, 'right')} AS band, spmwt
  FROM ranked WHERE nchlt5 > 0 AND ftotval > 0),
cells AS (SELECT income_quint, """ + ", ".join(
    f"coalesce(sum(spmwt) FILTER (WHERE band = '{b}'), 0e0) AS {b}" for b in BURDEN_COLUMNS) + """
  FROM rows GROUP BY income_quint)
SELECT income_quint, """ + ", ".join(
    f"(round_even(({b} / (" + " + ".join(BURDEN_COLUMNS) + ")) * 1000e0, 0) / 1000e0) * 100e0 AS "
    f"{b}" for b in BURDEN_COLUMNS) + " FROM cells"
