"""Food spending in the Consumer Expenditure survey, per unit and reference month.

Each consumer unit gets a size group, an income quintile from the supplied
rank, and a poverty-ratio quintile from an exact global percent rank computed
over all units before anything is joined.  Ledger lines of the year are
rolled up per unit and month into groceries while travelling, groceries at
home and food away from home.  Reports give weighted medians and means,
stay-at-home-parent comparisons and Welch tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_left_closed, bin_open_ended
from weightwise.functions.recode import clamp_values, missingness_flag
from weightwise.functions.scalars import poverty_ratio, ratio, row_sum_skip_missing
from weightwise.operators._ranges import null_safe_join
from weightwise.operators.estimate import category_totals, weighted_mean_agg
from weightwise.operators.inference import pearson_correlation, welch_t_test
from weightwise.operators.quantile import weighted_quantiles
from weightwise.operators.rank import percent_rank
from weightwise.operators.regression import clustered_regression
from weightwise.operators.summary import weighted_summary
from weightwise.plans import sql_parts as sql
from weightwise.plans.ce_units import (QUINTILE_LABELS, RANK_QUINTILE_BREAKS, consumer_units)
from weightwise.session import stage_table
from weightwise.sources.tables import read_table

# Ledger category codes of food spending.
GROCERIES_TRAVELLING = [190904]
GROCERIES_HOME = [790240]
FOOD_AWAY = [190901, 190902, 190903, 790410, 790430]
FOOD_YEAR = 2022
FAMILY_SIZE_CAP = 7
# Two-adult family types analysed for earner status.
TWO_ADULT_TYPES = [2, 3]

FOOD_COLUMNS = [
    "newid", "ref_mo", "groc_travel", "groc_home", "fah", "finlwt21", "fincbtxm", "fam_size",
    "fam_size_grp", "fam_type", "inc_hrs1", "inc_hrs2", "inc_quint", "ppl", "ppl_rank", "ppl_quint",
]


def food_units(interviews: DataFrame) -> DataFrame:
    """Units with size group, income quintile, poverty ratio and its global rank and quintile."""
    units = consumer_units(interviews).select(
        "newid", "finlwt21", "fincbtxm", "fam_size", "fam_type", "inc_hrs1", "inc_hrs2", "inc_rank")
    units = units.withColumns({
        "fam_size_grp": clamp_values("fam_size", hi=FAMILY_SIZE_CAP),
        "inc_quint": bin_open_ended(F.col("inc_rank"), [0.2, 0.4, 0.6, 0.8], QUINTILE_LABELS),
        "ppl": poverty_ratio("fincbtxm", "fam_size"),
    })
    # The units feed both the rank and the join back: write them once.
    units = percent_rank(stage_table(units, "food_units"), "ppl", out="ppl_rank")
    return units.withColumn("ppl_quint", bin_left_closed(F.col("ppl_rank"), RANK_QUINTILE_BREAKS,
                                                         QUINTILE_LABELS))


def food_month_totals(ledger: DataFrame, year: int = FOOD_YEAR) -> DataFrame:
    """Food spending per unit and reference month of ``year``.

    Travel and home groceries are missing when any of their lines has a null
    cost; food away skips null costs; missing totals are 0.
    """
    lines = ledger.where((F.col("ref_yr") == F.lit(year)) & F.col("ref_mo").isNotNull())
    return category_totals(
        lines, ["newid", "ref_mo"], "ucc", "cost",
        {"groc_travel": GROCERIES_TRAVELLING, "groc_home": GROCERIES_HOME, "fah": FOOD_AWAY},
        nulls={"groc_travel": "propagate", "groc_home": "propagate", "fah": "skip"}, fill=0.0)


def food_features(interviews: DataFrame, ledger: DataFrame, year: int = FOOD_YEAR) -> DataFrame:
    """One row per (unit, reference month) of ``year`` with food lines and a weighted unit."""
    totals = food_month_totals(ledger, year)
    units = food_units(interviews).where(F.col("finlwt21").isNotNull())
    return units.join(totals, "newid", "inner").select(*FOOD_COLUMNS)


def food_distribution(food: DataFrame) -> DataFrame:
    """Weighted medians and means of food spending and grocery share of income.

    Long form (grouping, grp, measure, statistic, value).  All cells come from
    one exploded table: one quantile job and one mean aggregation.
    """
    food = food.withColumn("pct_groceries", ratio(F.col("groc_home") * 12.0, F.col("fincbtxm")))
    null_s = F.lit(None).cast("string")
    cells = [
        ("all", null_s, "groc_home", True), ("all", null_s, "pct_groceries", False),
        ("fam_size_grp", F.col("fam_size_grp").cast("string"), "groc_home", True),
        ("fam_size_grp", F.col("fam_size_grp").cast("string"), "groc_travel", True),
        ("fam_size_grp", F.col("fam_size_grp").cast("string"), "fah", True),
        ("inc_quint", F.col("inc_quint"), "groc_home", False),
        ("inc_quint", F.col("inc_quint"), "pct_groceries", False),
        ("ppl_quint", F.col("ppl_quint"), "groc_home", False),
        ("ppl_quint", F.col("ppl_quint"), "pct_groceries", False),
        ("ppl_quint", F.col("ppl_quint"), "fah", False),
    ]
    long = food.select("finlwt21", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grouping"), grp.alias("grp"), F.lit(m).alias("measure"),
                 F.col(m).cast("double").alias("x"), F.lit(with_mean).alias("with_mean"))
        for g, grp, m, with_mean in cells])).alias("c")).select("finlwt21", "c.*")
    keys = ["grouping", "grp", "measure"]
    medians = weighted_quantiles(long, "x", "finlwt21", (0.5,), keys, out="value").drop("prob")
    # A group without a usable value keeps its row, with a null median.
    medians = (null_safe_join(long.select(*keys).distinct(), medians, keys, how="left")
               .withColumn("statistic", F.lit("median")))
    means = (long.where(F.col("with_mean")).groupBy(*keys)
             .agg(weighted_mean_agg("x", "finlwt21", "skip").alias("value"))
             .withColumn("statistic", F.lit("mean")))
    cols = ["grouping", "grp", "measure", "statistic", "value"]
    return medians.select(*cols).unionByName(means.select(*cols))


def food_share_by_month(food: DataFrame) -> DataFrame:
    """Seasonality of grocery spending: home groceries and their share of income per month.

    Unit-months of units with positive income only (a share of a zero or
    negative income is not a share).  ``pct_groceries`` is twelve times the
    month's home groceries over annual income.  Per reference month and measure:
    ``n``, unweighted ``mean``, weighted ``wtd_mean`` and weighted median
    ``wtd_median``, from one aggregation and one quantile job for both measures.
    """
    rows = (food.where(F.col("fincbtxm") > 0)
            .withColumn("pct_groceries", F.col("groc_home") * 12.0 / F.col("fincbtxm")))
    out = weighted_summary(rows, ["ref_mo"], {"groc_home": "groc_home",
                                             "pct_groceries": "pct_groceries"}, "finlwt21")
    return out.select("ref_mo", "measure", "n", "mean", "wtd_mean",
                      F.col("q50").alias("wtd_median"))


def _two_adult(food: DataFrame) -> DataFrame:
    return (food.where(F.col("fam_type").isin(TWO_ADULT_TYPES))
            .withColumn("sahp", missingness_flag("inc_hrs1", "inc_hrs2")))


def food_by_earner_status(food: DataFrame) -> DataFrame:
    """Two-adult families: food away from home by stay-at-home-parent status and size."""
    rows = _two_adult(food)
    tagged = rows.select("finlwt21", "fah", "sahp", F.explode(F.array(
        F.struct(F.lit("sahp").alias("grouping"), F.lit(None).cast("int").alias("fam_size_grp")),
        F.struct(F.lit("sahp_size").alias("grouping"), F.col("fam_size_grp").alias("fam_size_grp"))
    )).alias("g")).select("finlwt21", "fah", "sahp", "g.*")
    keys = ["grouping", "sahp", "fam_size_grp"]
    means = tagged.groupBy(*keys).agg(
        weighted_mean_agg("fah", "finlwt21", "skip").alias("wtd_mean_fah"),
        F.count(F.lit(1)).alias("n"))
    medians = weighted_quantiles(tagged.where(F.col("grouping") == "sahp_size"), "fah", "finlwt21",
                                 (0.5,), keys, out="wtd_median_fah").drop("prob")
    out = null_safe_join(means, medians, keys, how="left")
    return out.select("grouping", "sahp", "fam_size_grp", "wtd_mean_fah", "wtd_median_fah", "n")


def food_tests(food: DataFrame) -> DataFrame:
    """Welch tests by stay-at-home-parent status (sample 1 true, sample 2 false).

    Food-away share of all food at each family size 3-7, food-away share of
    income, and income, from one aggregation over tagged rows.
    """
    rows = _two_adult(food)
    all_food = F.col("groc_travel") + F.col("groc_home") + F.col("fah")
    share_food = ratio(F.col("fah"), all_food)
    share_income = ratio(F.col("fah") * 12.0, F.col("fincbtxm"))
    null_i = F.lit(None).cast("int")
    tests = F.array(
        F.struct(F.lit("fah_share_of_food").alias("test"),
                 F.when(F.col("fam_size").between(3, 7), F.col("fam_size")).alias("fam_size"),
                 share_food.alias("x"), F.col("fam_size").between(3, 7).alias("keep")),
        F.struct(F.lit("fah_share_of_income").alias("test"), null_i.alias("fam_size"),
                 share_income.alias("x"), F.lit(True).alias("keep")),
        F.struct(F.lit("income").alias("test"), null_i.alias("fam_size"),
                 F.col("fincbtxm").cast("double").alias("x"), F.lit(True).alias("keep")))
    tagged = (rows.select(F.when(F.col("sahp"), 1).otherwise(2).alias("sample"),
                          F.explode(tests).alias("t"))
              .select("sample", "t.*").where(F.col("keep")))
    return welch_t_test(tagged, "x", F.col("sample"), ["test", "fam_size"])


def income_hours_correlation(food: DataFrame) -> DataFrame:
    """Pearson correlation of income and combined weekly hours, two-adult unit-months."""
    rows = _two_adult(food).withColumn("hours", row_sum_skip_missing("inc_hrs1", "inc_hrs2"))
    return pearson_correlation(rows, "fincbtxm", "hours")


def food_away_regression(food: DataFrame) -> DataFrame:
    """Share of food bought away from home, by stay-at-home parent, family size and log income.

    A weighted linear regression over the unit-months of two-adult families with
    positive income, weight and food spending; a unit's months may be alike, which
    the standard errors allow for.
    """
    all_food = F.col("groc_travel") + F.col("groc_home") + F.col("fah")
    rows = _two_adult(food).where((F.col("fincbtxm") > 0) & (F.col("finlwt21") > 0) & (all_food > 0))
    predictors = {"intercept": F.lit(1.0), "sahp": F.col("sahp").cast("int"), "fam_size": F.col("fam_size"),
                  "log_income": F.log("fincbtxm")}
    return clustered_regression(rows, F.col("fah") / all_food, predictors, "finlwt21", "newid")


# Jobs over a folder of survey tables ------------------------------------------------

def _food(spark: SparkSession, data_dir: str, stage: bool = True) -> DataFrame:
    """The unit-month food table; written once when a report reads it in several branches."""
    f = food_features(read_table(spark, data_dir, "ce_interviews"),
                      read_table(spark, data_dir, "ce_expenditures"))
    return stage_table(f, "food_features") if stage else f


def run_food_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit-month food table and keep it in the shared work folder."""
    return _food(spark, data_dir)


def run_food_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_distribution(_food(spark, data_dir))


def run_food_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_share_by_month(_food(spark, data_dir))


def run_food_by_earner_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_by_earner_status(_food(spark, data_dir))


def run_food_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_tests(_food(spark, data_dir, stage=False))


def run_income_hours_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_hours_correlation(_food(spark, data_dir, stage=False))


def run_food_away_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_away_regression(_food(spark, data_dir, stage=False))


def run_food_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All food reports from one written unit-month table."""
    food = run_food_features(spark, data_dir)
    return {
        "food_features": food,
        "food_distribution": food_distribution(food),
        "food_by_earner_status": food_by_earner_status(food),
        "food_share_by_month": food_share_by_month(food),
        "food_tests": food_tests(food),
        "income_hours_correlation": income_hours_correlation(food),
    }


# Reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _strict_sum(codes: list[int]) -> str:
    f = f"ucc IN ({', '.join(map(str, codes))})"
    return (f"coalesce(CASE WHEN count(*) FILTER (WHERE {f}) = count(cost) FILTER (WHERE {f}) "
            f"THEN sum(cost) FILTER (WHERE {f}) END, 0)::DOUBLE")


_ALL_FOOD = GROCERIES_TRAVELLING + GROCERIES_HOME + FOOD_AWAY

FOOD_FEATURES_SQL = f"""WITH u AS (
  SELECT DISTINCT newid, finlwt21, fincbtxm, fam_size, fam_type, inc_hrs1, inc_hrs2, inc_rank
  FROM ce_interviews),
u2 AS (SELECT *, CASE WHEN fam_size > {FAMILY_SIZE_CAP} THEN {FAMILY_SIZE_CAP} ELSE fam_size END
                   AS fam_size_grp,
         CASE WHEN inc_rank < 0.2e0 THEN 'q1' WHEN inc_rank < 0.4e0 THEN 'q2'
              WHEN inc_rank < 0.6e0 THEN 'q3' WHEN inc_rank < 0.8e0 THEN 'q4'
              WHEN inc_rank IS NOT NULL THEN 'q5' END AS inc_quint,
         fincbtxm::DOUBLE / (13590e0 + 4720e0 * (fam_size - 1)) AS ppl FROM u),
n AS (SELECT count(ppl) AS n FROM u2),
r AS (SELECT u2.*, CASE WHEN u2.ppl IS NOT NULL AND n.n > 1 THEN
        (SELECT count(*) FROM u2 v WHERE v.ppl < u2.ppl)::DOUBLE / (n.n - 1) END AS ppl_rank
      FROM u2, n),
t AS (SELECT newid, ref_mo, {_strict_sum(GROCERIES_TRAVELLING)} AS groc_travel,
             {_strict_sum(GROCERIES_HOME)} AS groc_home,
             coalesce(sum(cost) FILTER (WHERE ucc IN ({', '.join(map(str, FOOD_AWAY))})), 0)::DOUBLE AS fah
      FROM ce_expenditures
      WHERE ref_yr = {FOOD_YEAR} AND ref_mo IS NOT NULL AND ucc IN ({', '.join(map(str, _ALL_FOOD))})
      GROUP BY newid, ref_mo)
SELECT newid, ref_mo, groc_travel, groc_home, fah, finlwt21, fincbtxm, fam_size, fam_size_grp,
       fam_type, inc_hrs1, inc_hrs2, inc_quint, ppl, ppl_rank,
       {sql.bins('ppl_rank', RANK_QUINTILE_BREAKS, QUINTILE_LABELS)} AS ppl_quint
FROM r JOIN t USING (newid) WHERE finlwt21 IS NOT NULL"""

_CELLS = [("all", "NULL", "groc_home", True), ("all", "NULL", "pct_groceries", False),
          ("fam_size_grp", "fam_size_grp::VARCHAR", "groc_home", True),
          ("fam_size_grp", "fam_size_grp::VARCHAR", "groc_travel", True),
          ("fam_size_grp", "fam_size_grp::VARCHAR", "fah", True),
          ("inc_quint", "inc_quint", "groc_home", False), ("inc_quint", "inc_quint", "pct_groceries", False),
          ("ppl_quint", "ppl_quint", "groc_home", False), ("ppl_quint", "ppl_quint", "pct_groceries", False),
          ("ppl_quint", "ppl_quint", "fah", False)]

FOOD_DISTRIBUTION_SQL = f"""WITH f AS (SELECT *, {sql.ratio('groc_home * 12e0', 'fincbtxm')} AS pct_groceries
           FROM ({FOOD_FEATURES_SQL})),
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{g}' AS grouping, {grp}::VARCHAR AS grp, '{m}' AS measure, {m}::DOUBLE AS x, "
    f"finlwt21, {str(mean).upper()} AS with_mean FROM f" for g, grp, m, mean in _CELLS) + f"""),
med AS ({sql.weighted_median('long', ['grouping', 'grp', 'measure'], 'x', 'finlwt21', 'value')})
SELECT c.*, 'median' AS statistic, med.value
FROM (SELECT DISTINCT grouping, grp, measure FROM long) c
LEFT JOIN med ON c.grouping = med.grouping AND c.grp IS NOT DISTINCT FROM med.grp AND c.measure = med.measure
UNION ALL
SELECT grouping, grp, measure, 'mean', sum(finlwt21 * x) FILTER (WHERE x IS NOT NULL)
       / sum(finlwt21) FILTER (WHERE x IS NOT NULL)
FROM long WHERE with_mean GROUP BY grouping, grp, measure"""

_TWO_ADULT_SQL = f"""t AS (SELECT *, (inc_hrs1 IS NULL OR inc_hrs2 IS NULL) AS sahp
      FROM ({FOOD_FEATURES_SQL}) WHERE fam_type IN ({', '.join(map(str, TWO_ADULT_TYPES))}))"""

FOOD_BY_EARNER_STATUS_SQL = f"""WITH {_TWO_ADULT_SQL},
g AS (SELECT 'sahp' AS grouping, sahp, NULL::INTEGER AS fam_size_grp, fah, finlwt21 FROM t
      UNION ALL SELECT 'sahp_size', sahp, fam_size_grp, fah, finlwt21 FROM t),
m AS (SELECT grouping, sahp, fam_size_grp,
             sum(finlwt21 * fah) / sum(finlwt21) AS wtd_mean_fah, count(*) AS n
      FROM g GROUP BY ALL),
g2 AS (SELECT * FROM g WHERE grouping = 'sahp_size'),
med AS ({sql.weighted_median('g2', ['grouping', 'sahp', 'fam_size_grp'], 'fah', 'finlwt21', 'wtd_median_fah')})
SELECT m.grouping, m.sahp, m.fam_size_grp, m.wtd_mean_fah, med.wtd_median_fah, m.n
FROM m LEFT JOIN med ON m.grouping = med.grouping AND m.sahp IS NOT DISTINCT FROM med.sahp
  AND m.fam_size_grp IS NOT DISTINCT FROM med.fam_size_grp"""

INCOME_HOURS_CORRELATION_SQL = f"""WITH {_TWO_ADULT_SQL},
h AS (SELECT fincbtxm::DOUBLE AS x, (coalesce(inc_hrs1, 0) + coalesce(inc_hrs2, 0))::DOUBLE AS y FROM t)
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND count(x) = count(*) AND stddev_samp(x) * stddev_samp(y) <> 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM h"""

FOOD_SHARE_BY_MONTH_SQL = f"""WITH f AS (SELECT * FROM ({FOOD_FEATURES_SQL}) WHERE fincbtxm > 0),
long AS (SELECT ref_mo, 'groc_home' AS measure, groc_home::DOUBLE AS x, finlwt21 FROM f
         UNION ALL
         SELECT ref_mo, 'pct_groceries', groc_home * 12e0 / fincbtxm, finlwt21 FROM f),
s AS (SELECT ref_mo, measure, count(*) AS n, avg(x) AS mean,
             sum(finlwt21 * x) / nullif(sum(finlwt21) FILTER (WHERE x IS NOT NULL), 0) AS wtd_mean
      FROM long GROUP BY ref_mo, measure),
med AS ({sql.weighted_median('long', ['ref_mo', 'measure'], 'x', 'finlwt21', 'wtd_median')})
SELECT s.ref_mo, s.measure, s.n, s.mean, s.wtd_mean, med.wtd_median
FROM s LEFT JOIN med ON s.ref_mo = med.ref_mo AND s.measure = med.measure"""
