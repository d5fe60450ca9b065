"""Charitable giving in the Consumer Expenditure interview survey.

Per consumer unit, three giving categories are totalled from the expenditure
ledger (other, religious and educational giving), zero-filled for units that
report none, and related to the unit's income.  Reports then describe giving
by income quintile, income bucket, state and metropolitan status, and test
whether giving shares differ between groups.

Plan shape: one ledger scan with the category codes pushed into the Parquet
filter, one aggregation by ``newid`` (map-side partial sums), and one join to
the de-duplicated units on the same key.  ``run_giving_reports`` writes the
unit table once and derives every report from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weightwise.functions.bins import bin_bounds
from weightwise.functions.scalars import is_finite, ratio
from weightwise.operators.estimate import (category_totals, mean_agg, weighted_count_agg,
                                           weighted_mean_agg)
from weightwise.operators.frames import in_range
from weightwise.operators.inference import welch_t_test
from weightwise.operators._ranges import null_safe_join
from weightwise.operators.quantile import weighted_quantiles
from weightwise.operators.tabulate import weighted_incidence
from weightwise.plans import sql_parts as sql
from weightwise.plans.ce_units import (DECILE_BREAKS, DECILE_LABELS, QUINTILE_BREAKS, QUINTILE_LABELS,
                                       consumer_units, income_decile, income_quintile, state_code)
from weightwise.session import stage_table, unique_path
from weightwise.sources.tables import read_table

# Ledger category codes of charitable giving.
OTHER_GIVING = 800821
RELIGIOUS_GIVING = 800831
EDUCATIONAL_GIVING = 800841
POLITICAL_GIVING = 800851
GIVING_CATEGORIES = {
    "total_other": [OTHER_GIVING],
    "total_relig": [RELIGIOUS_GIVING],
    "total_educ": [EDUCATIONAL_GIVING],
}
# Annual income buckets, left-closed [a, b).
INCOME_BUCKET_BREAKS = [-50000, 1, 10000, 25000, 50000, 75000, 100000, 200000, 1000000]

UNIT_COLUMNS = ["newid", "finlwt21", "fincbtxm", "inc_rank", "state", "smsastat"]
FEATURE_COLUMNS = [
    "newid", "finlwt21", "fincbtxm", "inc_rank", "state", "smsastat",
    "total_other", "total_relig", "total_educ", "total", "inc_quint", "inc_dec",
    "pct_relig", "pct_other", "pct_educ", "pct_of_income", "pct_relig_of_income",
    "pct_educ_of_income", "pct_other_of_income",
]


def giving_features(interviews: DataFrame, ledger: DataFrame, ref_month: int | None = None,
                    extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per consumer unit with its giving totals, income groups and shares.

    A category total is the sum of its lines' costs; a null cost makes it
    missing, and missing totals are 0.  With ``ref_month`` only lines referring
    to that calendar month count.  Shares of income use quarterly income
    (annual income / 4); ``x/0`` is signed infinity and ``0/0`` null.
    ``extra_columns`` are further interview columns carried to the end of the row.
    """
    units = consumer_units(interviews).select(*UNIT_COLUMNS, *extra_columns)
    month = None if ref_month is None else (F.col("ref_mo") == F.lit(ref_month))
    totals = category_totals(ledger, ["newid"], "ucc", "cost", GIVING_CATEGORIES,
                             nulls="propagate", fill=None, extra_filter=month)
    f = units.join(totals, "newid", "left").fillna(0.0, subset=list(GIVING_CATEGORIES))
    quarterly_income = F.col("fincbtxm") / F.lit(4.0)
    f = f.withColumn("total", F.col("total_educ") + F.col("total_other") + F.col("total_relig"))
    f = f.withColumns({
        "inc_quint": income_quintile(),
        "inc_dec": income_decile(),
        "pct_relig": ratio("total_relig", "total"),
        "pct_other": ratio("total_other", "total"),
        "pct_educ": ratio("total_educ", "total"),
        "pct_of_income": ratio(F.col("total"), quarterly_income),
        "pct_relig_of_income": ratio(F.col("total_relig"), quarterly_income),
        "pct_educ_of_income": ratio(F.col("total_educ"), quarterly_income),
        "pct_other_of_income": ratio(F.col("total_other"), quarterly_income),
    })
    return f.select(*FEATURE_COLUMNS, *extra_columns)


def political_lines(ledger: DataFrame) -> DataFrame:
    """Political giving lines, kept apart from charitable giving."""
    return ledger.where(F.col("ucc") == F.lit(POLITICAL_GIVING))


def giving_by_quintile(features: DataFrame, group: str = "inc_quint") -> DataFrame:
    """Per income quintile and giving measure: mean, weighted mean, weighted median, share.

    ``share`` is the weighted mean share of quarterly income for the total, and
    the unweighted mean share of giving for a category (givers only).  ``group``
    picks another income grouping of the unit table, such as ``inc_dec``.
    """
    measures = F.array(
        F.struct(F.lit("total").alias("measure"), F.col("total").alias("x"),
                 F.col("pct_of_income").alias("s")),
        F.struct(F.lit("relig").alias("measure"), F.col("total_relig").alias("x"),
                 F.col("pct_relig").alias("s")),
        F.struct(F.lit("educ").alias("measure"), F.col("total_educ").alias("x"),
                 F.col("pct_educ").alias("s")),
        F.struct(F.lit("other").alias("measure"), F.col("total_other").alias("x"),
                 F.col("pct_other").alias("s")),
    )
    long = (features.select(F.col(group).alias("_g"), "finlwt21", F.explode(measures).alias("m"))
            .select("_g", "finlwt21", "m.measure", "m.x", "m.s"))
    stats = long.groupBy("_g", "measure").agg(
        F.avg("x").alias("avg"),
        weighted_mean_agg("x", "finlwt21", "weight").alias("wtd_avg"),
        weighted_mean_agg("s", "finlwt21", "propagate").alias("_wshare"),
        mean_agg("s").alias("_share"),
        F.count(F.lit(1)).alias("n"))
    medians = weighted_quantiles(long, "x", "finlwt21", (0.5,), ["_g", "measure"],
                                 out="wtd_median").drop("prob")
    out = null_safe_join(stats, medians, ["_g", "measure"], how="left")
    share = F.when(F.col("measure") == "total", F.col("_wshare")).otherwise(F.col("_share"))
    return out.select(F.col("_g").alias(group), "measure", "avg", "wtd_avg", "wtd_median",
                      share.alias("share"), "n")


def giving_annualised(features: DataFrame) -> DataFrame:
    """Per income quintile: weighted mean quarterly giving x 4, and weighted mean income."""
    def yearly(c):
        return F.lit(4.0) * weighted_mean_agg(c, "finlwt21", "weight")
    return features.groupBy("inc_quint").agg(
        yearly("total").alias("all_giving"),
        yearly("total_relig").alias("relig_giving"),
        yearly("total_educ").alias("educ_giving"),
        yearly("total_other").alias("other_giving"),
        weighted_mean_agg("fincbtxm", "finlwt21", "weight").alias("avg_inc"))


def giving_income_share(features: DataFrame) -> DataFrame:
    """Giving as a percentage of income, in three results stacked in long form.

    ``category_by_quintile``: units with positive income, a quintile and a total
    share below 2, 100 x weighted mean category share per quintile;
    ``high_income``: the weighted mean total share (a fraction) at incomes of
    200,000 or more; ``non_religious``: 100 x weighted mean of educational plus
    other giving shares, for units with both shares in [0, 2).
    """
    def wmean(x, where=None):
        return weighted_mean_agg(x, "finlwt21", "propagate", where=where)

    # One pass: every unit is tagged once for its quintile and once for the
    # overall results, and a single aggregation computes all cells.
    kept = ((F.col("fincbtxm") > 0) & F.col("inc_quint").isNotNull() & (F.col("pct_of_income") < 2))
    tagged = features.select("*", F.explode(F.array(
        F.struct(F.lit("q").alias("_part"), F.col("inc_quint").alias("_q"),
                 F.coalesce(kept, F.lit(False)).alias("_keep")),
        F.struct(F.lit("all").alias("_part"), F.lit(None).cast("string").alias("_q"),
                 F.lit(True).alias("_keep")))).alias("_t"))
    tagged = tagged.select("*", "_t.*").where(F.col("_keep"))
    both_small = (in_range("pct_educ_of_income", 0, 2) & in_range("pct_other_of_income", 0, 2))
    is_q, is_all = F.col("_part") == "q", F.col("_part") == "all"
    cells = tagged.groupBy("_part", "_q").agg(
        (F.lit(100.0) * wmean("pct_relig_of_income", is_q)).alias("relig"),
        (F.lit(100.0) * wmean("pct_educ_of_income", is_q)).alias("educ"),
        (F.lit(100.0) * wmean("pct_other_of_income", is_q)).alias("other"),
        wmean("pct_of_income", is_all & (F.col("fincbtxm") >= 200000)).alias("high"),
        (F.lit(100.0) * wmean(F.col("pct_educ_of_income") + F.col("pct_other_of_income"),
                              is_all & both_small)).alias("nonrel"))
    by_q = cells.where(F.col("_part") == "q").select(
        F.lit("category_by_quintile").alias("result"), F.col("_q").alias("inc_quint"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("value"))
                            for c in ("relig", "educ", "other")])).alias("c"))
    overall = cells.where(F.col("_part") == "all").select(
        F.lit(None).cast("string").alias("inc_quint"), F.explode(F.array(
            F.struct(F.lit("high_income").alias("result"), F.lit("total").alias("category"),
                     F.col("high").alias("value")),
            F.struct(F.lit("non_religious").alias("result"),
                     F.lit("non_religious").alias("category"),
                     F.col("nonrel").alias("value")))).alias("c"))
    cols = ["result", "inc_quint", "category", "value"]
    return (by_q.select("result", "inc_quint", "c.category", "c.value")
            .unionByName(overall.select("c.result", "inc_quint", "c.category", "c.value")).select(*cols))


def giving_tests(features: DataFrame) -> DataFrame:
    """Welch tests of the income share of giving: top quintile vs 2-4, metro vs not.

    Both tests share one aggregation: each unit is tagged with its sample in
    each test.
    """
    top = (F.when(F.col("inc_quint") == "q5", 1)
           .when(F.col("inc_quint").isin("q2", "q3", "q4"), 2))
    metro = F.when(F.col("smsastat") == 1, 1).when(F.col("smsastat") == 2, 2)
    tagged = features.select(
        F.col("pct_of_income").alias("x"),
        F.explode(F.array(
            F.struct(F.lit("top_vs_middle").alias("test"), top.alias("sample")),
            F.struct(F.lit("metro").alias("test"), metro.alias("sample")))).alias("t"))
    return welch_t_test(tagged.select("x", "t.test", "t.sample"), "x", F.col("sample"), ["test"])


def _income_bucket(features: DataFrame) -> DataFrame:
    b = bin_bounds(F.col("fincbtxm"), INCOME_BUCKET_BREAKS)
    return features.withColumns({"bucket_lo": b["lo"], "bucket_hi": b["hi"]})


def _incidence_columns(df: DataFrame) -> DataFrame:
    return (df.withColumnRenamed("weight_yes", "weight_givers")
            .withColumnRenamed("weight_no", "weight_nongivers")
            .withColumnRenamed("pct", "pct_giving"))


def giving_incidence(features: DataFrame) -> DataFrame:
    """Weight of givers and non-givers and percent giving, overall and per income bucket.

    Only units with an income quintile count.  One aggregation yields both the
    bucket rows and the overall row: every unit is counted once in each.
    """
    units = _income_bucket(features.where(F.col("inc_quint").isNotNull()))
    null_d = F.lit(None).cast("double")
    tagged = units.select(
        "finlwt21", (F.col("total") > 0).alias("giver"),
        F.explode(F.array(
            F.struct(F.lit("bucket").alias("grouping"), F.col("bucket_lo").alias("lo"),
                     F.col("bucket_hi").alias("hi")),
            F.struct(F.lit("all").alias("grouping"), null_d.alias("lo"), null_d.alias("hi")))).alias("g"))
    tagged = tagged.select("finlwt21", "giver", "g.grouping",
                           F.col("g.lo").alias("bucket_lo"), F.col("g.hi").alias("bucket_hi"))
    res = weighted_incidence(tagged, ["grouping", "bucket_lo", "bucket_hi"], F.col("giver"), "finlwt21")
    return _incidence_columns(res).select("grouping", "bucket_lo", "bucket_hi", "weight_givers",
                                          "weight_nongivers", "pct_giving")


def giving_incidence_by_state(features: DataFrame) -> DataFrame:
    """Weighted percent of units giving, by state code exactly as delivered."""
    res = weighted_incidence(features, ["state"], F.col("total") > 0, "finlwt21")
    return _incidence_columns(res).select("state", "weight_givers", "weight_nongivers", "pct_giving")


def giving_in_month(interviews: DataFrame, ledger: DataFrame, ref_month: int = 12) -> DataFrame:
    """Percent of all units giving in one reference month, per income bucket."""
    f = _income_bucket(giving_features(interviews, ledger, ref_month))
    res = weighted_incidence(f, ["bucket_lo", "bucket_hi"], F.col("total") > 0, "finlwt21")
    return _incidence_columns(res).select("bucket_lo", "bucket_hi", "weight_givers",
                                          "weight_nongivers", "pct_giving")


def giving_by_month(interviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Seasonality of giving: per reference month, how many of all units give, and how much.

    ``giving_in_month`` for every month at once, from one ledger pass.  A
    unit gives in month ``m`` when its total of the three categories over lines
    referring to ``m`` is positive (a category with a null cost counts as 0, as
    there).  Per month: ``givers``, ``weight_givers``, ``pct_giving`` (percent
    of the weight of all units) and ``wtd_mean_giving`` (weighted mean giving in
    that month over all units, non-givers as 0).  The weight of all units comes
    from the same aggregation, as a row of its own.
    """
    # The key filter matches the one the join infers, so both uses of the units
    # are one subtree whose scan and shuffle are computed once.
    units = consumer_units(interviews.where(F.col("newid").isNotNull())).select("newid", "finlwt21")
    month = category_totals(ledger.where(F.col("ref_mo").isNotNull()), ["newid", "ref_mo"], "ucc",
                            "cost", GIVING_CATEGORIES, nulls="propagate", fill=0.0)
    month = month.select("newid", "ref_mo",
                         (F.col("total_educ") + F.col("total_other") + F.col("total_relig")).alias("total"))
    givers = month.where(F.col("total") > 0).join(units, "newid", "inner")
    everyone = units.select(F.lit(None).cast("int").alias("ref_mo"), "finlwt21",
                            F.lit(0.0).alias("total"))
    rows = givers.select("ref_mo", "finlwt21", "total").unionByName(everyone)
    per = rows.groupBy("ref_mo").agg(
        F.count(F.lit(1)).alias("givers"),
        F.coalesce(F.sum("finlwt21"), F.lit(0.0)).alias("weight_givers"),
        F.sum(F.col("finlwt21") * F.col("total")).alias("_wg"))
    # Thirteen rows (twelve months and all units): the total is a window over results.
    all_weight = F.max(F.when(F.col("ref_mo").isNull(), F.col("weight_givers"))).over(Window.partitionBy())
    return (per.withColumn("_all", all_weight).where(F.col("ref_mo").isNotNull())
            .select("ref_mo", "givers", "weight_givers",
                    F.try_divide(F.col("weight_givers") * 100.0, F.col("_all")).alias("pct_giving"),
                    F.try_divide(F.coalesce(F.col("_wg"), F.lit(0.0)), F.col("_all")).alias("wtd_mean_giving")))


def giving_by_state(features: DataFrame, states: DataFrame) -> DataFrame:
    """For every state: weighted mean giving share and non-religious giving share, in percent.

    Shares are trimmed to [0, 2); both means come from one aggregation.
    """
    share_ok = is_finite(F.col("pct_of_income")) & in_range("pct_of_income", 0, 2)
    nonrel_ok = in_range("pct_educ_of_income", 0, 2) & in_range("pct_other_of_income", 0, 2)
    per_state = (features.withColumn("state", state_code("state"))
                 .groupBy("state").agg(
                     (F.lit(100.0) * weighted_mean_agg("pct_of_income", "finlwt21", "propagate",
                                                       where=share_ok)).alias("avg_pct"),
                     (F.lit(100.0) * weighted_mean_agg(
                         F.col("pct_educ_of_income") + F.col("pct_other_of_income"),
                         "finlwt21", "propagate", where=nonrel_ok)).alias("avg_non_religious_pct")))
    return states.select("state", "s_names").join(per_state, "state", "left")


def giving_by_family_type(features: DataFrame) -> DataFrame:
    """Giving and its share of income per consumer-unit family type.

    ``features`` is the unit table with ``fam_type`` carried along.  Per family
    type (a missing type is a group of its own): ``n`` units, their ``weight``,
    ``pct_giving`` (weighted percent of units giving anything), ``wtd_avg_total``
    (weighted mean quarterly giving over all units), ``wtd_median_givers``
    (weighted median quarterly giving among givers) and ``avg_pct_of_income``
    (100 x weighted mean share of quarterly income, over shares in [0, 2) as in
    the state report).  Units without a weight stay out of the weighted cells.
    The means share one aggregation; the median is one quantile job.
    """
    share_ok = is_finite(F.col("pct_of_income")) & in_range("pct_of_income", 0, 2)
    gives = F.col("total") > 0
    stats = features.groupBy("fam_type").agg(
        F.count(F.lit(1)).alias("n"),
        weighted_count_agg("finlwt21").alias("weight"),
        weighted_mean_agg(F.when(gives, 100.0).otherwise(0.0), "finlwt21").alias("pct_giving"),
        weighted_mean_agg("total", "finlwt21").alias("wtd_avg_total"),
        (F.lit(100.0) * weighted_mean_agg("pct_of_income", "finlwt21", where=share_ok))
        .alias("avg_pct_of_income"))
    medians = weighted_quantiles(features.where(gives), "total", "finlwt21", (0.5,), ["fam_type"],
                                 out="wtd_median_givers").drop("prob")
    out = null_safe_join(stats, medians, ["fam_type"], how="left")
    return out.select("fam_type", "n", "weight", "pct_giving", "wtd_avg_total", "wtd_median_givers",
                      "avg_pct_of_income")


# Jobs over a folder of survey tables ------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ce_interviews"), read_table(spark, data_dir, "ce_expenditures")


def run_giving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit giving table, set political lines aside, and keep the table.

    Political giving lines are written to their own table, and the unit table
    is written to the shared work folder and returned from there, ready for the
    reports.
    """
    interviews, ledger = _inputs(spark, data_dir)
    political_lines(ledger).write.parquet(unique_path(spark, "side", "political_lines"))
    return stage_table(giving_features(interviews, ledger), "giving_features")


def _features(spark: SparkSession, data_dir: str, stage: bool = False) -> DataFrame:
    """The unit table.  Reports that read it in more than one branch get a written
    copy, so the ledger is scanned once; single-pass reports read it directly."""
    interviews, ledger = _inputs(spark, data_dir)
    f = giving_features(interviews, ledger)
    return stage_table(f, "giving_features") if stage else f


def run_giving_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_by_quintile(_features(spark, data_dir, stage=True))


def run_giving_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Giving statistics by income decile instead of quintile."""
    return giving_by_quintile(_features(spark, data_dir, stage=True), group="inc_dec")


def run_giving_annualised(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_annualised(_features(spark, data_dir))


def run_giving_income_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_income_share(_features(spark, data_dir))


def run_giving_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_tests(_features(spark, data_dir))


def run_giving_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_incidence(_features(spark, data_dir))


def run_giving_incidence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_incidence_by_state(_features(spark, data_dir))


def run_giving_by_family_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Giving by family type, from a unit table that carries ``fam_type``.

    The means and the median both read the unit table, so it is written once
    and the ledger is scanned a single time.
    """
    interviews, ledger = _inputs(spark, data_dir)
    units = giving_features(interviews, ledger, extra_columns=("fam_type",))
    return giving_by_family_type(stage_table(units, "giving_features"))


def run_giving_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    interviews, ledger = _inputs(spark, data_dir)
    return giving_in_month(interviews, ledger, 12)


def run_giving_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    interviews, ledger = _inputs(spark, data_dir)
    return giving_by_month(interviews, ledger)


def run_giving_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_by_state(_features(spark, data_dir), read_table(spark, data_dir, "state_names"))


def run_giving_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All giving reports from one written unit table (one ledger pass for all of them)."""
    interviews, ledger = _inputs(spark, data_dir)
    features = run_giving_features(spark, data_dir)
    return {
        "giving_features": features,
        "giving_by_quintile": giving_by_quintile(features),
        "giving_annualised": giving_annualised(features),
        "giving_income_share": giving_income_share(features),
        "giving_tests": giving_tests(features),
        "giving_incidence": giving_incidence(features),
        "giving_incidence_by_state": giving_incidence_by_state(features),
        "giving_in_month": giving_in_month(interviews, ledger, 12),
        "giving_by_state": giving_by_state(features, read_table(spark, data_dir, "state_names")),
    }


# Reference SQL (DuckDB, over the raw tables) ----------------------------------------

def _giving_features_sql(month_filter: str = "", extra: tuple[str, ...] = ()) -> str:
    def total(code):
        f = f"ucc = {code}{month_filter}"
        return (f"CASE WHEN count(*) FILTER (WHERE {f}) = count(cost) FILTER (WHERE {f}) "
                f"THEN sum(cost) FILTER (WHERE {f}) END")
    qi = "(fincbtxm / 4e0)"
    more = "".join(f", {c}" for c in extra)
    return f"""WITH units AS (
  SELECT DISTINCT newid, finlwt21, fincbtxm, inc_rank, state, smsastat{more} FROM ce_interviews),
tot AS (
  SELECT newid, {total(OTHER_GIVING)} AS total_other, {total(RELIGIOUS_GIVING)} AS total_relig,
         {total(EDUCATIONAL_GIVING)} AS total_educ
  FROM ce_expenditures WHERE ucc IN ({OTHER_GIVING}, {RELIGIOUS_GIVING}, {EDUCATIONAL_GIVING})
  GROUP BY newid),
f AS (
  SELECT u.*, coalesce(t.total_other, 0)::DOUBLE AS total_other,
         coalesce(t.total_relig, 0)::DOUBLE AS total_relig,
         coalesce(t.total_educ, 0)::DOUBLE AS total_educ
  FROM units u LEFT JOIN tot t USING (newid)),
g AS (SELECT *, total_educ + total_other + total_relig AS total FROM f)
SELECT newid, finlwt21, fincbtxm, inc_rank, state, smsastat, total_other, total_relig, total_educ,
  total, {sql.bins('inc_rank', QUINTILE_BREAKS, QUINTILE_LABELS)} AS inc_quint,
  {sql.bins('inc_rank', DECILE_BREAKS, DECILE_LABELS)} AS inc_dec,
  {sql.ratio('total_relig', 'total')} AS pct_relig, {sql.ratio('total_other', 'total')} AS pct_other,
  {sql.ratio('total_educ', 'total')} AS pct_educ, {sql.ratio('total', qi)} AS pct_of_income,
  {sql.ratio('total_relig', qi)} AS pct_relig_of_income,
  {sql.ratio('total_educ', qi)} AS pct_educ_of_income,
  {sql.ratio('total_other', qi)} AS pct_other_of_income{more}
FROM g"""


GIVING_FEATURES_SQL = _giving_features_sql()

def _giving_by_group_sql(group: str) -> str:
    return f"""WITH f AS ({GIVING_FEATURES_SQL}),
long AS (
  SELECT {group} AS g, finlwt21, 'total' AS measure, total AS x, pct_of_income AS s FROM f
  UNION ALL SELECT {group}, finlwt21, 'relig', total_relig, pct_relig FROM f
  UNION ALL SELECT {group}, finlwt21, 'educ', total_educ, pct_educ FROM f
  UNION ALL SELECT {group}, finlwt21, 'other', total_other, pct_other FROM f),
stats AS (
  SELECT g, measure, avg(x) AS avg,
    CASE WHEN count(*) = count(finlwt21)
         THEN sum(finlwt21 * x) / sum(finlwt21) END AS wtd_avg,
    CASE WHEN count(*) = count(finlwt21) AND count(*) = count(s)
         THEN sum(finlwt21 * s) / sum(finlwt21) END AS wshare,
    avg(s) AS ushare, count(*) AS n
  FROM long GROUP BY g, measure),
med AS ({sql.weighted_median('long', ['g', 'measure'], 'x', 'finlwt21', 'wtd_median')})
SELECT s.g AS {group}, s.measure, s.avg, s.wtd_avg, m.wtd_median,
  CASE WHEN s.measure = 'total' THEN s.wshare ELSE s.ushare END AS share, s.n
FROM stats s LEFT JOIN med m ON s.g IS NOT DISTINCT FROM m.g AND s.measure = m.measure"""


GIVING_BY_QUINTILE_SQL = _giving_by_group_sql("inc_quint")
GIVING_BY_DECILE_SQL = _giving_by_group_sql("inc_dec")

GIVING_ANNUALISED_SQL = f"""WITH f AS ({GIVING_FEATURES_SQL})
SELECT inc_quint,
  CASE WHEN count(*) = count(finlwt21) THEN 4e0 * (sum(finlwt21 * total) / sum(finlwt21)) END AS all_giving,
  CASE WHEN count(*) = count(finlwt21) THEN 4e0 * (sum(finlwt21 * total_relig) / sum(finlwt21)) END AS relig_giving,
  CASE WHEN count(*) = count(finlwt21) THEN 4e0 * (sum(finlwt21 * total_educ) / sum(finlwt21)) END AS educ_giving,
  CASE WHEN count(*) = count(finlwt21) THEN 4e0 * (sum(finlwt21 * total_other) / sum(finlwt21)) END AS other_giving,
  CASE WHEN count(*) = count(finlwt21) THEN sum(finlwt21 * fincbtxm) / sum(finlwt21) END AS avg_inc
FROM f GROUP BY inc_quint"""

GIVING_INCIDENCE_BY_STATE_SQL = f"""WITH f AS ({GIVING_FEATURES_SQL}),
a AS (SELECT state, coalesce(sum(finlwt21) FILTER (WHERE total > 0), 0)::DOUBLE AS weight_givers,
             coalesce(sum(finlwt21) FILTER (WHERE NOT total > 0), 0)::DOUBLE AS weight_nongivers
      FROM f GROUP BY state)
SELECT state, weight_givers, weight_nongivers,
  CASE WHEN weight_givers + weight_nongivers <> 0
       THEN 100e0 * weight_givers / (weight_givers + weight_nongivers) END AS pct_giving
FROM a"""

_BUCKET_LO = ("CASE " + " ".join(
    f"WHEN fincbtxm >= {lo} AND fincbtxm < {hi} THEN {float(lo)!r}"
    for lo, hi in zip(INCOME_BUCKET_BREAKS[:-1], INCOME_BUCKET_BREAKS[1:])) + " END")
_BUCKET_HI = ("CASE " + " ".join(
    f"WHEN fincbtxm >= {lo} AND fincbtxm < {hi} THEN {float(hi)!r}"
    for lo, hi in zip(INCOME_BUCKET_BREAKS[:-1], INCOME_BUCKET_BREAKS[1:])) + " END")

GIVING_IN_MONTH_SQL = f"""WITH f AS ({_giving_features_sql(" AND ref_mo = 12")}),
a AS (SELECT ({_BUCKET_LO})::DOUBLE AS bucket_lo, ({_BUCKET_HI})::DOUBLE AS bucket_hi,
        coalesce(sum(finlwt21) FILTER (WHERE total > 0), 0)::DOUBLE AS weight_givers,
        coalesce(sum(finlwt21) FILTER (WHERE NOT total > 0), 0)::DOUBLE AS weight_nongivers
      FROM f GROUP BY ALL)
SELECT *, CASE WHEN weight_givers + weight_nongivers <> 0
       THEN 100e0 * weight_givers / (weight_givers + weight_nongivers) END AS pct_giving
FROM a"""

GIVING_INCIDENCE_SQL = f"""WITH f AS ({GIVING_FEATURES_SQL}),
t AS (SELECT 'bucket' AS grouping, ({_BUCKET_LO})::DOUBLE AS bucket_lo,
             ({_BUCKET_HI})::DOUBLE AS bucket_hi, finlwt21, total FROM f WHERE inc_quint IS NOT NULL
      UNION ALL
      SELECT 'all', NULL, NULL, finlwt21, total FROM f WHERE inc_quint IS NOT NULL),
a AS (SELECT grouping, bucket_lo, bucket_hi,
        coalesce(sum(finlwt21) FILTER (WHERE total > 0), 0)::DOUBLE AS weight_givers,
        coalesce(sum(finlwt21) FILTER (WHERE NOT total > 0), 0)::DOUBLE AS weight_nongivers
      FROM t GROUP BY ALL)
SELECT *, CASE WHEN weight_givers + weight_nongivers <> 0
       THEN 100e0 * weight_givers / (weight_givers + weight_nongivers) END AS pct_giving
FROM a"""

GIVING_BY_STATE_SQL = f"""WITH f AS ({GIVING_FEATURES_SQL}),
u AS (SELECT try_cast(trim(state) AS INTEGER) AS st, finlwt21, pct_of_income,
             pct_educ_of_income + pct_other_of_income AS nonrel,
             (pct_of_income IS NOT NULL AND isfinite(pct_of_income) AND pct_of_income >= 0
              AND pct_of_income < 2) AS ok1,
             (pct_educ_of_income >= 0 AND pct_educ_of_income < 2 AND pct_other_of_income >= 0
              AND pct_other_of_income < 2) AS ok2
      FROM f),
a AS (SELECT st,
  CASE WHEN count(*) FILTER (WHERE ok1) = count(finlwt21) FILTER (WHERE ok1)
       THEN 100e0 * (sum(finlwt21 * pct_of_income) FILTER (WHERE ok1)
                     / sum(finlwt21) FILTER (WHERE ok1)) END AS avg_pct,
  CASE WHEN count(*) FILTER (WHERE ok2) = count(finlwt21) FILTER (WHERE ok2)
       THEN 100e0 * (sum(finlwt21 * nonrel) FILTER (WHERE ok2)
                     / sum(finlwt21) FILTER (WHERE ok2)) END AS avg_non_religious_pct
  FROM u GROUP BY st)
SELECT s.state, s.s_names, a.avg_pct, a.avg_non_religious_pct
FROM state_names s LEFT JOIN a ON s.state = a.st"""

GIVING_BY_FAMILY_TYPE_SQL = f"""WITH f AS ({_giving_features_sql(extra=("fam_type",))}),
u AS (SELECT fam_type, finlwt21, total, pct_of_income,
             (pct_of_income IS NOT NULL AND isfinite(pct_of_income) AND pct_of_income >= 0
              AND pct_of_income < 2) AS ok
      FROM f),
a AS (SELECT fam_type, count(*) AS n, coalesce(sum(finlwt21), 0)::DOUBLE AS weight,
  sum(finlwt21 * CASE WHEN total > 0 THEN 100e0 ELSE 0e0 END) / nullif(sum(finlwt21), 0) AS pct_giving,
  sum(finlwt21 * total) / nullif(sum(finlwt21), 0) AS wtd_avg_total,
  100e0 * (sum(finlwt21 * pct_of_income) FILTER (WHERE ok)
           / nullif(sum(finlwt21) FILTER (WHERE ok AND finlwt21 IS NOT NULL), 0)) AS avg_pct_of_income
  FROM u GROUP BY fam_type),
givers AS (SELECT * FROM u WHERE total > 0),
med AS ({sql.weighted_median('givers', ['fam_type'], 'total', 'finlwt21', 'wtd_median_givers')})
SELECT a.fam_type, a.n, a.weight, a.pct_giving, a.wtd_avg_total, med.wtd_median_givers,
       a.avg_pct_of_income
FROM a LEFT JOIN med ON a.fam_type IS NOT DISTINCT FROM med.fam_type"""

def _wmean_propagate_sql(x: str) -> str:
    return (f"CASE WHEN count(*) = count(finlwt21) AND count(*) = count({x}) "
            f"THEN sum(finlwt21 * {x}) / nullif(sum(finlwt21), 0) END")


GIVING_INCOME_SHARE_SQL = f"""WITH f AS ({GIVING_FEATURES_SQL}),
q AS (SELECT * FROM f WHERE fincbtxm > 0 AND inc_quint IS NOT NULL AND pct_of_income < 2),
c AS (SELECT inc_quint, finlwt21, 'relig' AS category, pct_relig_of_income AS x FROM q
      UNION ALL SELECT inc_quint, finlwt21, 'educ', pct_educ_of_income FROM q
      UNION ALL SELECT inc_quint, finlwt21, 'other', pct_other_of_income FROM q)
SELECT 'category_by_quintile' AS result, inc_quint, category, 100e0 * ({_wmean_propagate_sql('x')}) AS value
FROM c GROUP BY inc_quint, category
UNION ALL
SELECT 'high_income', NULL, 'total', {_wmean_propagate_sql('pct_of_income')}
FROM f WHERE fincbtxm >= 200000
UNION ALL
SELECT 'non_religious', NULL, 'non_religious',
       100e0 * ({_wmean_propagate_sql('(pct_educ_of_income + pct_other_of_income)')})
FROM f WHERE pct_educ_of_income >= 0 AND pct_educ_of_income < 2
  AND pct_other_of_income >= 0 AND pct_other_of_income < 2"""

GIVING_BY_MONTH_SQL = f"""WITH units AS (SELECT DISTINCT newid, finlwt21 FROM ce_interviews),
m AS (
  SELECT newid, ref_mo,
    """ + " + ".join(
    f"coalesce(CASE WHEN count(*) FILTER (WHERE ucc = {c}) = count(cost) FILTER (WHERE ucc = {c}) "
    f"THEN sum(cost) FILTER (WHERE ucc = {c}) END, 0)::DOUBLE"
    for c in (EDUCATIONAL_GIVING, OTHER_GIVING, RELIGIOUS_GIVING)) + f""" AS total
  FROM ce_expenditures
  WHERE ref_mo IS NOT NULL AND ucc IN ({OTHER_GIVING}, {RELIGIOUS_GIVING}, {EDUCATIONAL_GIVING})
  GROUP BY newid, ref_mo),
g AS (SELECT m.ref_mo, u.finlwt21, m.total FROM m JOIN units u USING (newid) WHERE m.total > 0),
w AS (SELECT sum(finlwt21) AS tw FROM units)
SELECT g.ref_mo, count(*) AS givers, coalesce(sum(g.finlwt21), 0)::DOUBLE AS weight_givers,
       coalesce(sum(g.finlwt21), 0) * 100e0 / nullif(any_value(w.tw), 0) AS pct_giving,
       coalesce(sum(g.finlwt21 * g.total), 0) / nullif(any_value(w.tw), 0) AS wtd_mean_giving
FROM g, w GROUP BY g.ref_mo"""
