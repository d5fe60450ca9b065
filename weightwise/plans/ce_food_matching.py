"""Food bought away from home by families with a stay-at-home parent, against the most similar other families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.functions.recode import missingness_flag
from weightwise.operators.estimate import weighted_mean_agg
from weightwise.operators.nearest import nearest_mean
from weightwise.plans.ce_food import TWO_ADULT_TYPES, food_month_totals
from weightwise.plans.ce_units import consumer_units
from weightwise.session import stage_table
from weightwise.sources.tables import read_table


def food_matched_families(interviews: DataFrame, ledger: DataFrame) -> DataFrame:
    """Mean food-away shares of families with a stay-at-home parent and of their nearest matches.

    Each such two-adult family is matched with the other family of its size whose
    income is nearest, or with all that are equally near.  The share is food away
    from home among all food of the year; families without food spending are left
    out.  One row per family size, and one without a size for all.  Means are weighted
    by the family with the stay-at-home parent; unmatched families have no part in them.
    """
    food = (food_month_totals(ledger).groupBy("newid")
            .agg(F.sum("fah").alias("fah"), F.sum(F.col("groc_travel") + F.col("groc_home") + F.col("fah")).alias("food")))
    families = stage_table(
        consumer_units(interviews).where(F.col("fam_type").isin(TWO_ADULT_TYPES) & (F.col("finlwt21") > 0)).join(food, "newid")
        .where(F.col("food") > 0).select("fam_size", "fincbtxm", "finlwt21", (F.col("fah") / F.col("food")).alias("share"),
                                         missingness_flag("inc_hrs1", "inc_hrs2").alias("sahp")), "food_families")
    matched = nearest_mean(families.where("sahp"), families.where("NOT sahp"), ["fam_size"], "fincbtxm", "share")
    found, w = F.col("match").isNotNull(), "finlwt21"
    tagged = matched.select(F.explode(F.array("fam_size", F.lit(None).cast("int"))).alias("size"), w, "share", "match", "gap")
    return tagged.groupBy(F.col("size").alias("fam_size")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~found, 1)).alias("unmatched"),
        weighted_mean_agg("share", w, where=found).alias("share_sahp"), weighted_mean_agg("match", w).alias("share_match"),
        weighted_mean_agg(F.col("share") - F.col("match"), w).alias("difference"), weighted_mean_agg("gap", w).alias("income_gap"))


def run_food_matched_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_matched_families(read_table(spark, data_dir, "ce_interviews"), read_table(spark, data_dir, "ce_expenditures"))
