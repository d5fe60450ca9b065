"""Giving of panel families with amounts filled in where they gave but did not say how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.operators.nearest import nearest_mean
from weightwise.plans.panel import (AMOUNT_MISSING_ABOVE, ANY_GIVING, FOLLOW_UPS, INCOME, KEY, NO,
                                    NON_RELIGIOUS_AMOUNTS, RELIGIOUS_AMOUNT, RELIGIOUS_GIVING, WAVE_MARKERS, YES)
from weightwise.session import stage_table
from weightwise.sources.tables import read_table

#: Each purpose's yes/no item and amount.
PURPOSES = dict(zip([RELIGIOUS_GIVING, *FOLLOW_UPS], [RELIGIOUS_AMOUNT, *NON_RELIGIOUS_AMOUNTS]))


def panel_giving_imputed(panel: DataFrame) -> DataFrame:
    """Stated, filled-in and total giving of each 2017 family that says whether it gives.

    An amount that is missing, zero or a missing code, for a purpose that the family
    gives to, becomes that of the family nearest in income which states one for the
    same purpose.  Of several equally near ones the mean counts; for a family of
    unknown income it is the mean of all.  ``imputed`` is null if nobody states an
    amount for one of the purposes.  Families that don't give have zeros.
    """
    families = panel.where(F.col(WAVE_MARKERS[2017]).isNotNull() & F.col(ANY_GIVING).isin(YES, NO))
    known = {item: (F.col(amount) > 0) & (F.col(amount) < AMOUNT_MISSING_ABOVE) for item, amount in PURPOSES.items()}
    gifts = stage_table(
        families.where(F.col(ANY_GIVING) == YES)
        .select(KEY, F.col(INCOME).alias("income"), F.explode(F.filter(F.array(*[
            F.struct(F.lit(item).alias("purpose"), (F.col(item) == 1).alias("gives"), F.when(known[item], F.col(amount)).alias("amount"))
            for item, amount in PURPOSES.items()]), lambda g: g["gives"])).alias("gift"))
        .select(KEY, "income", "gift.purpose", "gift.amount"), "panel_gifts")
    filled = nearest_mean(gifts.where("amount IS NULL"), gifts, ["purpose"], "income", "amount")
    added = filled.groupBy(KEY).agg(F.count(F.lit(1)).cast("int").alias("n_imputed"),
                                    F.when(F.count("match") == F.count(F.lit(1)), F.sum("match")).alias("imputed"))
    stated = gifts.groupBy(KEY).agg(F.sum("amount").alias("stated"))
    none = F.coalesce("n_imputed", F.lit(0))
    return (families.select(KEY).join(stated, KEY, "left").join(added, KEY, "left")
            .select(KEY, F.coalesce("stated", F.lit(0.0)).alias("stated"), none.alias("n_imputed"),
                    F.when(none == 0, 0.0).otherwise(F.col("imputed")).alias("imputed"))
            .withColumn("total_giving", F.col("stated") + F.col("imputed")))


def run_panel_giving_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_giving_imputed(read_table(spark, data_dir, "psid_families"))
