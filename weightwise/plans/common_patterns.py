"""What goes together: activities around a grocery trip, and spending categories of a consumer unit."""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.operators.patterns import frequent_sequences
from weightwise.plans.ce_units import consumer_units
from weightwise.session import stage_table
from weightwise.sources.tables import read_table

GROCERY_SHOPPING = 70101
#: Parts of all weight that must share a sequence of activities, or a set of categories.
LEAST_SEQUENCE, LEAST_BASKET = 0.1, 0.05
#: Categories go together if they are reported together more often than chance by this factor.
LEAST_LIFT = 1.001


def shopping_sequences(records: DataFrame, activity: int = GROCERY_SHOPPING, least: float = LEAST_SEQUENCE) -> DataFrame:
    """Orders of activities around grocery shopping that many shoppers' days have in common.

    A day holds a sequence if its activities occur in that order, with or without
    others between.  ``support`` is the weighted share of days with shopping that hold
    it.  Re-delivered activity rows count once; rows without a line number or an
    activity are skipped.
    """
    persons = records.where((F.col("rectype") == 2) & (F.col("wt06") > 0)).groupBy("caseid").agg(F.max("wt06").alias("w"))
    days = (records.where((F.col("rectype") == 3) & F.col("actline").isNotNull() & F.col("activity").isNotNull())
            .groupBy("caseid").agg(F.array_sort(F.collect_set(F.struct("actline", "activity"))).alias("lines"))
            .select("caseid", F.transform("lines", lambda line: line["activity"]).alias("items"))
            .where(F.array_contains("items", activity)))
    days = stage_table(days.join(persons, "caseid").select("items", "w"), "shopping_days")
    total = days.agg(F.sum("w")).first()[0]
    found = frequent_sequences(days, "items", "w", least * total, within=activity) if total else {}
    return days.sparkSession.createDataFrame(
        [(">".join(map(str, s)), len(s), f.rows, f.weight / total) for s, f in sorted(found.items()) if len(s) > 1],
        "sequence string, length int, diaries bigint, support double")


def spending_baskets(interviews: DataFrame, ledger: DataFrame, least: float = LEAST_BASKET) -> DataFrame:
    """Sets of spending categories that units report together more often than chance predicts.

    A unit reports a category if it has a line of positive cost in it.  ``support`` is
    the weighted share of all units that report the whole set, and ``lift`` how many
    times that is what it would be if units reported each category independently.
    """
    units = stage_table(consumer_units(interviews.where(F.col("finlwt21") > 0)).select("newid", F.col("finlwt21").alias("w")), "basket_units")
    total = units.agg(F.sum("w")).first()[0]
    reported = ledger.where(F.col("cost") > 0).groupBy("newid").agg(F.array_sort(F.collect_set("ucc")).alias("items"))
    baskets = stage_table(reported.join(units, "newid").select("items", "w"), "baskets")
    found = frequent_sequences(baskets, "items", "w", least * total) if total else {}
    rows = []
    for s, f in sorted(found.items()):
        lift = f.weight / total / prod(found[item,].weight / total for item in s)
        if len(s) > 1 and lift > LEAST_LIFT:
            rows.append(("+".join(map(str, s)), len(s), f.rows, f.weight / total, lift))
    return units.sparkSession.createDataFrame(rows, "categories string, size int, units bigint, support double, lift double")


def run_shopping_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return shopping_sequences(read_table(spark, data_dir, "time_use_records"))


def run_spending_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending_baskets(read_table(spark, data_dir, "ce_interviews"), read_table(spark, data_dir, "ce_expenditures"))
