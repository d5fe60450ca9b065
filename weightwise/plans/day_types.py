"""Typical kinds of day, by how diary days divide among the major kinds of activity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.operators.cluster import Clusters, weighted_clusters, with_cluster
from weightwise.session import stage_table, unique_path
from weightwise.sources.tables import read_table

DAY_TYPES = 6
#: An activity's major group is its code without the last four digits.
MAJOR_GROUP = 10_000


def day_profiles(records: DataFrame) -> tuple[DataFrame, list[int]]:
    """Per diary the percentage of its minutes in each major group of activities, and these groups.

    Re-delivered activity rows count once; rows without an activity or a duration,
    and diaries without minutes or a positive weight, are left out.
    """
    persons = records.where((F.col("rectype") == 2) & (F.col("wt06") > 0)).groupBy("caseid").agg(F.max("wt06").alias("w"))
    lines = (records.where((F.col("rectype") == 3) & F.col("activity").isNotNull() & F.col("duration").isNotNull())
             .dropDuplicates(["caseid", "actline"])
             .select("caseid", F.floor(F.col("activity") / MAJOR_GROUP).cast("int").alias("major"), "duration"))
    minutes = stage_table(lines.groupBy("caseid", "major").agg(F.sum("duration").alias("minutes")), "day_minutes")
    groups = sorted(r[0] for r in minutes.select("major").distinct().collect())
    share = [F.coalesce(F.sum(F.when(F.col("major") == g, F.col("minutes"))), F.lit(0)) * 100.0 / F.sum("minutes") for g in groups]
    days = (minutes.groupBy("caseid").agg(F.sum("minutes").alias("minutes"), F.when(F.sum("minutes") > 0, F.array(*share)).alias("profile"))
            if groups else minutes.select("caseid", "minutes", F.array().cast("array<double>").alias("profile")))
    return stage_table(days.where(F.col("minutes") > 0).join(persons, "caseid").select("caseid", "w", "profile"), "day_profiles"), groups


def type_profiles(spark: SparkSession, clusters: Clusters, groups: list[int]) -> DataFrame:
    """Each type's percentage of all days, and of its minutes in each major group."""
    order = np.argsort(-clusters.weights, kind="stable")
    return spark.createDataFrame(
        [(rank + 1, float(100 * clusters.weights[i] / clusters.weights.sum()), g, float(p))
         for rank, i in enumerate(order) for g, p in zip(groups, clusters.means[i])],
        "day_type int, pct_of_days double, major_group int, pct_of_minutes double")


def day_types(records: DataFrame, profiles_path: str) -> DataFrame:
    """The type of each diary's day, and how far its profile is from the type's mean.

    Types are numbered from the most frequent one.  Each type's share of days and mean
    profile are written to ``profiles_path``.
    """
    days, groups = day_profiles(records)
    clusters = weighted_clusters(days, "profile", "w", DAY_TYPES)
    type_profiles(days.sparkSession, clusters, groups).write.parquet(profiles_path)
    return with_cluster(days, "profile", clusters, "day_type").select("caseid", "day_type", "distance")


def run_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_types(read_table(spark, data_dir, "time_use_records"), unique_path(spark, "reports", "day_types"))
