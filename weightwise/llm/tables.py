"""Reading corpus tables, and running totals that no single task has to compute."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weightwise.sources.tables import table_path

#: White space that separates words.
BLANK = r"[\x20\x09-\x0D]+"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def running_total(rows: DataFrame, group: str, key: str, value: Column | int, name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows before this one in its group.

    Rows of a group are taken in the order of a hash of ``key``, a fixed shuffle.
    The hash range is cut into equal slices, each slice is summed on its own and
    starts from the total of the slices before it, so a group with most of the
    rows is spread over many tasks.  ``rows`` should be a written table (it is
    read more than once) and ``group`` must not be null; rows with equal keys
    are ordered by their other columns.
    """
    slices = min(1 << 16, max(2, rows.count() // 1000))
    bits = math.ceil(math.log2(slices))
    hashed = (rows.withColumn("_value", F.lit(value) if isinstance(value, int) else value)
              .withColumn("_hash", F.xxhash64(key))
              .withColumn("_slice", F.shiftright("_hash", 64 - bits)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (hashed.groupBy(group, "_slice").agg(F.sum("_value").alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    ties = [c for c in rows.columns if c not in (group, key)]
    inside = (Window.partitionBy(group, "_slice").orderBy("_hash", key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (hashed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, [group, "_slice"])
            .select(*rows.columns, (F.col("_start") + F.col("_inside")).alias(name)))
