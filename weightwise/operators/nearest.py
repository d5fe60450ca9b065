"""Matching rows with the nearest ones of a pool, without comparing all pairs.

Asked and pooled places are merged into one sorted sequence of distinct values.
A place's neighbours are then the last pooled value before it and the next one after.
The sequence is cut into ranges, each range is searched on its own, and the
ranges' outermost pooled values are handed on to the next ones.  So a group that
holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weightwise.operators._ranges import assign_buckets, null_safe_join
from weightwise.session import stage_table


def nearest_mean(asked: DataFrame, pool: DataFrame, keys: Sequence[str], at: str, value: str,
                 buckets: int | None = None) -> DataFrame:
    """Add ``match``, the mean ``value`` of the pool's rows of equal ``keys`` that are nearest in ``at``, and their ``gap``.

    Rows that are equally near, below or above, all count.  A row whose own ``at`` is
    null gets the mean of all pooled rows of its keys, and no gap.  Without pooled
    rows both are null.  Pooled rows with a null ``at`` or value are not used.
    ``buckets`` is the number of ranges per group; it does not change the result.
    """
    keys, buckets = list(keys), buckets or int(pool.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    used = pool.where(F.col(at).isNotNull() & F.col(value).isNotNull())
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("double")).alias("total")]
    places = (used.select(*keys, F.col(at).cast("double").alias("at"), value)
              .groupBy(*keys, "at").agg(*sums)
              .unionByName(asked.where(F.col(at).isNotNull()).select(*keys, F.col(at).cast("double").alias("at")).distinct(),
                           allowMissingColumns=True)
              .groupBy(*keys, "at").agg(F.max("n").alias("n"), F.max("total").alias("total")))
    places = stage_table(assign_buckets(stage_table(places, "places"), keys, "at", buckets, 10_000, "_b"), "places")

    pooled = F.when(F.col("n").isNotNull(), F.struct("at", "n", "total"))
    ends = places.groupBy(*keys, "_b").agg(F.min(pooled).alias("first"), F.max(pooled).alias("last"))
    across = Window.partitionBy(*keys)  # one row per range
    ends = ends.select(*keys, "_b",
                       F.last("last", True).over(across.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                       F.last("first", True).over(across.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)).alias("_after"))
    inside = Window.partitionBy(*keys, "_b")
    found = places.withColumns({
        "below": F.last(pooled, True).over(inside.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)),
        "above": F.last(pooled, True).over(inside.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0))})
    found = null_safe_join(found, ends, keys, extra=["_b"]).select(
        *keys, F.col("at").alias("_at"), F.coalesce("below", "_before").alias("below"), F.coalesce("above", "_after").alias("above"))
    down, up = F.col("_at") - F.col("below.at"), F.col("above.at") - F.col("_at")
    near = F.least(down, up)  # the smaller one that is there

    def both(field: str):
        return sum(F.when(gap == near, F.col(f"{side}.{field}")).otherwise(0) for gap, side in ((down, "below"), (up, "above")))
    found = found.select(*keys, "_at", near.alias("gap"), F.try_divide(both("total"), both("n")).alias("match"))
    everywhere = used.groupBy(*keys).agg((F.sum(F.col(value).cast("double")) / F.count(F.lit(1))).alias("match"))
    found = found.unionByName(everywhere.select(*keys, F.lit(None).cast("double").alias("_at"), F.lit(None).cast("double").alias("gap"), "match"))
    return null_safe_join(asked.withColumn("_at", F.col(at).cast("double")), found, [*keys, "_at"], how="left").drop("_at")
