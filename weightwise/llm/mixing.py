"""Mixing sources to target weights along a training run.

Each source has a weight that changes evenly from the run's start to its end.
The weight's integral over the run gives the source's share of all words; its
running integral says how much of that share is due at any moment.  A
document's place in its source's shuffled word stream is turned into a moment
of the run by inverting that running integral, and sorting all documents by
moment gives the training order.  Sources that must give more words than they
hold are read again from the top, three times at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weightwise.llm.tables import WORD, corpus_table, running_total
from weightwise.session import stage_table

MOST_PASSES = 3
SLICES = 64


def cycled_schedule(sources: DataFrame) -> DataFrame:
    """Mean weights 1, 2 and 3 in turn by the sources' order; the heavier, the later in the run.

    Takes a table of sources and adds the weights ``at_start`` and ``at_end``.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = number % 3 + 1
    tilt = (weight - 2) / 4
    return sources.withColumns({"at_start": weight * (1 - tilt), "at_end": weight * (1 + tilt)})


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the total of ``source_size`` by mean weight, none above three times its source's size.

    What a limited source cannot take is shared again among the others by
    weight.  Sources are ordered by how early they reach their limit; the first
    one that stays below it sets the words per unit of weight for all that follow.
    """
    weight, limit = (F.col("at_start") + F.col("at_end")) / 2, MOST_PASSES * F.col("source_size")
    order = Window.orderBy("reach", "number")
    ahead, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes.withColumns({"weight": weight, "limit": limit, "reach": limit / weight})
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("rate", (F.col("total") - F.coalesce(F.sum("limit").over(ahead), F.lit(0)))
                        / F.sum("weight").over(onward))
            .withColumn("rate", F.min(F.when(F.col("rate") <= F.col("reach"), F.struct("reach", "number", "rate")))
                        .over(everything)["rate"])
            .withColumn("target", F.least(F.col("rate") * F.col("weight"), F.col("limit").cast("double")))
            .select("source", "number", "source_size", "target",
                    ((F.col("at_end") - F.col("at_start")) / 2 / weight).alias("tilt")))


def moment(done: Column, tilt: Column) -> Column:
    """When a source has given the part ``done`` of its words; inverse of (1 - tilt) t + tilt t^2."""
    flat = 1 - tilt
    root = flat + F.sqrt(flat * flat + 4 * tilt * done)
    return F.when(root > 0, 2 * done / root).otherwise(F.lit(0.0))


def mix(docs: DataFrame, schedule=cycled_schedule, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """One row per row of ``docs``: how often the mix takes it, and when.

    ``passes`` counts whole readings of the document, ``moments`` has each one's
    place in the run from 0 to 1.  After the full readings of a source, whole
    documents in shuffled order fill what is left of its target.  One that does not
    fit is set aside and the filling goes on, until the gap is smaller than every
    document left; the smallest is taken if that comes nearer to the target.  The
    size is the number of words; documents without words add nothing and are not taken.  A
    null source is a source of its own.  Same rows, same result.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = stage_table(docs.select(F.col(key).alias("key"), words.alias("size"), F.col(source).alias("source")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = schedule(sizes).withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    targets = stage_table(source_targets(numbered), "targets")
    of_source = targets.withColumn("full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                   .otherwise(0).cast("long"))
    known = (rows.withColumnRenamed("source", "named").join(of_source, F.col("named").eqNullSafe(F.col("source")))
             .select("key", "size", "number", "source_size", "target", "tilt", "full"))
    placed = stage_table(running_total(stage_table(known, "known"), "number", "key", F.col("size"), "start"), "placed")
    rest = F.col("target") - F.col("full") * F.col("source_size")
    fits = F.col("start") + F.col("size") <= rest
    left = stage_table(placed.groupBy("number").agg(
        F.max(rest).alias("rest"), (F.max(rest) - F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0))).alias("left")), "left")
    place = ["number", "start", "size"]
    unused = placed.where(~fits & (F.col("size") > 0)).select(place)

    def with_gaps(waiting: DataFrame) -> DataFrame:
        # A source's documents are matched in slices, as one source may have most of them.
        gaps = left.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))))
        return waiting.withColumn("slice", F.pmod(F.xxhash64("start"), F.lit(SLICES))).join(gaps, ["number", "slice"])

    at = F.col("rest") - F.col("left")
    waiting, extra = unused, unused.limit(0).withColumn("at", F.lit(0.0))
    while not (waiting := stage_table(with_gaps(waiting).where("size <= left").select(*place, "rest", "left"), "waiting")).isEmpty():
        filled = stage_table(running_total(waiting, "number", "start", F.col("size"), "ahead"), "filled")
        taken = F.col("ahead") + F.col("size") <= F.col("left")
        extra = extra.union(filled.where(taken).select(*place, (at + F.col("ahead")).alias("at")))
        sums = filled.where(taken).groupBy("number").agg(F.sum("size").alias("sum"))
        left = stage_table(left.join(sums, "number", "left")
                           .select("number", "rest", (F.col("left") - F.coalesce("sum", F.lit(0))).alias("left")), "left")
        waiting = filled.where(~taken).select(place)
    smallest = (with_gaps(unused.join(extra, place, "left_anti")).where("size < 2 * left")
                .groupBy("number", "slice").agg(F.min(F.struct("size", "start", at.alias("at"))).alias("best"))
                .groupBy("number").agg(F.min("best").alias("best")).select("number", "best.start", "best.size", "best.at"))
    extra = stage_table(extra.union(smallest), "extra")
    passes = F.when(F.col("size") == 0, 0).otherwise(F.col("full") + F.when(fits | F.col("at").isNotNull(), 1).otherwise(0))
    begun = lambda i: F.when(i < F.col("full"), F.col("start")).otherwise(F.coalesce("at", "start"))
    done = lambda i: F.least((i * F.col("source_size") + begun(i)) / F.col("target"), F.lit(1.0))
    moments = F.transform(F.sequence(F.lit(1), F.col("passes")),
                          lambda i: F.coalesce(moment(done(i - 1), F.col("tilt")), F.lit(0.0)))
    return (placed.join(extra, place, "left").withColumn("passes", passes.cast("long"))
            .select(F.col("key").alias(key), "size", "source_size", "target", "passes",
                    F.when(F.col("passes") > 0, moments).otherwise(F.array().cast("array<double>")).alias("moments")))


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with all their columns."""
    turns = mix(docs, key=key, **options).select(F.col(key).alias("_key"), F.explode("moments").alias("_moment"))
    columns = [F.col(f"_doc.`{c}`") for c in docs.columns]
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
            .join(turns, F.col(f"_doc.`{key}`").eqNullSafe(F.col("_key")))
            .orderBy("_moment", "_key").select(*columns))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and when; in training order, unused documents last."""
    return mix(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken"), "moments") \
        .orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")
