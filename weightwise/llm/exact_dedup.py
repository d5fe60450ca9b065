"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed number of characters.  The distinct
blocks are sorted and numbered, which gives every block an integer name; then
neighbouring names are paired and the distinct pairs numbered in turn, halving
the number of names per document until one is left.  Two documents share that
last name exactly when their texts are equal: names stand for contents that
were compared, not for hashes.

Blocks' contents cross the network once, after copies within a task have been
merged.  Everything else moves integers only: documents find the name of a
block by a 128-bit address, which is checked to be unique among the distinct
blocks and drawn anew with another seed if it is not.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.tables import BLANK, corpus_table
from weightwise.session import stage_table

#: Reference SQL for ``run_exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH plain AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY body)
"""


def _address(seed: int) -> list[Column]:
    """Two 64-bit hashes of the block."""
    return [F.xxhash64(F.lit(2 * seed + i), "block").alias(name) for i, name in enumerate(("high", "low"))]


def _numbered(distinct: DataFrame) -> DataFrame:
    """Sort distinct rows and number them.  The written copy fixes the numbers."""
    ordered = distinct.repartitionByRange(*distinct.columns).sortWithinPartitions(*distinct.columns)
    return stage_table(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block by its integer name."""
    for seed in count():
        names = _numbered(blocks.select("block").distinct().select(*_address(seed)))
        if not names.groupBy("high", "low").count().where("count > 1").take(1):
            places = blocks.select("*", *_address(seed)).drop("block")
            return stage_table(places.join(names, ["high", "low"]).drop("high", "low"), "places")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     block_chars: int = 16_384) -> DataFrame:
    """One row per row of ``docs``: its key, the key of the row that stays, and the group's size.

    Texts are equal when identical after replacing each run of white space by
    one space; a null text equals an empty one.  Of equal texts the row with the
    smallest key stays (null keys come last; of rows repeated under one key,
    one stays).  Columns of ``docs`` other than key and text are not read.
    An empty table gives an empty result.
    """
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANK, " ")
    cut = (F.when(F.length("body") <= block_chars, F.array("body"))
           .otherwise(F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))))
    blocks = (docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), body.alias("body"))
              .select("key", "row", F.sha2("body", 256).alias("sha256"), cut.alias("blocks"))
              .select("key", "row", "sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("pos", "block")))
    level = _named_blocks(blocks)
    longest = level.agg(F.max("n")).first()[0] or 0
    width, whole = 1, level.where("n = 1")
    while width < longest:
        side = F.col("pos") % 2
        pairs = (level.where(F.col("n") > width)
                 .groupBy("key", "row", "sha256", "n", F.floor(F.col("pos") / 2).alias("pos"))
                 .agg(F.max(F.when(side == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right")))
        names = _numbered(pairs.select("left", "right").distinct())
        level = stage_table(pairs.join(names, ["left", "right"]).drop("left", "right"), "places")
        width *= 2
        whole = whole.unionByName(level.where(F.col("n") <= width))
    order = F.struct(F.col("key").isNull().alias("last"), "key", "row")
    groups = stage_table(whole.groupBy("n", "name").agg(F.min(order).alias("first"), F.count("*").alias("size")), "groups")
    return whole.join(groups, ["n", "name"]).select(
        F.col("key").alias(key), F.col("first.key").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
