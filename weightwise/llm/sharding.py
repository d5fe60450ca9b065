"""Weighted shards by rendezvous hashing of record keys.

Every record draws a number for each shard from a hash of its key and the
shard, scaled by the shard's weight, and goes to the shard with the best draw.
Draws for a shard do not depend on the other shards, so a new shard only takes
records into itself and a removed one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.tables import corpus_table, running_total
from weightwise.session import stage_table

SHARDS = 24


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record; shards of weight 0 take none.

    A null key is a key like any other.  Equal keys go to the same shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    text = F.coalesce(F.concat(F.lit("k"), F.col(key).cast("string")), F.lit(""))
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 53 bits of the hash give a number inside (0, 1); its logarithm over the weight is the draw.
            part = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), text), 11) + 0.5) / float(1 << 53)
            draws.append(F.struct((F.log(part) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Each row's shard and its place there, without gaps from 0, with size and checksum.

    The size is the text's UTF-8 length plus 8 bytes for the record's key.  A
    null text has no bytes.  ``grown_shard`` is the shard after adding one of
    mean weight.  Columns of ``docs`` other than key and text are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = stage_table(docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(body).cast("long") + 8).alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(key, weights).alias("shard"), shard_of(key, grown).alias("grown_shard")), "shards")
    return running_total(rows, "shard", "doc_id", 1, "slot").select(
        F.col("doc_id").alias(key), "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over equal shards."""
    return assign_shards(corpus_table(spark, data_dir, "documents"), [1.0] * SHARDS)
