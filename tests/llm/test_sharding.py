import math
import os
import struct
import zlib
from collections import defaultdict

import pytest
import xxhash

from weightwise.llm.sharding import assign_shards, run_document_shards, shard_of

SCHEMA = "doc_id long, text string, shard string, slot int"


def test_every_shard_has_slots_without_gaps(spark):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else "é" * (i % 5), "x", 1) for i in range(3000)] + [(5, "twice", "x", 1)] * 2, SCHEMA)
    found = assign_shards(docs, [1.0] * 5).collect()
    assert len(found) == 3002
    for shard in range(5):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) - 600) < 100
    assert all(r.grown_shard in (r.shard, 5) for r in found)
    assert 400 < sum(r.grown_shard == 5 for r in found) < 600
    sizes = {r.doc_id: r.size for r in found if r.doc_id != 5}
    assert sizes[7] == 8 and sizes[9] == 8 + 2 * 4


def test_weights_set_the_shares_and_a_change_moves_few(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = shard_of("doc_id", [1, 2, 0, 1]), shard_of("doc_id", [1, 2, 0, 2])
    moves = {(r.a, r.b): r["count"] for r in docs.select(before.alias("a"), after.alias("b")).groupBy("a", "b").count().collect()}
    assert all(a == b or b == 3 for a, b in moves)
    share = sum(n for (a, _), n in moves.items() if a == 1) / 20_000
    assert abs(share - 0.5) < 0.02 and not any(2 in pair for pair in moves)


def test_nulls_empty_tables_and_bad_weights(spark):
    assert len(assign_shards(spark.createDataFrame([(None, None, None, None)] * 3, SCHEMA), [1, 1]).select("shard").distinct().collect()) == 1
    assert assign_shards(spark.createDataFrame([], SCHEMA), [1, 1]).collect() == []
    with pytest.raises(ValueError):
        shard_of("doc_id", [0, 0])


def test_every_row_against_plain_hashing(spark, data_root):
    """All columns worked out row by row, with another library's hash."""
    def draw(shard, key):
        first = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed=42)
        return math.log(((xxhash.xxh64_intdigest(f"k{key}".encode(), seed=first) >> 11) + 0.5) / (1 << 53))

    folder = os.path.join(data_root, "odd")
    found = {r.doc_id: r for r in run_document_shards(spark, folder).collect()}
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    slots = defaultdict(list)
    for key, text in docs:
        data, draws = (text or "").encode(), [draw(shard, key) for shard in range(25)]
        row = found[key]
        assert (row.size, row.text_crc32, row.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert (row.shard, row.grown_shard) == (draws.index(max(draws[:24])), draws.index(max(draws)))
        slots[row.shard].append(row.slot)
    assert len(found) == len(docs) and all(sorted(own) == list(range(len(own))) for own in slots.values())
