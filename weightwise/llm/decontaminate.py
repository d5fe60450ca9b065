"""Benchmark passages inside documents, found by greedy string tiling.

A document is compared with the test passages that share a run of words (a
seed) with it.  The longest run of words that both have and that no earlier
tile covers is marked in both, again and again, until none of seed length is
left.  The passage leaks when its tiles cover enough of its words.  As tiles may
lie in any order, shuffled and interrupted copies are found too.  Runs of equal
length are found by Karp-Rabin fingerprints of all windows of that length.

Both sides are tables that Spark joins by their seeds.  Documents are read once:
a bitmap of fixed size, with a bit for every seed of the passages, goes to all
tasks, and only the words within seeds that it knows move on.  For most
documents that is nothing.  Documents with the same such words, as copies have,
are compared once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from pyspark.sql.window import Window

from weightwise.llm.tables import corpus_table
from weightwise.session import stage_table

SEED_WORDS = 5
COVERAGE = 0.8
#: The bitmap has two to this power bits (8 MB).  More seeds than bits make it pass more words, and lose none.
BITMAP_POWER = 26
#: Parts into which the rows of one key are dealt in joins.
PARTS = 16
#: Words whose codes a process remembers.
KNOWN_WORDS = 1 << 16

CODES = ArrayType(LongType())

_WORDS = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """The code of every word: its hash, never 0."""

    def __missing__(self, word: str) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word) or 1
        return code


_codes = _Codes()


def word_codes(text: str | None) -> np.ndarray:
    """Codes of the lower-case runs of letters, digits and underscores; none for null."""
    if len(_codes) > KNOWN_WORDS:
        _codes.clear()
    words = _WORDS.findall((text or "").lower())
    return np.fromiter(map(_codes.__getitem__, words), dtype=np.uint64, count=len(words))


@lru_cache(maxsize=4096)
def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(n, _BASE, dtype=np.uint64))


def seed_prints(codes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every window of ``length`` codes, the same in every text."""
    out = np.zeros(max(0, len(codes) - length + 1), dtype=np.uint64)
    for i, power in enumerate(_powers(length)):
        out += codes[i:i + len(out)] * power
    return out


def fingerprints(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin fingerprint of every window of ``length`` codes, to compare with texts of as many codes."""
    n = len(codes) - length + 1
    if n <= 0 or length <= 8:
        return seed_prints(codes, length)
    # Differences of a running sum, scaled to the same power.
    powers = _powers(1 << int(len(codes)).bit_length())[:len(codes)]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * powers)])
    return (sums[length:] - sums[:n]) * powers[::-1][:n]


def _free_windows(codes: np.ndarray, taken: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of the windows without a taken word."""
    prints = fingerprints(codes, length)
    covered = np.concatenate([[0], np.cumsum(taken)])
    starts = np.flatnonzero(covered[length:] == covered[:len(prints)])
    return starts, prints[starts]


def greedy_tiles(passage: np.ndarray, document: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Tiles (start in the passage, start in the document, length), the longest first.

    Takes arrays of word codes.  Of equally long runs the one that comes first
    in the passage, then in the document, is marked first.  Code 0 matches nothing.
    """
    n = max(len(passage), len(document))
    passage, document = (np.concatenate([x, np.zeros(n - len(x), dtype=np.uint64)]) for x in (passage, document))
    taken_p, taken_d = passage == 0, document == 0
    tiles: list[tuple[int, int, int]] = []

    def shared(length: int):
        at_p, prints_p = _free_windows(passage, taken_p, length)
        at_d, prints_d = _free_windows(document, taken_d, length)
        hit = np.isin(prints_d, prints_p)
        return at_p[np.isin(prints_p, prints_d)], at_d[hit], prints_d[hit]

    longest = int((~taken_p).sum())
    while longest >= shortest:
        low, high = shortest - 1, longest  # a run of some length holds runs of every smaller length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        longest = low
        if longest < shortest:
            break
        at_p, at_d, prints_d = shared(longest)
        order = np.argsort(prints_d, kind="stable")
        at_d, prints_d = at_d[order], prints_d[order]
        prints_p = fingerprints(passage, longest)
        next_of: dict[int, int] = {}
        before = len(tiles)
        for p in at_p.tolist():
            if taken_p[p:p + longest].any():
                continue
            mark = prints_p[p]
            i = next_of.get(int(mark), int(np.searchsorted(prints_d, mark)))
            while i < len(prints_d) and prints_d[i] == mark:
                d = int(at_d[i])
                i += 1
                if not taken_d[d:d + longest].any() and np.array_equal(passage[p:p + longest], document[d:d + longest]):
                    taken_p[p:p + longest] = taken_d[d:d + longest] = True
                    tiles.append((p, d, longest))
                    break
            next_of[int(mark)] = i
        if len(tiles) == before:
            longest -= 1
    return tiles


def words_within(codes: np.ndarray, windows: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """The codes inside windows, given as starts and length, with a 0 behind each run of them."""
    near = np.zeros(len(codes) + 1, dtype=bool)
    for starts, length in windows:
        for i in range(length):
            near[starts + i] = True
    keep = near.copy()
    keep[1:] |= near[:-1]
    return np.where(near, np.append(codes, np.uint64(0)), np.uint64(0))[keep]


def tiling(passage: np.ndarray, document: np.ndarray, seed: int = SEED_WORDS) -> tuple[float, int]:
    """Which part of the passage the document covers, and with how many tiles.

    A passage shorter than a seed is covered as a whole or not at all.
    """
    seed = min(seed, len(passage))
    starts = np.flatnonzero(np.isin(seed_prints(document, seed), seed_prints(passage, seed)))
    tiles = greedy_tiles(passage, words_within(document, [(starts, seed)]), seed)
    return sum(length for _, _, length in tiles) / len(passage), len(tiles)


def _signed(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.int64)


def _read_passages(tests: DataFrame, key: str, text: str, seed: int) -> DataFrame:
    """Each test item with its passage's digest, word codes, seed length and seeds; items without words are left out."""

    def read(batches):
        for batch in batches:
            rows = []
            for item, body in zip(batch.column("item"), batch.column("text")):
                codes = word_codes(body.as_py())
                if len(codes):
                    length = min(seed, len(codes))
                    rows.append((item.as_py(), blake2b(codes.tobytes(), digest_size=16).digest(), _signed(codes), length,
                                 _signed(seed_prints(codes, length))))
            columns = zip(*rows) if rows else [[]] * 5
            types = [batch.schema.field("item").type, pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(columns, types)],
                                             names=["item", "passage", "words", "length", "seeds"])

    tests = tests.select(F.col(key).alias("item"), F.col(text).alias("text"))
    schema = (tests.select("item").schema.add("passage", "binary").add("words", CODES).add("length", "integer")
              .add("seeds", CODES))
    return stage_table(tests.mapInArrow(read, schema), "passages")


def _bitmap(passages: DataFrame) -> np.ndarray:
    """A bit for every value that the first bits of a seed can have, set if a passage has such a seed."""
    place = F.shiftrightunsigned("seed", 64 - BITMAP_POWER)
    rows = (passages.select(F.explode("seeds").alias("seed")).select(place.alias("place"))
            .groupBy(F.shiftright("place", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), dtype=np.uint64)
    bitmap[rows["at"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return bitmap


def _shared_words(docs: DataFrame, row: Column, text: str, passages: DataFrame) -> DataFrame:
    """``row`` of each document with the words that it may share with passages, their digest and seeds; null if none."""
    lengths = sorted(r.length for r in passages.select("length").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(passages))

    def shared(body: str | None):
        codes, windows, seeds = word_codes(body), [], []
        for length in lengths:
            prints = seed_prints(codes, length)
            place = prints >> np.uint64(64 - BITMAP_POWER)
            starts = np.flatnonzero(bitmap.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
            if len(starts):
                windows.append((starts, length))
                seeds.append(prints[starts])
        if not windows:
            return None, None, None
        words = words_within(codes, windows)
        return blake2b(words.tobytes(), digest_size=16).digest(), _signed(words), _signed(np.unique(np.concatenate(seeds)))

    def read(batches):
        for batch in batches:
            found = [shared(body.as_py()) for body in batch.column("text")]
            columns = zip(*found) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(list(c), type=t) for c, t in
                                        zip(columns, [pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())])]],
                names=["row", "content", "words", "seeds"])

    docs = docs.select(row.alias("row"), F.col(text).alias("text"))
    return docs.mapInArrow(read, docs.select("row").schema.add("content", "binary").add("words", CODES)
                           .add("seeds", CODES))


def _spread_join(many: DataFrame, few: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join by ``key``, with the rows of one key in ``many`` dealt over several tasks by ``by``."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    return (many.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)))
            .join(few.withColumn("part", parts), [key, "part"], how).drop("part"))


def _rare_seeds(passages: DataFrame, hits: DataFrame, coverage: float) -> DataFrame:
    """The seeds of each passage that suffice to find every document that holds it.

    Tiles that cover enough words hold at least one seed for every seed length of
    words.  A passage's most frequent seeds, one fewer than that, can be left out,
    so that common phrases do not lead to every passage that uses them.
    """
    least = F.ceil(F.lit(coverage) * F.size("words") / F.col("length") - F.lit(1e-9))
    most_frequent = Window.partitionBy("passage").orderBy(F.desc("documents"), "seed")
    return (passages.select("passage", least.alias("least"), F.explode("seeds").alias("seed"))
            .groupBy("passage", "least", "seed").agg(F.count("*").alias("places"))
            .join(hits.groupBy("seed").agg(F.count("*").alias("documents")), "seed", "left")
            .withColumn("documents", F.coalesce("documents", F.lit(0)))
            .withColumn("ahead", F.sum("places").over(most_frequent.rowsBetween(Window.unboundedPreceding, 0)))
            .where("ahead >= least").select("seed", "passage"))


def _leaks(found: DataFrame, passages: DataFrame, seed: int, coverage: float) -> DataFrame:
    """One row per digest of shared words and passage that they cover: ``content``, ``passage``, ``coverage``, ``tiles``."""
    contents = stage_table(found.where("content is not null").select("content", "words", "seeds").dropDuplicates(["content"]),
                           "shared-words")
    passages = passages.drop("item").dropDuplicates(["passage"])
    hits = contents.select("content", F.explode("seeds").alias("seed"))
    pairs = _spread_join(hits, _rare_seeds(passages, hits, coverage), "seed", "content").select("content", "passage").distinct()
    pairs = pairs.join(contents.select("content", F.col("words").alias("document")), "content")
    pairs = _spread_join(pairs, passages.select("passage", "words"), "passage", "content")

    def compare(batches):
        for batch in batches:
            rows = []
            for content, passage, document, words in zip(*(batch.column(c) for c in ("content", "passage", "document", "words"))):
                part, tiles = tiling(*(x.values.to_numpy().view(np.uint64) for x in (words, document)), seed)
                if part >= coverage:
                    rows.append((content.as_py(), passage.as_py(), part, tiles))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in
                                              zip(columns, [pa.binary(), pa.binary(), pa.float64(), pa.int64()])],
                                             names=["content", "passage", "coverage", "tiles"])

    return stage_table(pairs.mapInArrow(compare, "content binary, passage binary, coverage double, tiles long"), "leaks")


def leaked_passages(docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text",
                    test_key: str = "item_id", test_text: str = "text", seed_words: int = SEED_WORDS,
                    coverage: float = COVERAGE) -> DataFrame:
    """One row per document and test passage it holds: both keys, covered part, number of tiles.

    Null and empty texts hold nothing, and nothing holds a passage without
    words.  A passage shorter than a seed leaks where all its words stand in a
    row; leave such items out of ``tests`` if they are too common to prove
    anything.  Repeated rows on either side give repeated rows.
    """
    passages = _read_passages(tests, test_key, test_text, seed_words)
    found = stage_table(_shared_words(docs, F.struct(F.col(key).alias("key")), text, passages).where("content is not null"), "holders")
    leaks = _leaks(found, passages, seed_words, coverage).join(passages.select("item", "passage"), "passage")
    holders = found.select("row.key", "content", F.col("_metadata.row_index").alias("place"))
    return (_spread_join(holders, leaks, "content", "place")
            .select(F.col("key").alias(key), F.col("item").alias(test_key), "coverage", "tiles"))


def without_leaks(docs: DataFrame, tests: DataFrame, text: str = "text", test_key: str = "item_id",
                  test_text: str = "text", seed_words: int = SEED_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold none of the test passages, with all their columns.

    Passages and documents are compared as in ``leaked_passages``.
    """
    passages = _read_passages(tests, test_key, test_text, seed_words)
    every = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = stage_table(_shared_words(docs, every, text, passages), "documents-with-shared-words")
    leaks = _leaks(found, passages, seed_words, coverage).select("content").distinct()
    holders = found.where("content is not null").select("row", "content", F.col("_metadata.row_index").alias("place"))
    clean = found.where("content is null").select("row").union(_spread_join(holders, leaks, "content", "place", "left_anti").select("row"))
    return clean.select("row.*")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages."""
    return leaked_passages(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
