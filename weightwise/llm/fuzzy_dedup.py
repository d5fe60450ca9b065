"""Near-duplicates by SimHash fingerprints and Golay-code keys.

Fingerprints of 64 bits link when they differ in at most three bits.  They are
cut into four parts of 16 bits.  With three errors or fewer, some part is equal
in both while the next two parts together have at most two errors.  23 bits of
those two parts are decoded by the perfect binary Golay code, in which every
word is within three bits of exactly one codeword: the codewords found from a
word and from its 23 neighbours, one or six of them, always include one that any
word within two bits finds too.  A key is an equal part with one such codeword,
so linked fingerprints always share a key, and few others do.

Fingerprints that share a key are compared, and each set that hangs together
gives one link per member to its smallest, never all pairs.  Stars of links then
grow together until each document knows the smallest document it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.tables import corpus_table
from weightwise.session import stage_table

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Fingerprints of one key that a task compares at once; larger groups are compared in pairs of slices.
SLICE = 4_000
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GENERATOR = 0b101011100011
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is 1 if it is in over half of their hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())],
                      dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each of the 2048 remainders, the up to three flipped bits that cause it."""
    flips = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, dtype=np.int64)
    table[_remainder(flips)] = flips
    return table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the codewords found from each 23-bit word and its neighbours, one row per word."""
    around = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    return (around ^ _errors()[_remainder(around)]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned 64-bit fingerprints: the fingerprint's row and the key, each pair once."""
    parts = [((prints >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    rows, keys = [], []
    for i in range(4):
        near = np.sort(nearby_codewords((parts[(i + 1) % 4] | parts[(i + 2) % 4] << 16) & 0x7FFFFF), axis=1)
        new = np.concatenate([np.ones((len(near), 1), dtype=bool), near[:, 1:] != near[:, :-1]], axis=1)
        row = np.nonzero(new)[0]
        rows.append(row)
        keys.append(i << 28 | parts[i][row] << 12 | near[new])
    return np.concatenate(rows), np.concatenate(keys)


def star_links(prints: np.ndarray, most_bits: int = MOST_BITS) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Sets of fingerprints that hang together by links: the members, and the smallest, which is not among them."""
    left = np.unique(prints)
    while len(left) > 1:
        root, left = left[0], left[1:]
        border = np.array([root])
        while len(border) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for at in range(0, len(border), 256):
                near |= (np.bitwise_count(left[:, None] ^ border[None, at:at + 256]) <= most_bits).any(axis=1)
            border, left = left[near], left[~near]
            if len(border):
                yield border, root


def _links(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each group of rows of equal key and slices; groups come one after the other."""
    rest, names = None, ["key", "one", "other"]
    for batch in chain(pairs, [None]):  # the None ends the last group
        rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or rows.empty:
            continue
        groups = rows[names].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]).any(axis=1)]))
        whole = len(rows) if batch is None else starts[-1]
        prints = rows["print"].to_numpy().view(np.uint64)
        far, near = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            if b <= whole and b - a > 1:
                for members, root in star_links(prints[a:b]):
                    far.append(members)
                    near.append(np.full(len(members), root))
        yield pd.DataFrame({"a": np.concatenate(far).view(np.int64), "b": np.concatenate(near).view(np.int64)})
        rest = rows.iloc[whole:]


def linked_prints(prints: DataFrame, slice_rows: int = SLICE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within three bits of each other, directly or by others.

    ``prints`` has distinct fingerprints in ``print``.
    """
    def keys(batches):
        for batch in batches:
            values = batch["print"].to_numpy()
            rows, found = golay_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": found, "print": values[rows]})

    keyed = stage_table(prints.select("print").mapInPandas(keys, "key long, print long"), "keys")
    shared = stage_table(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    slices = F.ceil(F.col("n") / slice_rows).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("slices")).cast("int")
    pairs = (keyed.join(shared.withColumn("slices", slices), "key").withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select("key", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "print"))
    group = ["key", "one", "other"]
    return pairs.repartition(*group).sortWithinPartitions(*group).mapInPandas(_links, "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links ``a``, ``b``: ``node`` and ``root``, the smallest node that it reaches.

    Alternately hangs each node's larger neighbours, then its smaller ones, on
    the smallest of them, until only stars are left.  Each round is written, so
    a lost executor costs one round at most.
    """
    stars = stage_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stage_table(small.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Key, fingerprint and component (the smallest key within reach) of each row.

    Texts without words, null ones included, have fingerprint 0 and link like
    any other.  Texts with fewer words than a shingle have one shingle.  Columns
    of ``docs`` other than key and text are not read.
    """
    def prints(batches):
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in batch[text]], dtype=np.uint64)
            yield pd.DataFrame({key: batch[key], "print": found.view(np.int64)})

    rows = stage_table(docs.select(key, text).mapInPandas(prints, docs.select(key).schema.add("print", "long")), "prints")
    nodes = stage_table(rows.groupBy("print").agg(F.min(key).alias("least")), "nodes")
    roots = smallest_reachable(linked_prints(nodes))
    rooted = (nodes.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "least", F.coalesce("root", "print").alias("root")))
    rooted = stage_table(rooted, "rooted")
    components = stage_table(rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
                             .select("print", "component_id"), "components")
    return rows.join(components, "print").select(
        key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have a near-duplicate of smaller key within reach."""
    found = near_duplicates(docs, key, text)
    gone = stage_table(found.where(F.col(key) != F.col("component_id")).select(key), "gone")
    return docs.join(gone, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near-duplicates of each other."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"))
