"""Vectors as short codes: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by rounds of assigning all parts and moving each entry to its
parts' mean, in whole numbers and without sampling.  To spare most comparisons, tasks
keep their vectors in flat blocks.  A block holds the parts that follow each other
on a Hilbert curve, with the box around them and their sum.  The distances from a box
to the entries tell which of them can be the nearest to anything inside.  Only these
are compared, exactly; where just one is left, the block's sum is all a round needs.

Tasks keep what they read, so nothing is shuffled, and equal vectors cost no more
than others.  A round sends the sums per codebook entry to the calling program, and
the codebooks back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.tables import corpus_table
from weightwise.llm.whitening import is_complete
from weightwise.operators._ranges import null_safe_join
from weightwise.session import stage_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Vectors that are sorted together, and those of one block.
SORTED_ROWS, BLOCK_ROWS = 1 << 14, 1 << 7
#: Components must be smaller, so that squared distances fit a 64-bit number.
LARGEST = 1 << 27
_BLOCKS = "parts binary, orders binary, low binary, high binary, sums binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of points (rows) along a Hilbert curve through their range.

    Each dimension is cut into as many steps as a 63-bit number can hold for all of
    them together; of more than 63 dimensions the first 63 count.
    """
    points = points[:, :63].astype(np.int64)
    n, dims = points.shape
    bits = min(16, 63 // dims)
    low, spread = points.min(axis=0), np.maximum(np.ptp(points, axis=0), 1)
    at = ((points - low) * ((1 << bits) - 1) // spread).T.copy()
    # From the coarsest step down, turn and mirror what lies inside, so that neighbours meet.
    for bit in range(bits - 1, 0, -1):
        inside = (1 << bit) - 1
        for axis in at:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (at[0] ^ axis) & inside)
            at[0] ^= np.where(upper, inside, swap)
            axis ^= swap
    # Each step's bits are a Gray code, which becomes a plain number.
    place, last = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in at:
            last = last ^ (axis >> bit & 1)
            place = place << 1 | last
    return np.argsort(place, kind="stable")


def possible_entries(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries can be the nearest to a point in a box, for each box (row) and entry (column)."""
    under, over = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def _sorted_blocks(rows: np.ndarray, parts: int) -> dict[str, bytes]:
    """Each part's rows in Hilbert order, with the boxes and sums of its blocks."""
    if np.abs(rows).max() >= LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST} steps of 0")
    if rows.shape[1] % parts:
        raise ValueError(f"vectors of {rows.shape[1]} components can't be cut into {parts} equal parts")
    cut = rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)
    orders = np.stack([hilbert_order(part) for part in cut])
    cut = np.take_along_axis(cut, orders[:, :, None], axis=1)
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    return {"parts": cut.astype("<i4").tobytes(), "orders": orders.astype("<i4").tobytes(),
            "low": np.minimum.reduceat(cut, starts, axis=1).astype("<i4").tobytes(),
            "high": np.maximum.reduceat(cut, starts, axis=1).astype("<i4").tobytes(),
            "sums": np.add.reduceat(cut, starts, axis=1, dtype=np.int64).astype("<i8").tobytes()}


def write_blocks(df: DataFrame, vector: str, keep: Sequence[str], parts: int = PARTS) -> DataFrame:
    """Write whole-number vectors as sorted blocks, with the columns to keep as lists in the rows' first order."""
    def rows_of(batches):
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n >= SORTED_ROWS:
                yield pa.Table.from_batches(waiting)
                waiting, n = [], 0
        if n:
            yield pa.Table.from_batches(waiting)

    def write(batches):
        for table in rows_of(batches):
            table = table.combine_chunks()
            vectors = table.column(vector).combine_chunks()
            rows = vectors.flatten().to_numpy().astype(np.int64)
            if len(set(np.diff(vectors.offsets.to_numpy()).tolist())) > 1:
                raise ValueError(f"vectors in {vector} differ in length")
            kept = [pa.array([table.column(i + 1).to_pylist()], pa.list_(table.schema.field(i + 1).type)) for i in range(len(keep))]
            blocks = _sorted_blocks(rows.reshape(len(table), -1), parts)
            yield pa.RecordBatch.from_arrays([*kept, *[pa.array([x]) for x in blocks.values()]], [*keep, *blocks])

    lists = [f"`{c}` array<{df.schema[c].dataType.simpleString()}>" for c in keep]
    return stage_table(df.select(vector, *keep).mapInArrow(write, ", ".join([*lists, _BLOCKS])), "vector-blocks")


class Blocks:
    """One record of sorted blocks, to be compared with codebooks (parts x entries x components)."""

    def __init__(self, parts: bytes, orders: bytes, low: bytes, high: bytes, sums: bytes, shape: tuple[int, ...]):
        n_parts, _, width = shape
        self.parts = np.frombuffer(parts, "<i4").reshape(n_parts, -1, width)
        self.orders = np.frombuffer(orders, "<i4").reshape(n_parts, -1)
        self.low, self.high, self.sums = (np.frombuffer(x, kind).reshape(n_parts, -1, width).astype(np.int64)
                                          for x, kind in ((low, "<i4"), (high, "<i4"), (sums, "<i8")))

    def _nearest(self, part: int, block: int, entries: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each row of a block, the first of equally near ones, and its squared distance."""
        rows, some = self.parts[part, block * BLOCK_ROWS:(block + 1) * BLOCK_ROWS], entries[possible]
        # Floats hold these sums exactly as long as they stay below 2 ** 53, and multiply faster.
        reach = max(1, np.abs(some).max(), np.abs(self.low[part, block]).max(), np.abs(self.high[part, block]).max())
        kind = np.float64 if 4 * rows.shape[1] * int(reach) ** 2 < 1 << 53 else np.int64
        rows, some = rows.astype(kind), some.astype(kind)
        far = (some ** 2).sum(axis=1) - 2 * (rows @ some.T)
        best = far.argmin(axis=1)
        return possible[best], (far[np.arange(len(rows)), best] + (rows ** 2).sum(axis=1)).astype(np.int64)

    def add_to(self, codebooks: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> None:
        """Add each part's rows to the count and total of their nearest entry."""
        for part, entries in enumerate(codebooks):
            every = possible_entries(self.low[part], self.high[part], entries)
            alone = every.sum(axis=1) == 1
            sizes = np.minimum(BLOCK_ROWS, self.parts.shape[1] - BLOCK_ROWS * np.arange(len(every)))
            only = every.argmax(axis=1)[alone]
            np.add.at(counts[part], only, sizes[alone])
            np.add.at(totals[part], only, self.sums[part][alone])
            for block in np.flatnonzero(~alone):
                codes, _ = self._nearest(part, block, entries, np.flatnonzero(every[block]))
                order = codes.argsort(kind="stable")
                used, starts = np.unique(codes[order], return_index=True)
                rows = self.parts[part, block * BLOCK_ROWS:(block + 1) * BLOCK_ROWS]
                counts[part, used] += np.diff(np.append(starts, len(codes)))
                totals[part, used] += np.add.reduceat(rows[order], starts, axis=0, dtype=np.int64)

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of every part of each row, in the rows' first order, and the squared distances' sum."""
        codes, errors = np.zeros(self.orders.shape, dtype=np.uint8), np.zeros(self.orders.shape[1], dtype=np.int64)
        for part, entries in enumerate(codebooks):
            every = possible_entries(self.low[part], self.high[part], entries)
            for block in range(len(every)):
                rows = self.orders[part, block * BLOCK_ROWS:(block + 1) * BLOCK_ROWS]
                codes[part, rows], error = self._nearest(part, block, entries, np.flatnonzero(every[block]))
                errors[rows] += error
        return codes, errors


def _records(batch: pa.RecordBatch, shape: tuple[int, ...]):
    for i in range(len(batch)):
        yield Blocks(*[batch.column(c)[i].as_py() for c in ("parts", "orders", "low", "high", "sums")], shape)


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is its parts' mean, rounded down; unused ones stay."""
    shape = codebooks.shape

    def partial(batches):
        counts, totals = np.zeros(shape[:2], dtype=np.int64), np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for record in _records(batch, shape):
                record.add_to(codebooks, counts, totals)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry],
                                          "total": pa.array(list(totals[part, entry]), pa.list_(pa.int64()))})

    sums = (blocks.select("parts", "orders", "low", "high", "sums")
            .mapInArrow(partial, "part long, entry long, n long, total array<long>").groupBy("part", "entry")
            .agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(shape[2])]))
    moved = codebooks.copy()
    for part, entry, n, *total in sums.collect():
        moved[part, entry] = np.array(total) // n
    return moved


def learn_codebooks(blocks: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) after so many rounds over all blocks."""
    for _ in range(rounds):
        first = _moved(blocks, first)
    return first


def first_codebooks(df: DataFrame, vector: str, key: str, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest keys, a null key last; fewer if there are fewer."""
    rows = df.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()
    if not rows:
        return np.empty((parts, 0, 0), dtype=np.int64)
    return np.array([r[1] for r in rows], dtype=np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def encode_blocks(blocks: DataFrame, codebooks: np.ndarray, keep: Sequence[str]) -> DataFrame:
    """The kept columns, ``code`` (two hex digits a part) and ``error`` (squared distance) of every vector."""
    shape = codebooks.shape

    def rows(batches):
        for batch in batches:
            for i, record in enumerate(_records(batch, shape)):
                codes, errors = record.codes(codebooks)
                data = codes.T.tobytes().hex()
                texts = [data[at:at + 2 * shape[0]] for at in range(0, len(data), 2 * shape[0])]
                yield pa.RecordBatch.from_arrays([*[batch.column(c)[i].values for c in keep], pa.array(texts), pa.array(errors)],
                                                 [*keep, "code", "error"])

    kinds = [f"`{c}` {blocks.schema[c].dataType.elementType.simpleString()}" for c in keep]
    return blocks.mapInArrow(rows, ", ".join([*kinds, "code string, error long"]))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(df: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label") -> DataFrame:
    """Each vector's code and error, with the error of all vectors of its label and a digest of the codebooks.

    Components become whole numbers, 1024 steps to the unit, rounded down.  Vectors
    that are null, empty or incomplete are left out; repeated ones count each time.
    A null label is a label.  All vectors must be equally long.
    """
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * 1024).cast("int"))
    whole = df.where(is_complete(vector)).select(F.col(key).alias("key"), F.col(label).alias("label"), steps.alias("steps"))
    codebooks = first_codebooks(whole, "steps", "key")
    blocks = write_blocks(whole, "steps", ["key", "label"])
    if codebooks.size:
        codebooks = learn_codebooks(blocks, codebooks)
    found = stage_table(encode_blocks(blocks, codebooks, ["key", "label"]), "vector-codes")
    by_label = found.groupBy("label").agg(F.sum("error").alias("label_error"))
    return null_safe_join(found, by_label, ["label"]).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def run_compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to four bytes each."""
    return compressed_vectors(corpus_table(spark, data_dir, "embeddings"))
