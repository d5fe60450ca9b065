"""Packing of tokenized documents into training sequences of a fixed length, without padding.

Documents longer than a sequence fill whole ones; what remains of them, and all other
documents, are pieces to combine.  Sequences are filled by minimum bin slack: the
longest waiting piece opens a sequence, and a subset-sum table, kept as the bits of
one number, tells which waiting lengths fill the rest exactly or leave the least
room.  Walking the table back gives how many pieces of each length to take.  Room
that is left takes the front of another piece.

Each task packs the documents it reads and holds a bounded number of waiting ids, so
nothing is shuffled.  Its last ids go to sequences whose lengths are powers of two,
which need no padding either.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.tables import corpus_table
from weightwise.llm.token_files import PORTION_BYTES, shared_encoder, tokenizer_text

SEQUENCE_IDS = 2048
END_OF_DOCUMENT = 1
#: A task starts to combine pieces when so many ids wait, and goes on until a quarter is left.
WAITING_IDS = 1 << 22
#: Rows are handed over in groups of so many.
BATCH_ROWS = 4096


class Piece(NamedTuple):
    """Ids (four bytes each) that follow each other in a document, from ``start`` on."""
    key: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def part(self, first: int, last: int) -> Piece:
        return self._replace(start=self.start + first, ids=self.ids[4 * first:4 * last])


def fullest(room: int, waiting: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length to take, so that as little room as possible is left.

    ``waiting`` has the number of pieces of each length.
    """
    reached, steps, within = 1, [], (1 << room + 1) - 1
    for length, count in waiting.items():
        taken, count = 1, min(count, room // length)
        while count > 0:  # 1, 2, 4, ... and the rest: together they give every number up to count
            taken = min(taken, count)
            steps.append((length, taken, reached))
            reached |= reached << length * taken & within
            count, taken = count - taken, 2 * taken
        if reached >> room:
            break
    total, found = reached.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            found[length] = found.get(length, 0) + taken
            total -= length * taken
    return found


class Packer:
    """Combines pieces into sequences of ``size`` ids."""

    def __init__(self, size: int = SEQUENCE_IDS):
        self.size, self.ids = size, 0
        self.pieces: dict[int, deque[Piece]] = {}
        self.counts: dict[int, int] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece; what fills whole sequences by itself comes back at once."""
        whole = piece.length - piece.length % self.size
        for at in range(0, whole, self.size):
            yield [piece.part(at, at + self.size)]
        if whole < piece.length:
            piece = piece.part(whole, piece.length) if whole else piece
            self.pieces.setdefault(piece.length, deque()).append(piece)
            self.counts[piece.length] = self.counts.get(piece.length, 0) + 1
            self.ids += piece.length

    def _take(self, length: int) -> Piece:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        self.ids -= length
        return self.pieces[length].popleft()

    def sequences(self, left: int) -> Iterator[list[Piece]]:
        """Full sequences, until fewer than ``left`` ids or than a sequence wait."""
        while self.ids >= max(left, self.size):
            opened = self._take(max(self.counts))
            room = self.size - opened.length
            sequence = [opened, *[self._take(length) for length, n in fullest(room, self.counts).items() for _ in range(n)]]
            room = self.size - sum(piece.length for piece in sequence)
            if room:  # every waiting piece is longer than the room
                piece = self._take(min(self.counts))
                sequence.append(piece.part(0, room))
                yield from self.add(piece.part(room, piece.length))
            yield sequence

    def rest(self) -> Iterator[list[Piece]]:
        """What waits, less than a sequence, in sequences whose lengths are powers of two."""
        waiting = deque(self._take(length) for length in sorted(self.counts, reverse=True) for _ in range(self.counts[length]))
        left = sum(piece.length for piece in waiting)
        while left:
            room, sequence = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                piece = waiting.popleft()
                if piece.length > room:
                    waiting.appendleft(piece.part(room, piece.length))
                    piece = piece.part(0, room)
                sequence.append(piece)
                room -= piece.length
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_IDS, key: str = "doc_id",
                   text: str = "text", end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack all texts' ids into sequences of ``size``: one row per piece of a document.

    Returns ``key``, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` and ``offset``, the
    piece's place in its sequence.  Every document ends with ``end_id``; a null or
    empty text has only that.  Equal rows are packed each by itself.  ``key`` must be
    a column of whole numbers and can be null.  A sequence id has the task's number in
    its upper half.  A sequence shorter than ``size`` has a power of two as its length;
    a task makes at most one of each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches) -> Iterator[list[Piece]]:
        encoder, packer = shared_encoder(shared.value), Packer(size)
        for batch in batches:
            sizes = np.array(pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION_BYTES)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                for name, ids in zip(batch["key"][a:b].to_pylist(), encoder.encode(batch["text"][a:b])):
                    yield from packer.add(Piece(name, 0, ids + end, len(ids) // 4 + 1))
                    if packer.ids > WAITING_IDS:
                        yield from packer.sequences(WAITING_IDS // 4)
        yield from packer.sequences(0)
        yield from packer.rest()

    def rows(batches):
        first, waiting = TaskContext.get().partitionId() << 32, []
        for number, sequence in enumerate(packed(batches)):
            offset = 0
            for piece in sequence:
                waiting.append((piece.key, piece.start, piece.length, piece.ids, piece.doc_tokens, first + number, offset))
                offset += piece.length
            if len(waiting) >= BATCH_ROWS:
                yield _batch(waiting)
                waiting = []
        if waiting:
            yield _batch(waiting)

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(rows, ", ".join(f"{name} {kind}" for name, (kind, _) in _COLUMNS.items())).withColumnRenamed("key", key))


_COLUMNS = {"key": ("long", pa.int64()), "start": ("long", pa.int64()), "length": ("long", pa.int64()), "ids": ("binary", pa.binary()),
            "doc_tokens": ("long", pa.int64()), "sequence_id": ("long", pa.int64()), "offset": ("long", pa.int64())}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), _COLUMNS.values())], [*_COLUMNS])


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    vocabulary = tokenizer_text(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(corpus_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
