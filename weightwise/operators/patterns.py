"""Frequent sequences of items, found level by level.

A sequence can only be frequent if all that is left of it without one of its items
is.  So each pass over the rows counts just the sequences that the last level
allows, one item longer each time, until none is left.  The sequences to count form
a tree of common beginnings, which a row walks down as far as it goes; tasks send
one sum per sequence.  A set of items is the sequence of its items in order.
"""

from __future__ import annotations

from bisect import bisect_right
from typing import Iterable, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Found(NamedTuple):
    """How many rows hold a sequence, and their weight."""
    rows: int
    weight: float


def _tree(sequences: Iterable[tuple[int, ...]]) -> dict:
    """Nested branches by item; a sequence's number stands under None where it ends."""
    root: dict = {}
    for number, sequence in enumerate(sequences):
        branch = root
        for item in sequence:
            branch = branch.setdefault(item, {})
        branch[None] = number
    return root


def _held(items: list[int], tree: dict) -> list[int]:
    """The numbers of the sequences that occur in the items in order, with or without others between."""
    places: dict[int, list[int]] = {}
    for at, item in enumerate(items):
        places.setdefault(item, []).append(at)
    held, walk = [], [(tree, -1)]
    while walk:
        branch, last = walk.pop()
        for item in (branch if len(branch) < len(places) else [*places, None]):
            if item is None:
                if None in branch:
                    held.append(branch[None])
            elif item in places and item in branch:
                later = bisect_right(places[item], last)  # the first place behind the last item
                if later < len(places[item]):
                    walk.append((branch[item], places[item][later]))
    return held


def count_sequences(df: DataFrame, items: str, weight: str, sequences: list[tuple[int, ...]]) -> dict[tuple[int, ...], Found]:
    """Rows and weight for each of the sequences that occurs at all."""
    shared = df.sparkSession.sparkContext.broadcast(_tree(sequences))

    def partial(batches):
        rows, weights = {}, {}
        for batch in batches:
            for own, w in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number in _held(own, shared.value):
                    rows[number] = rows.get(number, 0) + 1
                    weights[number] = weights.get(number, 0.0) + w
        yield pa.RecordBatch.from_arrays([pa.array([*rows], pa.int64()), pa.array([*rows.values()], pa.int64()),
                                          pa.array([*weights.values()], pa.float64())], ["number", "rows", "weight"])

    found = (df.select(items, F.col(weight).cast("double")).mapInArrow(partial, "number long, rows long, weight double")
             .groupBy("number").agg(F.sum("rows"), F.sum("weight")).collect())
    return {sequences[number]: Found(rows, total) for number, rows, total in found}


def frequent_sequences(df: DataFrame, items: str, weight: str, least: float, within: int | None = None) -> dict[tuple[int, ...], Found]:
    """All sequences that rows with at least the weight ``least`` hold, of any length.

    ``items`` is an array of whole numbers without nulls; a sequence that names an
    item twice needs it twice.  With ``within``, only sequences that have this item
    count.  ``df`` is read once per length and should be a written table.  The
    program that calls this holds all frequent sequences, so ``least`` must keep
    them few.
    """
    singles = {(r[0],): Found(r[1], r[2]) for r in
               df.select(F.explode(F.array_distinct(items)).alias("item"), F.col(weight).cast("double").alias("w"))
               .groupBy("item").agg(F.count(F.lit(1)), F.sum("w").alias("w")).where(F.col("w") >= least).collect()}
    level = {s: f for s, f in singles.items() if within in (None, s[0])}
    every = dict(level)
    while level:
        longer = {s for old in level for item in singles for s in (old + item, item + old)}

        def possible(sequence: tuple[int, ...]) -> bool:
            shorter = (sequence[:i] + sequence[i + 1:] for i in range(len(sequence)))
            return all(s in level for s in shorter if within is None or within in s)
        tried = sorted(filter(possible, longer))
        if not tried:
            break
        level = {s: f for s, f in count_sequences(df, items, weight, tried).items() if f.weight >= least}
        every |= level
    return every
