"""Whitening of vectors: uncorrelated components of equal variance, strongest first.

Tasks sum the vectors and then the products of their centred entries; only these
sums, one matrix as wide as a vector, reach the calling program.  There the leading
eigenvalues are found by slicing the spectrum: the signs of the pivots of
LDLᵀ = matrix - shift tell how many eigenvalues exceed the shift.  Bisection by
these counts isolates an eigenvalue, Rayleigh quotient iteration then finds it and
its vector to full precision, and two more counts certify its number.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.tables import corpus_table
from weightwise.session import stage_table

COMPONENTS = 32
#: A single entry serves as pivot if it is at least this part of the largest entry (Bunch and Parlett).
PIVOT = (1 + 17 ** 0.5) / 8
#: Eigenvalues that differ by less than this part of the largest possible one count as equal.
ALIKE = 1e-13


def is_complete(vector: str) -> Column:
    """Whether a vector is not null, has entries, and none of them is null, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))


def _rows(vectors: pa.Array) -> np.ndarray:
    if len(pc.unique(pc.list_value_length(vectors))) > 1:
        raise ValueError("vectors differ in length")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class Sums(NamedTuple):
    """The number of vectors and the total of each of their entries."""
    n: int
    totals: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """The rows less the mean; whole numbers are subtracted exactly and divided last."""
        return (self.n * rows - self.totals) / self.n


def vector_sums(df: DataFrame, vector: str) -> Sums:
    """Count the vectors and sum them by entry; whole numbers are summed exactly.

    All vectors must be complete and equally long.
    """
    kind = "long" if df.schema[vector].dataType.elementType.typeName() in ("integer", "long") else "double"

    def partial(batches):
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                rows = _rows(batch.column(0))
                n, total = n + len(rows), total + rows.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"entry": np.arange(len(total), dtype="i4"), "total": total, "n": np.full(len(total), n)})

    found = (df.select(vector).mapInArrow(partial, f"entry int, total {kind}, n long")
             .groupBy("entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("entry").collect())
    if len({r["n"] for r in found}) > 1:
        raise ValueError(f"vectors in {vector} differ in length")
    return Sums(found[0]["n"] if found else 0, np.array([r["total"] for r in found]))


def covariance(df: DataFrame, vector: str, sums: Sums) -> np.ndarray:
    """The covariance of the vectors' entries, with their number as divisor; entries are centred before multiplying."""
    width = len(sums.totals)
    if not width:
        return np.empty((0, 0))

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                centred = sums.centred(_rows(batch.column(0)))
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"entry": np.arange(width, dtype="i4"), "products": list(total)})

    products = (df.select(vector).mapInArrow(partial, "entry int, products array<double>")
                .groupBy("entry").agg(*[F.sum(F.col("products")[i]).alias(f"p{i}") for i in range(width)]).orderBy("entry"))
    return np.array([r[1:] for r in products.collect()]) / sums.n


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift: the positive pivots of LDLᵀ = matrix - shift."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while left.any():
        size = np.abs(left)
        single = int(size.diagonal().argmax())
        pair = np.unravel_index(size.argmax(), size.shape)
        if size[single, single] >= PIVOT * size[pair]:
            pivot, above = [single], above + (left[single, single] > 0)
        else:  # such a block has one eigenvalue of either sign
            pivot, above = list(pair), above + 1
        rest = np.delete(np.arange(len(left)), pivot)
        across = left[np.ix_(pivot, rest)]
        left = left[np.ix_(rest, rest)] - across.T @ np.linalg.solve(left[np.ix_(pivot, pivot)], across)
    return int(above)


def _rayleigh(matrix: np.ndarray, value: float, found: np.ndarray, size: float, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``value`` and its unit vector, at right angles to the ones found."""
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    for step in range(20):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            value += size * np.finfo(float).eps
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        image = matrix @ vector
        if step:  # the first step turns towards the nearest eigenvalue, the others follow the quotient
            value = float(vector @ image)
            if np.linalg.norm(image - value * vector) <= 4 * np.finfo(float).eps * size:
                break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Equal eigenvalues get vectors at right angles to each other.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    values, vectors = np.zeros(k), np.eye(k, len(matrix))
    if size == 0:
        return values, vectors
    counts = {-2 * size: len(matrix), 2 * size: 0}
    for i in range(k):
        while True:
            low = max(shift for shift, above in counts.items() if above > i)
            high = min(shift for shift, above in counts.items() if above <= i)
            alike = high - low <= ALIKE * size
            if alike or (counts[low] == i + 1 and counts[high] == i):
                values[i], vectors[i] = _rayleigh(matrix, (low + high) / 2, vectors[:i], size, i)
                near = ALIKE * size
                if alike or count_above(matrix, values[i] - near) > i >= count_above(matrix, values[i] + near):
                    break
            counts[(low + high) / 2] = count_above(matrix, (low + high) / 2)
    return values, vectors


class Whitening(NamedTuple):
    """What whitening needs: sums, leading eigenvalues, their vectors as rows, and the sum of all eigenvalues."""
    sums: Sums
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def fit_whitening(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Learn the leading components from all rows; vectors must be complete and equally long."""
    sums = vector_sums(df, vector)
    matrix = covariance(df, vector, sums)
    return Whitening(sums, *leading_eigenpairs(matrix, min(components, len(matrix))), float(np.trace(matrix)))


def whiten(df: DataFrame, vector: str, key: str, fitted: Whitening) -> DataFrame:
    """``key``, ``whitened`` and ``deviation`` of each row.

    ``whitened`` has one number per component, NaN for one along which the vectors
    do not vary.  ``deviation`` is the sum of the squares of n * entry - total, exact
    for whole numbers, and null if beyond the range of a long.
    """
    sums, values, vectors, trace = fitted
    with np.errstate(divide="ignore", invalid="ignore"):
        # What rounding leaves of an eigenvalue of 0 is no variance.
        turn = (vectors / np.sqrt(np.where(values > len(sums.totals) * ALIKE * trace, values, np.nan))[:, None]).T

    def rows(batches):
        for batch in batches:
            if len(batch):
                far = sums.n * _rows(batch.column(1)) - sums.totals
                fits = (far.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                deviation = (np.where(fits[:, None], far, 0).astype(np.int64) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(list(far / sums.n @ turn), pa.list_(pa.float64())), pa.array(deviation, mask=~fits)],
                    ["key", "whitened", "deviation"])

    kind = df.schema[key].dataType.simpleString()
    return (df.select(F.col(key).alias("key"), vector).mapInArrow(rows, f"key {kind}, whitened array<double>, deviation long")
            .withColumnRenamed("key", key))


def identity_error(df: DataFrame, vector: str = "whitened") -> float | None:
    """The largest entry of the vectors' covariance minus the identity; null without vectors or components."""
    off = covariance(df, vector, vector_sums(df, vector))
    off = np.abs(off - np.eye(len(off)))[np.ix_(*2 * [~np.isnan(off.diagonal())])]
    return float(off.max()) if off.size else None


def whitened_components(df: DataFrame, vector: str = "embedding", key: str = "vec_id",
                        components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the whitened value, and how good the whitening is.

    Entries become whole numbers, 64 steps to the unit, so that sums are exact.
    Vectors that are null, empty or incomplete are left out; repeated ones count
    each time.  A component without variance has null values.
    """
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    whole = df.where(is_complete(vector)).select(key, steps.alias("steps"))
    fitted = fit_whitening(whole, "steps", components)
    rows = stage_table(whiten(whole, "steps", key, fitted), "whitened")
    error = identity_error(rows)
    share = F.array(*[F.lit(float(v / fitted.trace) if fitted.trace else 0.0) for v in fitted.values]).cast("array<double>")
    return (rows.select(key, "deviation", F.posexplode("whitened").alias("at", "value"))
            .select(key, (F.col("at") + 1).alias("component"), F.lit(fitted.sums.n).cast("long").alias("n"), "deviation",
                    F.when(~F.isnan("value"), F.col("value")).alias("whitened"),
                    F.get(share, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whitened_components(corpus_table(spark, data_dir, "embeddings"))
