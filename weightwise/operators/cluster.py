"""Weighted k-means over all rows.

A first guess comes from a bounded sample.  Each pass then assigns every row to the
nearest centre and moves the centres to their rows' means, until hardly any weight
would change its centre.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many different points, drawn by a hash, give the first guess.
SAMPLE = 10_000
#: Passes end when the rows with another nearest centre have at most this part of all weight.
MOVING = 0.001
#: The first guess is the best of so many.
TRIES = 10


class Clusters(NamedTuple):
    """Centres that decide a row's cluster, the means of the clusters made so, and their weights."""
    deciding: np.ndarray
    means: np.ndarray
    weights: np.ndarray


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, exactly 0 for equal points."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _first_guess(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Centres among the sample: spread out at random, improved, the best of several tries."""
    draw, best, least = np.random.default_rng(0), points[:k], np.inf
    for _ in range(TRIES):
        centres = points[[draw.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            chance = weights * _distances(points, centres).min(axis=1)
            centres = np.vstack([centres, points[draw.choice(len(points), p=chance / chance.sum())]])
        for _ in range(20):
            nearest = _distances(points, centres).argmin(axis=1)
            used = np.unique(nearest)
            centres[used] = [np.average(points[nearest == i], axis=0, weights=weights[nearest == i]) for i in used]
        far = _distances(points, centres)
        loss = weights @ far.min(axis=1)
        if len(np.unique(far.argmin(axis=1))) == k and loss < least:
            best, least = centres, loss
    return best


def weighted_clusters(df: DataFrame, point: str, weight: str, k: int) -> Clusters:
    """Group rows into ``k`` clusters, or as many as there are different points if these are fewer.

    ``point`` is an array of numbers without nulls, of equal length in all rows;
    weights are positive.  No row's cluster has a mean farther away than another
    one's, except for rows with at most a thousandth of all weight.  ``df`` is read
    once per pass and should be a written table.  Same rows, same result.
    """
    drawn = (df.groupBy(point).agg(F.sum(weight).alias("w")).orderBy(F.xxhash64(point), point).limit(SAMPLE).collect())
    if not drawn:
        return Clusters(*np.empty((2, 0, 0)), np.empty(0))
    points, weights = np.array([r[0] for r in drawn], dtype=float), np.array([r[1] for r in drawn], dtype=float)
    k = min(k, len(points))
    deciding = centres = _first_guess(points, weights, k)
    while True:
        sums = _pass(df, point, weight, deciding, centres)
        total, moved = sums["w"].sum(), sums["moved"].sum()
        if deciding is not centres and moved <= MOVING * total:
            return Clusters(deciding, centres, sums["before"])
        means = centres.copy()
        for i in range(k):
            if sums["w"][i] > 0:
                means[i] = sums["sum"][i] / sums["w"][i]
            else:  # nothing is nearest to it any more: start again at the row that is worst served
                means[i] = sums["worst"][sums["far"].argmax()]
        deciding, centres = centres, means


def _pass(df: DataFrame, point: str, weight: str, deciding: np.ndarray, centres: np.ndarray) -> dict[str, np.ndarray]:
    """Per centre: weight and sum of the rows nearest to it, and of those that had another one before."""
    k, width = centres.shape

    def partial(batches):
        w_sum, moved, before, far, total, worst = *np.zeros((4, k)), *np.zeros((2, k, width))
        for batch in batches:
            if len(batch):
                points, w = _points(batch.column(0)), batch.column(1).to_numpy()
                gap = _distances(points, centres)
                old, new = _distances(points, deciding).argmin(axis=1), gap.argmin(axis=1)
                before += np.bincount(old, w, k)
                w_sum += np.bincount(new, w, k)
                moved += np.bincount(new, w * (old != new), k)
                np.add.at(total, new, w[:, None] * points)
                gap = gap.min(axis=1)
                if gap.max() > far[0]:
                    far[0], worst[0] = gap.max(), points[gap.argmax()]
        yield pa.RecordBatch.from_pydict({"i": np.arange(k), "w": w_sum, "moved": moved, "before": before, "far": far,
                                          "worst": list(worst), "sum": list(total)})

    sums = [F.sum(F.col("sum")[i]).alias(f"s{i}") for i in range(width)]
    found = (df.select(point, F.col(weight).cast("double"))
             .mapInArrow(partial, "i long, w double, moved double, before double, far double, worst array<double>, sum array<double>")
             .groupBy("i").agg(F.sum("w").alias("w"), F.sum("moved").alias("moved"), F.sum("before").alias("before"),
                               F.max("far").alias("far"), F.max_by("worst", "far").alias("worst"), *sums).orderBy("i").collect())
    return {**{c: np.array([r[c] for r in found]) for c in ("w", "moved", "before", "far", "worst")},
            "sum": np.array([[r[f"s{i}"] for i in range(width)] for r in found])}


def with_cluster(df: DataFrame, point: str, clusters: Clusters, name: str) -> DataFrame:
    """Add ``name``, the row's cluster from 1 by falling weight, and its ``distance`` to that cluster's mean."""
    def squared(centre: np.ndarray):
        gaps = F.zip_with(point, F.array(*[F.lit(float(v)) for v in centre]), lambda a, b: (a - b) * (a - b))
        return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)

    order = np.argsort(-clusters.weights, kind="stable")
    if not len(order):
        return df.withColumns({name: F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    # Of equally near centres the first one counts, as in the passes.
    choices = [F.struct(squared(clusters.deciding[i]).alias("gap"), F.lit(int(i)).alias("i"), F.lit(rank + 1).alias("rank"),
                        F.sqrt(squared(clusters.means[i])).alias("distance")) for rank, i in enumerate(order)]
    return (df.withColumn("_nearest", F.array_min(F.array(*choices)))
            .withColumns({name: F.col("_nearest.rank"), "distance": F.col("_nearest.distance")}).drop("_nearest"))
