"""Weighted linear regression of quantiles.

The loss of a quantile regression has kinks, one at every row.  Rounded off over a
width e, it exceeds the true loss by at most e * ln 2 and is smooth, so steps from
sums over all rows find its minimum.  The width shrinks until that excess no longer
matters.  Each pass over the rows tries several steps for all quantiles at once:
Newton steps, which are fast near the minimum, and steps to the minimum of a
parabola that lies above the loss, which always lead down.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightwise.session import stage_table

#: The loss may exceed the least possible by this part of it, or by this amount if that is more.
TOLERANCE, LEAST_LOSS = 1e-4, 1e-6
#: Parts of a Newton step, and multiples of a safe one, that are tried together.
NEWTON_PARTS, SAFE_PARTS = (1.0, 0.5, 0.2, 0.05), (1.0, 1.9, 4.0)
PASSES = 500


@dataclass
class _Search:
    """Where the search for one quantile's coefficients stands."""
    quantile: float
    width: float
    at: np.ndarray
    steps: list[np.ndarray]
    smooth: float = math.inf
    best: np.ndarray | None = None
    loss: float = math.inf
    done: bool = False


def _sums(rows: DataFrame, tries: list[tuple[float, float, np.ndarray]]) -> np.ndarray:
    """For each (quantile, width, coefficients): true loss, smooth loss, the latter's slope, its curvature and a safe one."""
    quantiles, widths = (np.array([t[i] for t in tries]) for i in (0, 1))
    b = np.stack([t[2] for t in tries], axis=1)
    k = len(b)

    def partial(batches):
        total = np.zeros((len(tries), 2 + k + 2 * k * k))
        for batch in batches:
            w, y, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.stack(x, axis=1)
            rest = y[:, None] - x @ b
            below = np.maximum(-rest, 0)
            # ln(1 + exp(-rest / width)), and how far each row counts as below the prediction
            soft = np.exp(-np.abs(rest) / widths)
            side = np.where(rest > 0, soft, 1) / (1 + soft)
            total[:, 0] += w @ (quantiles * rest + below)
            total[:, 1] += w @ (quantiles * rest + below + widths * np.log1p(soft))
            total[:, 2:2 + k] += (w[:, None] * (side - quantiles)).T @ x
            ratio = np.abs(rest) / (2 * widths)
            safe = np.divide(np.tanh(ratio), ratio, out=np.ones_like(ratio), where=ratio > 1e-8) / 4
            for at, bend in ((2 + k, side * (1 - side)), (2 + k + k * k, safe)):
                products = np.einsum("nt,ni,nj->tij", w[:, None] * bend / widths, x, x, optimize=True)
                total[:, at:at + k * k] += products.reshape(len(tries), -1)
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(tries), dtype="i4"), "sums": list(total)})

    found = (rows.mapInArrow(partial, "i int, sums array<double>").groupBy("i")
             .agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(2 + k + 2 * k * k)]).orderBy("i").collect())
    return np.array([r[1:] for r in found])


def quantile_regression(df: DataFrame, y: Column, predictors: Mapping[str, Column], weight: str,
                        quantiles: Sequence[float]) -> DataFrame:
    """One row per quantile and term, the intercept first: quantile, term, n, estimate and loss.

    The loss is the weighted mean of q * r for residuals r >= 0 and (q - 1) * r for
    others; it is at most a ten-thousandth above the least possible.  Where several
    coefficients reach that, one choice is returned.  Without rows estimate and loss
    are null.  Rows must have no null in the variables and positive weights.
    """
    terms, names = ["intercept", *predictors], [f"x{i}" for i in range(1, len(predictors) + 1)]
    rows = stage_table(df.select(F.col(weight).cast("double").alias("w"), y.cast("double").alias("y"),
                                 *[c.cast("double").alias(n) for n, c in zip(names, predictors.values())]), "quantile_rows")
    columns = ["y", *names]
    about = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), *[F.avg(c).alias(f"{c}m") for c in columns],
                     *[F.stddev_pop(c).alias(f"{c}s") for c in columns]).first()
    found: list[tuple] = [(float(q), term, about["n"], None, None) for q in quantiles for term in terms]
    if about["n"]:
        centre, spread = (np.array([about[f"{c}{kind}"] for c in columns]) for kind in "ms")
        spread[spread <= 1e-12 * np.abs(centre)] = 1.0  # a constant
        scaled = rows.select((F.col("w") / about["w"]).alias("w"), (F.col("y") - float(centre[0])).alias("y"), F.lit(1.0).alias("x0"),
                             *[((F.col(c) - float(m)) / float(s)).alias(c) for c, m, s in zip(names, centre[1:], spread[1:])])
        searches = _minimum(scaled, [float(q) for q in quantiles], len(terms), float(spread[0]))
        found = []
        for s in searches:
            slopes = s.best[1:] / spread[1:]
            estimates = [centre[0] + s.best[0] - slopes @ centre[1:], *slopes]
            found += [(s.quantile, term, about["n"], float(b), s.loss) for term, b in zip(terms, estimates)]
    return df.sparkSession.createDataFrame(found, "quantile double, term string, n bigint, estimate double, loss double")


def _minimum(rows: DataFrame, quantiles: list[float], k: int, spread: float) -> list[_Search]:
    stay = [np.zeros(k)]
    searches = [_Search(q, spread, np.zeros(k), stay) for q in quantiles]
    for _ in range(PASSES):
        tried = [(s, s.at + step) for s in searches if not s.done for step in s.steps]
        if not tried:
            break
        sums = _sums(rows, [(s.quantile, s.width, b) for s, b in tried])
        for s in {id(s): s for s, _ in tried}.values():
            own = [(total, b) for (other, b), total in zip(tried, sums) if other is s]
            loss, b = min(((float(total[0]), b) for total, b in own), key=lambda found: found[0])
            if loss < s.loss:
                s.loss, s.best = loss, b
            total, b = min(own, key=lambda found: found[0][1])
            better, left = total[1] < s.smooth, 0.0
            if better:
                s.at, s.smooth, slope = b, float(total[1]), total[2:2 + k]
                # Where predictors are dependent, or no row lies near, some direction has no curvature.
                newton, safe = (-np.linalg.lstsq(bend, slope, rcond=1e-12)[0] for bend in total[2 + k:].reshape(2, k, k))
                s.steps = [part * newton for part in NEWTON_PARTS] + [part * safe for part in SAFE_PARTS]
                left = -slope @ newton / 2 if np.linalg.norm(slope) > 0 else 0.0
                left = max(left, -slope @ safe / 2)
            allowed = max(TOLERANCE * s.loss, LEAST_LOSS) / 4
            if left <= min(allowed, s.width) / 10:  # what is left to gain at this width
                s.done = s.width * math.log(2) <= allowed
                # Look closer from the same place, whose loss is then measured anew.
                s.width, s.smooth, s.steps = s.width / 4, math.inf, stay
    return searches
