"""Weighted logistic regression by Newton steps on sums that Spark adds up."""

from __future__ import annotations

from typing import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightwise.operators.regression import DEPENDENT
from weightwise.session import stage_table

#: A coefficient without a finite best value moves on by about 1 a step; others settle long before.
STEPS = 40
#: Steps end when no prediction's logit can move by more than this.
SETTLED = 1e-9


def logistic_regression(df: DataFrame, y: Column, predictors: Mapping[str, Column], weight: str) -> DataFrame:
    """One row per term, the intercept first: term, n, estimate, odds_ratio and std_error.

    The estimates maximise the weighted log-likelihood of ``y`` (0 or 1).
    ``std_error`` is the robust (sandwich) one.  All but ``n`` are null if there is
    no unique finite maximum: without rows, with linearly dependent predictors, or
    if some combination of them tells the two outcomes apart.  Rows must have no
    null in the variables and positive weights.
    """
    terms = ["intercept", *predictors]
    k, names = len(terms), [f"_x{i}" for i in range(1, len(terms))]
    rows = stage_table(df.select(F.col(weight).cast("double").alias("_w"), y.cast("double").alias("_y"),
                                 *[c.cast("double").alias(n) for n, c in zip(names, predictors.values())]), "logistic_rows")
    about = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_w").alias("w"), *[F.avg(c).alias(f"{c}m") for c in names],
                     *[(F.max(c) - F.min(c)).alias(f"{c}r") for c in names]).first()
    found = _maximum(rows, about, names) if about["n"] and all(about[f"{c}r"] > 0 for c in names) else None
    estimates, errors = (found[0].tolist(), found[1].tolist()) if found else ([None] * k, [None] * k)
    return df.sparkSession.createDataFrame(
        [(term, about["n"], b, None if b is None else float(np.exp(b)), e) for term, b, e in zip(terms, estimates, errors)],
        "term string, n bigint, estimate double, odds_ratio double, std_error double")


def _maximum(rows: DataFrame, about, names: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Estimates and standard errors, or None without a unique finite maximum."""
    k = len(names) + 1
    centre, spread = (np.array([about[f"{c}{kind}"] for c in names]) for kind in "mr")
    # Centred predictors with a range of 1 keep the sums well-behaved; so do weights of about 1.
    x = [F.lit(1.0), *[(F.col(c) - float(m)) / float(r) for c, m, r in zip(names, centre, spread)]]
    scaled = rows.select((F.col("_w") / about["w"]).alias("w"), F.col("_y").alias("y"), *[c.alias(f"x{i}") for i, c in enumerate(x)])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def sums(b: np.ndarray, spread_of_scores: bool = False) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, its slope, and the products weighted by p(1-p) or by the squared scores."""
        logit = sum((F.col(f"x{i}") * float(v) for i, v in enumerate(b)), F.lit(0.0))
        at = scaled.withColumn("logit", logit).withColumn("p", 1 / (1 + F.exp(-F.col("logit"))))
        rest = F.col("y") - F.col("p")
        factor = (F.col("w") * rest) ** 2 if spread_of_scores else F.col("w") * F.col("p") / (1 + F.exp("logit"))
        at = at.withColumns({"score": F.col("w") * rest, "factor": factor,
                             "fit": F.col("w") * (F.col("y") * F.col("logit") - F.greatest("logit", F.lit(0.0))
                                                  - F.log1p(F.exp(-F.abs("logit"))))})
        row = at.agg(F.sum("fit"), *[F.sum(F.col("score") * F.col(f"x{i}")) for i in range(k)],
                     *[F.sum(F.col("factor") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).first()
        products = np.zeros((k, k))
        for (i, j), value in zip(pairs, row[k + 1:]):
            products[i, j] = products[j, i] = value
        return row[0], np.array(row[1:k + 1]), products

    b = np.zeros(k)
    fit, slope, products = sums(b)
    for _ in range(STEPS):
        size = np.sqrt(np.diag(products))
        if not (size > 0).all() or np.linalg.eigvalsh(products / np.outer(size, size))[0] <= DEPENDENT:
            return None
        step = np.linalg.solve(products / np.outer(size, size), slope / size) / size
        settled = np.abs(step).max() <= SETTLED
        tried = sums(b + step)
        while tried[0] < fit and not settled:
            step = step / 2
            tried = sums(b + step)
            settled = np.abs(step).max() <= SETTLED
        b, (fit, slope, products) = b + step, tried
        if settled:
            inverse = np.linalg.inv(products)
            # Back from centred predictors with a range of 1 to those given.
            back = np.diag(np.append(1.0, 1 / spread))
            back[0, 1:] = -centre / spread
            errors = np.diag(back @ inverse @ sums(b, spread_of_scores=True)[2] @ inverse @ back.T)
            return back @ b, np.sqrt(np.maximum(errors, 0))
    return None
