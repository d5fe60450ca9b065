"""Weighted linear regression whose errors allow for clusters of similar rows.

Spark sums the products of the variables, first by cluster and then over all;
only these few sums reach the calling program, which solves for the estimates.
"""

from __future__ import annotations

from typing import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weightwise.session import stage_table

#: Predictors count as dependent if an eigenvalue of their scaled products is below this.
DEPENDENT = 1e-10


def clustered_regression(df: DataFrame, y: Column, predictors: Mapping[str, Column], weight: str,
                         cluster: str) -> DataFrame:
    """One row per predictor: term, n, estimate, std_error and t.

    The estimates minimise the weighted sum of squared residuals.  ``std_error`` is
    the cluster-robust (sandwich) one, without a small-sample factor.  All but ``n``
    are null if the predictors are linearly dependent or there are no rows.  Rows
    must have no null in the variables.
    """
    terms = list(predictors)
    k = len(terms)
    rows = df.select(F.col(cluster).alias("_c"), F.col(weight).cast("double").alias("_w"), y.cast("double").alias("_y"),
                     *[c.cast("double").alias(f"_x{i}") for i, c in enumerate(predictors.values())])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    moments = ([F.sum(F.col("_w") * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"xx_{i}_{j}") for i, j in pairs]
               + [F.sum(F.col("_w") * F.col(f"_x{i}") * F.col("_y")).alias(f"xy_{i}") for i in range(k)])
    clusters = stage_table(rows.groupBy("_c").agg(F.count(F.lit(1)).alias("n"), *moments), "regression_moments")

    total = clusters.agg(*[F.sum(c).alias(c) for c in clusters.columns if c != "_c"]).first()
    n, none = total["n"] or 0, [None] * k
    estimates, errors = none, none
    if n:
        products = _symmetric(total, "xx", k)
        scale = np.sqrt(np.diag(products))
        if (scale > 0).all() and np.linalg.eigvalsh(products / np.outer(scale, scale))[0] > DEPENDENT:
            inverse = np.linalg.inv(products / np.outer(scale, scale)) / np.outer(scale, scale)
            b = inverse @ np.array([total[f"xy_{i}"] for i in range(k)])
            # A cluster's sum of w * x * residual, from its sums of products.
            score = [F.col(f"xy_{i}") - sum(F.col(f"xx_{min(i, j)}_{max(i, j)}") * float(b[j]) for j in range(k))
                     for i in range(k)]
            spread = clusters.agg(*[F.sum(score[i] * score[j]).alias(f"m_{i}_{j}") for i, j in pairs]).first()
            variance = np.diag(inverse @ _symmetric(spread, "m", k) @ inverse)
            estimates, errors = b.tolist(), np.sqrt(np.maximum(variance, 0)).tolist()
    found = [(term, n, e, s, e / s if s else None) for term, e, s in zip(terms, estimates, errors)]
    return df.sparkSession.createDataFrame(found, "term string, n bigint, estimate double, std_error double, t double")


def _symmetric(row, name: str, k: int) -> np.ndarray:
    return np.array([[row[f"{name}_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
