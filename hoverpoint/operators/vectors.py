"""k-means on array-valued points of many dimensions.

For two or three coordinates the unrolled column expressions of
:mod:`hoverpoint.operators.assign` are fastest. With tens of dimensions the
unrolled expression grows to thousands of terms and code generation stalls,
so each round instead runs numpy inside the tasks: every partition finds the
nearest center of each of its points and emits only its partial count and
per-dimension sums per center (k x d numbers), which a small aggregate
combines. The points never leave their partitions.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoverpoint.session import small_shuffle_rounds

# The task code of this module runs in Python workers; ship it with the closure.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = "center_id int, n long, sums array<double>, sum_d2 double"


def _partials(vec_col: str, centers: list[list[float]]):
    def run(frames):
        import numpy as np
        import pandas as pd

        c = np.array(centers, dtype="float64")
        k, d = c.shape
        n = np.zeros(k, dtype="int64")
        s = np.zeros((k, d))
        d2sum = np.zeros(k)
        for pdf in frames:
            if pdf.empty:
                continue
            x = np.stack(pdf[vec_col].to_numpy()).astype("float64")
            dist = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
            lab = dist.argmin(axis=1)
            n += np.bincount(lab, minlength=k)
            np.add.at(s, lab, x)
            d2sum += np.bincount(lab, weights=dist[np.arange(len(x)), lab], minlength=k)
        rows = [(j + 1, int(n[j]), s[j].tolist(), float(d2sum[j])) for j in range(k) if n[j] > 0]
        yield pd.DataFrame(rows, columns=["center_id", "n", "sums", "sum_d2"])
    return run


def cluster_sums(points: DataFrame, vec_col: str, centers: list[list[float]]) -> dict[int, tuple]:
    """Count, per-dimension sums and squared-distance sum per nearest center."""
    dims = len(centers[0])
    parts = points.select(vec_col).mapInPandas(_partials(vec_col, centers), PARTIAL_SCHEMA)
    out = (parts.groupBy("center_id")
           .agg(F.sum("n").alias("n"), F.sum("sum_d2").alias("sum_d2"),
                *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dims)])
           .collect())
    return {r["center_id"]: (r["n"], [r[f"s{i}"] for i in range(dims)], r["sum_d2"]) for r in out}


def lloyd_vectors(points: DataFrame, vec_col: str, seeds: list[list[float]], max_iter: int, tol: float
                  ) -> tuple[list[list[float]], dict[int, tuple]]:
    """Lloyd rounds from ``seeds`` until no center moves more than ``tol``; returns centers and final sums."""
    import math

    centers = [list(map(float, c)) for c in seeds]
    with small_shuffle_rounds(points.sparkSession, points.rdd.getNumPartitions() * len(centers)):
        for _ in range(max_iter):
            stats = cluster_sums(points, vec_col, centers)
            moved = 0.0
            for j, (n, sums, _) in stats.items():
                new = [v / n for v in sums]
                moved = max(moved, math.sqrt(sum((a - b) * (a - b) for a, b in zip(new, centers[j - 1]))))
                centers[j - 1] = new
            if moved <= tol:
                break
        final = cluster_sums(points, vec_col, centers)
    return centers, final
