"""Nearest-center assignment and per-cluster statistics.

Centers are kept in long form, one row per ``(group..., center_id)``. To assign
points they are pivoted to one wide row per group and joined to the points on
the group keys; the nearest center is then an unrolled ``least`` over the k
squared distances plus a ``CASE`` for its id (see :func:`with_nearest`), which stays inside whole-stage
code generation (higher-order array functions would not). A missing center
has a null distance, which ``least`` skips, so groups with fewer than k
centers work unchanged. Ties go to the lowest ``center_id`` because the
``CASE`` tests the centers in id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoverpoint.session import broadcast_if

CENTER_PREFIX = "_c"
CONSTANT_GROUP = "_all"


def wide_centers(centers: DataFrame, group_cols: list[str], feat_cols: list[str], k: int,
                 prefix: str = CENTER_PREFIX) -> DataFrame:
    """One row per group with columns ``{prefix}{j}_{i}`` for center j and feature i."""
    aggs = [
        F.max(F.when(F.col("center_id") == F.lit(j), F.col(f))).alias(f"{prefix}{j}_{i}")
        for j in range(1, k + 1)
        for i, f in enumerate(feat_cols)
    ]
    return centers.groupBy(*group_cols).agg(*aggs)


def squared_distance(feat_cols: list[str], center_cols: list[str]) -> Column:
    """Sum over features of (x - c) * (x - c), in feature order."""
    terms = [(F.col(f) - F.col(c)) * (F.col(f) - F.col(c)) for f, c in zip(feat_cols, center_cols)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def with_nearest(df: DataFrame, feat_cols: list[str], k: int, prefix: str = CENTER_PREFIX) -> DataFrame:
    """Adds ``dist2`` and ``center_id`` of the nearest present center to a frame with wide centers.

    The k squared distances are computed once as columns of their own
    projection; ``least`` of them is the minimum (nulls of missing centers are
    skipped) and a ``CASE`` picks the lowest center id at that minimum. Spark
    keeps the two projections apart because the second uses each distance
    twice, so no distance is evaluated twice and the generated code stays
    small even for many dimensions.
    """
    names = [f"_d{j}" for j in range(1, k + 1)]
    dists = [squared_distance(feat_cols, [f"{prefix}{j}_{i}" for i in range(len(feat_cols))]).alias(n)
             for j, n in zip(range(1, k + 1), names)]
    withd = df.select("*", *dists)
    best = F.col(names[0]) if k == 1 else F.least(*[F.col(n) for n in names])
    pick = F.when(F.col(names[0]) == best, F.lit(1))
    for j in range(2, k + 1):
        pick = pick.when(F.col(names[j - 1]) == best, F.lit(j))
    return withd.withColumn("dist2", best).withColumn("center_id", pick).drop(*names)


def assign_nearest(points: DataFrame, centers: DataFrame, group_cols: list[str], feat_cols: list[str],
                   k: int, centers_small: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Points of groups that have centers, with ``center_id`` and ``dist2`` of the nearest.

    ``centers_small`` must only be true when the center table's row count was
    checked; then the wide centers are broadcast and the points never shuffle.
    """
    keep = list(points.columns) if keep is None else keep
    if not group_cols:
        points = points.withColumn(CONSTANT_GROUP, F.lit(0))
        centers = centers.withColumn(CONSTANT_GROUP, F.lit(0))
        group_cols = [CONSTANT_GROUP]
    wide = wide_centers(centers, group_cols, feat_cols, k)
    joined = points.join(broadcast_if(wide, centers_small), group_cols)
    return with_nearest(joined, feat_cols, k).select(*[F.col(c) for c in keep], "center_id", "dist2")


def cluster_sums(assigned: DataFrame, group_cols: list[str], feat_cols: list[str]) -> DataFrame:
    """Count and coordinate sums per ``(group..., center_id)``.

    A partial aggregate runs before the shuffle, so only groups x k rows per
    task cross the network whatever the number of points.
    """
    return assigned.groupBy(*group_cols, "center_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f).alias(f"sum_{f}") for f in feat_cols],
    )
