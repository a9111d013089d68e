"""Grouped k-means: one independent Lloyd fit per group, all groups in one computation.

MLlib fits one model per call and ``applyInPandas`` would put a whole group in
one task's memory. Here every round is one distributed job over the persisted
points: a broadcast join with one wide row of centers per still-moving group,
the unrolled nearest-center expression, and a partial-then-final aggregate
whose shuffle carries only groups x k rows per task. Like MLlib, the small
per-cluster sums come back to the driver, which moves the centers; a group
stops as soon as none of its centers moved more than ``tol``, so its result
never depends on other groups.

When groups x k is too large to hold on the driver (checked against
``SMALL_TABLE_ROWS``), the centers stay a checkpointed DataFrame, are joined
with a shuffle and are updated by a DataFrame join instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverpoint.operators.assign import CENTER_PREFIX, assign_nearest, cluster_sums, with_nearest
from hoverpoint.session import (POINTS_STORAGE, SMALL_TABLE_ROWS, local_frame, materialize_small,
                                small_shuffle_rounds)

DEFAULT_MAX_ITER = 100
DEFAULT_TOL = 1e-4


def lloyd_rounds(points: DataFrame, seeds: DataFrame, group_cols: list[str], feat_cols: list[str],
                 k: int, max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
                 persist_points: bool = True, shrink: bool = True) -> DataFrame:
    """Run Lloyd rounds from ``seeds`` until each group converges or ``max_iter``.

    ``points`` holds the group and feature columns; ``seeds`` holds
    ``(group..., center_id, features...)``. Returns the final centers in the
    same layout. A center that gets no points keeps its place. With ``shrink``,
    points of groups that still move are stored apart as their number falls.
    """
    if not group_cols:
        out = lloyd_rounds(points.withColumn("_g", F.lit(0)), seeds.withColumn("_g", F.lit(0)),
                           ["_g"], feat_cols, k, max_iter, tol, persist_points, shrink)
        return out.drop("_g")
    pts = points.select(*group_cols, *feat_cols)
    if persist_points:
        pts = pts.persist(POINTS_STORAGE)
    seeds = seeds.select(*group_cols, F.col("center_id").cast("int"),
                         *[F.col(f).cast("double").alias(f) for f in feat_cols])
    try:
        rows = seeds.limit(SMALL_TABLE_ROWS + 1).collect()
        if len(rows) <= SMALL_TABLE_ROWS:
            return _lloyd_on_driver(pts, rows, seeds.schema, group_cols, feat_cols, k, max_iter, tol, shrink)
        return _lloyd_distributed(pts, seeds, group_cols, feat_cols, k, max_iter, tol)
    finally:
        if persist_points:
            pts.unpersist()


def _lloyd_on_driver(pts: DataFrame, seed_rows: list, schema: T.StructType, group_cols: list[str],
                     feat_cols: list[str], k: int, max_iter: int, tol: float, shrink: bool) -> DataFrame:
    spark = pts.sparkSession
    ng, nf = len(group_cols), len(feat_cols)
    centers: dict[tuple, dict[int, list[float]]] = {}
    for r in seed_rows:
        centers.setdefault(tuple(r[:ng]), {})[r[ng]] = [float(v) for v in r[ng + 1:]]
    active = set(centers)
    group_fields = [schema[g] for g in group_cols]
    wide_schema = T.StructType(group_fields + [
        T.StructField(f"{CENTER_PREFIX}{j}_{i}", T.DoubleType(), True)
        for j in range(1, k + 1) for i in range(nf)])
    with small_shuffle_rounds(spark, pts.rdd.getNumPartitions() * len(active) * k):
        _driver_rounds(pts, centers, active, wide_schema, group_cols, feat_cols, k, max_iter, tol, shrink)
    out = [(*g, cid, *c) for g, cs in centers.items() for cid, c in sorted(cs.items())]
    return local_frame(spark, out, schema)


def _driver_rounds(pts, centers, active, wide_schema, group_cols, feat_cols, k, max_iter, tol, shrink) -> None:
    ng, nf = len(group_cols), len(feat_cols)
    working, in_working = pts, len(active)
    try:
        for _ in range(max_iter):
            if not active:
                break
            if shrink and len(active) * 2 <= in_working:
                working = _shrink(working, pts, active, wide_schema, group_cols)
                in_working = len(active)
            _one_round(working, centers, active, wide_schema, group_cols, feat_cols, k, tol, ng, nf)
    finally:
        if working is not pts:
            working.unpersist()


def _shrink(working: DataFrame, original: DataFrame, active: set, wide_schema: T.StructType,
            group_cols: list[str]) -> DataFrame:
    """Keep only the points of still-moving groups, so later rounds scan less."""
    keys = local_frame(original.sparkSession, sorted(active), T.StructType(wide_schema.fields[:len(group_cols)]))
    smaller = working.join(F.broadcast(keys), group_cols, "left_semi").persist(POINTS_STORAGE)
    smaller.count()
    if working is not original:
        working.unpersist()
    return smaller


def _one_round(pts: DataFrame, centers: dict, active: set, wide_schema: T.StructType, group_cols: list[str],
               feat_cols: list[str], k: int, tol: float, ng: int, nf: int) -> None:
    """One Lloyd round for the active groups: a single scan-join-aggregate job, then moves on the driver."""
    wide_rows = []
    for g in active:
        vals = []
        for j in range(1, k + 1):
            c = centers[g].get(j)
            vals.extend(c if c is not None else [None] * nf)
        wide_rows.append((*g, *vals))
    stats = (with_nearest(_attach_centers(pts, wide_rows, wide_schema, group_cols), feat_cols, k)
             .select(*group_cols, "center_id", *feat_cols)
             .groupBy(*group_cols, "center_id")
             .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"sum_{f}") for f in feat_cols])
             .collect())
    moved: dict[tuple, float] = {g: 0.0 for g in active}
    for r in stats:
        g, cid, n = tuple(r[:ng]), r[ng], r[ng + 1]
        if n <= 0:
            continue
        old = centers[g][cid]
        new = [r[ng + 2 + i] / n for i in range(nf)]
        d = math.sqrt(sum((a - b) * (a - b) for a, b in zip(new, old)))
        moved[g] = max(moved[g], d)
        centers[g][cid] = new
    active.intersection_update({g for g in active if moved[g] > tol})


def _attach_centers(pts: DataFrame, wide_rows: list[tuple], wide_schema: T.StructType,
                    group_cols: list[str]) -> DataFrame:
    """Points of the listed groups joined with their group's wide center row.

    The centers are a driver-side local relation of at most
    ``SMALL_TABLE_ROWS`` rows, so they are broadcast; the generated code is the
    same every round, only the broadcast data changes.
    """
    wide = local_frame(pts.sparkSession, wide_rows, wide_schema)
    return pts.join(F.broadcast(wide), group_cols)


def _lloyd_distributed(pts: DataFrame, seeds: DataFrame, group_cols: list[str], feat_cols: list[str],
                       k: int, max_iter: int, tol: float) -> DataFrame:
    keys = [*group_cols, "center_id"]
    centers, small = materialize_small(seeds.withColumn("_active", F.lit(True)))
    for _ in range(max_iter):
        active = centers.where("_active")
        stats = cluster_sums(
            assign_nearest(pts, active.drop("_active"), group_cols, feat_cols, k, small),
            group_cols, feat_cols)
        upd = centers.join(stats, keys, "left")
        moved_terms = []
        new_cols = []
        for f in feat_cols:
            new = F.when(F.col("_active") & (F.col("n") > 0), F.col(f"sum_{f}") / F.col("n")).otherwise(F.col(f))
            new_cols.append(new.alias(f))
            moved_terms.append((new - F.col(f)) * (new - F.col(f)))
        moved = F.sqrt(sum(moved_terms[1:], moved_terms[0]))
        upd = upd.select(*keys, *new_cols, "_active", moved.alias("_moved"))
        group_moved = F.max("_moved").over(Window.partitionBy(*group_cols))
        upd = upd.withColumn("_active", F.col("_active") & (group_moved > F.lit(tol))).drop("_moved")
        centers, small = materialize_small(upd)
        if centers.where("_active").limit(1).count() == 0:
            break
    return centers.drop("_active")


def assign_final(points: DataFrame, centers: DataFrame, group_cols: list[str], feat_cols: list[str],
                 k: int, keep: list[str] | None = None) -> DataFrame:
    """Assign points to final centers, broadcasting the centers only if checked small."""
    centers, small = materialize_small(centers)
    if not group_cols:
        points = points.withColumn("_g", F.lit(0))
        centers = centers.withColumn("_g", F.lit(0))
        out = assign_nearest(points, centers, ["_g"], feat_cols, k, small, keep)
        return out.drop("_g")
    return assign_nearest(points, centers, group_cols, feat_cols, k, small, keep)
