"""Batch queries over the signal history: cleaning views and grouped k-means.

Every public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; ``data_dir`` is a folder holding the landed tables.
Defaults: five centers per UTC hour, at most
100 rounds, tolerance 1e-4, seeds the first distinct points in record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.functions import numbers as N
from hoverpoint.operators import cleaning
from hoverpoint.operators.assign import assign_nearest, cluster_sums
from hoverpoint.operators.kmeans import DEFAULT_MAX_ITER, DEFAULT_TOL, assign_final, lloyd_rounds
from hoverpoint.operators.seeds import first_distinct_seeds, parallel_seeds
from hoverpoint.session import POINTS_STORAGE, materialize_small, spread, work_path
from hoverpoint.sinks.tables import overwrite_table, read_versions, write_versions
from hoverpoint.sources.history import read_history
from hoverpoint.sources.tables import (BATCH_CENTERS, SIGNAL_HISTORY, normalize_centers, read_table,
                                       table_path)

FEATURES = ["lon", "lat"]
DEFAULT_K = 5
CENTER_COLUMNS = ["hour", "center_id", "lon", "lat"]


# ---------------------------------------------------------------- cleaning views

def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, SIGNAL_HISTORY))


def valid_points(spark: SparkSession, data_dir: str, extra: list[str] = ()) -> DataFrame:
    """Valid history points: ``rec_id, lon, lat, epoch, hour`` plus ``extra``."""
    return cleaning.valid_points(history(spark, data_dir), extra=list(extra))


def typed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(spark, data_dir)


def signal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.signal_rejects(history(spark, data_dir))


def utc_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.epoch_hours(history(spark, data_dir))


def without_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_header_rows(history(spark, data_dir))


def points_in_hours(spark: SparkSession, data_dir: str, hours: tuple[int, ...] = (0, 20)) -> DataFrame:
    """Valid points of the chosen UTC hours of the day, all dates pooled."""
    pts = valid_points(spark, data_dir)
    return pts.where(F.col("hour").isin(list(hours))).select("rec_id", "lon", "lat", "hour")


def feature_vectors(spark: SparkSession, data_dir: str, features: tuple[str, ...] = ("lon", "lat")) -> DataFrame:
    """Each valid point's chosen feature columns, in order, as an array of doubles."""
    pts = valid_points(spark, data_dir)
    return pts.select("rec_id", "hour", F.array(*[F.col(f).cast("double") for f in features]).alias("features"))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(spark, data_dir).groupBy("hour").agg(F.count(F.lit(1)).alias("n"))


def hourly_distinct_points_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct positions per hour: a HyperLogLog++ estimate (mergeable, one pass), exact below five."""
    pts = valid_points(spark, data_dir)
    # Normalize -0.0 so that equal doubles hash alike.
    key = F.struct((F.col("lon") + F.lit(0.0)).alias("lon"), (F.col("lat") + F.lit(0.0)).alias("lat"))
    estimate = pts.groupBy("hour").agg(F.approx_count_distinct(key, rsd).alias("estimate"))
    firsts = first_distinct_seeds(clustering_points(spark, data_dir), ["hour"], FEATURES, ["rid"], 5)
    few = firsts.groupBy("hour").agg(F.count(F.lit(1)).alias("few"))
    exact = F.when(F.col("few") < 5, F.col("few")).otherwise(F.greatest("estimate", "few"))
    return estimate.join(few, "hour").select("hour", exact.cast("double").alias("approx_distinct"))


def row_ids(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """A random version-4 UUID per valid point, written once so that it stays fixed.

    ``uuid()`` is re-drawn whenever a plan is re-evaluated, so the ids are
    stored before anything can join on them and the stored table is returned.
    """
    path = out_path or work_path(spark, "row_ids")
    pts = valid_points(spark, data_dir).select(F.expr("uuid()").alias("id"), "rec_id")
    pts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- grouped k-means

def clustering_points(spark: SparkSession, data_dir: str, group_exprs: dict[str, Column] | None = None,
                      float32: bool = False) -> DataFrame:
    """Valid points narrowed to group keys, ``lon``, ``lat`` and the record order ``rid``."""
    groups = group_exprs if group_exprs is not None else {"hour": F.col("hour")}
    pts = valid_points(spark, data_dir)
    lon, lat = F.col("lon"), F.col("lat")
    if float32:
        lon, lat = N.to_float32("lon"), N.to_float32("lat")
    return pts.select(*[e.alias(n) for n, e in groups.items()], lon.alias("lon"), lat.alias("lat"),
                      N.record_order("rec_id").alias("rid"))


def fit_groups(points: DataFrame, group_cols: list[str], k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
               tol: float = DEFAULT_TOL, seeds: DataFrame | None = None) -> DataFrame:
    """Seeds (first distinct points by record order unless given) and Lloyd rounds per group."""
    pts = spread(points).persist(POINTS_STORAGE)
    try:
        if seeds is None:
            seeds = first_distinct_seeds(pts, group_cols, FEATURES, ["rid"], k)
        centers = lloyd_rounds(pts, seeds, group_cols, FEATURES, k, max_iter, tol, persist_points=False)
        centers, _ = materialize_small(centers)
    finally:
        pts.unpersist()
    return centers


def hourly_centers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                   tol: float = DEFAULT_TOL, hours: tuple[int, ...] | None = None) -> DataFrame:
    """Five k-means centers per UTC hour of the day, each hour fitted independently."""
    pts = clustering_points(spark, data_dir)
    if hours is not None:
        pts = pts.where(F.col("hour").isin(list(hours)))
    return fit_groups(pts, ["hour"], k, max_iter, tol).select(*CENTER_COLUMNS)


def kmeans_seeds(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    pts = clustering_points(spark, data_dir)
    return first_distinct_seeds(pts, ["hour"], FEATURES, ["rid"], k).select(*CENTER_COLUMNS)


def kmeans_seeds_sampled(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = 42) -> DataFrame:
    """k-means|| starting centers per hour."""
    pts = spread(clustering_points(spark, data_dir)).persist(POINTS_STORAGE)
    try:
        out, _ = materialize_small(parallel_seeds(pts, ["hour"], FEATURES, k, seed, "rid"))
    finally:
        pts.unpersist()
    return out.select(*CENTER_COLUMNS)


def hourly_centers_default(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int | None = None) -> DataFrame:
    """Hourly k-means with randomly seeded k-means|| starts, as MLlib runs by default."""
    import random

    seed = random.randrange(1 << 30) if seed is None else seed
    pts = spread(clustering_points(spark, data_dir)).persist(POINTS_STORAGE)
    try:
        seeds, _ = materialize_small(parallel_seeds(pts, ["hour"], FEATURES, k, seed, "rid"))
        out = fit_groups(pts, ["hour"], k, seeds=seeds)
    finally:
        pts.unpersist()
    return out.select(*CENTER_COLUMNS)


def approx_hourly_centers(spark: SparkSession, data_dir: str, fraction: float = 0.2, k: int = DEFAULT_K,
                          seed: int = 7, least: int = 1000) -> DataFrame:
    """Hourly k-means on a seeded Bernoulli sample of each hour's points.

    The sample is drawn per row from a hash, so it is the same on every
    evaluation and needs no shuffle. Quiet hours are sampled more densely, so that
    about ``least`` points of each are used, or all it has.
    """
    pts = clustering_points(spark, data_dir)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("rid"), "lon", "lat"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.greatest(F.lit(fraction), F.lit(float(least)) / F.count(F.lit(1))).alias("share")
    shares = pts.groupBy("hour").agg(share)  # at most 24 rows
    sample = pts.join(F.broadcast(shares), "hour").where(u < F.col("share")).drop("share")
    return fit_groups(sample, ["hour"], k).select(*CENTER_COLUMNS)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """One k-means fit over all valid points, with the final cluster sizes."""
    pts = clustering_points(spark, data_dir, group_exprs={})
    centers = fit_groups(pts, [], k)
    sizes = assign_final(pts, centers, [], FEATURES, k).groupBy("center_id").agg(F.count(F.lit(1)).alias("n"))
    return (centers.join(sizes, "center_id", "left")
            .select("center_id", "lon", "lat", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def date_hour_centers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    pts = clustering_points(spark, data_dir, {"day": N.utc_date("epoch"), "hour": F.col("hour")})
    return fit_groups(pts, ["day", "hour"], k).select("day", "hour", "center_id", "lon", "lat")


def weekday_hour_centers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    pts = clustering_points(spark, data_dir, {"weekday": N.iso_weekday("epoch"), "hour": F.col("hour")})
    return fit_groups(pts, ["weekday", "hour"], k).select("weekday", "hour", "center_id", "lon", "lat")


def legacy_center_rows(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Hourly centers in the older stored layout: float hour, 32-bit coordinates in and out."""
    pts = clustering_points(spark, data_dir, float32=True)
    out = fit_groups(pts, ["hour"], k)
    return out.select(F.col("hour").cast("float").alias("hour"), "center_id",
                      F.col("lon").cast("float").alias("lon"), F.col("lat").cast("float").alias("lat"))


def point_assignments(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                      centers: DataFrame | None = None) -> DataFrame:
    """Every valid point with its nearest final hourly center and squared distance."""
    centers = hourly_centers(spark, data_dir, k) if centers is None else centers
    pts = valid_points(spark, data_dir).select("rec_id", "hour", "lon", "lat")
    return assign_final(pts, centers, ["hour"], FEATURES, k, keep=["rec_id", "hour"])


def hourly_cluster_sizes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    centers = hourly_centers(spark, data_dir, k)
    assigned = point_assignments(spark, data_dir, k, centers)
    sizes = assigned.groupBy("hour", "center_id").agg(F.count(F.lit(1)).alias("n"),
                                                      F.avg(F.sqrt("dist2")).alias("mean_dist"))
    return (centers.join(sizes, ["hour", "center_id"], "left")
            .select("hour", "center_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_dist"))


def hourly_cost(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    assigned = point_assignments(spark, data_dir, k)
    return assigned.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("cost"))


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(2, 9))) -> DataFrame:
    """Cost of the hourly fit for each k, all k fitted together as extra group keys.

    With k among the group keys, every (hour, k) model is fitted in the same
    rounds, instead of one pass per k. The points are stored once; each round
    repeats them per k as it reads them, just before the partial aggregate.
    """
    kmax = max(ks)
    base = spread(clustering_points(spark, data_dir)).persist(POINTS_STORAGE)
    pts = base.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
    try:
        seed_all = first_distinct_seeds(base, ["hour"], FEATURES, ["rid"], kmax)
        seeds = (seed_all.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
                 .where(F.col("center_id") <= F.col("k")))
        centers = lloyd_rounds(pts, seeds, ["hour", "k"], FEATURES, kmax, persist_points=False, shrink=False)
        centers, small = materialize_small(centers)
        cost = (assign_nearest(pts, centers, ["hour", "k"], FEATURES, kmax, small)
                .groupBy("hour", "k").agg(F.sum("dist2").alias("cost")))
        cost, _ = materialize_small(cost)
    finally:
        base.unpersist()
    n_centers = centers.groupBy("hour", "k").agg(F.count(F.lit(1)).cast("int").alias("n_centers"))
    return n_centers.join(cost, ["hour", "k"]).select("hour", F.col("k").cast("int"), "n_centers", "cost")


def hourly_centers_json(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """One JSON document per hour mapping ``key-<center_id - 1>`` to ``[lon, lat]``."""
    from hoverpoint.functions.snapshot import center_key, points_json

    centers = hourly_centers(spark, data_dir, k)
    return points_json(centers.withColumn("key", center_key("center_id")), ["hour"])


# ---------------------------------------------------------------- stored centers

def stored_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_centers(read_table(spark, data_dir, BATCH_CENTERS))


def nearest_stored_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point with the nearest stored center of its own hour."""
    centers, small = materialize_small(stored_centers(spark, data_dir))
    kmax = max(5, centers.agg(F.max("center_id")).collect()[0][0] or 1)
    pts = valid_points(spark, data_dir).select("rec_id", "hour", "lon", "lat")
    return assign_nearest(pts, centers, ["hour"], FEATURES, kmax, small, keep=["rec_id", "hour"])


def stored_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sums and means of the points nearest to each stored center."""
    centers, small = materialize_small(stored_centers(spark, data_dir))
    kmax = max(5, centers.agg(F.max("center_id")).collect()[0][0] or 1)
    pts = valid_points(spark, data_dir).select("hour", "lon", "lat")
    sums = cluster_sums(assign_nearest(pts, centers, ["hour"], FEATURES, kmax, small), ["hour"], FEATURES)
    return sums.select("hour", "center_id", "n", "sum_lon", "sum_lat",
                       (F.col("sum_lon") / F.col("n")).alias("mean_lon"),
                       (F.col("sum_lat") / F.col("n")).alias("mean_lat"))


def centers_overwrite(spark: SparkSession, data_dir: str, store_path: str | None = None,
                      hours: tuple[int, ...] = tuple(range(12))) -> DataFrame:
    """Replace a stored centers table (first seeded from the landed one) with a rerun of some hours."""
    path = store_path or work_path(spark, "hourly_centers")
    overwrite_table(stored_centers(spark, data_dir), path)
    rerun = hourly_centers(spark, data_dir, hours=hours)
    overwrite_table(rerun, path)
    return spark.read.parquet(path).select(*CENTER_COLUMNS)


def centers_refresh_upsert(spark: SparkSession, data_dir: str, hours: tuple[int, ...] = (8, 9, 10, 19, 20),
                           store_path: str | None = None) -> DataFrame:
    """Merge a rerun of some hours into the stored centers, leaving other hours alone.

    An hour's centers are one version: the rerun replaces all of them, stale ones included, and
    an hour without points in the rerun keeps its old ones.
    """
    path = store_path or work_path(spark, "hourly_centers")
    write_versions(stored_centers(spark, data_dir), path)
    write_versions(hourly_centers(spark, data_dir, hours=hours), path)
    return read_versions(spark, path, ["hour"]).select(*CENTER_COLUMNS)


def hourly_center_drift(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """How far a refit moves each stored center: distance per (hour, center_id) present in both.

    The refit starts from the stored centers, so each keeps its number while it
    moves to where the history puts it. The distances tell whether a rerun
    changes the drone placement enough to replace the stored centers.
    """
    old, small = materialize_small(stored_centers(spark, data_dir))
    new = fit_groups(clustering_points(spark, data_dir), ["hour"], k, seeds=old).select(
        "hour", "center_id", F.col("lon").alias("new_lon"), F.col("lat").alias("new_lat"))
    both = new.join(F.broadcast(old) if small else old, ["hour", "center_id"])
    moved = F.sqrt((F.col("new_lon") - F.col("lon")) * (F.col("new_lon") - F.col("lon"))
                   + (F.col("new_lat") - F.col("lat")) * (F.col("new_lat") - F.col("lat")))
    return both.select("hour", "center_id", F.col("lon").alias("stored_lon"), F.col("lat").alias("stored_lat"),
                       "new_lon", "new_lat", moved.alias("moved"))
