"""Queries over the position messages: decoding, quality, online k-means and snapshots.

The landed records are replayed as the stream would see them: two-second
batches by send time, applied in increasing batch order. Every function takes
``(spark, data_dir)`` plus keyword parameters and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverpoint.functions import numbers as N
from hoverpoint.functions.snapshot import center_key, center_label, points_json, slot_key
from hoverpoint.operators.assign import assign_nearest
from hoverpoint.operators.online import OnlineRun, run_online_kmeans
from hoverpoint.operators.slots import DEFAULT_SLOTS, latest_slots, slot_versions
from hoverpoint.session import materialize_small, work_path
from hoverpoint.sinks.tables import read_versions, write_versions
from hoverpoint.sources import messages as M
from hoverpoint.sources.tables import (BATCH_CENTERS, POSITION_MESSAGES, START_CENTERS, normalize_centers,
                                       read_start_centers, read_table, table_path)
from hoverpoint.streaming.live import LiveCentersJob

STATE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("center_id", T.IntegerType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("weight", T.DoubleType(), False),
])
START_VERSION = -1


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.read_messages(spark, table_path(data_dir, POSITION_MESSAGES))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.topic_records(records(spark, data_dir))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable position records with their batch id."""
    return M.stream_points(records(spark, data_dir))


# ---------------------------------------------------------------- record views

def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode(topic_records(spark, data_dir)).select("partition", "offset", "device_key", "lon", "lat", "valid")


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    out = M.reject_reason(topic_records(spark, data_dir)).where(F.col("reason").isNotNull())
    return out.select("partition", "offset", F.col("value").cast("string").alias("value"), "reason")


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_records(records(spark, data_dir))


def message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and decodable points per two-second batch, and records per second."""
    recs = M.decode(topic_records(spark, data_dir)).withColumn("batch_id", M.batch_id())
    return (recs.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("valid"), 1)).alias("n_valid"))
            .withColumn("per_second", F.col("n_records") / F.lit(float(M.BATCH_SECONDS))))


def device_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = M.decode(topic_records(spark, data_dir))
    return recs.groupBy("device_key").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest decodable position per device: greatest send time, then partition, then offset."""
    recs = M.decode(topic_records(spark, data_dir)).where(F.col("valid") & F.col("device_key").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    return recs.groupBy("device_key").agg(
        F.max_by(F.struct("lon", "lat", "timestamp"), order).alias("_v"), F.count(F.lit(1)).alias("n")).select(
        "device_key", F.col("_v.lon").alias("lon"), F.col("_v.lat").alias("lat"), F.col("_v.timestamp").alias("ts"), "n")


def message_center_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable record with the nearest stored center of its UTC send hour."""
    centers, small = materialize_small(normalize_centers(read_table(spark, data_dir, BATCH_CENTERS)))
    kmax = max(5, centers.agg(F.max("center_id")).collect()[0][0] or 1)
    recs = (M.decode(topic_records(spark, data_dir)).where("valid")
            .select("partition", "offset", N.utc_hour(M.send_seconds()).alias("hour"), "lon", "lat"))
    return assign_nearest(recs, centers, ["hour"], ["lon", "lat"], kmax, small, keep=["partition", "offset", "hour"])


# ---------------------------------------------------------------- online k-means

def start_state(spark: SparkSession, data_dir: str, set_name: str = "default") -> list[list[float]]:
    rows = read_start_centers(spark, table_path(data_dir, START_CENTERS), set_name).orderBy("center_id").collect()
    return [[r["lon"], r["lat"], r["weight"]] for r in rows]


def online_run(spark: SparkSession, data_dir: str, decay: float = 0.0, set_name: str = "default",
               start: list[list[float]] | None = None) -> OnlineRun:
    """Online k-means over every batch of the landed stream."""
    start = start_state(spark, data_dir, set_name) if start is None else start
    return run_online_kmeans(points(spark, data_dir).select("batch_id", "lon", "lat"), start, decay)


def states_frame(spark: SparkSession, run: OnlineRun, include_start: bool = True) -> DataFrame:
    """Versioned model state: every center after every batch (and the start as version -1)."""
    rows = []
    if include_start:
        rows += [(START_VERSION, j, c[0], c[1], c[2]) for j, c in enumerate(run.start, 1)]
    for u in run.updates:
        rows += [(u.batch_id, j, c[0], c[1], c[2]) for j, c in enumerate(u.after, 1)]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def final_state(spark: SparkSession, run: OnlineRun) -> DataFrame:
    rows = [(j, c[0], c[1], c[2]) for j, c in enumerate(run.final, 1)]
    return spark.createDataFrame(rows, "center_id int, lon double, lat double, weight double")


def stream_kmeans(spark: SparkSession, data_dir: str, decay: float = 0.0) -> DataFrame:
    return final_state(spark, online_run(spark, data_dir, decay))


def stream_kmeans_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_kmeans(spark, data_dir, decay=0.5)


def model_state_history(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Write the model state after every batch, and the start as version -1; return the stored versions.

    A batch id written again replaces its version in the store.
    """
    path = store_path or work_path(spark, "model_state")
    write_versions(states_frame(spark, online_run(spark, data_dir)), path)
    return read_versions(spark, path, ["batch_id"])


def published_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers in force before each batch: what was published alongside that batch's positions."""
    run = online_run(spark, data_dir)
    rows = [(u.batch_id, j, c[0], c[1], c[2]) for u in run.updates for j, c in enumerate(u.before, 1)]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def batch_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    run = online_run(spark, data_dir)
    rows = [(u.batch_id, j, s[0], s[1], s[2]) for u in run.updates for j, s in sorted(u.stats.items())]
    return spark.createDataFrame(rows, "batch_id long, center_id int, m long, sum_lon double, sum_lat double")


def center_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    run = online_run(spark, data_dir)
    rows = []
    for u in run.updates:
        for j, (a, b) in enumerate(zip(u.before, u.after), 1):
            rows.append((u.batch_id, j, ((b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2) ** 0.5))
    return spark.createDataFrame(rows, "batch_id long, center_id int, moved double")


def stream_batch_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    run = online_run(spark, data_dir)
    rows = [(u.batch_id, sum(s[0] for s in u.stats.values()), float(sum(s[3] for s in u.stats.values())))
            for u in run.updates]
    return spark.createDataFrame(rows, "batch_id long, n long, cost double")


def stream_cluster_split(spark: SparkSession, data_dir: str) -> DataFrame:
    run = online_run(spark, data_dir)
    rows = [(u.batch_id, *u.split) for u in run.updates if u.split]
    return spark.createDataFrame(rows, "batch_id long, heavy_id int, light_id int, weight double")


def current_centers(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The newest model state as drone placements with storage key and display label.

    With the state folder of a live job, the newest complete state is read from there and the stream isn't replayed.
    """
    stored = LiveCentersJob(spark, state_dir, []) if state_dir else None
    if stored and (last := stored.last_complete()) is not None:
        df = stored.final_state()
    else:
        run = online_run(spark, data_dir)
        last = run.updates[-1].batch_id if run.updates else START_VERSION
        df = final_state(spark, run)
    return df.select(F.lit(last).cast("long").alias("batch_id"), "center_id", center_key("center_id").alias("key"),
                     center_label("center_id").alias("label"), "lon", "lat", "weight")


def stream_vs_batch_gap(spark: SparkSession, data_dir: str, hour: int = 9) -> DataFrame:
    """For each final live center, the nearest stored batch center of ``hour`` and the distance."""
    live = stream_kmeans(spark, data_dir).withColumn("hour", F.lit(hour))
    stored, small = materialize_small(
        normalize_centers(read_table(spark, data_dir, BATCH_CENTERS)).where(F.col("hour") == hour))
    kmax = max(5, stored.agg(F.max("center_id")).collect()[0][0] or 1)
    return _gap_columns(live, stored, kmax, small)


def _gap_columns(live: DataFrame, stored: DataFrame, kmax: int, small: bool) -> DataFrame:
    live = live.withColumnRenamed("center_id", "live_id")
    out = assign_nearest(live, stored, ["hour"], ["lon", "lat"], kmax, small, keep=["live_id"])
    return out.select(F.col("live_id").alias("center_id"), F.col("center_id").alias("batch_center_id"),
                      F.sqrt("dist2").alias("gap"))


def warm_start(spark: SparkSession, data_dir: str, hours: tuple[int, ...] = (9, 19, 20),
               fallback_set: str = "default") -> DataFrame:
    """Starting state per requested hour: stored centers at weight 1, else the fallback set."""
    from hoverpoint.operators.warm import warm_start_states

    stored = normalize_centers(read_table(spark, data_dir, BATCH_CENTERS))
    fallback = read_start_centers(spark, table_path(data_dir, START_CENTERS), fallback_set)
    return warm_start_states(spark, stored, fallback, hours)


# ---------------------------------------------------------------- slots and snapshots

def position_slots(spark: SparkSession, data_dir: str, slots: int = DEFAULT_SLOTS,
                   store_path: str | None = None) -> DataFrame:
    """Write one version of the slots per batch; return the stored versions."""
    path = store_path or work_path(spark, "position_slots")
    write_versions(slot_versions(points(spark, data_dir), slots), path)
    return read_versions(spark, path, ["batch_id"])


def current_positions(spark: SparkSession, data_dir: str, slots: int = DEFAULT_SLOTS, state_dir: str | None = None) -> DataFrame:
    """The newest position in every slot ever written, from a live job's state folder if one is given."""
    stored = LiveCentersJob(spark, state_dir, []) if state_dir else None
    if stored and stored.last_complete() is not None:
        return stored.map_now().where(F.col("series") == "people").select(F.col("key").cast("int").alias("slot"), "lon", "lat")
    return latest_slots(points(spark, data_dir), slots).select("slot", "lon", "lat")


def scene(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current drone centers and current sampled positions as one labeled x/y table for the map.

    With the state folder of a live job, both are read from there.
    """
    centers = current_centers(spark, data_dir, state_dir).select(
        F.lit("Drone location").alias("series"), F.col("label"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    people = current_positions(spark, data_dir, state_dir=state_dir).select(
        F.lit("People location").alias("series"), F.lit(None).cast("string").alias("label"),
        F.col("lon").alias("x"), F.col("lat").alias("y"))
    return centers.unionByName(people)


def snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the centers document and the slot-positions document."""
    run = online_run(spark, data_dir)
    states = states_frame(spark, run, include_start=False)
    centers = points_json(states.withColumn("key", center_key("center_id")), ["batch_id"]).withColumn(
        "kind", F.lit("centers"))
    people = points_json(slot_versions(points(spark, data_dir)).withColumn("key", slot_key("slot")), ["batch_id"]).withColumn(
        "kind", F.lit("people"))
    return centers.unionByName(people).select("batch_id", "kind", "doc")


def snapshot_upsert(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Key-value store after the whole stream: last write per key, keys never expire.

    What the stream leaves under each key is upserted into the store, which is returned.
    """
    path = store_path or work_path(spark, "snapshot_store")
    run = online_run(spark, data_dir)
    writes = states_frame(spark, run, include_start=False).select(
        center_key("center_id").alias("key"), "lon", "lat", F.col("batch_id").alias("version"))
    slots = latest_slots(points(spark, data_dir)).select(
        slot_key("slot").alias("key"), "lon", "lat", F.col("src_batch").alias("version"))
    allw = writes.unionByName(slots)
    last = allw.groupBy("key").agg(F.max_by(F.struct("lon", "lat", "version"), "version").alias("_v"))
    write_versions(last.select("key", "_v.lon", "_v.lat", "_v.version"), path)
    return read_versions(spark, path, ["key"])
