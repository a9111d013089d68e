"""Batch jobs that read landed data and write tables: store, replay, validation, embeddings.

Output locations are arguments; when omitted, a fresh folder under the
session's shared checkpoint root is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverpoint.functions import numbers as N
from hoverpoint.operators import cleaning
from hoverpoint.operators.kmeans import DEFAULT_MAX_ITER, DEFAULT_TOL
from hoverpoint.operators.seeds import first_distinct_seeds
from hoverpoint.plans import batch as B
from hoverpoint.session import POINTS_STORAGE, spread, work_path
from hoverpoint.sinks.tables import overwrite_table
from hoverpoint.sources import messages as M
from hoverpoint.sources.history import read_history_csv_lines, split_csv_lines
from hoverpoint.sources.tables import EMBEDDINGS, POSITION_MESSAGES, read_table, table_path

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _store_columns(history: DataFrame) -> DataFrame:
    s = cleaning.with_status(history)
    device = F.trim(F.col("device_key"))
    rssi = F.trim(F.col("rssi"))
    return s.select(
        "rec_id",
        F.when(device != F.lit(""), device).alias("device_key"),
        F.col("t_lon").alias("lon"), F.col("t_lat").alias("lat"), F.col("t_epoch").alias("epoch"),
        N.utc_hour("t_epoch").alias("hour"),
        F.when(rssi.rlike(INTEGER_PATTERN), rssi.try_cast("int")).alias("rssi"),
        "status", F.col("lon").alias("raw_lon"), F.col("lat").alias("raw_lat"), "time_hour",
    )


def store_signals(history: DataFrame, table_path_out: str, rejects_path: str) -> None:
    """Write valid points partitioned by UTC hour, and rejected rows with a reason apart.

    Partitioning by hour lets every hourly query prune to the hours it needs.
    Rows are only sorted by hour within each task, not shuffled by hour, so a
    busy hour is written by all tasks in parallel rather than by one.
    """
    typed = _store_columns(history)
    ok = typed.where(F.col("status") == cleaning.STATUS_OK).select(
        "rec_id", "device_key", "lon", "lat", "epoch", "hour", "rssi")
    overwrite_table(ok.sortWithinPartitions("hour"), table_path_out, partition_by=["hour"],
                    options={"maxRecordsPerFile": "5000000"})
    bad = typed.where(~F.col("status").isin(cleaning.STATUS_OK, cleaning.STATUS_HEADER)).select(
        "rec_id", F.col("raw_lon").alias("lon"), F.col("raw_lat").alias("lat"), "time_hour",
        F.col("status").alias("reason"))
    overwrite_table(bad, rejects_path)


def signals_store_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the raw history once into a typed table partitioned by hour; return it read back."""
    root = out_dir or work_path(spark, "signals")
    store_signals(B.history(spark, data_dir), f"{root}/signals", f"{root}/signal_rejects")
    return spark.read.parquet(f"{root}/signals").select(
        "rec_id", "device_key", "lon", "lat", "epoch", F.col("hour").cast("int"), "rssi")


def hourly_centers_from_store(spark: SparkSession, data_dir: str, hours: tuple[int, ...] | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Hourly centers fitted from the stored signals table alone; given ``hours`` read only their own folders."""
    stored = signals_store_job(spark, data_dir, out_dir)
    if hours is not None:
        stored = stored.where(F.col("hour").isin(list(hours)))
    pts = stored.select("hour", "lon", "lat", N.record_order("rec_id").alias("rid"))
    return B.fit_groups(pts, ["hour"]).select(*B.CENTER_COLUMNS)


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid history points as keyed position messages in the device wire format."""
    pts = B.valid_points(spark, data_dir, extra=["device_key"])
    key, value = M.encode(F.col("device_key"), F.col("lon"), F.col("lat"))
    return pts.select("rec_id", key.alias("key"), value.alias("value"))


def history_replay_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned history as broker records in send order, a feed that the live job can read.

    The global order (epoch, then record id) is a range-partitioned sort, so
    the written files follow the epoch and each file is sorted within. Offsets
    rise in that order, with gaps between files. Returns the messages in order.
    """
    path = out_path or work_path(spark, "replay")
    pts = B.valid_points(spark, data_dir, extra=["device_key"])
    key, value = M.encode(F.col("device_key"), F.col("lon"), F.col("lat"))
    # a range-partitioned sort reads its input twice, so the messages are encoded after it
    records = pts.orderBy("epoch", N.record_order("rec_id")).select(
        key.cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(M.POSITION_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.timestamp_seconds("epoch").alias("timestamp"),
        F.lit(0).alias("timestampType"), "rec_id")
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("offset").select(
        "rec_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.unix_seconds("timestamp").alias("send_epoch"))


#: Partitions of the topic that the history is published to.
TOPIC_PARTITIONS = 4


def publish_topic(messages: DataFrame, path: str, partitions: int = TOPIC_PARTITIONS) -> None:
    """Write messages as broker records of a partitioned topic that several consumers can share.

    ``messages`` has ``key``, ``value``, ``epoch`` (UTC seconds) and ``rid``, which orders messages of one second.
    A key's hash names its partition, the same one each time; messages without a key are dealt out by
    ``rid``. In each partition the offsets count from 0 in send order, without a gap.

    The order is a range-partitioned sort, so a partition with very many messages is sorted by several tasks. How many
    messages of a partition the tasks before hold, one row a task, tells where each task's offsets begin.
    """
    spark = messages.sparkSession
    key, value = F.col("key").cast("binary"), F.col("value").cast("binary")
    to = F.pmod(F.when(F.col("key").isNull(), F.xxhash64("rid")).otherwise(F.xxhash64("key")), F.lit(partitions)).cast("int")
    ordered = work_path(spark, "ordered-messages")
    (messages.select(key.alias("key"), value.alias("value"), to.alias("partition"), "epoch", "rid")
     .orderBy("partition", "epoch", "rid").withColumn("at", F.monotonically_increasing_id()).drop("rid").write.parquet(ordered))
    placed = spark.read.parquet(ordered).withColumn("task", F.shiftright("at", 33))
    tasks = placed.groupBy("partition", "task").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("partition").orderBy("task")) - F.col("n")
    begins = tasks.select("partition", "task", (before - F.col("first")).alias("begin"))
    records = placed.join(begins, ["partition", "task"]).select(
        "key", "value", F.lit(M.POSITION_TOPIC).alias("topic"), "partition", (F.col("at") + F.col("begin")).alias("offset"),
        F.timestamp_seconds("epoch").alias("timestamp"), F.lit(0).alias("timestampType"))
    overwrite_table(records, path)


def history_topic_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the cleaned history as a topic, each device's positions in one partition, and read it back."""
    path = out_path or work_path(spark, "topic")
    pts = B.valid_points(spark, data_dir, extra=["device_key"])
    key, value = M.encode(F.col("device_key"), F.col("lon"), F.col("lat"))
    publish_topic(pts.select(key.alias("key"), value.alias("value"), "epoch", N.record_order("rec_id").alias("rid")), path)
    return M.decode(M.read_messages(spark, path)).select("partition", "offset", F.col("device_key").alias("key"), "lon", "lat", "timestamp")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of accepted and rejected history rows and message records, by reason."""
    hist = cleaning.history_status_counts(B.history(spark, data_dir)).withColumn("source", F.lit("history"))
    recs = M.read_messages(spark, table_path(data_dir, POSITION_MESSAGES))
    other = recs.where(F.coalesce(F.col("topic") != F.lit(M.POSITION_TOPIC), F.lit(True))).agg(
        F.count(F.lit(1)).alias("n")).withColumn("reason", F.lit("other_topic"))
    copies = recs.where(F.col("topic") == F.lit(M.POSITION_TOPIC)).groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("value").alias("value"))
    redelivered = copies.agg(F.sum(F.col("_copies") - 1).alias("n")).withColumn("reason", F.lit("redelivered"))
    reasons = M.reject_reason(copies).select(F.coalesce(F.when(F.col("reason").isNotNull(), F.lit("bad_value")),
                                                        F.lit("ok")).alias("reason"))
    firsts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    msgs = other.unionByName(redelivered).unionByName(firsts).withColumn("source", F.lit("messages"))
    out = hist.unionByName(msgs).select("source", "reason", F.col("n").cast("long").alias("n"))
    return out.where(F.col("n") > 0)


# ---------------------------------------------------------------- text history

def history_centers_from_csv(spark: SparkSession, csv_path: str, store_path: str, rejects_path: str,
                             malformed_path: str, k: int = B.DEFAULT_K) -> DataFrame:
    """The batch entry point: text files to the stored hourly centers table.

    Reads the headered files, drops every repeated header line, quarantines
    malformed lines and rejected rows with a reason, fits k centers per UTC
    hour and replaces the whole stored table. Returns the stored table.
    """
    good, malformed = split_csv_lines(read_history_csv_lines(spark, csv_path))
    overwrite_table(malformed, malformed_path)
    rejects = cleaning.signal_rejects(good)
    overwrite_table(rejects, rejects_path)
    pts = cleaning.valid_points(good).select("hour", "lon", "lat", N.record_order("rec_id").alias("rid"))
    centers = B.fit_groups(pts, ["hour"], k).select(*B.CENTER_COLUMNS)
    overwrite_table(centers, store_path)
    return spark.read.parquet(store_path).select(*B.CENTER_COLUMNS)


# ---------------------------------------------------------------- embeddings

def embeddings_kmeans(spark: SparkSession, data_dir: str, k: int = 10, dims: int = 64,
                      max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL) -> DataFrame:
    """k-means on the embedding vectors, seeded with the first k distinct vectors by id."""
    from hoverpoint.operators.vectors import lloyd_vectors
    from hoverpoint.session import local_frame
    from pyspark.sql import types as T

    emb = read_table(spark, data_dir, EMBEDDINGS)
    vec = F.col("embedding")
    ok = vec.isNotNull() & (F.size(vec) == dims) & F.forall(vec, lambda v: N.is_finite(v))
    pts = spread(emb.where(ok).select("vec_id", F.transform(vec, lambda v: v.cast("double")).alias("vec")))
    pts = pts.persist(POINTS_STORAGE)
    try:
        seeds = first_distinct_seeds(pts.withColumn("_g", F.lit(0)), ["_g"], ["vec"], ["vec_id"], k)
        seed_rows = [r["vec"] for r in seeds.orderBy("center_id").collect()]
        centers, final = lloyd_vectors(pts.select("vec"), "vec", seed_rows, max_iter, tol)
    finally:
        pts.unpersist()
    rows = [(j, c, int(final.get(j, (0,))[0])) for j, c in enumerate(centers, 1)]
    schema = T.StructType([T.StructField("center_id", T.IntegerType(), False),
                           T.StructField("centroid", T.ArrayType(T.DoubleType()), False),
                           T.StructField("n", T.LongType(), False)])
    return local_frame(spark, rows, schema)
