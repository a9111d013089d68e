"""Daily production run: new signals go into the stored table, and the hours they touch are refitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.functions import numbers as N
from hoverpoint.operators.seeds import first_distinct_seeds
from hoverpoint.plans import batch as B
from hoverpoint.session import materialize_small, path_exists
from hoverpoint.sinks.tables import read_versions, write_versions

SIGNAL_COLUMNS = ["rec_id", "lon", "lat", "epoch", "hour"]


class PlacementStore:
    """Stored signals and hourly centers under one folder, brought up to date delivery by delivery.

    ``signals`` is partitioned by hour and delivery, so a refit reads only the hours it needs,
    and a delivery that was interrupted overwrites its own files when it is run again.
    ``centers`` holds a version per hour. Its rows name their delivery and are written last,
    all at once: a delivery found there is complete, and running it again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = B.DEFAULT_K):
        self.spark, self.k = spark, k
        self.signals_path, self.centers_path = f"{root.rstrip('/')}/signals", f"{root.rstrip('/')}/centers"

    def signals(self) -> DataFrame:
        """All stored signals: ``rec_id, lon, lat, epoch, hour`` and their delivery."""
        return self.spark.read.schema("rec_id string, lon double, lat double, epoch long, hour int, delivery string").parquet(self.signals_path)

    def centers(self) -> DataFrame:
        """The centers in force: ``hour, center_id, lon, lat``."""
        return read_versions(self.spark, self.centers_path, ["hour"]).select(*B.CENTER_COLUMNS)

    def holds(self, delivery: str) -> bool:
        """Whether a delivery has been taken in completely."""
        if not path_exists(self.spark, self.centers_path):
            return False
        return bool(self.spark.read.parquet(self.centers_path).where(F.col("delivery") == delivery).take(1))

    def receive(self, points: DataFrame, delivery: str) -> None:
        """Add the valid points of a delivery and refit the hours that have any.

        A refit covers all points of the hour, old and new. It starts from the hour's stored
        centers, which keep their numbers; an hour with fewer than k of them is seeded afresh.
        """
        if self.holds(delivery):
            return
        (points.select(*SIGNAL_COLUMNS, F.lit(delivery).alias("delivery")).sortWithinPartitions("hour")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "delivery").parquet(self.signals_path))
        touched = {r.hour for r in self.signals().where(F.col("delivery") == delivery).select("hour").distinct().collect()}
        if touched:
            write_versions(self._refit(touched).withColumn("delivery", F.lit(delivery)), self.centers_path)

    def _refit(self, hours: set[int]) -> DataFrame:
        points = self.signals().where(F.col("hour").isin(*hours)).select("hour", "lon", "lat", N.record_order("rec_id").alias("rid"))
        seeds, fresh = None, hours
        if path_exists(self.spark, self.centers_path):
            stored, _ = materialize_small(self.centers().where(F.col("hour").isin(*hours)))
            full = {r.hour for r in stored.groupBy("hour").count().where(F.col("count") >= self.k).collect()}
            seeds, fresh = stored.where(F.col("hour").isin(*full)), hours - full
        if fresh:
            first = first_distinct_seeds(points.where(F.col("hour").isin(*fresh)), ["hour"], B.FEATURES, ["rid"], self.k).select(*B.CENTER_COLUMNS)
            seeds = first if seeds is None else seeds.unionByName(first)
        return B.fit_groups(points, ["hour"], self.k, seeds=seeds).select(*B.CENTER_COLUMNS)
