"""Backtest of the hourly drone placement: fit on earlier signals, measure on later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.functions import numbers as N
from hoverpoint.operators.assign import wide_centers, with_nearest
from hoverpoint.plans import batch as B
from hoverpoint.session import POINTS_STORAGE, broadcast_if, materialize_small, spread

#: Signals from here on are held out of the fit.
TEST_FROM = dt.datetime(2017, 8, 1, tzinfo=dt.timezone.utc)


def backtest_hours(points: DataFrame, test_from: int, k: int = B.DEFAULT_K) -> DataFrame:
    """Mean distance from fit points and from test points to the nearest center of their hour.

    ``points`` has ``rec_id, hour, lon, lat, epoch``; those with an epoch below ``test_from`` are
    fitted, the others only measured. An hour without fit points has no centers, so its
    distances are null. The distances of an hour are one grouped mean; no point moves.
    """
    points = spread(points.select("hour", "lon", "lat", N.record_order("rec_id").alias("rid"),
                                  (F.col("epoch") < test_from).alias("fit"))).persist(POINTS_STORAGE)
    try:
        centers = B.fit_groups(points.where("fit").drop("fit"), ["hour"], k)
        centers, small = materialize_small(centers)
        wide = broadcast_if(wide_centers(centers, ["hour"], B.FEATURES, k), small)
        far = with_nearest(points.join(wide, "hour", "left"), B.FEATURES, k).select("hour", "fit", F.sqrt("dist2").alias("dist"))
        hours = far.groupBy("hour").agg(
            F.count_if("fit").alias("n_fit"), F.count_if(~F.col("fit")).alias("n_test"),
            F.round(F.avg(F.when(F.col("fit"), F.col("dist"))), 9).alias("fit_dist"),
            F.round(F.avg(F.when(~F.col("fit"), F.col("dist"))), 9).alias("test_dist"))
        return materialize_small(hours)[0]
    finally:
        points.unpersist()


def placement_backtest_job(spark: SparkSession, data_dir: str, test_from: dt.datetime = TEST_FROM) -> DataFrame:
    """How far August's signals would have been from drones placed by June and July, per UTC hour."""
    return backtest_hours(B.valid_points(spark, data_dir), int(test_from.timestamp()))
