"""Cleaning of the raw history: header removal, typing and quarantine.

Each history row gets exactly one status: ``header`` (a repeated header line),
``bad_position`` (longitude or latitude is not a finite number), ``bad_time``
(the epoch is not a number) or ``ok``. Valid points are the ``ok`` rows, typed;
rejects are the others bar headers. All of it is column expressions, so the
scan, filter and projection fuse into one code-generated stage and Parquet
column pruning applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoverpoint.functions import numbers as N
from hoverpoint.session import with_computed
from hoverpoint.sources.history import HISTORY_COLUMNS

STATUS_OK = "ok"
STATUS_HEADER = "header"
STATUS_BAD_POSITION = "bad_position"
STATUS_BAD_TIME = "bad_time"


def is_header_row(columns: list[str] = HISTORY_COLUMNS) -> Column:
    """True when every value equals its own column name exactly (nulls never match)."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in columns])


def drop_header_rows(history: DataFrame, columns: list[str] = HISTORY_COLUMNS) -> DataFrame:
    """Every row except repeated header lines, unchanged and as often as it occurs."""
    return history.where(~is_header_row(columns))


def _with_types(history: DataFrame) -> DataFrame:
    """Adds ``t_lon``, ``t_lat`` and ``t_epoch``, null where the text can't be used; each text is parsed once."""
    numbers = with_computed(history, {"t_lon": N.parse_number("lon"), "t_lat": N.parse_number("lat"),
                                      "t_epoch": N.parse_number("time_hour")})
    finite = {c: F.when(N.is_finite(c), F.col(c)) for c in ("t_lon", "t_lat", "t_epoch")}
    return numbers.withColumns(finite | {"t_epoch": finite["t_epoch"].try_cast("long")})


def with_status(history: DataFrame) -> DataFrame:
    """Adds typed ``lon``/``lat``/``epoch`` (prefixed ``t_``) and ``status``."""
    typed = _with_types(history)
    status = (
        F.when(is_header_row(), F.lit(STATUS_HEADER))
        .when(F.col("t_lon").isNull() | F.col("t_lat").isNull(), F.lit(STATUS_BAD_POSITION))
        .when(F.col("t_epoch").isNull(), F.lit(STATUS_BAD_TIME))
        .otherwise(F.lit(STATUS_OK))
    )
    return typed.withColumn("status", status)


def valid_points(history: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Typed positions usable for clustering: ``rec_id, lon, lat, epoch, hour``.

    Repeated lines stay repeated. ``extra`` names further raw columns to keep. A header line can never be valid (its ``lon`` reads
    ``lon``), so no header test is needed here, and the scan reads only the
    four columns used (the long free-text ``note`` column is never read).
    """
    typed = _with_types(history.select(*dict.fromkeys(["rec_id", "lon", "lat", "time_hour", *extra])))
    ok = typed.where(F.col("t_lon").isNotNull() & F.col("t_lat").isNotNull() & F.col("t_epoch").isNotNull())
    return ok.select(
        "rec_id",
        F.col("t_lon").alias("lon"),
        F.col("t_lat").alias("lat"),
        F.col("t_epoch").alias("epoch"),
        N.utc_hour("t_epoch").alias("hour"),
        *extra,
    )


def signal_rejects(history: DataFrame) -> DataFrame:
    """Non-header rows that cannot be used, with raw text and a reason."""
    s = with_status(history).where(~F.col("status").isin(STATUS_OK, STATUS_HEADER))
    return s.select("rec_id", "lon", "lat", "time_hour", F.col("status").alias("reason"))


def epoch_hours(history: DataFrame) -> DataFrame:
    """Epoch and UTC hour of every non-header row; null when the time is not a number."""
    epoch = N.parse_epoch("time_hour")
    return drop_header_rows(history).select(
        "rec_id", "time_hour", epoch.alias("epoch"), N.utc_hour(epoch).alias("hour")
    )


def history_status_counts(history: DataFrame) -> DataFrame:
    """Row count per status (``header``, ``bad_position``, ``bad_time``, ``ok``)."""
    return with_status(history).groupBy(F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
