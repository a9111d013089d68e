"""Locations and readers of the landed tables and the stored center tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGNAL_HISTORY = "signal_history"
POSITION_MESSAGES = "position_messages"
BATCH_CENTERS = "batch_centers"
START_CENTERS = "start_centers"
EMBEDDINGS = "embeddings"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def normalize_centers(stored: DataFrame) -> DataFrame:
    """Stored hourly centers as ``hour int, center_id int, lon double, lat double``.

    The stored layout may carry the hour as a float and 32-bit coordinates;
    they widen exactly. Rows without coordinates are skipped.
    """
    return (stored
            .where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("hour").isNotNull())
            .select(F.col("hour").cast("int").alias("hour"), F.col("center_id").cast("int").alias("center_id"),
                    F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat")))


def read_stored_centers(spark: SparkSession, path: str) -> DataFrame:
    """A stored hourly centers table, normalized."""
    return normalize_centers(spark.read.parquet(path))


def read_start_centers(spark: SparkSession, path: str, set_name: str = "default") -> DataFrame:
    """One named set of starting centers: ``center_id, lon, lat, weight``."""
    return (spark.read.parquet(path).where(F.col("set_name") == F.lit(set_name))
            .select(F.col("center_id").cast("int"), F.col("lon").cast("double"),
                    F.col("lat").cast("double"), F.col("weight").cast("double")))
