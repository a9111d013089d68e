"""Writers for stored tables: whole overwrite, and versions that replace one another.

The default format is Parquet; any Spark data source (for example a wide-column
store connector) can be named with ``fmt`` and ``options``. Only Parquet is
exercised by the tests.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                    partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``: rows of keys missing from ``df`` disappear.

    Uses a static overwrite, so every old partition goes, not only the ones
    ``df`` writes.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        w = df.write.format(fmt).mode("overwrite").options(**(options or {}))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_versions(df: DataFrame, path: str) -> None:
    """Add rows to a versioned table; see :func:`read_versions`.

    Each call adds one folder and leaves older ones alone, so readers never meet
    a half-written version and an interrupted write changes nothing.
    """
    df.write.parquet(f"{path}/written={time.time_ns()}")


def read_versions(spark: SparkSession, path: str, version_cols: list[str]) -> DataFrame:
    """A versioned table: of each version, the rows of the newest write that holds it.

    A version written again replaces all its older rows; versions that later
    writes don't hold stay. The newest write of each version is found by a
    grouped maximum over ``version_cols`` alone.
    """
    table = spark.read.parquet(path)
    newest = table.groupBy(*version_cols).agg(F.max("written").alias("written"))
    return table.join(newest, [*version_cols, "written"], "left_semi").drop("written")
