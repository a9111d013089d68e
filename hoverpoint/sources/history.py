"""Readers for the raw signal history.

The history arrives as headered comma-separated text in which every value is a
string. It is either already landed as a columnar table (``read_history``) or
read straight from the text files (``read_history_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverpoint.session import with_computed

# Column order of the collected history files.
HISTORY_COLUMNS = ["rec_id", "device_key", "lat", "lon", "time_hour", "rssi", "cell_id", "note"]

HISTORY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in HISTORY_COLUMNS])

CORRUPT_COLUMN = "_malformed_line"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The landed history table, every value still text."""
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def _header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of the history files; the files of one landing share it."""
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    return first[0][0].rstrip("\r").split(",") if first else list(HISTORY_COLUMNS)


def read_history_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of headered, unquoted comma-separated files.

    The first line of each file names the columns and is skipped; each other line is split on every comma.
    Lines with the wrong number of fields keep their raw text in
    ``_malformed_line`` and have null columns; good lines have it null. Empty fields
    read as null; spaces and case stay.
    """
    names = _header_names(spark, path)
    # with a separator that no line holds, the CSV source gives whole lines and skips each file's first
    whole = {"header": True, "enforceSchema": True, "sep": "\u0001", "quote": "\u0000", "escape": "\u0000", "comment": "\u0000"}
    lines = spark.read.schema("line string").options(**whole).csv(path).select("line", F.col("_metadata.file_path").alias("_source_file"))
    fields = with_computed(lines, {"fields": F.split("line", ",", -1)})
    good = F.size("fields") == len(names)
    return fields.select(
        *[F.when(good & (F.col("fields")[i] != ""), F.col("fields")[i]).alias(n) for i, n in enumerate(names)],
        F.when(~good, F.col("line")).alias(CORRUPT_COLUMN), "_source_file")


def split_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`read_history_csv_lines` into (good, malformed).

    The good rows carry the history columns; the malformed rows carry the raw
    line text and the file it came from.
    """
    good = lines.where(F.col(CORRUPT_COLUMN).isNull()).select(*HISTORY_COLUMNS)
    bad = lines.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(CORRUPT_COLUMN).alias("line"), F.col("_source_file").alias("file"),
        F.lit("wrong_field_count").alias("reason"),
    )
    return good, bad


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """History rows from text files with exactly as many fields as the header."""
    good, _ = split_csv_lines(read_history_csv_lines(spark, path))
    return good
