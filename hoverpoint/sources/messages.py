"""Position messages in the message broker's record layout, as a table or a stream.

A record is ``key binary, value binary, topic, partition, offset, timestamp,
timestampType``. The key is a device id as UTF-8 text; the value is
``"lon,lat"`` as UTF-8 text. The record carries no other time, so records are
cut into two-second batches by their send timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverpoint.functions import numbers as N
from hoverpoint.session import with_computed

POSITION_TOPIC = "signal-positions"
BATCH_SECONDS = 2
# Start of the replayed hour; batch 0 begins here and earlier records get negative ids.
BATCH_ORIGIN = dt.datetime(2017, 7, 15, 9, 0, 0, tzinfo=dt.timezone.utc)

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

RECORD_ID = ["topic", "partition", "offset"]

# Special values Spark's cast reads besides decimal numbers (case-insensitive).
SPECIAL_NUMBERS = ["nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed records as a batch table."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Landed records as a stream: a table's folder, whose files are picked up as they land, or a single file.

    A broker gives the same columns: pass ``format="kafka"`` and its ``options``; ``path`` is then not used.
    """
    r = spark.readStream.format(format).options(**(options or {}))
    if format == "kafka":
        return r.load()
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        path, name = path.rstrip("/").rsplit("/", 1)
        r = r.option("pathGlobFilter", name)
    return r.schema(RECORD_SCHEMA).load(path)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each broker record once: redelivered copies share topic, partition and offset."""
    return records.dropDuplicates(RECORD_ID)


def topic_records(records: DataFrame, topic: str = POSITION_TOPIC) -> DataFrame:
    """Records of one topic, each (partition, offset) once."""
    return records.where(F.col("topic") == F.lit(topic)).dropDuplicates(["partition", "offset"])


def parse_message_number(text: Column) -> Column:
    """A trimmed message field as a double; ``nan`` and ``inf`` read as such, other text as null."""
    t = F.trim(text)
    return F.when(t.rlike(N.NUMBER_PATTERN) | F.lower(t).isin(SPECIAL_NUMBERS), t.try_cast("double"))


def value_fields(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v.cast("string"), ",", -1)


def _with_numbers(records: DataFrame, lon: str, lat: str) -> DataFrame:
    """Adds the first two fields of each value as numbers under the given names; each value is split and parsed once."""
    split = with_computed(records, {"_fields": value_fields()})
    return with_computed(split, {name: parse_message_number(F.get("_fields", i)) for i, name in enumerate((lon, lat))}).drop("_fields")


def decode(records: DataFrame) -> DataFrame:
    """Adds ``device_key``, ``lon``, ``lat`` and ``valid`` (both finite) to each record."""
    return (_with_numbers(records.withColumn("device_key", F.col("key").cast("string")), "lon", "lat")
            .withColumn("valid", F.coalesce(N.is_finite("lon") & N.is_finite("lat"), F.lit(False))))


def reject_reason(records: DataFrame) -> DataFrame:
    """Adds ``reason``: ``empty``, ``missing_field``, ``not_a_number`` or null for a good value."""
    text = F.col("value").cast("string")
    reason = (F.when(text.isNull() | (F.trim(text) == F.lit("")), F.lit("empty"))
              .when(F.size(value_fields()) < 2, F.lit("missing_field"))
              .when(~F.coalesce(N.is_finite("_lon") & N.is_finite("_lat"), F.lit(False)), F.lit("not_a_number")))
    return _with_numbers(records, "_lon", "_lat").withColumn("reason", reason).drop("_lon", "_lat")


def send_seconds(ts: Column | str = "timestamp") -> Column:
    """Whole UTC epoch seconds of a timestamp, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(1_000_000)).cast("long")


def batch_id(ts: Column | str = "timestamp", origin: dt.datetime = BATCH_ORIGIN,
             seconds: int = BATCH_SECONDS) -> Column:
    """Two-second batch of a send time: floor((ts - origin) / 2 s); earlier records go negative."""
    c = F.col(ts) if isinstance(ts, str) else ts
    origin_us = int(origin.timestamp()) * 1_000_000
    return F.floor((F.unix_micros(c) - F.lit(origin_us)) / F.lit(seconds * 1_000_000)).cast("long")


def stream_points(records: DataFrame, topic: str = POSITION_TOPIC, origin: dt.datetime = BATCH_ORIGIN,
                  seconds: int = BATCH_SECONDS, dedup: bool = True) -> DataFrame:
    """Decodable position records: ``batch_id, partition, offset, device_key, lon, lat``."""
    recs = records.where(F.col("topic") == F.lit(topic))
    if dedup:
        recs = recs.dropDuplicates(["partition", "offset"])
    return (decode(recs).where("valid")
            .select(batch_id("timestamp", origin, seconds).alias("batch_id"), "partition", "offset",
                    "device_key", "lon", "lat"))


def encode(device_key: Column, lon: Column, lat: Column) -> tuple[Column, Column]:
    """Key and value of a position message: trimmed device id, and ``lon,lat`` in round-trip digits."""
    return F.trim(device_key), F.concat(N.double_text(lon), F.lit(","), N.double_text(lat))
