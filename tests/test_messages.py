"""Message decoding cases and the encode/decode round trip."""

import pytest
from pyspark.sql import functions as F

from hoverpoint.plans import jobs
from hoverpoint.sources import messages as M

CASES = [
    ("110.01,13.99", 110.01, 13.99, True),
    (" 110.5 , 13.5", 110.5, 13.5, True),
    ("110.5,13.5,extra", 110.5, 13.5, True),
    ("110.5", 110.5, None, False),
    ("x,13.5", None, 13.5, False),
    ("", None, None, False),
    (None, None, None, False),
]


@pytest.mark.parametrize("value,lon,lat,valid", CASES)
def test_decode(spark, value, lon, lat, valid):
    df = spark.createDataFrame([(b"7", None if value is None else value.encode())], "key binary, value binary")
    r = M.decode(df).collect()[0]
    assert (r.lon, r.lat, r.valid, r.device_key) == (lon, lat, valid, "7")


def test_nan_reads_as_nan_but_is_invalid(spark):
    df = spark.createDataFrame([(None, b"nan,13.5")], "key binary, value binary")
    r = M.decode(df).collect()[0]
    assert r.lon != r.lon and r.valid is False and r.device_key is None


def test_encode_round_trips_exactly(spark, sf001):
    enc = jobs.message_encode(spark, sf001)
    pts = jobs.B.valid_points(spark, sf001).select("rec_id", "lon", "lat")
    dec = M.decode(enc.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                              "rec_id"))
    both = dec.select("rec_id", F.col("lon").alias("dlon"), F.col("lat").alias("dlat"))
    joined = pts.join(both, "rec_id")
    bad = joined.where((F.col("lon") != F.col("dlon")) | (F.col("lat") != F.col("dlat"))).count()
    assert bad == 0 and joined.count() >= pts.count()
