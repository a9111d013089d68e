"""Per-point queries and the latest positions against plain Python over the landed rows."""

import math
import re
from collections import Counter, defaultdict

import pytest

from hoverpoint.plans import batch, stream
from hoverpoint.sources import messages as M


def number(text):
    """A trimmed decimal number, or None for anything else."""
    text = (text or "").strip(" ")
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


@pytest.fixture(scope="module")
def points(spark, sf0001):
    """(rec_id, hour, lon, lat) of every row with three numbers."""
    found = []
    for r in spark.read.parquet(f"{sf0001}/signal_history.parquet").collect():
        lon, lat, epoch = map(number, (r.lon, r.lat, r.time_hour))
        if None not in (lon, lat, epoch):
            found.append((r.rec_id, int(epoch) % 86400 // 3600, lon, lat))
    return found


@pytest.fixture(scope="module")
def centers(spark, sf0001):
    found = defaultdict(list)
    for r in spark.read.parquet(f"{sf0001}/batch_centers.parquet").orderBy("center_id").collect():
        if r.lon is not None and r.lat is not None:
            found[int(r.hour)].append((r.center_id, r.lon, r.lat))
    return found


def nearest(points, centers):
    far = lambda c, x, y: ((x - c[1]) ** 2 + (y - c[2]) ** 2, c[0])
    return [(i, h, x, y, min(centers[h], key=lambda c: far(c, x, y))[0]) for i, h, x, y in points if centers[h]]


def test_features_and_counts(spark, sf0001, points):
    rows = batch.feature_vectors(spark, sf0001, ("lat", "lon")).collect()
    assert Counter((r.rec_id, r.hour, *r.features) for r in rows) == Counter((i, h, y, x) for i, h, x, y in points)
    assert {r.hour: r.n for r in batch.hourly_counts(spark, sf0001).collect()} == Counter(h for _, h, _, _ in points)


def test_nearest_center_and_its_sums(spark, sf0001, points, centers):
    expected = nearest(points, centers)
    rows = batch.nearest_stored_center(spark, sf0001).where("center_id is not null").collect()
    assert Counter((r.rec_id, r.hour, r.center_id) for r in rows) == Counter((i, h, c) for i, h, _, _, c in expected)
    groups = defaultdict(list)
    for _, h, x, y, c in expected:
        groups[h, c].append((x, y))
    sums = {(r.hour, r.center_id): (r.n, r.sum_lon, r.sum_lat) for r in batch.stored_cluster_stats(spark, sf0001).collect()}
    assert sums.keys() == groups.keys()
    for key, members in groups.items():
        assert sums[key] == pytest.approx((len(members), *map(math.fsum, zip(*members))))


def test_warm_start_takes_stored_centers_or_the_default_set(spark, sf0001, centers):
    default = spark.read.parquet(f"{sf0001}/start_centers.parquet").where("set_name = 'default'").collect()
    expected = {(9, c, x, y, 1.0) for c, x, y in centers[9]} | {(20, r.center_id, r.lon, r.lat, r.weight) for r in default}
    got = stream.warm_start(spark, sf0001, hours=(9, 20)).collect()
    assert {(r.hour, r.center_id, r.lon, r.lat, r.weight) for r in got} == expected and not centers[20]


def test_latest_position_of_each_device(spark, sf0001):
    latest = {}
    for r in spark.read.parquet(f"{sf0001}/position_messages.parquet").where(f"topic = '{M.POSITION_TOPIC}'").collect():
        fields = [number(f) for f in (r.value or b"").decode().split(",")[:2]]
        if r.key is not None and len(fields) == 2 and None not in fields:
            device = r.key.decode()
            latest[device] = max(latest.get(device, ()), (r.timestamp, r.partition, r.offset, *fields))
    got = {r.device_key: (r.lon, r.lat) for r in stream.latest_positions(spark, sf0001).collect()}
    assert got == {device: v[3:] for device, v in latest.items()}
