"""Backtest, deliveries, replay and record accounts, against plain numpy and hand-made rows."""

import math

import numpy as np
import pytest

from brute import first_distinct, lloyd
from hoverpoint.plans import backtest, batch
from hoverpoint.plans.refresh import PlacementStore

POINTS = "rec_id string, lon double, lat double, epoch long, hour int"


def fit(points, seeds=None):
    """Centers of (lon, lat) points in record order."""
    if seeds is None:
        seeds = first_distinct([(i, *p) for i, p in enumerate(points)], 5)
        seeds = [s[-2:] for s in seeds]
    return lloyd(np.array(points), np.array(seeds))


def centers(df):
    found = {}
    for r in df.orderBy("hour", "center_id").collect():
        found.setdefault(r.hour, []).append((r.lon, r.lat))
    return found


def made_up(seed, hour, n, first_id, distinct=None):
    """Invented signals of one hour around three spots."""
    rng = np.random.default_rng(seed)
    spots = [(110 + i % 3 + rng.normal(0, 0.1), 13 + i % 2 + rng.normal(0, 0.1)) for i in range(distinct or n)]
    return [(str(first_id + i), *map(float, spots[i % len(spots)]), 3600 * hour, hour) for i in range(n)]


def test_backtest(spark, sf0001):
    hours = {}
    for r in sorted(batch.typed_signals(spark, sf0001).collect(), key=lambda r: int(r.rec_id)):
        hours.setdefault(r.hour, ([], []))[r.epoch >= 1501545600].append((r.lon, r.lat))
    found = {r.hour: r for r in backtest.placement_backtest_job(spark, sf0001).collect()}
    assert found.keys() == hours.keys()
    for hour, (old, new) in hours.items():
        assert (found[hour].n_fit, found[hour].n_test) == (len(old), len(new))
        own = fit(old) if old else None
        for points, dist in ((old, found[hour].fit_dist), (new, found[hour].test_dist)):
            if own is None or not points:
                assert dist is None
            else:
                far = np.sqrt(((np.array(points)[:, None] - own) ** 2).sum(axis=2)).min(axis=1)
                assert abs(far.mean() - dist) < 2e-9


def test_backtest_of_hours_without_earlier_or_later_points(spark):
    rows = [("1", 1.0, 1.0, 10, 0), ("2", 3.0, 1.0, 10, 0), ("3", 1.0, 5.0, 99, 1)]
    found = backtest.backtest_hours(spark.createDataFrame(rows, POINTS), 50).orderBy("hour").collect()
    assert [tuple(r) for r in found] == [(0, 2, 0, 0.0, None), (1, 0, 1, None, None)]
    assert backtest.backtest_hours(spark.createDataFrame([], POINTS), 50).count() == 0


def test_deliveries(spark, tmp_path):
    store = PlacementStore(spark, str(tmp_path))
    first = [made_up(1, 3, 60, 0), made_up(2, 4, 60, 100), made_up(3, 5, 20, 200, distinct=2)]
    store.receive(spark.createDataFrame(sum(first, []), POINTS), "monday")
    before = centers(store.centers())
    pairs = lambda rows: [r[1:3] for r in rows]
    for hour, rows in zip((3, 4, 5), first):
        assert np.allclose(before[hour], fit(pairs(rows)), atol=1e-9)
    assert len(before[5]) == 2

    new = [made_up(4, 3, 30, 300), made_up(5, 5, 30, 400)]
    delivery = spark.createDataFrame(sum(new, []), POINTS)
    store.receive(delivery, "tuesday")
    after, n = centers(store.centers()), store.signals().count()
    assert after[4] == before[4] and n == 200
    assert np.allclose(after[3], fit(pairs(first[0] + new[0]), before[3]), atol=1e-9)
    assert np.allclose(after[5], fit(pairs(first[2] + new[1])), atol=1e-9)

    store.receive(delivery, "tuesday")
    assert centers(store.centers()) == after and store.signals().count() == n


def test_an_interrupted_delivery_is_taken_in_once(spark, tmp_path, monkeypatch):
    store = PlacementStore(spark, str(tmp_path))
    points = spark.createDataFrame(made_up(6, 7, 40, 0), POINTS)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(store, "_refit", lambda hours: (_ for _ in ()).throw(RuntimeError("lost")))
        store.receive(points, "monday")
    store.receive(points, "monday")
    assert store.signals().count() == 40 and len(centers(store.centers())[7]) == 5
