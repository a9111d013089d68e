"""Tables derived from the hourly fit, against the points and a plain numpy fit."""

import datetime as dt
import json
import re

import numpy as np
import pytest

from brute import first_distinct, lloyd
from hoverpoint.plans import batch, jobs


@pytest.fixture(scope="module")
def signals(spark, sf0001):
    """Valid points in record order, as dictionaries."""
    rows = batch.typed_signals(spark, sf0001).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: (int(r.rec_id), r.lon, r.lat))]


def fit(points):
    """Centers of one group of points."""
    return lloyd(np.array([(p["lon"], p["lat"]) for p in points]), np.array(first_distinct([(i, p["lon"], p["lat"]) for i, p in enumerate(points)], 5)))


def test_row_ids_are_random_and_stay(spark, sf0001, signals):
    stored = batch.row_ids(spark, sf0001)
    ids = {r.id: r.rec_id for r in stored.collect()}
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
    assert sorted(ids.values()) == sorted(s["rec_id"] for s in signals)
    assert ids == {r.id: r.rec_id for r in stored.collect()}


def test_hourly_documents_and_sizes(spark, sf0001, signals):
    centers = batch.hourly_centers(spark, sf0001)
    docs = {r.hour: json.loads(r.doc) for r in batch.hourly_centers_json(spark, sf0001).collect()}
    assert {(h, k): tuple(v) for h, d in docs.items() for k, v in d.items()} == {(r.hour, f"key-{r.center_id - 1}"): (r.lon, r.lat) for r in centers.collect()}
    sizes = {(r.hour, r.center_id): r for r in batch.hourly_cluster_sizes(spark, sf0001).collect()}
    for hour in (4, 11):
        points = [s for s in signals if s["hour"] == hour]
        found = fit(points)
        far = np.sqrt(((np.array([(p["lon"], p["lat"]) for p in points])[:, None] - found) ** 2).sum(axis=2))
        for j in range(len(found)):
            assert np.allclose(docs[hour][f"key-{j}"], found[j], atol=1e-9)
            own = far[far.argmin(axis=1) == j, j]
            assert sizes[hour, j + 1].n == len(own) and (not len(own) or abs(sizes[hour, j + 1].mean_dist - own.mean()) < 1e-9)


def test_centers_from_the_stored_table(spark, sf0001):
    hours = (4, 11, 19)
    fits = [q(spark, sf0001, hours=hours).orderBy("hour", "center_id").collect() for q in (jobs.hourly_centers_from_store, batch.hourly_centers)]
    assert np.allclose(*fits, atol=1e-9) and {r.hour for r in fits[0]} == set(hours)


def test_weekday_hours(spark, sf0001, signals):
    groups = {}
    for s in signals:
        day = dt.datetime.fromtimestamp(s["epoch"], dt.timezone.utc).isoweekday()
        groups.setdefault((day, s["hour"]), []).append(s)
    found = {}
    for r in batch.weekday_hour_centers(spark, sf0001).orderBy("center_id").collect():
        found.setdefault((r.weekday, r.hour), []).append((r.lon, r.lat))
    assert found.keys() == groups.keys()
    assert all(np.allclose(found[g], fit(points), atol=1e-9) for g, points in groups.items())


def test_distinct_points(spark, sf0001, signals):
    exact = {}
    for s in signals:
        exact.setdefault(s["hour"], set()).add((s["lon"], s["lat"]))
    found = {r.hour: r.approx_distinct for r in batch.hourly_distinct_points_approx(spark, sf0001).collect()}
    assert found.keys() == exact.keys()
    assert all(found[h] == len(p) if len(p) < 5 else abs(found[h] - len(p)) <= 0.1 * len(p) for h, p in exact.items())


@pytest.mark.parametrize("query", [batch.approx_hourly_centers, batch.hourly_centers_default])
def test_other_fits_place_centers_about_as_well(spark, sf0001, signals, query):
    centers = query(spark, sf0001).collect()
    best = batch.hourly_centers(spark, sf0001).collect()
    assert {r.hour for r in centers} == {s["hour"] for s in signals}

    def cost(rows):
        total = 0.0
        for hour in {r.hour for r in rows}:
            own = np.array([(r.lon, r.lat) for r in rows if r.hour == hour])
            points = np.array([(s["lon"], s["lat"]) for s in signals if s["hour"] == hour])
            total += ((points[:, None] - own) ** 2).sum(axis=2).min(axis=1).sum()
        return total

    assert cost(centers) < 1.5 * cost(best)
