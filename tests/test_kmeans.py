"""Grouped k-means: brute-force agreement, small golden cases and laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import first_distinct, lloyd
from hoverpoint.operators.kmeans import lloyd_rounds
from hoverpoint.operators.seeds import _uniform, first_distinct_seeds, parallel_seeds
from hoverpoint.plans import batch, jobs


def _points(spark, d):
    pdf = batch.clustering_points(spark, d).toPandas()
    return pdf.sort_values(["rid", "lon", "lat"], na_position="last")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hourly_centers_match_numpy(spark, which):
    from frames import data_dir

    d = data_dir(which)
    got = batch.hourly_centers(spark, d).toPandas()
    pts = _points(spark, d)
    n = 0
    for hour, g in pts.groupby("hour"):
        seeds = first_distinct(list(zip(g.rid, g.lon, g.lat)), 5)
        expect = lloyd(g[["lon", "lat"]].to_numpy(), np.array(seeds))
        mine = got[got.hour == hour].sort_values("center_id")[["lon", "lat"]].to_numpy()
        assert mine.shape == expect.shape
        assert np.abs(mine - expect).max() < 1e-9
        n += 1
    assert n == got.hour.nunique()


def test_small_groups_golden(spark):
    # made-up points: hour 0 has four distinct points, hour 5 one point twice
    rows = [(0, 110.0, 13.0, 1), (0, 111.0, 14.0, 2), (0, 110.0, 13.5, 3), (0, 111.5, 14.0, 4),
            (5, 110.5, 13.5, 1), (5, 110.5, 13.5, 2)]
    pts = spark.createDataFrame(rows, "hour int, lon double, lat double, rid long")
    seeds = first_distinct_seeds(pts, ["hour"], ["lon", "lat"], ["rid"], 2)
    out = lloyd_rounds(pts, seeds, ["hour"], ["lon", "lat"], 2).orderBy("hour", "center_id").collect()
    assert [(r.hour, r.center_id, r.lon, r.lat) for r in out] == [
        (0, 1, 110.0, 13.25), (0, 2, 111.25, 14.0), (5, 1, 110.5, 13.5)]


def test_seed_retry_when_head_is_all_duplicates(spark):
    # made-up: the first 40 records of the hour repeat one position
    rows = [(0, 110.0, 13.0, i) for i in range(40)] + [(0, 110.0 + i, 13.0, 100 + i) for i in range(1, 6)]
    pts = spark.createDataFrame(rows, "hour int, lon double, lat double, rid long")
    seeds = first_distinct_seeds(pts, ["hour"], ["lon", "lat"], ["rid"], 3, head_rows=4).orderBy("center_id").collect()
    assert [(r.center_id, r.lon) for r in seeds] == [(1, 110.0), (2, 111.0), (3, 112.0)]


def test_hours_are_independent(spark, sf001):
    full = batch.hourly_centers(spark, sf001).where("hour = 7").orderBy("center_id").collect()
    alone = batch.hourly_centers(spark, sf001, hours=(7,)).orderBy("center_id").collect()
    # the same points summed in another partition order agree up to rounding
    assert [(r.hour, r.center_id) for r in full] == [(r.hour, r.center_id) for r in alone]
    for a, b in zip(full, alone):
        assert abs(a.lon - b.lon) < 1e-12 and abs(a.lat - b.lat) < 1e-12


def test_cost_not_above_seed_cost(spark, sf001):
    cost = {r.hour: r.cost for r in batch.hourly_cost(spark, sf001).collect()}
    seeds = batch.kmeans_seeds(spark, sf001)
    seed_cost = batch.point_assignments(spark, sf001, centers=seeds).groupBy("hour").agg(F.sum("dist2").alias("c"))
    for r in seed_cost.collect():
        assert cost[r.hour] <= r.c + 1e-9


def test_kmeans_fit_matches_numpy(spark, sf001):
    got = batch.kmeans_fit(spark, sf001).orderBy("center_id").toPandas()
    pts = _points(spark, sf001)
    seeds = first_distinct(list(zip(pts.rid, pts.lon, pts.lat)), 5)
    x = pts[["lon", "lat"]].to_numpy()
    expect = lloyd(x, np.array(seeds))
    assert np.abs(got[["lon", "lat"]].to_numpy() - expect).max() < 1e-9
    lab = ((x[:, None, :] - expect[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert list(got.n) == [int((lab == j).sum()) for j in range(5)]


def test_embeddings_kmeans_matches_numpy(spark, sf001):
    got = jobs.embeddings_kmeans(spark, sf001).orderBy("center_id").toPandas()
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").toPandas()
    ok = emb.embedding.map(lambda v: v is not None and len(v) == 64 and np.isfinite(np.array(v, dtype=float)).all())
    emb = emb[ok]
    x = np.stack(emb.embedding.map(lambda v: np.array(v, dtype="float64")).to_list())
    seeds = first_distinct([(i, *row) for i, row in zip(emb.vec_id, x.tolist())], 10)
    expect = lloyd(x, np.array(seeds))
    mine = np.stack(got.centroid.map(np.array).to_list())
    assert np.abs(mine - expect).max() < 1e-9


def test_centers_overwrite_drops_other_hours(spark, sf001):
    out = batch.centers_overwrite(spark, sf001)
    hours = {r.hour for r in out.select("hour").distinct().collect()}
    assert hours <= set(range(12)) and len(hours) == 12


def test_refresh_upsert_keeps_other_hours(spark, sf001):
    stored = {(r.hour, r.center_id): (r.lon, r.lat) for r in batch.stored_centers(spark, sf001).collect()}
    merged = {(r.hour, r.center_id): (r.lon, r.lat) for r in batch.centers_refresh_upsert(spark, sf001).collect()}
    rerun = {(r.hour, r.center_id) for r in batch.hourly_centers(spark, sf001, hours=(8, 9, 10, 19, 20)).collect()}
    for key, val in stored.items():
        if key[0] not in {h for h, _ in rerun}:
            assert merged[key] == val
    assert {k for k in merged if k[0] in {8, 9, 10, 19}} == {k for k in rerun if k[0] in {8, 9, 10, 19}}


def test_k_sweep_cost_matches_single_fits(spark, sf0001):
    sweep = {(r.hour, r.k): r.cost for r in batch.kmeans_k_sweep(spark, sf0001, ks=(2, 3)).collect()}
    for k in (2, 3):
        single = batch.point_assignments(spark, sf0001, k=k).groupBy("hour").agg(F.sum("dist2").alias("c"))
        for r in single.collect():
            assert abs(sweep[(r.hour, k)] - r.c) <= 1e-9 * max(1.0, r.c)


def test_legacy_rows_are_float32(spark, sf0001):
    out = batch.legacy_center_rows(spark, sf0001)
    assert dict(out.dtypes) == {"hour": "float", "center_id": "int", "lon": "float", "lat": "float"}


def test_sampled_seeds_are_data_points(spark, sf0001):
    seeds = batch.kmeans_seeds_sampled(spark, sf0001).collect()
    pts = {(r.hour, r.lon, r.lat) for r in batch.typed_signals(spark, sf0001).collect()}
    distinct = {}
    for h, lon, lat in pts:
        distinct.setdefault(h, set()).add((lon, lat))
    assert len(seeds) == sum(min(5, len(v)) for v in distinct.values())
    assert len({(r.hour, r.center_id) for r in seeds}) == len(seeds)


def test_seed_head_is_limited_before_the_shuffle(spark, sf001):
    import contextlib
    import io

    from hoverpoint.operators.seeds import _head_distinct

    pts = batch.clustering_points(spark, sf001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        _head_distinct(pts, ["hour"], ["lon", "lat"], ["rid"], 40).explain()
    plan = out.getvalue()
    partial = plan.index("WindowGroupLimit [hour")
    assert "Partial" in plan and plan.rfind("Exchange hashpartitioning(hour") < plan.rfind("Partial")
    assert partial >= 0


def test_center_drift_follows_each_stored_center(spark, sf0001):
    drift = {(r.hour, r.center_id): r for r in batch.hourly_center_drift(spark, sf0001).collect()}
    old = batch.stored_centers(spark, sf0001).orderBy("center_id").collect()
    points = [(r.hour, r.lon, r.lat) for r in batch.typed_signals(spark, sf0001).collect()]
    assert drift.keys() == {(r.hour, r.center_id) for r in old}
    for hour in (3, 12, 19):
        seeds = np.array([(r.lon, r.lat) for r in old if r.hour == hour])
        fitted = lloyd(np.array([p[1:] for p in points if p[0] == hour]), seeds)
        for j, moved in enumerate(np.sqrt(((fitted - seeds) ** 2).sum(axis=1)), 1):
            assert abs(drift[hour, j].moved - moved) < 1e-9


def test_a_repeated_position_is_drawn_as_often_as_it_occurs(spark):
    # made-up points: half of the rows share one position
    rows = [(0, i, 5.0 if i % 2 else 10.0 + i, 1.0) for i in range(200)]
    pts = spark.createDataFrame(rows, "hour int, rid long, lon double, lat double")
    drawn = [parallel_seeds(pts, ["hour"], ["lon", "lat"], 1, seed, "rid", steps=0).count() for seed in range(2)]
    assert drawn == [1, 1]
    score = pts.select(*[F.min_by("lon", _uniform(seed, "rid", "lon", "lat")).alias(f"s{seed}") for seed in range(200)]).first()
    assert 60 < sum(x == 5.0 for x in score) < 140
