"""Every table derived from the online model, against a plain pass over the batches in numpy."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoverpoint.operators.online import apply_batch
from hoverpoint.plans import stream
from hoverpoint.sinks.tables import read_versions, write_versions


@pytest.fixture(scope="module")
def passes(spark, sf0001):
    """Per batch: id, state before, state after, points per center, split."""
    points = stream.points(spark, sf0001).select("batch_id", "lon", "lat").toPandas()
    state, out = stream.start_state(spark, sf0001), []
    for batch, rows in points.groupby("batch_id", sort=True):
        members = {}
        for x, y in rows[["lon", "lat"]].to_numpy().tolist():
            far = [(x - c[0]) ** 2 + (y - c[1]) ** 2 for c in state]
            members.setdefault(far.index(min(far)) + 1, []).append((x, y, min(far)))
        after, split = apply_batch(state, {j: (len(m), *map(math.fsum, zip(*m))) for j, m in members.items()}, 0.0)
        out.append((batch, state, after, members, split))
        state = after
    return out


def same(df, expected, keys):
    """Rows by key: equal keys, and values alike up to rounding."""
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()}
    expected = {r[:keys]: r[keys:] for r in expected}
    assert got.keys() == expected.keys()
    assert all(np.allclose(got[k], expected[k], rtol=1e-9, atol=1e-9) for k in got)


def test_states_statistics_and_costs(spark, sf0001, passes):
    centers = lambda batch, state: [(batch, j, *c) for j, c in enumerate(state, 1)]
    same(stream.published_centers(spark, sf0001), [r for b, before, *_ in passes for r in centers(b, before)], 2)
    # version -1 is the start; a late batch may have that id too
    same(stream.model_state_history(spark, sf0001).where("batch_id <> -1"),
         [r for b, _, after, *_ in passes if b != -1 for r in centers(b, after)], 2)
    same(stream.batch_cluster_stats(spark, sf0001),
         [(b, j, len(m), sum(p[0] for p in m), sum(p[1] for p in m)) for b, *_, members, _ in passes for j, m in members.items()], 2)
    same(stream.stream_batch_cost(spark, sf0001),
         [(b, sum(map(len, members.values())), sum(p[2] for m in members.values() for p in m)) for b, *_, members, _ in passes], 1)
    same(stream.center_movement(spark, sf0001),
         [(b, j, math.dist(x[:2], y[:2])) for b, before, after, *_ in passes for j, (x, y) in enumerate(zip(before, after), 1)], 2)
    same(stream.stream_cluster_split(spark, sf0001), [(b, *split) for b, *_, split in passes if split], 1)


def test_snapshots(spark, sf0001, passes):
    last, _, final, *_ = passes[-1]
    current = stream.current_centers(spark, sf0001).orderBy("center_id").collect()
    assert [(r.batch_id, r.key, r.label) for r in current] == [(last, f"key-{j}", f"Drone-{j + 1}") for j in range(5)]
    assert np.allclose([(r.lon, r.lat, r.weight) for r in current], final)
    slots = {r.slot: (r.lon, r.lat) for r in stream.current_positions(spark, sf0001).collect()}
    docs = {r.kind: json.loads(r.doc) for r in stream.snapshot_json(spark, sf0001).where(F.col("batch_id") == last).collect()}
    assert np.allclose([docs["centers"][f"key-{j}"] for j in range(5)], [c[:2] for c in final])
    assert {int(k): tuple(v) for k, v in docs["people"].items()} == slots
    store = {r.key: r for r in stream.snapshot_upsert(spark, sf0001).collect()}
    assert store.keys() == {f"key-{j}" for j in range(5)} | {str(s) for s in slots}
    assert all(store[f"key-{j}"].version == last for j in range(5)) and all((store[str(s)].lon, store[str(s)].lat) == v for s, v in slots.items())
    scene = stream.scene(spark, sf0001).groupBy("series").count().collect()
    assert {r.series: r["count"] for r in scene} == {"Drone location": 5, "People location": len(slots)}


def test_versions_replace_one_another(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "batch_id long, center_id int, lon double")
    write_versions(rows((1, 1, 1.0), (1, 2, 2.0), (2, 1, 3.0)), f"{tmp_path}/store")
    write_versions(rows((1, 1, 9.0), (3, 1, 4.0)), f"{tmp_path}/store")
    assert sorted(map(tuple, read_versions(spark, f"{tmp_path}/store", ["batch_id"]).collect())) == [(1, 1, 9.0), (2, 1, 3.0), (3, 1, 4.0)]
