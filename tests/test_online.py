"""Online k-means: golden single-batch cases, sequential agreement, and the real stream job."""

import tempfile

import numpy as np
import pyarrow as pa
import pytest

from brute import online
from hoverpoint.operators.online import BATCH_POINTS, CHUNK_POINTS, _pack, _plan_chunks, _unpacked, apply_batch, run_online_kmeans
from hoverpoint.plans import stream

A, B, C = (110.0, 13.0), (111.0, 14.0), (112.0, 15.0)
p, q, r, m = (110.25, 13.0), (110.25, 13.5), (111.5, 14.0), (110.5, 13.5)

CASES = [
    # start, batch, decay, centers after, weights after
    ([A, B], [p, q, r], 0.0, [(110.25, 13.25), (111.5, 14.0)], [2, 1]),
    ([A, B], [p, q, r], 0.5, [(110.2, 13.2), (111.33333333333334, 14.0)], [2.5, 1.5]),
    ([A, B], [p, q, r], 1.0, [(110.16666666666667, 13.166666666666666), (111.25, 14.0)], [3, 2]),
    ([A, B], [m], 1.0, [(110.25, 13.25), (111.0, 14.0)], [2, 1]),
    ([A, B], [], 0.0, [A, B], [0, 0]),
    ([A, B], [], 0.5, [A, B], [0.5, 0.5]),
    ([A, B], [p, q], 0.0, [(110.25000000000111, 13.250000000000133), (110.24999999999889, 13.249999999999867)], [1, 1]),
    ([A, B, C], [p, q], 0.0, [(110.25000000000111, 13.250000000000133), (110.24999999999889, 13.249999999999867), C],
     [1, 1, 0]),
    ([A, B, C], [p, r], 0.0, [(110.25000000000111, 13.00000000000013), (111.5, 14.0), (110.24999999999889, 12.99999999999987)],
     [0.5, 1, 0.5]),
]


@pytest.mark.parametrize("start,points,decay,centers,weights", CASES)
def test_single_batch_golden(spark, start, points, decay, centers, weights):
    state = [[x, y, 1.0] for x, y in start]
    if points:
        df = spark.createDataFrame([(0, x, y) for x, y in points], "batch_id long, lon double, lat double")
        after = run_online_kmeans(df, state, decay).final
    else:
        after, _ = apply_batch(state, {}, decay)
    for got, (x, y), w in zip(after, centers, weights):
        assert abs(got[0] - x) <= 1e-13 and abs(got[1] - y) <= 1e-13 and abs(got[2] - w) <= 1e-13


@pytest.mark.parametrize("decay", [0.0, 0.5])
def test_replay_matches_sequential(spark, sf001, decay):
    run = stream.online_run(spark, sf001, decay)
    pts = stream.points(spark, sf001).select("batch_id", "lon", "lat").toPandas()
    batches = [g[["lon", "lat"]].to_numpy() for _, g in pts.groupby("batch_id", sort=True)]
    expect = online(batches, stream.start_state(spark, sf001), decay, apply_batch)
    assert len(run.updates) == len(batches)
    assert np.abs(np.array(run.final) - np.array(expect)).max() < 1e-9


def test_large_batches_take_the_distributed_path(spark):
    # made-up stream: six batches of points around three spots
    rng = np.random.default_rng(3)
    rows = [(b, float(110 + (i % 3) * 0.5 + rng.normal(0, 0.05)), float(13 + (i % 2) * 0.5 + rng.normal(0, 0.05)))
            for b in range(6) for i in range(40)]
    pts = spark.createDataFrame(rows, "batch_id long, lon double, lat double")
    start = [[110.0, 13.0, 1.0], [110.5, 13.5, 1.0], [111.0, 13.0, 1.0], [112.0, 15.0, 1.0]]
    chunked = run_online_kmeans(pts, start, 0.5)
    spread = run_online_kmeans(pts, start, 0.5, chunk_points=1)
    assert len(spread.updates) == 6
    assert np.abs(np.array(chunked.final) - np.array(spread.final)).max() < 1e-9


def test_total_weight_law(spark, sf0001):
    run = stream.online_run(spark, sf0001, 0.5)
    prev = sum(c[2] for c in run.start)
    for u in run.updates:
        total = sum(c[2] for c in u.after)
        assert abs(total - (0.5 * prev + sum(s[0] for s in u.stats.values()))) < 1e-9
        prev = total


def test_packed_positions_come_back_by_batch():
    rows = [(0, 110.0, 13.0, 2), (0, 110.5, 13.0, 1), (3, 111.0, 14.0, 1)]
    names = ["batch_id", "lon", "lat", "n"]
    part = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    packed = list(_pack([part, part.slice(0, 0)]))
    assert [r.num_rows for r in packed] == [2]
    assert [(b, [v.tolist() for v in values]) for b, values in _unpacked(packed)] == [
        (0, [[110.0, 110.5], [13.0, 13.0], [2, 1]]), (3, [[111.0], [14.0], [1]])]


def test_only_large_batches_are_left_to_all_tasks():
    sizes = [(0, 10), (1, 400_000), (2, BATCH_POINTS), (3, BATCH_POINTS + 1), (4, 10)]
    assert _plan_chunks(sizes, CHUNK_POINTS, 600) == [("chunk", [0, 1, 2]), ("large", [3]), ("chunk", [4])]
