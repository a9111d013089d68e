"""Online (streaming) k-means with forgetting, over a sequence of batches.

Each batch moves the k centers once (the MLlib streaming k-means rule, unit
"batches"):

1. assign every point to its nearest center of the state before the batch
   (squared Euclidean distance, ties to the lower center id);
2. with count m and coordinate sum s per cluster, ``w' = a*w + m`` and, when
   ``m > 0``, ``c' = (c*a*w + s) / w'``;
3. take the heaviest and the lightest cluster (ties to the lower id); when
   ``w_min < 1e-8 * w_max`` both get ``(w_max + w_min) / 2`` and the lightest
   is moved next to the heaviest: for each coordinate x of the heaviest,
   ``p = 1e-14 * max(|x|, 1)``, heaviest to ``x + p``, lightest to ``x - p``.

The batches form a sequential recurrence: every batch needs the state the
previous one left. Replaying an hour as one Spark job per two-second batch
would take 1,800 jobs, so the batch sequence is cut into contiguous chunks of
at most ``CHUNK_POINTS`` points. A chunk is read by one task, which steps
through its batches in order with numpy and returns the state and statistics
of every batch; only the k-center state passes from one chunk to the next.
The task doesn't see the records themselves: all tasks first reduce each batch
to its distinct positions and their counts, and pack these as arrays.
A single batch of more than ``BATCH_POINTS`` positions is instead assigned and
aggregated by a distributed job over all tasks. Only per-batch results (batches x k rows) reach the
driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hoverpoint.operators.assign import CENTER_PREFIX, with_nearest
from hoverpoint.session import POINTS_STORAGE, local_frame

# The task code of this module runs in Python workers; ship it with the closure
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_RATIO = 1e-8
SPLIT_OFFSET = 1e-14
# Most positions one task steps through in order, a batch at a time.
CHUNK_POINTS = 5_000_000
# Most positions of a batch in such a task; larger batches are aggregated by all tasks.
BATCH_POINTS = 1_000_000

Center = list  # [lon, lat, weight]


@dataclass
class BatchUpdate:
    """The outcome of one batch: state after it and the statistics that produced it."""

    batch_id: int
    before: list[Center]
    after: list[Center]
    stats: dict[int, tuple[int, float, float, float]]  # center_id -> (m, sum_lon, sum_lat, sum_dist2)
    split: tuple[int, int, float] | None = None  # (heavy_id, light_id, shared weight)


@dataclass
class OnlineRun:
    start: list[Center]
    updates: list[BatchUpdate] = field(default_factory=list)

    @property
    def final(self) -> list[Center]:
        return self.updates[-1].after if self.updates else self.start


def apply_batch(prev: list[Center], stats: dict[int, tuple], decay: float) -> tuple[list[Center], tuple | None]:
    """One online k-means step on the driver-side state (k centers)."""
    new: list[Center] = []
    for j, (lon, lat, w) in enumerate(prev, start=1):
        m, slon, slat = (stats[j][0], stats[j][1], stats[j][2]) if j in stats else (0, 0.0, 0.0)
        wn = decay * w + m
        if m > 0:
            lon = (lon * decay * w + slon) / wn
            lat = (lat * decay * w + slat) / wn
        new.append([lon, lat, wn])
    weights = [c[2] for c in new]
    heavy = max(range(len(new)), key=lambda i: (weights[i], -i))
    light = min(range(len(new)), key=lambda i: (weights[i], i))
    split = None
    if weights[light] < SPLIT_RATIO * weights[heavy]:
        shared = (weights[heavy] + weights[light]) / 2.0
        x = new[heavy][:2]
        p = [SPLIT_OFFSET * max(abs(v), 1.0) for v in x]
        new[heavy] = [x[0] + p[0], x[1] + p[1], shared]
        new[light] = [x[0] - p[0], x[1] - p[1], shared]
        split = (heavy + 1, light + 1, shared)
    return new, split


def batch_statistics(positions: DataFrame, guesses: dict[int, list[Center]], k: int) -> dict[int, dict]:
    """One distributed pass: per (batch, center) count, sums and squared-distance sum.

    ``positions`` has ``batch_id, lon, lat, n``, n being the points at a position.
    ``guesses`` maps each batch id to the state its points are assigned
    against; it is broadcast as one wide row per batch.
    """
    spark: SparkSession = positions.sparkSession
    schema = T.StructType([T.StructField("batch_id", T.LongType(), False)] + [
        T.StructField(f"{CENTER_PREFIX}{j}_{i}", T.DoubleType(), True) for j in range(1, k + 1) for i in range(2)])
    rows = [(b, *[v for c in state for v in c[:2]]) for b, state in guesses.items()]
    wide = local_frame(spark, rows, schema)
    out = (with_nearest(positions.join(F.broadcast(wide), "batch_id"), ["lon", "lat"], k)
           .groupBy("batch_id", "center_id")
           .agg(F.sum("n").alias("m"), *[F.sum(F.col(c) * F.col("n")).alias(s) for c, s in (
               ("lon", "s_lon"), ("lat", "s_lat"), ("dist2", "s_d2"))])
           .collect())
    stats: dict[int, dict] = {b: {} for b in guesses}
    for r in out:
        stats[r["batch_id"]][r["center_id"]] = (r["m"], r["s_lon"], r["s_lat"], r["s_d2"])
    return stats


def run_online_kmeans(points: DataFrame, start: list[Center], decay: float,
                      chunk_points: int = CHUNK_POINTS) -> OnlineRun:
    """Apply every batch of ``points`` (``batch_id, lon, lat``) in increasing id order.

    ``start`` is the state before the first batch: ``[lon, lat, weight]`` per
    center, in center id order. Batches without points are no batch.
    """
    run = OnlineRun(start=[list(c) for c in start])
    for updates in online_updates(points, start, decay, chunk_points):
        run.updates.extend(updates)
    return run


def online_updates(points: DataFrame, start: list[Center], decay: float, chunk_points: int = CHUNK_POINTS) -> Iterator[list[BatchUpdate]]:
    """The same one chunk at a time, each computed when it is asked for."""
    # sorted by batch, a cached partition skips the blocks that a chunk doesn't need
    positions = counted_positions(points).sortWithinPartitions("batch_id").persist(POINTS_STORAGE)
    state = [list(c) for c in start]
    try:
        sizes = sorted((r[0], r[1]) for r in positions.groupBy("batch_id").agg(F.count(F.lit(1))).collect())
        for kind, ids in _plan_chunks(sizes, chunk_points, len(sizes)):
            updates = apply_chunk(positions, kind, ids, state, decay)
            state = updates[-1].after
            yield updates
    finally:
        positions.unpersist()


def counted_positions(points: DataFrame) -> DataFrame:
    """The distinct positions of each batch, with the number ``n`` of points at each."""
    return points.groupBy("batch_id", "lon", "lat").agg(F.count(F.lit(1)).alias("n"))


def apply_chunk(positions: DataFrame, kind: str, ids: list[int], state: list[Center], decay: float) -> list[BatchUpdate]:
    """Apply the batches of one planned chunk, in order, to the state before them."""
    if kind == "chunk":
        return _chunk_in_one_task(positions, ids, state, decay)
    b = ids[0]
    stats = batch_statistics(positions.where(F.col("batch_id") == b), {b: state}, len(state))[b]
    after, split = apply_batch(state, stats, decay)
    return [BatchUpdate(b, state, after, stats, split)]


def _plan_chunks(sizes: list[tuple[int, int]], chunk_points: int, most_batches: int) -> list[tuple[str, list[int]]]:
    """Contiguous runs of at most ``most_batches`` batches and ``chunk_points`` positions, and lone large batches."""
    plan: list[tuple[str, list[int]]] = []
    cur: list[int] = []
    n = 0
    for b, cnt in sizes:
        if cur and (n + cnt > chunk_points or cnt > BATCH_POINTS or len(cur) == most_batches):
            plan.append(("chunk", cur))
            cur, n = [], 0
        if cnt > min(chunk_points, BATCH_POINTS):
            plan.append(("large", [b]))
            continue
        cur.append(b)
        n += cnt
    if cur:
        plan.append(("chunk", cur))
    return plan


UPDATE_SCHEMA = ("batch_id long, center_id int, lon double, lat double, weight double, "
                 "m long, s_lon double, s_lat double, s_d2 double, heavy_id int, light_id int, split_weight double")


PACKED_SCHEMA = "batch_id long, lon binary, lat binary, n binary"


def _pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions sorted by batch to one row per run of a batch, with each column's numbers as bytes."""
    for row in rows:
        ids, *values = (row.column(c).to_numpy(zero_copy_only=False) for c in ("batch_id", "lon", "lat", "n"))
        if not len(ids):
            continue
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
        runs = [pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for v in values]
        yield pa.RecordBatch.from_arrays([pa.array(ids[cuts[:-1]]), *runs], ["batch_id", "lon", "lat", "n"])


def _unpacked(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each batch id with its ``lon``, ``lat`` and ``n``, one batch in memory at a time."""
    runs = ((row.column("batch_id")[i].as_py(), [np.frombuffer(row.column(c)[i].as_buffer(), t) for c, t in (("lon", "f8"), ("lat", "f8"), ("n", "i8"))])
            for row in rows for i in range(row.num_rows))
    for b, group in groupby(runs, key=lambda r: r[0]):
        yield b, [np.concatenate(v) for v in zip(*(values for _, values in group))]


def _chunk_in_one_task(positions: DataFrame, ids: list[int], start: list[Center], decay: float) -> list[BatchUpdate]:
    """Run the batches ``ids`` (contiguous, bounded in size) in order inside one task.

    All tasks pack their positions first, so that this one reads a few long byte strings instead of a row per position.
    """
    packed = positions.where(F.col("batch_id").between(ids[0], ids[-1])).mapInArrow(_pack, PACKED_SCHEMA)
    part = packed.repartition(1).sortWithinPartitions("batch_id")

    schema = to_arrow_schema(T.StructType.fromDDL(UPDATE_SCHEMA))

    def step_all(rows):
        state = [list(c) for c in start]
        out = []
        for b, (x, y, n) in _unpacked(rows):
            # a full order, so that sums come out the same however the rows arrive
            order = np.lexsort((y, x))
            x, y, n = x[order], y[order], n[order]
            cx, cy = np.array(state).T[:2]
            d2 = (x[:, None] - cx) * (x[:, None] - cx) + (y[:, None] - cy) * (y[:, None] - cy)
            lab = d2.argmin(axis=1)
            best = d2[np.arange(len(x)), lab]
            stats = {}
            for j in np.flatnonzero(np.bincount(lab)):
                sel = lab == j
                stats[int(j) + 1] = (int(n[sel].sum()), *(float((v[sel] * n[sel]).sum()) for v in (x, y, best)))
            after, split = apply_batch(state, stats, decay)
            for j, c in enumerate(after, 1):
                st = stats.get(j, (0, 0.0, 0.0, 0.0))
                out.append((b, j, c[0], c[1], c[2], *st, *(split or (None, None, None))))
            state = after
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    rows = part.mapInArrow(step_all, UPDATE_SCHEMA).collect()
    by_batch: dict[int, list] = {}
    for r in rows:
        by_batch.setdefault(r["batch_id"], []).append(r)
    updates = []
    prev = [list(c) for c in start]
    for b in ids:
        rs = sorted(by_batch[b], key=lambda r: r["center_id"])
        after = [[r["lon"], r["lat"], r["weight"]] for r in rs]
        stats = {r["center_id"]: (r["m"], r["s_lon"], r["s_lat"], r["s_d2"]) for r in rs if r["m"] > 0}
        split = (rs[0]["heavy_id"], rs[0]["light_id"], rs[0]["split_weight"]) if rs[0]["heavy_id"] else None
        updates.append(BatchUpdate(b, prev, after, stats, split))
        prev = after
    return updates
