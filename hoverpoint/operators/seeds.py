"""Starting centers for grouped k-means.

``first_distinct_seeds`` is deterministic: per group, the first k distinct
points in record order. ``parallel_seeds`` is the scalable k-means++
("k-means||", Bahmani et al., VLDB 2012) that MLlib uses by default, run for
all groups at once.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoverpoint.operators.assign import assign_nearest
from hoverpoint.session import broadcast_if, materialize_small, small_shuffle_rounds

# The task code of this module runs in Python workers; ship it with the closure
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_distinct_seeds(points: DataFrame, group_cols: list[str], feat_cols: list[str],
                         order_cols: list[str], k: int, head_rows: int | None = None) -> DataFrame:
    """First k distinct feature tuples per group, numbered ``center_id`` 1 to k.

    Rows are taken in ``order_cols`` then feature order. The first pass looks at
    the first ``head_rows`` rows of every group only; Spark evaluates the
    ``row_number() <= N`` filter as a per-task partial top-N before the
    shuffle, so it moves at most tasks x groups x N rows however large the
    groups are. Groups that still lack k distinct points and have more rows are
    reduced to their distinct points by a partial aggregate, and the first k of
    those are taken the same way. The answer is exact, not sampled.
    """
    if not group_cols:
        out = first_distinct_seeds(points.withColumn("_g", F.lit(0)), ["_g"], feat_cols, order_cols, k, head_rows)
        return out.drop("_g")
    n = head_rows or max(8 * k, 32)
    counts, small = materialize_small(points.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows")))
    with small_shuffle_rounds(points.sparkSession, points.rdd.getNumPartitions() * counts.count() * n):
        top, _ = materialize_small(_first_k(_head_distinct(points, group_cols, feat_cols, order_cols, n),
                                            group_cols, feat_cols, k))
    short, _ = materialize_small(top.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_seeds")).join(counts, group_cols)
                                 .where((F.col("_seeds") < k) & (F.col("_rows") > n)).select(*group_cols))
    if short.isEmpty():
        return top
    # a struct sorts nulls first, so a flag in front puts them last
    place = F.struct(*[x for c in order_cols for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    distinct = (points.join(broadcast_if(short, small), group_cols, "left_semi")
                .groupBy(*group_cols, *feat_cols).agg(F.min(place).alias("_first")))
    rest, _ = materialize_small(_first_k(distinct, group_cols, feat_cols, k))
    return top.join(short, group_cols, "left_anti").unionByName(rest)


def _head_distinct(points: DataFrame, group_cols: list[str], feat_cols: list[str], order_cols: list[str],
                   n: int) -> DataFrame:
    """The distinct points among the first n rows of every group, with the place of each."""
    w = Window.partitionBy(*group_cols).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols], *feat_cols)
    head = points.withColumn("_first", F.row_number().over(w)).where(F.col("_first") <= n)
    return head.groupBy(*group_cols, *feat_cols).agg(F.min("_first").alias("_first"))


def _first_k(distinct: DataFrame, group_cols: list[str], feat_cols: list[str], k: int) -> DataFrame:
    """The k distinct points of every group that come first by ``_first``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy("_first", *feat_cols)
    top = distinct.withColumn("center_id", F.row_number().over(w)).where(F.col("center_id") <= k)
    return top.select(*group_cols, F.col("center_id").cast("int"), *feat_cols)


def _uniform(seed: int, *cols: str):
    """A deterministic uniform number in [0, 1) from a hash of the row and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def parallel_seeds(points: DataFrame, group_cols: list[str], feat_cols: list[str], k: int,
                   seed: int, row_id: str, steps: int = 2) -> DataFrame:
    """k-means|| seeding for every group at once.

    Every row is drawn by a hash of the seed and its ``row_id``, so a position
    that many rows share is as likely to be drawn as their number says, and a
    rerun with the same seed draws the same rows.

    One random point starts each group's candidate set; each of ``steps``
    rounds adds every point independently with probability
    ``min(1, 2k * d2 / cost)``, where d2 is its squared distance to the nearest
    candidate and cost the group's total. Candidates are weighted by the points
    nearest to them and reduced to k centers by weighted k-means++ within each
    group. The candidate sets are small (about 1 + 2k * steps per group), so that
    last step runs per group in pandas; all passes over the points are
    distributed.
    """
    if not group_cols:
        points = points.withColumn("_g", F.lit(0))
        out = parallel_seeds(points, ["_g"], feat_cols, k, seed, row_id, steps)
        return out.drop("_g")
    rid, pts = row_id, points
    # First candidate: the point with the smallest hash score per group.
    score = _uniform(seed, rid, *feat_cols)
    first = (pts.withColumn("_u", score)
             .groupBy(*group_cols)
             .agg(F.min_by(F.struct(*[F.col(f) for f in feat_cols]), F.col("_u")).alias("_p"))
             .select(*group_cols, *[F.col("_p")[f].alias(f) for f in feat_cols]))
    cands, small = materialize_small(first.withColumn("_step", F.lit(0)))
    for step in range(1, steps + 1):
        numbered = cands.withColumn("center_id", F.row_number().over(
            Window.partitionBy(*group_cols).orderBy("_step", *feat_cols)))
        kmax = numbered.agg(F.max("center_id")).collect()[0][0]
        assigned = assign_nearest(pts, numbered, group_cols, feat_cols, kmax, small,
                                  keep=[*group_cols, *feat_cols, rid])
        cost = assigned.groupBy(*group_cols).agg(F.sum("dist2").alias("_cost"))
        prob = F.least(F.lit(1.0), F.lit(2.0 * k) * F.col("dist2") / F.col("_cost"))
        picked = (assigned.join(broadcast_if(cost, small), group_cols)
                  .where((F.col("_cost") > 0) & (_uniform(seed + step, rid, *feat_cols) < prob))
                  .select(*group_cols, *feat_cols).withColumn("_step", F.lit(step)))
        cands, small = materialize_small(cands.unionByName(picked).dropDuplicates([*group_cols, *feat_cols]))
    # A small group can sample fewer than k candidates; top it up with its
    # first distinct points so that it still gets min(k, distinct) centers.
    topup = first_distinct_seeds(pts, group_cols, feat_cols, [rid], k).select(
        *group_cols, *feat_cols).withColumn("_step", F.lit(steps + 1))
    cands, small = materialize_small(cands.unionByName(topup).dropDuplicates([*group_cols, *feat_cols]))
    numbered = cands.withColumn("center_id", F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("_step", *feat_cols)))
    kmax = numbered.agg(F.max("center_id")).collect()[0][0]
    weights = (assign_nearest(pts, numbered, group_cols, feat_cols, kmax, small)
               .groupBy(*group_cols, "center_id").agg(F.count(F.lit(1)).cast("double").alias("_w")))
    weighted = numbered.join(weights, [*group_cols, "center_id"]).select(*group_cols, *feat_cols, "_w")
    schema = ", ".join([f"{g} {dict(points.dtypes)[g]}" for g in group_cols]
                       + ["center_id int"] + [f"{f} double" for f in feat_cols])
    return weighted.groupBy(*group_cols).applyInPandas(
        lambda pdf: _weighted_kmeans_pp(pdf, group_cols, feat_cols, k, seed), schema)


def _weighted_kmeans_pp(pdf: pd.DataFrame, group_cols: list[str], feat_cols: list[str],
                        k: int, seed: int, iterations: int = 30) -> pd.DataFrame:
    """Weighted k-means++ then a few weighted Lloyd rounds on one group's candidates."""
    import numpy as np

    pdf = pdf.sort_values(feat_cols).reset_index(drop=True)
    x = pdf[feat_cols].to_numpy(dtype="float64")
    w = pdf["_w"].to_numpy(dtype="float64")
    rng = np.random.default_rng(seed)
    m = len(x)
    kk = min(k, m)
    chosen = [int(rng.choice(m, p=w / w.sum()))]
    d2 = ((x - x[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < kk:
        p = w * d2
        if p.sum() <= 0:
            rest = [i for i in range(m) if i not in chosen]
            chosen.append(rest[0])
        else:
            chosen.append(int(rng.choice(m, p=p / p.sum())))
        d2 = np.minimum(d2, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
    c = x[chosen].copy()
    for _ in range(iterations):
        lab = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(len(c)):
            sel = lab == j
            if w[sel].sum() > 0:
                c[j] = (x[sel] * w[sel, None]).sum(axis=0) / w[sel].sum()
    out = pd.DataFrame(c, columns=feat_cols)
    for g in group_cols:
        out.insert(0, g, pdf[g].iloc[0])
    out.insert(len(group_cols), "center_id", np.arange(1, len(c) + 1, dtype="int32"))
    return out[[*group_cols, "center_id", *feat_cols]]
