"""Near-duplicate documents by MinHash bands, odd sketches and an exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.llm.components import connected_components, merged_components
from hoverpoint.llm.tables import documents, saved
from hoverpoint.llm.words import mix, slices, text_bytes, window_hashes, word_hashes

BANDS, ROWS = 25, 5
#: Longs in each parity bitmap.
BITMAP = 8
#: Members of a bucket that are compared pair by pair; larger buckets are split by rare shingles.
FEW = 64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct word shingles as sorted 64-bit hashes, and where each row begins.

    Words are folded to lower case (A-Z). A row with fewer than `size` words has one shingle,
    its whole word sequence; a row without words has none.
    """
    words, first = word_hashes(data, offsets, lower=True)
    counts = np.diff(first)
    windows = window_hashes(words, size)
    begin = np.concatenate([[0], np.cumsum(np.where(counts >= size, counts - size + 1, counts > 0))])
    out = np.empty(begin[-1], np.uint64)
    fresh = np.ones(len(out), bool)
    for i in np.flatnonzero(counts):
        a, b = begin[i], begin[i + 1]
        if counts[i] >= size:
            out[a:b] = windows[first[i] : first[i] + b - a]
            out[a:b].sort()
            fresh[a + 1 : b] = out[a + 1 : b] != out[a : b - 1]
        else:
            out[a] = window_hashes(words[first[i] : first[i + 1]], counts[i])[0] + np.uint64(counts[i])
    return out[fresh], np.concatenate([[0], np.cumsum(fresh)])[begin]


def _parity(bits: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """A bitmap per row in which each given bit is flipped as often as it occurs."""
    width = 64 * BITMAP
    odd = np.bincount(rows * width + (bits % np.uint64(width)).astype(np.int64), minlength=n * width) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, width), axis=1).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, (n + 1) * width, width, dtype=np.int32), values.astype(np.int64).ravel())


def _signer(size: int):
    """Arrow function: documents to set size, set digest, band keys and parity bitmaps."""
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                sets, begin = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], size)
                n, counts = b - a, np.diff(begin)
                full = np.flatnonzero(counts)
                least = np.zeros((n, BANDS * ROWS), np.uint64)
                digest = np.zeros((n, 2), np.uint64)
                if len(full):
                    for k, factor in enumerate(factors):
                        least[full, k] = np.minimum.reduceat(sets * factor, begin[full])
                    digest[full, 0] = np.add.reduceat(mix(sets), begin[full])
                    digest[full, 1] = np.add.reduceat(mix(sets ^ factors[0]), begin[full])
                bands = np.zeros((n, BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + least[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
                rows = np.repeat(np.arange(n), BANDS * ROWS)
                samples = _parity(mix(least * factors + factors).ravel(), rows, n)
                shingles = _parity(mix(sets + factors[1]), np.repeat(np.arange(n), counts), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, n), pa.array(counts.astype(np.int64)), *(pa.array(x.astype(np.int64)) for x in digest.T), _lists(bands), _lists(samples), _lists(shingles)],
                    ["doc_id", "n_shingles", "digest", "digest2", "bands", "samples", "shingles"])

    return sign


def _set_maker(size: int):
    """Arrow function: documents to their full shingle sets."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                sets, begin = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.ListArray.from_arrays(begin.astype(np.int32), sets.astype(np.int64))], ["doc_id", "shingle_set"])

    return make


def _flips(a: str, b: str) -> Column:
    """Bits in which two bitmaps differ."""
    bits = F.lit(0)
    for i in range(BITMAP):
        bits = bits + F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return bits


def _may_link(percent: int) -> Column:
    """Whether the sketches of a pair (columns x_ and y_) leave room for a link.

    Sizes and the shingle bitmaps rule out only pairs that can't be linked: sets that differ
    in d shingles differ in at most d bits. The sample bitmaps estimate the similarity; a
    linked pair falls 0.2 below the threshold about once in 10 million times.
    """
    t, width, samples = percent / 100, 64 * BITMAP, BANDS * ROWS
    # expected differing bits at similarity t - 0.2
    most = width / 2 * (1 - (1 - 2 / width) ** (2 * samples * (1.2 - t)))
    total = F.col("x_n") + F.col("y_n")
    return ((100 * F.least("x_n", "y_n") >= percent * F.greatest("x_n", "y_n"))
            & (_flips("x_shingles", "y_shingles") * (100 + percent) <= total * (100 - percent))
            & (_flips("x_samples", "y_samples") <= most))


class _Comparison:
    """Compares pairs (x, y) of documents: sketches first, then full shingle sets."""

    def __init__(self, sketches: DataFrame, sets: DataFrame, percent: int) -> None:
        self.x, self.y = (sketches.select("doc_id", "n", "samples", "shingles").toDF(s, f"{s}_n", f"{s}_samples", f"{s}_shingles") for s in "xy")
        self.sets, self.percent = sets, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        likely = pairs.join(self.x, "x").join(self.y, "y").where(_may_link(self.percent)).select("x", "y")
        return self.confirmed(likely)

    def confirmed(self, likely: DataFrame) -> DataFrame:
        """The same for pairs whose sketches have been compared."""
        shared = F.size(F.array_intersect("x_set", "y_set"))
        return (likely.join(self.sets.toDF("x", "x_set"), "x").join(self.sets.toDF("y", "y_set"), "y")
                .where(100 * shared >= self.percent * (F.size("x_set") + F.size("y_set") - shared)).select("x", "y"))


def _with_hubs(members: DataFrame, bucket: str, company: DataFrame) -> DataFrame:
    """Each bucket's size n and its hub: the member that has most company."""
    hubs = saved(members.join(company, "doc_id").groupBy(bucket).agg(F.count("*").alias("n"), F.max(F.struct("company", -F.col("doc_id"))).alias("top"))
                 .select(bucket, "n", (-F.col("top.col2")).alias("hub")), "hubs")
    return saved(members.join(hubs, bucket), "members")


def _spokes(members: DataFrame) -> DataFrame:
    """Pairs of a hub and another member of its bucket."""
    return members.where("doc_id <> hub").select(F.col("hub").alias("x"), F.col("doc_id").alias("y")).distinct()


def _loose(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members that aren't linked to the hub of their bucket."""
    return members.where("doc_id <> hub").join(links.toDF("hub", "doc_id"), ["hub", "doc_id"], "left_anti")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set (doc_id, shingle_set), enough of them that linked sets share one.

    Returns doc_id, size, shingle and place, the shingle's place in its set by rarity, from 0. Where two sets share s
    shingles, one of these is among the first |x| - s + 1 of x and the first |y| - s + 1 of y, in any order common to
    both. Linked sets share p / 100 of the larger at least, which bounds the places listed here; `_can_meet` is closer for a given
    pair. Shingles of a single document take their places, but aren't listed.
    """
    one = sets.select("doc_id", F.size("shingle_set").alias("size"), F.xxhash64("shingle_set").alias("version"), F.explode("shingle_set").alias("shingle"))
    counts = saved(one.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1"), "shingle-counts")
    places = one.join(counts, "shingle").groupBy("doc_id", "version", "size").agg(F.sort_array(F.collect_set(F.struct("uses", "shingle"))).alias("common"))
    alone = F.col("size") - F.size("common")
    taken = F.greatest(F.lit(0), F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - alone)
    return (places.select("doc_id", "size", alone.alias("alone"), F.posexplode(F.slice("common", F.lit(1), taken)).alias("at", "item"))
            .select("doc_id", "size", "item.shingle", (F.col("alone") + F.col("at")).alias("place")))


def _can_meet(a: str, b: str, percent: int) -> Column:
    """Whether a shingle at these places can be the rarest one that two linked sets share."""
    size, place = (lambda s: F.col(f"{s}_size")), (lambda s: F.col(f"{s}_place"))
    needed = percent * (size(a) + size(b))
    return ((100 + percent) * (size(a) - place(a)) >= needed) & ((100 + percent) * (size(b) - place(b)) >= needed)


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with the group that they are in so far."""
    return members.join(groups.toDF("doc_id", "component"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _crowd_groups(crowd: DataFrame, groups: DataFrame, company: DataFrame, compare: _Comparison) -> DataFrame:
    """Groups (node, component) completed by links among the documents of large buckets, found through rare shingles.

    Texts made from one template share most shingles, but no rare ones, so they form no
    pairs here unless they can be linked. Documents that are in one group already aren't compared. Each bucket of a
    rare shingle first compares its members with one of them, which joins groups of copies, then what is still apart.
    """
    percent = compare.percent
    rare = saved(rare_shingles(compare.sets.join(crowd, "doc_id", "left_semi"), percent), "rare-shingles")
    members = _grouped(rare, groups)
    tops = saved(members.join(company, "doc_id").groupBy("shingle")
                 .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.max(F.struct("company", "doc_id", "size", "place", "component")).alias("hub"))
                 .where("least < most").select("shingle", F.col("hub.doc_id").alias("x"), F.col("hub.size").alias("x_size"), F.col("hub.place").alias("x_place"), F.col("hub.component").alias("x_component")), "tops")
    side = lambda s, rows: rows.select("shingle", *[F.col(c).alias(n) for c, n in (("doc_id", s), ("size", f"{s}_size"), ("place", f"{s}_place"), ("component", f"{s}_component"))])
    apart = (F.col("x_component") != F.col("y_component")) & _can_meet("x", "y", percent)
    spokes = side("y", members).join(tops, "shingle").where(apart).select("x", "y").distinct()
    groups = merged_components(groups, compare.links(spokes))

    members = saved(_grouped(rare.join(tops, "shingle", "left_semi"), groups), "members")
    mixed = saved(members.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("shingle"), "mixed")
    members = members.join(mixed, "shingle", "left_semi")
    pairs = side("x", members).join(side("y", members), "shingle").where(apart & (F.col("x") < F.col("y"))).select("x", "y").distinct()
    return merged_components(groups, compare.links(pairs))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `size`-word shingles have a Jaccard similarity of `percent` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links; one
    row for each distinct doc_id. Null and blank texts have no shingles and stay alone; rows
    with a null doc_id are left out; a doc_id that repeats with several texts belongs to the
    groups of all of them. Other columns of `docs` are ignored.

    Documents with equal sets collapse onto one first. The others meet in buckets of equal
    MinHash bands. In every bucket all members are compared with a hub, the member that has
    most company over all its buckets, which in a group of copies is the text that the others
    vary. Members that aren't linked to the hub are then compared with the whole bucket if it has
    up to FEW members. In larger buckets they are compared with documents that share a rare shingle with
    them, as all links do, so no link is lost. Odd sketches (parity bitmaps) sort out pairs; what is left is
    confirmed on full shingle sets.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = saved(docs.mapInArrow(
        _signer(size), "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, samples array<long>, shingles array<long>"), "signatures")
    key = ["digest", "digest2", "n_shingles"]
    firsts = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    copies = saved(signed.select("doc_id", *key).join(firsts, key, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "copies")

    members = (signed.join(copies.where("doc_id = first_id and n_shingles > 0").select("doc_id"), "doc_id", "left_semi")
               .select("doc_id", F.explode("bands").alias("band")))
    shared = saved(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = saved(members.join(shared, "band"), "members")
    sketches = saved(signed.select("doc_id", F.col("n_shingles").alias("n"), "samples", "shingles")
                     .join(members.groupBy("doc_id").agg(F.sum("n").alias("company")), "doc_id"), "sketches")
    company = sketches.select("doc_id", "company").dropDuplicates(["doc_id"])
    sets = saved(docs.join(company.select("doc_id"), "doc_id", "left_semi").mapInArrow(_set_maker(size), "doc_id long, shingle_set array<long>"), "sets")

    compare = _Comparison(sketches, sets, percent)
    members = _with_hubs(members.drop("n"), "band", company)
    links = saved(compare.links(_spokes(members)), "links")
    loose = saved(_loose(members, links), "loose")

    few = loose.where(F.col("n") <= FEW)
    others = members.join(few.select("band").distinct(), "band", "left_semi").where("doc_id <> hub")
    likely = (few.select("band", F.col("doc_id").alias("x")).join(compare.x, "x")
              .join(others.select("band", F.col("doc_id").alias("y")).join(compare.y, "y"), "band")
              .where((F.col("x") != F.col("y")) & _may_link(percent))
              .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct())
    links = links.union(compare.confirmed(likely))
    several = copies.groupBy("doc_id").agg(F.min("first_id").alias("x"), F.max("first_id").alias("y")).where("x < y").select("doc_id")
    own = copies.join(several, "doc_id", "left_semi").select("doc_id", "first_id")
    groups = connected_components(links.union(own))
    crowded = loose.where(F.col("n") > FEW)
    if not crowded.isEmpty():
        crowd = saved(members.join(crowded.select("band").distinct(), "band", "left_semi").select("doc_id").distinct(), "crowd")
        groups = _crowd_groups(crowd, groups, company, compare)
    return (copies.join(groups.toDF("first_id", "component_id"), "first_id", "left")
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component_id", "first_id")).alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group: 3-word shingles, similarity 0.85; the smallest doc_id is kept."""
    groups = near_duplicate_groups(documents(spark, data_dir), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest doc_id, of each group of documents with 5-word shingles alike by 0.8."""
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
