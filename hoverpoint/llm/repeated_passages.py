"""Removal of passages that occur in an earlier document: seeds on winnowed anchors, extended to whole windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.llm.tables import documents, saved
from hoverpoint.llm.words import mix, slices, text_bytes, window_hashes, word_hashes, word_spans

#: Words in an anchor.
SEED = 5


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a batch, with their text bytes and where each row begins."""
    data, offsets = text_bytes(batch.column("text"))
    for a, b in slices(offsets):
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def _starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word at which each window of `size` words inside one row starts, and its row."""
    counts = np.maximum(0, np.diff(first) - size + 1)
    rows = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][rows], rows


def anchors(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of `size` words, the place and hash of its anchor: its SEED words with the least hash.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    seeds = window_hashes(words, SEED)
    least, place = seeds[starts], starts.copy()
    for k in range(1, size - SEED + 1):
        other = seeds[starts + k]
        lower = other < least
        least = np.where(lower, other, least)
        place = np.where(lower, starts + k, place)
    return place, least >> np.uint64(16)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: a digest of each document's word sequence."""
    for batch in batches:
        for a, b, data, offsets in _parts(batch):
            words, first = word_hashes(data, offsets)
            counts = np.diff(first)
            at = np.arange(len(words)) - np.repeat(first[:-1], counts)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + at.astype(np.uint64) * np.uint64(odd)))])[first] for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(counts.astype(np.int64)), *(pa.array(np.diff(s).astype(np.int64)) for s in sums)], ["doc_id", "n", "digest", "digest2"])


def _anchor_lister(size: int):
    """Arrow function: documents to their distinct anchors."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in _parts(batch):
                words, first = word_hashes(data, offsets)
                starts, rows = _starts(first, size)
                place, anchor = anchors(words, starts, size)
                fresh = np.ones(len(place), bool)
                fresh[1:] = place[1:] != place[:-1]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows[fresh] + a)), pa.array(anchor[fresh].astype(np.int64))], ["doc_id", "anchor"])

    return listed


def _lists(column: pa.Array, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of the lists in rows a to b of a column, and the row of each."""
    lists = column.slice(a, b - a)
    sizes = np.diff(lists.offsets.to_numpy()) * lists.is_valid().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy().astype(np.uint64), np.repeat(np.arange(b - a), sizes)


def _among(values: np.ndarray, rows: np.ndarray, listed: np.ndarray, listed_rows: np.ndarray) -> np.ndarray:
    """Whether each value is in its row's list."""
    salt = lambda r: mix(r.astype(np.uint64))
    return np.isin(values ^ salt(rows), listed ^ salt(listed_rows))


def _window_lister(size: int):
    """Arrow function: documents with their shared anchors to all windows around them."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in _parts(batch):
                words, first = word_hashes(data, offsets)
                starts, rows = _starts(first, size)
                _, anchor = anchors(words, starts, size)
                near = _among(anchor, rows, *_lists(batch.column("anchors"), a, b))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows[near] + a)), pa.array(window_hashes(words, size)[starts[near]].astype(np.int64) if near.any() else np.zeros(0, np.int64))], ["doc_id", "window"])

    return listed


def _remover(size: int):
    """Arrow function: documents with their repeated windows to what is left of their words."""

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in _parts(batch):
                words, first = word_hashes(data, offsets)
                begin, end, _ = word_spans(data, offsets)
                starts, rows = _starts(first, size)
                copy = batch.column("is_copy").slice(a, b - a).to_numpy(zero_copy_only=False)
                gone = copy[rows]
                listed, listed_rows = _lists(batch.column("windows"), a, b)
                if len(listed):
                    gone = gone | _among(window_hashes(words, size)[starts], rows, listed, listed_rows)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts[gone], 1)
                np.add.at(edges, starts[gone] + size, -1)
                stay = np.cumsum(edges)[:-1] == 0
                kept = [b" ".join([data[x:y].tobytes() for x, y in zip(begin[i:j][stay[i:j]].tolist(), end[i:j][stay[i:j]].tolist())]) for i, j in zip(first[:-1], first[1:])]
                lost = np.diff(np.concatenate([[0], np.cumsum(~stay)])[first])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(np.diff(first).astype(np.int64)), pa.array(lost.astype(np.int64)), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return removed


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word covered by a window of `size` words that also starts in a document with a smaller doc_id.

    Returns one row for each input row: doc_id, n_words, n_removed and kept_text, the other words
    joined by one space. A null text has no words. Rows that repeat a doc_id don't count as earlier ones for each
    other. Other columns are ignored. `size` is SEED at least. Windows are told apart by 64-bit hashes.

    Documents that repeat another's whole word sequence are settled first. Of the others, each window
    names one anchor in it, so a repeat of `size` words or more shares an anchor. Only around
    anchors that two documents share are matches extended, window by window to both sides; overlapping windows make up the
    maximal repeats. Minimum and maximum doc_id of an anchor or a window are grouped
    sums. They are stored first, so that Spark can split their joins with the documents where a passage is very common.
    """
    docs = docs.select("doc_id", "text")
    digests = saved(docs.mapInArrow(_digests, "doc_id long, n long, digest long, digest2 long").where(F.col("n") >= size), "word-digests")
    key = ["digest", "digest2", "n"]
    firsts = digests.groupBy(*key).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(digests.join(firsts, key).where("doc_id > first_id").select(F.col("doc_id").alias("copy_id")).distinct(), "copies")

    own = docs.join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")
    found = own.mapInArrow(_anchor_lister(size), "doc_id long, anchor long")
    shared = saved(found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor"), "anchors")
    near = saved(found.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")).withColumnRenamed("doc_id", "near_id"), "shared-anchors")

    windows = docs.join(near, F.col("doc_id") == F.col("near_id")).select("doc_id", "text", "anchors").mapInArrow(_window_lister(size), "doc_id long, window long")
    earliest = saved(windows.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("window", "a"), "windows")
    repeated = windows.join(earliest, "window").where("doc_id > a").groupBy("doc_id").agg(F.collect_set("window").alias("windows")).withColumnRenamed("doc_id", "repeat_id")
    return (docs.join(repeated, F.col("doc_id") == F.col("repeat_id"), "left").join(copies, F.col("doc_id") == F.col("copy_id"), "left")
            .select("doc_id", "text", "windows", F.col("copy_id").isNotNull().alias("is_copy"))
            .mapInArrow(_remover(size), "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what it keeps."""
    return (remove_repeated_passages(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")))
