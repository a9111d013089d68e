"""Removal of lines that many documents share, on levelled runs of line keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.llm.tables import documents, packed, saved, unpacked
from hoverpoint.llm.words import slices, text_bytes

BLANKS = " \t\n\x0b\f\r"
#: Text bytes split into lines at once.
PART_BYTES = 1 << 20


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since lines and keys take several times the memory of their texts."""
    for batch in batches:
        for a, b in slices(text_bytes(batch.column("text"))[1], PART_BYTES):
            yield batch.slice(a, b - a)


def _lines(texts: pa.Array, least_chars: int) -> tuple[pa.ListArray, np.ndarray, list[bytes]]:
    """Lines of each text, and the positions and keys of the lines that are long enough.

    A key is a 128-bit hash of the line without blanks at its ends and with A-Z folded.
    """
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    folded = pc.ascii_lower(pc.utf8_trim(lines.flatten(), BLANKS))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(folded), least_chars).to_numpy(zero_copy_only=False))
    return lines, long, [xxhash.xxh3_128_digest(x) for x in folded.take(pa.array(long)).cast(pa.large_binary()).to_pylist()]


def _key_lister(least_chars: int):
    """Arrow function: documents to (doc_id, key), one row for each distinct key of a row."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            lines, long, found = _lines(batch.column("text"), least_chars)
            rows = np.searchsorted(lines.offsets.to_numpy(), long, "right") - 1
            pairs = dict.fromkeys(zip(rows.tolist(), found))
            ids = batch.column("doc_id").take(pa.array([r for r, _ in pairs], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([k for _, k in pairs], pa.binary())], ["doc_id", "key"])

    return keys


def _line_dropper(least_chars: int):
    """Arrow function: remove the lines whose keys are listed in the column `drop`."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            lines, long, found = _lines(batch.column("text"), least_chars)
            offsets = lines.offsets.to_numpy()
            gone = np.zeros(len(lines.values), np.int64)
            drop = [set(x or ()) for x in batch.column("drop").to_pylist()]
            rows = np.searchsorted(offsets, long, "right") - 1
            gone[long] = [k in drop[r] for r, k in zip(rows.tolist(), found)]
            before = np.concatenate([[0], np.cumsum(gone)])[offsets]
            kept = pa.ListArray.from_arrays((offsets - before).astype(np.int32), lines.values.filter(pa.array(gone == 0)))
            columns = {n: batch.column(n) for n in batch.schema.names if n != "drop"}
            columns["text"] = pc.binary_join(kept, "\n")
            columns["n_lines"], columns["n_dropped"] = pa.array(np.diff(offsets).astype(np.int64)), pa.array(np.diff(before))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return clean


class LineRuns:
    """How many documents hold each long line, kept as sorted runs that grow batch by batch.

    `add` writes the keys of a batch as a run of level 0. When `fanout` runs share a level,
    they are merged into one run of the next level, so a key is rewritten only once a level
    and there are never more than `fanout` runs on one. A line counts once for each row that
    holds it. `runs` lists level and path of each run, enough to go on in a later session.
    """

    def __init__(self, spark: SparkSession, least_chars: int = 40, fanout: int = 4, runs: list[tuple[int, str]] = ()):
        self.spark, self.least_chars, self.fanout, self.runs = spark, least_chars, fanout, list(runs)

    def _write(self, level: int, counts: DataFrame) -> None:
        run = saved(counts.sortWithinPartitions("key"), f"line-run-{level}")
        self.runs.append((level, run.inputFiles()[0].rpartition("/")[0]))

    def _merged(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema("key binary, n_docs long, last_doc long").parquet(*paths)
                .groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def _keys(self, docs: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text").mapInArrow(_key_lister(self.least_chars), "doc_id long, key binary")

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents."""
        self._write(0, self._keys(docs).groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
        level = 0
        while len(full := [p for at, p in self.runs if at == level]) >= self.fanout:
            self.runs = [r for r in self.runs if r[0] != level]
            level += 1
            self._write(level, self._merged(full))

    def clean(self, docs: DataFrame, least_docs: int = 5) -> DataFrame:
        """Drop the lines that `least_docs` or more of the added documents hold, except in the largest doc_id.

        Returns all rows and columns of `docs` with the text shortened, and n_lines (before
        dropping) and n_dropped. A null text becomes one empty line. Other lines, blank and
        short ones included, stay as they are.
        """
        common = saved(self._merged([p for _, p in self.runs]).where(F.col("n_docs") >= least_docs).select("key", "last_doc"), "common-lines")
        drop = (self._keys(docs).join(common, "key").where("doc_id < last_doc")
                .groupBy("doc_id").agg(F.collect_set("key").alias("drop")).withColumnRenamed("doc_id", "of"))
        rows = packed(docs)
        schema = f"doc_id long, text string, rest {rows.schema['rest'].dataType.simpleString()}, n_lines long, n_dropped long"
        cleaned = rows.join(drop, rows["doc_id"] == F.col("of"), "left").drop("of").mapInArrow(_line_dropper(self.least_chars), schema)
        return unpacked(cleaned, [c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def clean_repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Add `docs` to new runs in batches of ascending doc_id, then clean them all; see `LineRuns.clean`."""
    runs = LineRuns(docs.sparkSession)
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    first, last = first or 0, last or 0
    step = (last - first) // batches + 1
    for start in range(first, last + 1, step):
        runs.add(docs.where((F.col("doc_id") >= start) & (F.col("doc_id") < start + step)))
    return runs.clean(docs)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses, and a digest of what it keeps."""
    cleaned = clean_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the long lines that five or more of them share; n_chars follows the text."""
    cleaned = clean_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(*[f"`{c}`" for c in docs.columns])
