"""Document fingerprints from content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverpoint.llm.tables import documents
from hoverpoint.llm.words import mix, slices, text_bytes
from hoverpoint.session import local_frame

#: Chunk sizes in bytes.
LEAST, NORMAL, MOST = 16, 64, 256
#: Gear hash bits that must be zero to end a chunk shorter or longer than NORMAL.
STRICT_BITS, LOOSE_BITS = 7, 4

GEAR = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rolling gear hash after each byte: it depends on the last 64 bytes of the byte's own text only.

    The sum of shifted table entries over 64 bytes is built up by doubling the window, which
    never reaches back beyond the beginning of a text.
    """
    out = GEAR[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for width in (1, 2, 4, 8, 16, 32):
        more = out.copy()
        more[width:] += (out[:-width] << np.uint64(width)) * (place[width:] >= width)
        out = more
    return out


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks end in the bytes of many texts, and how many chunks each text has.

    A chunk ends at a gear hash with enough leading zeros: more of them are asked for before
    the normal size than after it, which draws sizes together.
    """
    top = gear_hashes(data, offsets) >> np.uint64(64 - STRICT_BITS)
    loose = np.flatnonzero(top < 1 << (STRICT_BITS - LOOSE_BITS)) + 1
    strict = (top[loose - 1] == 0).tolist()
    first = np.searchsorted(loose, offsets, "right").tolist()
    loose, ends, counts = loose.tolist(), [], []
    for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        before = len(ends)
        for k in range(first[i], first[i + 1]):
            at = loose[k]
            while at - begin > MOST:
                begin += MOST
                ends.append(begin)
            if at - begin >= NORMAL or (strict[k] and at - begin >= LEAST):
                ends.append(at)
                begin = at
        while end - begin > MOST:
            begin += MOST
            ends.append(begin)
        if begin < end:
            ends.append(end)
        counts.append(len(ends) - before)
    return np.array(ends, np.int64), np.array(counts, np.int64)


def chunk_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct chunks, sorted: a 48-bit digest over a 16-bit length."""
    sets: list[np.ndarray] = []
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        part, begin = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if not len(part):
            sets += [np.zeros(0, np.uint64)] * (b - a)
            continue
        ends, counts = chunk_ends(part, begin)
        starts = np.concatenate([[0], ends[:-1]])
        sizes = ends - starts
        places = np.arange(len(part)) - np.repeat(starts, sizes)
        powers = np.multiply.accumulate(np.concatenate([[1], np.full(MOST, _BASE)]).astype(np.uint64))
        digest = mix(np.add.reduceat((part.astype(np.uint64) + np.uint64(1)) * powers[places], starts))
        chunks = (digest & ~np.uint64(0xFFFF)) | sizes.astype(np.uint64)
        edges = np.concatenate([[0], np.cumsum(counts)]).tolist()
        sets += [np.unique(chunks[x:y]) for x, y in zip(edges, edges[1:])]
    return sets


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Containment: the shared chunks' share of the smaller set, by length; 1 for two empty sets."""
    size = lambda x: int((x & np.uint64(0xFFFF)).sum())
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return size(np.intersect1d(a, b, assume_unique=True)) / min(size(a), size(b))


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as hexadecimal text, 16 digits a chunk: 12 of its digest, 4 of its length."""
    return chunks.astype(">u8").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    """The chunk set that `as_text` wrote."""
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def _fingerprinter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprint = pa.array(map(as_text, chunk_sets(batch.column("text"))), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, fingerprint], [*batch.schema.names, "fingerprint"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the fingerprint of each text, as read by `from_text`.

    Equal texts have equal fingerprints; null and empty texts have an empty one. All rows and
    columns stay; a column named fingerprint is replaced.
    """
    docs = docs.drop("fingerprint")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", fingerprint string"
    return docs.mapInArrow(_fingerprinter, schema)


def with_next(docs: DataFrame, blocks: int) -> DataFrame:
    """Lay documents out so that each one is followed, in its partition, by the next one in order of doc_id.

    Returns doc_id, text, block and guard. The documents are dealt into about `blocks` ranges
    of doc_id; each range ends with a guard, a copy of the first document of the next
    range (after the last: of the first). Only the ranges' bounds and first ids come to the driver.
    Rows with a null doc_id are left out; a null text is empty; rows that repeat a doc_id follow each other.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = np.unique(docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else [])

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    heads = sorted((r.head, r.block) for r in docs.groupBy(block_of("doc_id").alias("block")).agg(F.min("doc_id").alias("head")).collect())
    guards = [(head, heads[i - 1][1]) for i, (head, _) in enumerate(heads)]
    schema = T.StructType([T.StructField("head", T.LongType()), T.StructField("guards", T.IntegerType())])
    own = F.struct(block_of("doc_id").alias("block"), F.lit(False).alias("guard"))
    extra = F.struct(F.col("guards").alias("block"), F.lit(True).alias("guard"))
    return (docs.join(F.broadcast(local_frame(docs.sparkSession, guards, schema)), F.col("doc_id") == F.col("head"), "left")
            .select("doc_id", "text", F.explode(F.when(F.col("guards").isNull(), F.array(own)).otherwise(F.array(own, extra))).alias("place"))
            .select("doc_id", "text", "place.*")
            .repartition("block").sortWithinPartitions("block", "guard", "doc_id", "text"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function over `with_next`: fingerprints of each text, of its edited form, and their likeness."""
    last: list[tuple] = []
    for batch in batches:
        for a in range(0, len(batch), 256):
            part = batch.slice(a, 256)
            rows = last + list(zip(*(part.column(n).to_pylist() for n in ("doc_id", "text", "block", "guard"))))
            last = rows[-1:]
            pairs = [i for i in range(len(rows) - 1) if rows[i][2] == rows[i + 1][2] and not rows[i][3]]
            edited = []
            for i in pairs:
                half = len(rows[i][1]) // 2
                edited.append(rows[i][1][: len(rows[i][1]) - half] + rows[i + 1][1][:half])
            sets = chunk_sets(pa.array([r[1] for r in rows], pa.large_string()))
            edited_sets = chunk_sets(pa.array(edited, pa.large_string()))
            out = [(rows[i][0], len(rows[i][1]), hashlib.sha256(text.encode()).hexdigest(), as_text(sets[i]), as_text(s), likeness(sets[i], s), likeness(sets[i], sets[i + 1]))
                   for i, text, s in zip(pairs, edited, edited_sets)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edit_resistance(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """How alike fingerprints stay when the second half of a text gives way to the start of the next document.

    Returns a row for each document with a doc_id; a lone document is its own next one.
    By default there are as many blocks as the input has partitions, 256 at least.
    """
    blocks = blocks or max(256, docs.rdd.getNumPartitions())
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, blocks).mapInArrow(_compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return edit_resistance(documents(spark, data_dir))
