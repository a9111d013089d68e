"""What text filters remove together: every order of five filters, from one count of the failures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.llm.tables import documents, saved
from hoverpoint.llm.words import slices, text_bytes, word_hashes

#: The filters by letter. A text fails A with under 200 words, B if under half of its words are distinct, C if over
#: 2% of its characters are capitals A-Z, D with any of the symbols below, E if an earlier document has the same text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS, SYMBOLS = 200, 50, 2, b"#$%&*|"

ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def distinct_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct words of each row, from all rows' word hashes and each row's first word."""
    rows = len(first) - 1
    bits = np.uint64((rows - 1).bit_length())
    if bits:  # the row in the top bits, so that one sort counts all rows
        hashes = (hashes >> bits) | (np.repeat(np.arange(rows, dtype=np.uint64), np.diff(first)) << (np.uint64(64) - bits))
    hashes = np.sort(hashes)
    new = hashes[np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))]
    return np.bincount((new >> (np.uint64(64) - bits)).astype(np.int64) if bits else np.zeros(len(new), np.int64), minlength=rows)


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by a number whose bits tell which of the filters A to D it fails."""
    symbols = np.isin(np.arange(256), list(SYMBOLS))
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in slices(offsets):
            part, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            hashes, first = word_hashes(part, edges)
            count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[edges])
            words, distinct = np.diff(first), distinct_words(hashes, first)
            failed = [words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words,
                      100 * count((part >= 65) & (part <= 90)) > MOST_CAPITALS * count((part & 0xC0) != 0x80), count(symbols[part]) > 0]
            bits = sum(f.astype(np.int32) << k for k, f in enumerate(failed))
            rest = batch.slice(a, b - a).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(bits, pa.int32())], [*rest.schema.names, "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and combination of failed filters: part, failed, n, good, toxic.

    `docs` has doc_id, text and source, which names the part; other columns are ignored. A null text is empty
    and a null source is the empty part. Bit k of `failed` stands for the k-th filter. `labels` has doc_id, quality
    and toxic; a document with several labels is good or toxic if one of them says so. Rows that
    share a doc_id don't count as earlier than one another, nor does a document without one.
    """
    text = F.coalesce("text", F.lit(""))
    marked = saved(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
        .mapInArrow(_text_failures, "doc_id long, part string, digest binary, failed int"), "failures")
    # stored before the join, so that Spark can broadcast a short list of copies and split a text with very many
    firsts = saved(marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    of = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    repeated = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return (marked.join(firsts, "digest", "left").join(of, "doc_id", "left")
            .groupBy("part", (F.col("failed") + repeated * 16).alias("failed"))
            .agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]))


def order_effects(counts: np.ndarray) -> np.ndarray:
    """The seven audit counts of every order and step, from counts of shape (3, 2, 2, 2, 2, 2).

    The first axis has all, good and toxic documents; the others pass or fail each filter. Every
    figure is a contraction that takes pass, fail or all along each of these axes.
    """
    places = np.array([[order.index(f) for f in FILTERS] for order in ORDERS])[:, None]  # order, step, filter
    step = np.arange(len(FILTERS))[None, :, None]

    def pick(before: tuple, here: tuple, after: tuple) -> np.ndarray:
        choice = np.array([before, here, after])[np.sign(places - step) + 1].reshape(-1, len(FILTERS), 2)
        return np.einsum("mabcde,na,nb,nc,nd,ne->mn", counts, *choice.transpose(1, 0, 2), optimize="greedy")

    removed, good, toxic = pick(_PASS, _FAIL, _ALL)
    of = np.array([FILTERS.index(f) for order in ORDERS for f in order])
    by_filter = np.array([removed[of == k].sum() for k in range(len(FILTERS))])
    return np.stack([pick(_PASS, _PASS, _ALL)[0], removed, pick(_ALL, _FAIL, _ALL)[0] - removed, pick(_PASS, _FAIL, _PASS)[0],
                     good, toxic, by_filter[of]])


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's list of counts to its rows of the audit."""
    steps = len(ORDERS) * len(FILTERS)
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
            for c in row["counts"]:
                counts[:, c["failed"]] = c["n"], c["good"], c["toxic"]
            # the first filter is the lowest bit, so the axes come out in reverse
            found = order_effects(counts.reshape(3, *[2] * len(FILTERS)).transpose(0, 5, 4, 3, 2, 1))
            columns = [pa.array([row["part"]] * steps), pa.array(np.repeat(ORDERS, len(FILTERS)).tolist()),
                       pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)))]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found)], ["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, in each of the 120 orders in which the five could run.

    Returns one row per part, order and step; the step's filter is that letter of the order. `kept` documents
    are left after it, `removed` ones go here (`good_lost` and `toxic_lost` of them are labelled so), `redundant` ones fail
    it but went earlier, and `unique_fails` fail no other. `shapley` is what the filter removes over all
    orders together. A table without rows gives none. Inputs are those of `failure_counts`, which
    reads the documents once; the orders are worked out from at most 32 counts a part.
    """
    counts = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    return counts.mapInArrow(_effects, AUDIT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all landed documents, with each source as a part."""
    return audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
