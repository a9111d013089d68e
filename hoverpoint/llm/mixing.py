"""Mixing sources to target weights by weighted fair queueing, in Spark SQL functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoverpoint.llm.tables import documents, packed, saved, unpacked

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source whose sizes are summed up in one window.
BLOCK_ROWS = 5000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, most: float) -> DataFrame:
    """Share `budget` times all sizes over the sources by weight, none above `most` times its own size.

    `sizes` has source and source_size. Sources take the weights in turn, by code point with
    null last. What a full source can't take goes to the others by weight: in the order in
    which rising shares fill them, the share per weight is settled at the first source that
    isn't filled. The table has one row a source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, every = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    shared = (sizes.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double")).withColumn("most", most * F.col("source_size"))
              .withColumn("share", (budget * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)))
    open_share = F.when(F.col("most") >= F.col("share") * F.col("weight"), F.col("share"))
    level = F.min_by(open_share, F.when(open_share.isNotNull(), F.col("most") / F.col("weight"))).over(every)
    return (shared.withColumn("level", level)
            .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target")))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def mix_schedule(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), budget: float = 1.5, most: float = 2) -> DataFrame:
    """Put the documents of all sources in one order in which every stretch has the target mix.

    Each source's documents queue in a shuffled order fixed by their ids, `most` times over
    if need be. A document's virtual finish time is its source's words up to its end, divided
    by the source's target; sorted by it, the queues advance in step, and all reach their
    targets at time 1, where the total budget is spent. The document on that edge is cut, so
    every source takes its target to the word.

    Returns the columns of `docs` without text, one row for each input row, with size (words;
    0 for null), source_size, target, `takes` (the words taken in each pass), taken (their sum) and
    finish (of the first pass). The order is random but the same in every run; rows that repeat a doc_id count
    each. An empty table gives an empty one. Columns of `docs` other than doc_id, source and text are ignored.
    """
    row = F.xxhash64(F.lit("mix"), "doc_id")
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), row.alias("ticket")), "sizes")
    bits = max(6, math.ceil(math.log2(max(1, sized.count() / BLOCK_ROWS))))
    sized = sized.withColumn("block", F.shiftright("ticket", 64 - bits))
    blocks = saved(sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, budget, most)

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (blocks.withColumn("begin", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))).drop("block_size").alias("b")
              .join(F.broadcast(targets).alias("t"), _same(F.col("b.source"), F.col("t.source")))
              .select("b.*", "source_size", "target").toDF("of", "in_block", "begin", "source_size", "target"))
    inside = Window.partitionBy("source", "block").orderBy("ticket", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (sized.withColumn("end", F.sum("size").over(inside))
              .join(begins, _same(F.col("source"), F.col("of")) & (F.col("block") == F.col("in_block"))))
    end, goal = F.col("begin") + F.col("end"), F.floor("target")
    takes = F.array(*[F.greatest(F.lit(0), F.least("size", goal - k * F.col("source_size") - end + F.col("size"))) for k in range(math.ceil(most))])
    return (queued.withColumn("takes", takes).withColumn("taken", F.aggregate("takes", F.lit(0).cast("long"), lambda a, x: a + x))
            .withColumn("finish", F.when(F.col("target") > 0, end / F.col("target")).otherwise(0.0))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "takes", "finish"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in the order in which it takes them."""
    return mix_schedule(documents(spark, data_dir)).orderBy("finish", "doc_id").drop("takes", "source")


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents themselves, sorted by virtual finish time.

    A document taken twice gives two rows; one on the edge of its source's target is cut
    after the last word taken and its n_chars follows. Documents without words aren't taken.
    Where a doc_id repeats, its rows are told apart by source and size.
    """
    plan = (mix_schedule(docs).select("doc_id", "source", "size", "source_size", "target", "finish", F.posexplode("takes").alias("turn", "words")).where("words > 0")
            .groupBy("doc_id", "source", "size", "turn", "words").agg(F.min(F.col("finish") + F.col("turn") * F.col("source_size") / F.col("target")).alias("finish"))
            .toDF("of", "from_source", "size", "turn", "words", "finish"))
    start = r"array_join(slice(regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0), 1, cast(words as int)), '')"
    mixed = (packed(docs).join(plan, (F.col("doc_id") == F.col("of")) & _same(F.col("rest.source"), F.col("from_source")))
             .withColumn("text", F.when(F.col("words") >= F.col("size"), F.col("text")).otherwise(F.expr(start))))
    return unpacked(mixed.orderBy("finish", "doc_id", "turn"), docs.columns,
                    n_chars="if(words >= size, rest.n_chars, cast(char_length(text) as bigint))")
