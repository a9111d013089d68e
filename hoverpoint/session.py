"""Session-level helpers: working folders, small-table materialization, broadcast checks."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables up to this many rows are small enough to hold on the driver between
# the rounds of an iterative algorithm and to broadcast to every task. Larger
# ones are checkpointed and joined with a shuffle instead.
SMALL_TABLE_ROWS = 200_000
# Partial aggregate rows per final-aggregate partition in the rounds of a loop.
ROUND_ROWS_PER_PARTITION = 200_000

POINTS_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for tables this run writes."""
    return f"{checkpoint_root(spark)}/hoverpoint/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


# Up to this many rows a driver-side table is written into the plan as a VALUES list.
VALUES_ROWS = 20_000


def _sql_literal(v, dtype: T.DataType) -> str:
    if v is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        f = float(v)
        if f != f:
            return "CAST('NaN' AS DOUBLE)"
        if f in (float("inf"), float("-inf")):
            return f"CAST('{'-' if f < 0 else ''}Infinity' AS DOUBLE)"
        return f"{f!r}D"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return f"{int(v)}L" if isinstance(dtype, T.LongType) else str(int(v))
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if v else "FALSE"
    if isinstance(dtype, T.ArrayType):
        return "array(" + ", ".join(_sql_literal(x, dtype.elementType) for x in v) + ")"
    if isinstance(dtype, T.DateType):
        return f"DATE'{v.isoformat()}'"
    if isinstance(dtype, T.StringType):
        return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST('{v}' AS {dtype.simpleString()})"


def local_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small driver-side table as a local relation of the plan.

    ``createDataFrame`` on Python rows goes through a Python RDD, which costs
    a job with Python workers whenever it is broadcast; a VALUES list is a
    local relation that Spark broadcasts without a job. Larger tables fall
    back to ``createDataFrame``.
    """
    if not rows or len(rows) > VALUES_ROWS:
        return spark.createDataFrame(rows, schema)
    names = [f.name for f in schema.fields]
    values = ", ".join("(" + ", ".join(_sql_literal(v, f.dataType) for v, f in zip(r, schema.fields)) + ")"
                       for r in rows)
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(f'`{n}`' for n in names)})")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def materialize_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> tuple[DataFrame, bool]:
    """Evaluate a small result once and cut its lineage.

    When it has at most ``max_rows`` rows it is rebuilt from driver memory as a
    local relation (cheap to broadcast, flat plan). Otherwise it is
    checkpointed to the shared folder. Returns the new frame and whether it is
    small.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return local_frame(df.sparkSession, [tuple(r) for r in rows], df.schema), True
    ensure_context_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True), False


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over all task slots before it is persisted for many passes.

    A scan of a few large row groups yields fewer partitions than there are
    cores; iterative operators would then run every pass on those few. One
    round-robin shuffle fixes that for all passes. On a cluster, where scans
    already have at least as many partitions as slots, this does nothing.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


@contextmanager
def small_shuffle_rounds(spark: SparkSession, partial_rows: int):
    """Settings for the many small jobs of an iterative loop, restored afterwards.

    Each round shuffles only partial aggregates (tasks x groups x k rows), so
    adaptive re-planning costs more than it saves; the final aggregate gets
    one partition per ``ROUND_ROWS_PER_PARTITION`` partial rows.
    """
    keys = ["spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    default = int(saved["spark.sql.shuffle.partitions"] or 200)
    parts = max(1, min(default, partial_rows // ROUND_ROWS_PER_PARTITION + 1))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed once per row, however often later filters and columns use them.

    Spark merges projections and filters by copying a column's expression to each place that
    reads it, so one regular expression under a few conditions runs dozens of times a row. What a
    generator returns isn't copied; this one returns a single struct.
    """
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return (df.select("*", F.explode(F.array(values)).alias("_computed"))
            .withColumns({name: F.col(f"_computed.{name}") for name in columns}).drop("_computed"))


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast hint only for a side whose row count was checked to be small."""
    return F.broadcast(df) if small else df
