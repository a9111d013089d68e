"""Working tables in the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverpoint.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation, and
    Spark knows the table's size when it picks a join.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed web pages: page_id, url, html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one struct, so that no name among them can clash."""
    return docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("rest"))


def unpacked(docs: DataFrame, columns: list[str], *added: str, **changed: str) -> DataFrame:
    """The given columns again, then those added since; `changed` maps a column to an SQL expression that replaces it."""
    value = lambda c: F.expr(changed[c]) if c in changed else F.col("text") if c == "text" else F.col("rest").getField(c)
    return docs.select(*[value(c).alias(c) for c in columns], *added)
