"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoverpoint.llm.language import keep_known_languages
from hoverpoint.llm.mixing import mix_documents
from hoverpoint.llm.near_duplicates import drop_near_duplicates
from hoverpoint.llm.packing import pack_mixed
from hoverpoint.llm.repeated_lines import drop_repeated_lines
from hoverpoint.llm.tables import documents, saved

#: Name and function (spark, docs, data_dir) of each stage. All but the last return the columns of documents.
STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_documents),
    ("pack", pack_mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents; each stage's result is stored in the shared folder and reread."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
