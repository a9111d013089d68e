import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (doc_id, text, lang, source), with columns whose names clash with working names."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
        return docs.withColumns({n: F.lit(7) for n in ("n_words", "score", "anchor", "drop", "size", "band", "fingerprint")})

    return make


@pytest.fixture(scope="session")
def tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
