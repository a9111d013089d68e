"""The filter audit against filters that are really applied, one after another."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from hoverpoint.llm.filter_audit import COUNTS, audit_filters, filter_interactions
from hoverpoint.llm.tables import documents


def brute(docs, labels):
    """Apply the filters in every order; docs are (doc_id, text, source)."""
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    fails = {
        "A": lambda i, t: len(words(t)) < 200,
        "B": lambda i, t: 100 * len(set(words(t))) < 50 * len(words(t)),
        "C": lambda i, t: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
        "D": lambda i, t: bool(re.search(r"[#$%&*|]", t)),
        "E": lambda i, t: t in first and i is not None and first[t] < i,
    }
    docs = [(i, t or "", s or "") for i, t, s in docs]
    first = {}
    for i, t, _ in docs:
        if i is not None:
            first[t] = min(i, first.get(t, i))
    failed = [(s, i, {f for f in fails if fails[f](i, t)}) for i, t, s in docs]
    out, removed_in_all = {}, {}
    for part in {s for s, _, _ in failed}:
        mine = [(i, f) for s, i, f in failed if s == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [i for i, bad in left if f in bad]
                had, left = left, [x for x in left if f not in x[1]]
                redundant = sum(f in bad for _, bad in mine) - len(gone)
                unique = sum(bad == {f} for _, bad in mine)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                out[part, order, step] = [len(left), len(gone), redundant, unique, good, toxic]
                removed_in_all[part, f] = removed_in_all.get((part, f), 0) + len(gone)
                assert len(had) == len(left) + len(gone)
    return {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def found(df):
    rows = df.collect()
    result = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(result) == len(rows)
    return result


def test_every_order_equals_filters_applied_in_turn(spark, make_docs):
    long = " ".join(f"word{i}" for i in range(200))
    texts = [long, long + " Ä", " ".join(["so"] * 400), "SHOUTING " * 3, long + " 5%", None, "", "\x1c a", long.upper(), "x" * 500_000, long]
    rows = [(i, t, "en", ["a", "b", None][i % 3]) for i, t in enumerate(texts)]
    rows += [(20 + i, long, "en", "a") for i in range(30)] + [(None, long, "en", "a"), (0, long, "en", "b"), (0, long, "en", "")]
    labels = {0: (1, 0), 1: (1, 1), 2: (0, 1), 10: (1, 1), 25: (1, 0), 26: (None, 1)}
    frame = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, 0, 0)], "doc_id long, quality int, toxic int")
    assert found(audit_filters(make_docs(rows), frame)) == brute([(i, t, s) for i, t, _, s in rows], labels)


def test_table_without_rows(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(make_docs(["a"]).limit(0), labels).count() == 0


def test_landed_documents(spark, tables):
    docs = documents(spark, tables).select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    assert found(filter_interactions(spark, tables)) == brute(docs, labels)
    assert documents(spark, tables).where(F.col("text").isNotNull()).count() > 0
