"""Texts are split and parsed once per row, whatever is asked of the result."""

import tempfile

from hoverpoint.operators import cleaning
from hoverpoint.sources import messages as M
from hoverpoint.sources.history import HISTORY_COLUMNS, read_history_csv


def times(df, function):
    """How often a function stands in the plan that Spark runs."""
    return df._jdf.queryExecution().optimizedPlan().toString().lower().count(f"{function}(")


def test_history_lines(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    with open(f"{folder}/part-0.csv", "w") as f:
        f.write(",".join(HISTORY_COLUMNS) + "\n1,7,13.0,110.25,1498867200,-80,cell-1,\n")
    lines = read_history_csv(spark, folder)
    for found, n in ((cleaning.valid_points(lines), 1), (cleaning.signal_rejects(lines), 0)):
        assert found.count() == n
        assert times(found, "split") == 1 and times(found, "rlike") == 3


def test_messages(spark):
    records = spark.createDataFrame([(b"7", b"110.25,13.0"), (b"7", b"110.25,x"), (b"7", None)], "key binary, value binary")
    valid = M.decode(records).where("valid")
    assert [(r.lon, r.lat) for r in valid.collect()] == [(110.25, 13.0)]
    assert times(valid, "split") == 1 and times(valid, "rlike") == 2
    assert [r.reason for r in M.reject_reason(records).orderBy("reason").collect()] == [None, "empty", "not_a_number"]
