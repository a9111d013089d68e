"""History cleaning: text files with repeated headers, typing edge cases, time-zone law, plan shape."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from hoverpoint.operators import cleaning
from hoverpoint.plans import batch
from hoverpoint.sources.history import read_history_csv_lines, split_csv_lines

HEADER = "rec_id,device_key,lat,lon,time_hour,rssi,cell_id,note"
# made-up history lines covering the awkward cases
LINES = [
    "1,7,13.0,110.25,1498867200,-80,cell-1,",
    "2,7,13.5,110.25,1498870799,-80,cell-1,",
    "3,8,14.0,111.5,1498870800,,cell-2,hello",
    HEADER,
    "4,8,13.0,111.08575106,-1,-81,cell-2,",
    "5,9,13.0, 110.0 ,1498867200.9,-82,cell-3,",
    "6,9,13.0,abc,1498867200,-83,cell-3,",
    "7,9,13.0,110.0,,-84,cell-3,",
    "8,9,NaN,110.0,1498867200,-85,cell-3,",
    "9,9,13.0,110.0,2147483648,-86,cell-3,",
    "10,9,13,5,110.0,1498867200,-87,cell-3,",
    "11,9,13.0,inf,1498867200,-88,cell-3,",
]


def _write(lines):
    d = tempfile.mkdtemp(dir="/tmp")
    with open(os.path.join(d, "part-0.csv"), "w") as f:
        f.write("\n".join([HEADER] + lines) + "\n")
    return d


def test_text_history_cases(spark):
    good, bad = split_csv_lines(read_history_csv_lines(spark, _write(LINES)))
    assert good.count() == 11 and bad.count() == 1
    assert bad.collect()[0].line.startswith("10,")
    no_header = cleaning.drop_header_rows(good)
    assert no_header.count() == 10
    valid = {r.rec_id: (r.lon, r.lat, r.epoch, r.hour) for r in cleaning.valid_points(good).collect()}
    assert valid == {
        "1": (110.25, 13.0, 1498867200, 0),
        "2": (110.25, 13.5, 1498870799, 0),
        "3": (111.5, 14.0, 1498870800, 1),
        "4": (111.08575106, 13.0, -1, 23),
        "5": (110.0, 13.0, 1498867200, 0),
        "9": (110.0, 13.0, 2147483648, 3),
    }
    rejects = {r.rec_id: r.reason for r in cleaning.signal_rejects(good).collect()}
    assert rejects == {"6": "bad_position", "7": "bad_time", "8": "bad_position", "11": "bad_position"}


def test_header_only_when_every_value_matches(spark):
    rows = [tuple(HEADER.split(",")), ("rec_id", "device_key", "lat", "lon", "time_hour", "rssi", "cell_id", None),
            ("rec_id", "x", "lat", "lon", "time_hour", "rssi", "cell_id", "note")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HEADER.split(",")))
    assert cleaning.drop_header_rows(df).count() == 2


def test_utc_hour_ignores_session_time_zone(spark, sf0001):
    before = sorted(tuple(r) for r in batch.utc_hours(spark, sf0001).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(tuple(r) for r in batch.utc_hours(spark, sf0001).collect())
        dates = sorted(tuple(r) for r in batch.date_hour_centers(spark, sf0001).select("day", "hour").distinct().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert dates == sorted(tuple(r) for r in batch.date_hour_centers(spark, sf0001).select("day", "hour").distinct().collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_valid_points_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(batch.clustering_points(spark, sf001))
    schema = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "note" not in schema and "cell_id" not in schema and "device_key" not in schema
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hour_filter_reaches_the_plan_before_shuffles(spark, sf001):
    plan = _plan(batch.points_in_hours(spark, sf001))
    assert "Exchange" not in plan


def test_rejects_and_valid_points_partition_non_header_rows(spark, odd):
    hist = batch.history(spark, odd)
    non_header = cleaning.drop_header_rows(hist).count()
    assert batch.typed_signals(spark, odd).count() + batch.signal_rejects(spark, odd).count() == non_header
    counts = {r.reason: r.n for r in cleaning.history_status_counts(hist).collect()}
    assert sum(counts.values()) == hist.count()
    assert F is not None
