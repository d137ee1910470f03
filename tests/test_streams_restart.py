"""Streams over a feed split into arrival files, stopped and resumed from their checkpoints."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridload.model import DEFAULT_REQUEST, EVENT_SCHEMA, NYC, Request
from gridload.plans import live
from gridload.streaming import cabs, dedup, load
from gridload.streaming.feed import read_event_feed
from gridload.streaming.windows import WindowLoad
from gridload.streaming.reference_sql import (
    FIRST_COPIES_SQL,
    LIVE_PICKUP_DROPOFF_LOAD_SQL,
    TUMBLING_WINDOW_LOAD_SQL,
    CAB_SESSIONS_SQL,
)
from tests.compare import duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def split_feed(spark, sf0001):
    """The event table cut by arrival time into six files, written in arrival order."""
    events = spark.read.parquet(os.path.join(sf0001, "trip_events.parquet"))
    folder = tempfile.mkdtemp(prefix="feed-")
    ranked = events.withColumn("part", F.ntile(6).over(Window.orderBy("received_at", "event_id")))
    for p in range(1, 7):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{folder}/staging/{p}")
    return folder


def _arrive(folder, upto, landing):
    """Move staged arrival files 1..upto into the landing folder (as an uploader would)."""
    os.makedirs(landing, exist_ok=True)
    for p in range(1, upto + 1):
        src = f"{folder}/staging/{p}"
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{p:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(src, name), target)


def test_landing_resumes_without_loss_or_repeats(spark, sf0001, split_feed):
    work = tempfile.mkdtemp(prefix="land-")
    landing, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    for upto in (2, 4, 6):
        _arrive(split_feed, upto, landing)
        dedup.land_events(read_event_feed(spark, landing, max_files_per_trigger=1), out, ck)
    got = spark_rows(dedup.read_landed_events(spark, out))
    assert got == duckdb_rows(sf0001, FIRST_COPIES_SQL)


def test_live_load_resumes(spark, sf0001, split_feed):
    work = tempfile.mkdtemp(prefix="live-")
    landing, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    for upto in (3, 6):
        _arrive(split_feed, upto, landing)
        load.run_live_load_factors(read_event_feed(spark, landing, max_files_per_trigger=2), out, ck, NYC, DEFAULT_REQUEST)
    assert spark_rows(load.read_live_load_factors(spark, out)) == duckdb_rows(sf0001, LIVE_PICKUP_DROPOFF_LOAD_SQL)


def test_windows_emit_once_across_restarts(spark, sf0001, split_feed):
    work = tempfile.mkdtemp(prefix="win-")
    job = WindowLoad(f"{work}/job")
    for upto in (2, 5, 6):
        _arrive(split_feed, upto, f"{work}/in")
        job.run(read_event_feed(spark, f"{work}/in", max_files_per_trigger=1))
    job.close_feed(spark)
    columns = ["window_start", "window_end", "action", "x_index", "y_index", "events", "passengers"]
    assert spark_rows(job.load(spark).select(*columns)) == duckdb_rows(sf0001, TUMBLING_WINDOW_LOAD_SQL)
    ids = [row.event_id for row in job.late(spark).collect()]
    whole = {row.event_id for row in live.late_events(spark, sf0001).collect()}
    assert len(ids) == len(set(ids)) and set(ids) == whole


def _event(event_id, minute, received, day=1, longitude=-73.97):
    start = dt.datetime(2013, 1, day)
    return (event_id, "CAB", "PICKUP", start + dt.timedelta(minutes=minute), dt.datetime(2013, 1, 1) + dt.timedelta(minutes=received), longitude, 40.76, 1)


def test_one_fast_meter_clock_and_an_invalid_first_copy(spark):
    # Made-up feed in four files: event 1 is timed a day ahead; the first copy of event 99 has no place.
    work = tempfile.mkdtemp(prefix="skew-")
    files = [
        [_event(1, 0, 1, day=2), _event(2, 1, 2), _event(99, 1, 2, longitude=None)],
        [_event(i, 20 + i, 21 + i) for i in range(3, 7)] + [_event(99, 1, 30)],
        [_event(i, 50 + i, 60 + i) for i in range(7, 11)],
        [_event(i, 100 + i, 130 + i) for i in range(11, 14)],
    ]
    job = WindowLoad(f"{work}/job")
    for rows in files:
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in.parquet")
        job.run(read_event_feed(spark, f"{work}/in.parquet"))
    job.close_feed(spark)
    assert job.load(spark).agg(F.sum("events")).first()[0] == 13
    load.run_live_load_factors(
        read_event_feed(spark, f"{work}/in.parquet"), f"{work}/sums", f"{work}/ck", NYC, Request("PICKUP", 1356998400, 864000)
    )
    assert load.read_live_load_factors(spark, f"{work}/sums").agg(F.sum("events")).first()[0] == 13


def test_sessions_of_a_hot_cab_split_over_buckets(spark):
    # Made-up events of one cab: gaps of 29 and 31 minutes around bucket borders.
    rows = [
        (1, "CAB", "PICKUP", "2013-01-01 00:00:00"),
        (2, "CAB", "DROPOFF", "2013-01-01 00:29:00"),
        (3, "CAB", "PICKUP", "2013-01-01 01:00:00"),
        (4, "CAB", "DROPOFF", "2013-01-01 01:29:59"),
        (5, "CAB", " PICKUP", "2013-01-01 01:58:59"),
        (6, "CAB", "pickup", "2013-01-01 03:00:00"),
    ]
    df = spark.createDataFrame(rows, "event_id long, medallion string, event_type string, t string").select(
        "event_id", "medallion", "event_type", F.col("t").cast("timestamp_ntz").alias("event_time")
    )
    got = sorted((str(r.session_start), str(r.session_end), r.events, r.pickups) for r in cabs.cab_sessions(df, 30).collect())
    assert got == [
        ("2013-01-01 00:00:00", "2013-01-01 00:29:00", 2, 1),
        ("2013-01-01 01:00:00", "2013-01-01 01:58:59", 3, 2),
        ("2013-01-01 03:00:00", "2013-01-01 03:00:00", 1, 0),
    ]
