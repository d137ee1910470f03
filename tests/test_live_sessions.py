"""Live cab sessions against a replay in plain Python, however the feed is cut."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridload.plans import live
from gridload.streaming import cabs, livesessions
from gridload.streaming.feed import read_event_feed
from gridload.streaming.livesessions import LiveCabSessions

GAP = dt.timedelta(minutes=30)


def replayed(rows):
    """The updates of a feed, from each cab's full list of times at every event."""
    first = {}
    for row in sorted(rows, key=lambda r: (r.received_at, r.event_id)):
        first.setdefault(row.event_id, row)
    seen, out = {}, []
    for row in sorted(first.values(), key=lambda r: (r.received_at, r.event_id)):
        known = seen.setdefault(row.medallion, [])
        before = runs(known)
        known.append((row.event_time, (row.event_type or "").strip() == "PICKUP", row.event_id))
        own = next(run for run in runs(known) if any(e[2] == row.event_id for e in run))
        ids = {e[2] for e in own}
        joined = sum(run[0][2] in ids for run in before)
        out.append((row.event_id, row.medallion, row.received_at, own[0][0], own[-1][0], len(own), sum(e[1] for e in own), joined))
    return sorted(out)


def runs(events):
    out = []
    for event in sorted(events):
        if out and event[0] - out[-1][-1][0] < GAP:
            out[-1].append(event)
        else:
            out.append([event])
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_a_replay(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {tables}")
    rows = spark.read.parquet(f"{folder}/shift_events.parquet").collect()
    assert sorted(tuple(row) for row in live.live_cab_sessions(spark, folder).collect()) == replayed(rows)


def test_many_files_a_stop_and_the_final_sessions(spark, sf0001, tmp_path, monkeypatch):
    events = spark.read.parquet(f"{sf0001}/shift_events.parquet")
    files = [row[0] for row in events.select("arrival_file").distinct().orderBy("arrival_file").collect()]
    job, feed = LiveCabSessions(f"{tmp_path}/job"), f"{tmp_path}/feed"

    def arrive(names):
        events.where(F.col("arrival_file").isin(names)).drop("arrival_file").coalesce(1).write.mode("append").parquet(feed)

    third = len(files) // 3
    arrive(files[:third])
    job.run(read_event_feed(spark, feed, max_files_per_trigger=1))
    arrive(files[third : 2 * third])
    # The job stops after landing a batch and before its sessions are written.
    with monkeypatch.context() as broken:
        broken.setattr(livesessions, "session_updates", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception):
            job.run(read_event_feed(spark, feed, max_files_per_trigger=1))
    arrive(files[2 * third :])
    job.run(read_event_feed(spark, feed, max_files_per_trigger=1))

    updates = job.updates(spark).collect()
    assert sorted(tuple(row) for row in updates) == replayed(events.collect())

    current = {}
    for row in sorted(updates, key=lambda r: (r.updated_at, r.event_id)):
        own = current.setdefault(row.medallion, [])
        own[:] = [s for s in own if not (row.session_start <= s[0] and s[1] <= row.session_end)]
        own.append((row.session_start, row.session_end, row.events, row.pickups))
    first = events.groupBy("event_id").agg(F.min_by(F.struct("*"), "received_at").alias("e")).select("e.*")
    settled = sorted((r.medallion, r.session_start, r.session_end, r.events, r.pickups) for r in cabs.cab_sessions(first).collect())
    assert sorted((cab, *session) for cab, own in current.items() for session in own) == settled
