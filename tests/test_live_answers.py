"""Live answers against one query over both whole feeds, however the feeds are cut."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridload.model import REQUEST_SCHEMA
from gridload.plans import live
from gridload.streaming import liveanswers
from gridload.streaming.feed import read_event_feed
from gridload.streaming.liveanswers import LiveAnswers
from gridload.streaming.reference_sql import LIVE_REQUEST_ANSWERS_SQL
from tests.compare import duckdb_rows, spark_rows


def test_equals_one_query_over_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert spark_rows(live.live_request_answers(spark, odd)) == duckdb_rows(odd, LIVE_REQUEST_ANSWERS_SQL)


@pytest.mark.parametrize("ahead", ["requests", "events"])
def test_one_feed_runs_ahead_and_the_job_stops(spark, sf0001, tmp_path, monkeypatch, ahead):
    grids = spark.read.parquet(f"{sf0001}/map_grids.parquet")
    tables = {
        "requests": (spark.read.parquet(f"{sf0001}/live_requests.parquet"), "requested_at"),
        "events": (spark.read.parquet(f"{sf0001}/trip_events.parquet"), "received_at"),
    }
    job = LiveAnswers(f"{tmp_path}/job", shares=3)

    def arrive(name, first, last):
        rows, time = tables[name]
        day = F.dayofyear(time)
        rows.where((day > first) & (day <= last)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def feeds():
        requests = read_event_feed(spark, f"{tmp_path}/requests", 1, REQUEST_SCHEMA)
        return requests, read_event_feed(spark, f"{tmp_path}/events", 1), grids

    behind = "events" if ahead == "requests" else "requests"
    arrive(ahead, 0, 40)
    arrive(behind, 0, 20)
    job.run(*feeds())
    early = spark_rows(job.answers(spark))
    want = duckdb_rows(sf0001, LIVE_REQUEST_ANSWERS_SQL)
    assert 0 < len(early) < len(want)
    arrive(ahead, 40, 400)
    arrive(behind, 20, 50)
    # The job stops before a batch of answers is written.
    with monkeypatch.context() as broken:
        broken.setattr(liveanswers, "batch_writer", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception, match="stopped"):
            job.run(*feeds())
    arrive(behind, 50, 400)
    job.run(*feeds())
    job.close(*feeds())
    assert spark_rows(job.answers(spark)) == want


def test_many_requests_are_summed_together(monkeypatch):
    # Made-up messages, one every six hours, and a request with each of them.
    calls, cell_sums = [], liveanswers.cell_sums
    monkeypatch.setattr(liveanswers, "cell_sums", lambda found: calls.append(len(found)) or cell_sums(found))
    at = [i * liveanswers.DAY // 4 for i in range(100)]
    place = {"action": "PICKUP", "min_lon": 0.5, "max_lon": 1.0, "min_lat": 0.5, "max_lat": 1.0, "cell_width": 1.0, "cell_height": 1.0}
    messages = pd.DataFrame({"id": range(100), "at": at, "lo": 0, "hi": 0, "passengers": 2, **place})
    requests = pd.DataFrame({"id": range(100), "at": at, "lo": 0, "hi": 0, "passengers": 0, **place})
    found = pd.concat(liveanswers.answers(requests, messages)).sort_values("request_id")
    assert calls == [100]
    assert found["events"].tolist() == [1, 2, 3, 4] + [5] * 96 and (found["value"] == 2 * found["events"]).all()
