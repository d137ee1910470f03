"""Live-feed jobs, run as streams over the whole feed, return their DuckDB reference rows."""

import pytest

from gridload.plans import live
from gridload.streaming.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_rows, spark_rows

JOBS = {
    "stream_event_dedup": live.landed_events,
    "load_factors_streaming": live.live_load_factors,
    "stream_tumbling_cell_load": live.tumbling_cell_load,
    "stream_sliding_cell_load": live.sliding_cell_load,
    "stream_window_top_cell": live.window_top_cell,
    "stream_late_events": live.late_events,
    "stream_cab_sessions": live.cab_sessions,
    "stream_trip_assembly": live.trip_assembly,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_matches_reference_sql(spark, sf001, name):
    got = spark_rows(JOBS[name](spark, sf001))
    want = duckdb_rows(sf001, REFERENCE_SQL[name])
    assert len(got) == len(want)
    assert got == want
