"""Live-feed jobs over a folder of tables: the ``trip_events`` table replayed as the feed.

Each job streams the feed into fresh output and checkpoint folders, runs until
the available input is consumed, and returns the output table.  Sessions and
trips are stated over the landed events, each of which is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.model import NYC, REQUEST_SCHEMA
from gridload.plans.core import PICKUP
from gridload.session import fresh_dir
from gridload.sources.tables import read_table, table_path
from gridload.streaming import cabs, dedup, load
from gridload.streaming.feed import read_event_feed
from gridload.streaming.liveanswers import LiveAnswers
from gridload.streaming.livesessions import LiveCabSessions
from gridload.streaming.windows import WindowLoad


def _feed(spark: SparkSession, tables_dir: str, table: str = "trip_events") -> DataFrame:
    return read_event_feed(spark, table_path(tables_dir, table))


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed with each event_id once (its earliest received copy)."""
    out = fresh_dir(spark, "events")
    dedup.land_events(_feed(spark, tables_dir), out, fresh_dir(spark, "events-checkpoint"))
    return dedup.read_landed_events(spark, out)


def live_load_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and drop-off sums of the request window, kept up to date by the feed."""
    out = fresh_dir(spark, "live-load")
    load.run_live_load_factors(_feed(spark, tables_dir), out, fresh_dir(spark, "live-load-checkpoint"), NYC, PICKUP)
    return load.read_live_load_factors(spark, out)


def _closed_windows(spark: SparkSession, tables_dir: str, size: int, slide: int) -> WindowLoad:
    job = WindowLoad(fresh_dir(spark, "window-load"), size, slide)
    job.run(_feed(spark, tables_dir))
    job.close_feed(spark)
    return job


def tumbling_cell_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load per quarter of an hour, action and cell."""
    return _closed_windows(spark, tables_dir, 15, 15).load(spark)


def sliding_cell_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load per hour, starting every quarter of an hour, per action and cell."""
    return _closed_windows(spark, tables_dir, 60, 15).load(spark)


def window_top_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest cell of every quarter of an hour and action."""
    return _closed_windows(spark, tables_dir, 15, 15).top(spark)


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events left out of the window counts, written in the run that writes the counts."""
    return _closed_windows(spark, tables_dir, 15, 15).late(spark)


def cab_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cabs.cab_sessions(landed_events(spark, tables_dir), 30)


def trip_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cabs.assemble_trips(landed_events(spark, tables_dir))


def live_cab_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of the ``shift_events`` feed with its cab's session as known when it arrived."""
    job = LiveCabSessions(fresh_dir(spark, "live-sessions"))
    job.run(_feed(spark, tables_dir, "shift_events"))
    return job.updates(spark)


def live_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request of the ``live_requests`` feed answered from the last day of the event feed."""
    job = LiveAnswers(fresh_dir(spark, "live-answers"))
    requests = read_event_feed(spark, table_path(tables_dir, "live_requests"), schema=REQUEST_SCHEMA)
    feeds = requests, _feed(spark, tables_dir), read_table(spark, tables_dir, "map_grids")
    job.run(*feeds)
    job.close(*feeds)
    return job.answers(spark)
