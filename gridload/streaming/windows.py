"""Windowed live load: tumbling and sliding event-time windows that close an hour after they end.

An event counts in a window when its earliest copy arrived at most
``lateness`` after the window's end.  Windows close by the feed's own clock:
the latest ``received_at`` seen, which no meter clock can move.  Each
micro-batch lands its new events and then writes every window that the feed
has passed since the batch before, complete and once; events that came too
late for theirs go to a table beside it.  ``close_feed`` writes the windows
still open when a feed has ended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridload.functions.parsing import truncated
from gridload.model import EVENT_SCHEMA, NYC, Grid
from gridload.streaming.dedup import first_copies
from gridload.streaming.feed import batch_writer, located_events, read_batches, run_to_end

#: Batch number of the windows written when a feed has ended.
END_OF_FEED = 2**40

LOAD_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, action string, x_index int, "
    "y_index int, events bigint, passengers bigint"
)
TOP_SCHEMA = (
    "window_start timestamp_ntz, action string, x_index int, y_index int, passengers bigint, "
    "events bigint, share double"
)
LATE_SCHEMA = (
    "event_id bigint, medallion string, event_time timestamp_ntz, received_at timestamp_ntz, "
    "window_end timestamp_ntz, lateness_sec bigint"
)


def _instant(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def _minutes(count: int) -> Column:
    return F.make_dt_interval(mins=F.lit(count))


def top_cell(window_load: DataFrame) -> DataFrame:
    """Per (window_start, action): the cell with most passengers, then events, then smaller x, y.

    Runs on whole windows (a closed window's rows arrive in one micro-batch).
    """
    w = Window.partitionBy("window_start", "action")
    order = [
        F.col("passengers").desc(),
        F.col("events").desc(),
        F.col("x_index").asc(),
        F.col("y_index").asc(),
    ]
    ranked = window_load.withColumn("total", F.sum("passengers").over(w)).withColumn(
        "rn", F.row_number().over(w.orderBy(*order))
    )
    return ranked.where(F.col("rn") == 1).select(
        "window_start",
        "action",
        "x_index",
        "y_index",
        "passengers",
        "events",
        F.when(F.col("total") != 0, F.col("passengers") / F.col("total")).alias("share"),
    )


@dataclass(frozen=True)
class WindowLoad:
    """A windowed load job whose tables (``events``, ``load``, ``top``, ``late``) lie in one folder."""

    folder: str
    size_minutes: int = 15
    slide_minutes: int = 15
    lateness_minutes: int = 60
    grid: Grid = NYC

    def run(self, events: DataFrame) -> None:
        """Take in all available input of a feed; run again to go on where it stopped."""
        writer = first_copies(events).writeStream.outputMode("update").foreachBatch(self._take)
        run_to_end(writer, f"{self.folder}/checkpoint")

    def close_feed(self, spark: SparkSession) -> None:
        """Write the windows still open; for a feed that has ended."""
        last = self._feed_time(self._events(spark))
        self._write_windows(self._events(spark), last, None, END_OF_FEED)

    def load(self, spark: SparkSession) -> DataFrame:
        """Events and passengers per closed window, action and cell."""
        return read_batches(spark, f"{self.folder}/load", LOAD_SCHEMA)

    def top(self, spark: SparkSession) -> DataFrame:
        """The busiest cell of each closed window and action."""
        return read_batches(spark, f"{self.folder}/top", TOP_SCHEMA)

    def late(self, spark: SparkSession) -> DataFrame:
        """Events left out because they arrived after their window had closed."""
        return read_batches(spark, f"{self.folder}/late", LATE_SCHEMA)

    def _events(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        return read_batches(spark, f"{self.folder}/events", EVENT_SCHEMA, upto)

    @staticmethod
    def _feed_time(events: DataFrame):
        return events.agg(F.max("received_at")).first()[0]

    def _take(self, new: DataFrame, batch_id: int) -> None:
        batch_writer(f"{self.folder}/events")(new, batch_id)
        spark = new.sparkSession
        before = self._feed_time(self._events(spark, batch_id - 1))
        landed = self._events(spark, batch_id)
        now = self._feed_time(landed)
        if now is not None:
            self._write_windows(landed, before, now, batch_id)
            recent = landed if before is None else landed.where(F.col("received_at") >= _instant(before))
            batch_writer(f"{self.folder}/late")(self._late(recent, before, batch_id), batch_id)

    def _late(self, landed: DataFrame, before, batch_id: int) -> DataFrame:
        """Late events of this batch: those landed up to it and not in an earlier one."""
        late = late_events(landed, self.lateness_minutes, self.size_minutes, self.grid)
        if before is None:
            return late
        known = self._events(landed.sparkSession, batch_id - 1).where(F.col("received_at") >= _instant(before))
        return late.join(known.select("event_id"), "event_id", "left_anti")

    def _write_windows(self, landed: DataFrame, since, until, batch_id: int) -> None:
        """Write the windows that close from ``since`` on and before ``until`` (None: without that end)."""
        windows = self._counted(landed, since, until).groupBy(
            "window_start", "window_end", "action", "x_index", "y_index"
        ).agg(
            F.count("*").alias("events"),
            F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
        )
        batch_writer(f"{self.folder}/load")(windows, batch_id)
        batch_writer(f"{self.folder}/top")(top_cell(windows), batch_id)

    def _counted(self, landed: DataFrame, since, until) -> DataFrame:
        time, late = F.col("event_time"), _minutes(self.lateness_minutes)
        if since is not None:
            landed = landed.where(time >= _instant(since) - late - _minutes(self.size_minutes))
        if until is not None:
            landed = landed.where(time < _instant(until) - late)
        latest = truncated("event_time", self.slide_minutes * 60)
        starts = F.array(
            *(latest - _minutes(back) for back in range(0, self.size_minutes, self.slide_minutes))
        )
        closes = F.col("window_end") + late
        rows = (
            located_events(landed, self.grid)
            .withColumn("window_start", F.explode(starts))
            .withColumn("window_end", F.col("window_start") + _minutes(self.size_minutes))
            .where(F.col("received_at") <= closes)
        )
        if since is not None:
            rows = rows.where(closes >= _instant(since))
        return rows if until is None else rows.where(closes < _instant(until))


def late_events(events: DataFrame, lateness_minutes: int = 60, size_minutes: int = 15, grid: Grid = NYC) -> DataFrame:
    """Events that arrived more than ``lateness`` after the end of their tumbling window."""
    end = truncated("event_time", size_minutes * 60) + _minutes(size_minutes)
    return (
        located_events(events, grid)
        .withColumn("window_end", end)
        .where(F.col("received_at") > F.col("window_end") + _minutes(lateness_minutes))
        .select(
            "event_id",
            "medallion",
            "event_time",
            "received_at",
            "window_end",
            (F.unix_timestamp("received_at") - F.unix_timestamp("window_end")).alias("lateness_sec"),
        )
    )
