"""Working sessions kept up to date while the feed runs.

A session is a run of a cab's events without a gap of half an hour.  Events
come late and out of order, so a session is never final: a late event may
extend it or close the gap between two, which then become one.  Each event
gives one row, the session that holds it as known at that moment, and that row
replaces the cab's earlier rows whose sessions lie within it.

The feed first lands with every event once, in its earliest copy.  Each landed
micro-batch goes straight on to a second stream, which keeps only the start,
end and counts of each session in Spark's state, by cab.  Both streams resume
from their checkpoints; a batch that is landed again after a stop is known by
its event ids.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridload.functions.parsing import trimmed
from gridload.model import EVENT_SCHEMA
from gridload.streaming.dedup import first_copies
from gridload.streaming.feed import batch_writer, read_batches, run_to_end

MICROSECONDS = 1_000_000

STATE_SCHEMA = "starts array<bigint>, ends array<bigint>, events array<bigint>, pickups array<bigint>"
UPDATE_SCHEMA = (
    "event_id bigint, medallion string, updated_at timestamp_ntz, session_start timestamp_ntz, "
    "session_end timestamp_ntz, events bigint, pickups bigint, joined int"
)


@dataclass
class Sessions:
    """One cab's sessions in order of time: first and last microsecond, events and pickups of each."""

    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    events: list[int] = field(default_factory=list)
    pickups: list[int] = field(default_factory=list)

    def add(self, time: int, is_pickup: bool, gap: int) -> tuple[int, int, int, int, int]:
        """Take in an event; its session's start, end, events and pickups, and how many sessions it joins."""
        after = bisect_right(self.starts, time)
        first = after - 1 if after and time - self.ends[after - 1] < gap else after
        last = after + 1 if after < len(self.starts) and self.starts[after] - time < gap else after
        joined = slice(first, last)
        start = min([time, *self.starts[joined]])
        end = max([time, *self.ends[joined]])
        events = 1 + sum(self.events[joined])
        pickups = int(is_pickup) + sum(self.pickups[joined])
        self.starts[joined], self.ends[joined], self.events[joined], self.pickups[joined] = [start], [end], [events], [pickups]
        return start, end, events, pickups, last - first


def session_updates(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Streaming: one row per new event with its session so far.

    ``events`` must hold only one version of each event id, but may repeat it.
    """
    gap = gap_minutes * 60 * MICROSECONDS

    def update(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sessions = Sessions(*map(list, state.get)) if state.exists else Sessions()
        new = pd.concat(frames).sort_values(["received_at", "event_id"])
        times = new.event_time.astype("datetime64[us]").astype("int64")
        held = [sessions.add(int(time), bool(is_pickup), gap) for time, is_pickup in zip(times, new.is_pickup)]
        state.update((sessions.starts, sessions.ends, sessions.events, sessions.pickups))
        start, end, count, pickups, joined = zip(*held)
        moment = lambda values: pd.Series(values).astype("datetime64[us]")
        yield pd.DataFrame(
            {
                "event_id": new.event_id.to_numpy(),
                "medallion": key[0],
                "updated_at": new.received_at.to_numpy(),
                "session_start": moment(start),
                "session_end": moment(end),
                "events": count,
                "pickups": pickups,
                "joined": joined,
            }
        )

    return (
        events.dropDuplicates(["event_id"])
        .select("event_id", "medallion", "event_time", "received_at", (trimmed("event_type") == "PICKUP").alias("is_pickup"))
        .groupBy("medallion")
        .applyInPandasWithState(update, UPDATE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


@dataclass(frozen=True)
class LiveCabSessions:
    """The job, with its tables ``events`` and ``updates`` and both checkpoints in one folder."""

    folder: str
    gap_minutes: int = 30

    def run(self, events: DataFrame) -> None:
        """Take in all available input of a feed; run again to go on where it stopped."""
        writer = first_copies(events).writeStream.outputMode("update").foreachBatch(self._take)
        run_to_end(writer, f"{self.folder}/events-checkpoint")

    def updates(self, spark: SparkSession) -> DataFrame:
        """One row per event, with its session as known when the event arrived."""
        return read_batches(spark, f"{self.folder}/updates", UPDATE_SCHEMA)

    def _take(self, new: DataFrame, batch_id: int) -> None:
        batch_writer(f"{self.folder}/events")(new, batch_id)
        landed = (
            new.sparkSession.readStream.schema(EVENT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.folder}/events/rows")
        )
        writer = session_updates(landed, self.gap_minutes).writeStream.foreachBatch(batch_writer(f"{self.folder}/updates"))
        run_to_end(writer, f"{self.folder}/updates-checkpoint")
