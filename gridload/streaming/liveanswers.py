"""Load requests answered while the feed runs, from what it delivered in the day before.

Requests and meter messages arrive as two streams, each in order of time.  A
request is answered as soon as both streams have passed the moment it was
asked: nothing that arrives later can change its answer.  Spark's watermark,
the time that the slower of the two streams has reached, says when that is, so
it does not matter which of them runs ahead or how they are cut into batches.

Messages are spread over shares by event id, with all copies of an event in
one share, and every request visits every share.  A share's state holds its
messages of the last day and the requests not answered yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridload.functions.parsing import epoch_seconds
from gridload.operators.requests import answerable_requests
from gridload.sources.tables import read_if_present
from gridload.streaming.feed import batch_writer, event_action, read_batches, run_to_end

#: How far back an answer looks, in microseconds.
DAY = 24 * 3600 * 1_000_000

#: Counted events that are summed together.
ANSWER_EVENTS = 200_000

#: Messages and requests have the same columns; a message covers one second and one point. ``at`` is in microseconds.
ENTRY_COLUMNS = (
    "at", "is_request", "id", "action", "lo", "hi", "min_lon", "max_lon", "min_lat", "max_lat",
    "cell_width", "cell_height", "passengers",
)
ANSWER_SCHEMA = "request_id bigint, x_index int, y_index int, events bigint, value bigint"


def message_entries(events: DataFrame) -> DataFrame:
    """Messages as entries; those that no request can count keep an empty action, as an event's first copy decides."""
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("event_time").isNotNull()
    second = F.coalesce(epoch_seconds("event_time"), F.lit(0))
    lon, lat = (F.coalesce(name, F.lit(float("nan"))) for name in ("longitude", "latitude"))
    return events.select(
        F.unix_micros(instant("received_at")).alias("at"),
        F.lit(False).alias("is_request"),
        F.col("event_id").alias("id"),
        F.coalesce(F.when(placed, event_action()), F.lit("")).alias("action"),
        second.alias("lo"), second.alias("hi"),
        lon.alias("min_lon"), lon.alias("max_lon"), lat.alias("min_lat"), lat.alias("max_lat"),
        F.lit(1.0).alias("cell_width"), F.lit(1.0).alias("cell_height"),
        F.coalesce("passenger_count", F.lit(0)).cast("bigint").alias("passengers"),
    )


def request_entries(requests: DataFrame, grids: DataFrame) -> DataFrame:
    """Valid requests as entries."""
    valid = answerable_requests(requests, grids, "requested_at").withColumnRenamed("request_id", "id")
    return valid.withColumns(
        {"at": F.unix_micros(instant("requested_at")), "is_request": F.lit(True), "passengers": F.lit(0).cast("bigint")}
    ).select(*ENTRY_COLUMNS)


def instant(time: Column | str) -> Column:
    """A zone-less time as the moment it names in UTC, whatever the session's time zone; watermarks need one."""
    since = (F.col(time) if isinstance(time, str) else time) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(F.lit(0)) + since


def packed(entries: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(entries, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def answers(requests: pd.DataFrame, messages: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """For each request, its cells with events; a request looks only at the messages of its own day."""
    messages = messages.sort_values(["id", "at"], kind="stable")
    at, ids = messages["at"].to_numpy(), messages["id"].to_numpy()
    before = np.where(np.r_[False, ids[1:] == ids[:-1]], np.r_[0, at[:-1]], np.iinfo(np.int64).min)
    order = np.argsort(at, kind="stable")
    at, before = at[order], before[order]
    second, lon, lat, passengers = (messages[name].to_numpy()[order] for name in ("lo", "min_lon", "min_lat", "passengers"))
    acted = {action: (messages["action"] == action).to_numpy()[order] for action in requests["action"].unique()}
    first, last = np.searchsorted(at, requests["at"] - DAY, "left"), np.searchsorted(at, requests["at"], "right")
    found, waiting = [], 0
    for request, day in zip(requests.itertuples(), map(slice, first, last)):
        # The first copy within the day is the one with no other since the day began.
        counted = day.start + np.flatnonzero(
            (before[day] < request.at - DAY) & acted[request.action][day]
            & (second[day] >= request.lo) & (second[day] <= request.hi)
            & (lon[day] >= request.min_lon) & (lon[day] <= request.max_lon)
            & (lat[day] >= request.min_lat) & (lat[day] <= request.max_lat)
        )
        x = np.floor((lon[counted] - request.min_lon) / request.cell_width).astype("int32")
        y = np.floor((lat[counted] - request.min_lat) / request.cell_height).astype("int32")
        found.append((np.full(counted.size, request.id), x, y, passengers[counted]))
        waiting += counted.size
        if waiting >= ANSWER_EVENTS:
            yield cell_sums(found)
            found, waiting = [], 0
    if found:
        yield cell_sums(found)


def cell_sums(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Events and passengers per request and cell of whole requests' events."""
    keys = ["request_id", "x_index", "y_index"]
    events = pd.DataFrame(dict(zip([*keys, "value"], map(np.concatenate, zip(*found)))))
    return events.groupby(keys)["value"].agg(events="size", value="sum").reset_index()


def share_answers(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a share's new entries and answer the requests that both streams have passed."""
    held = [unpacked(state.get[0])] if state.exists else []
    new = [frame[list(ENTRY_COLUMNS)] for frame in frames if len(frame)]
    entries = pd.concat([*held, *new], ignore_index=True)
    passed = max(state.getCurrentWatermarkMs(), 0)
    is_request = entries["is_request"].to_numpy(bool)
    ready = is_request & (entries["at"] // 1000 < passed).to_numpy()
    if ready.any():
        yield from answers(entries[ready], entries[~is_request])
    open_requests = is_request & ~ready
    state.update((packed(entries[open_requests | (~is_request & (entries["at"] >= passed * 1000 - DAY).to_numpy())]),))
    if open_requests.any():
        state.setTimeoutTimestamp(max(int(entries["at"][open_requests].min()) // 1000, passed + 1))


@dataclass(frozen=True)
class LiveAnswers:
    """The job, with its answers, checkpoint and end mark in one folder.

    ``shares`` is how many parts the last day of messages is held in; it is
    fixed once the job has run.
    """

    folder: str
    shares: int = 16

    def run(self, requests: DataFrame, events: DataFrame, grids: DataFrame) -> None:
        """Take in all available input of both streams; run again to go on where it stopped."""
        spark = events.sparkSession
        ends = f"{self.folder}/ends"
        if read_if_present(spark, ends, "at timestamp_ntz") is None:
            spark.createDataFrame([], "at timestamp_ntz").write.parquet(ends)
        # An end mark moves both clocks on; as a message without action it is counted nowhere.
        blank = F.lit(None)
        end = message_entries(
            spark.readStream.schema("at timestamp_ntz").parquet(ends).select(
                F.col("at").alias("received_at"), F.lit(0).cast("bigint").alias("event_id"), F.lit("").alias("event_type"),
                blank.cast("timestamp_ntz").alias("event_time"), blank.cast("double").alias("longitude"),
                blank.cast("double").alias("latitude"), blank.cast("int").alias("passenger_count"),
            )
        )
        timed = lambda entries: entries.unionByName(end).withColumn("clock", F.timestamp_micros("at")).withWatermark("clock", "1 second")
        share = F.pmod(F.hash("id"), F.lit(self.shares))
        every_share = F.sequence(F.lit(0), F.lit(self.shares - 1))
        entries = timed(message_entries(events)).unionByName(timed(request_entries(requests, grids)))
        answered = (
            entries.withColumn("share", F.explode(F.when(F.col("is_request"), every_share).otherwise(F.array(share))))
            .groupBy("share")
            .applyInPandasWithState(share_answers, ANSWER_SCHEMA, "entries binary", "append", GroupStateTimeout.EventTimeTimeout)
        )
        run_to_end(answered.writeStream.foreachBatch(self._write), f"{self.folder}/checkpoint")

    def close(self, requests: DataFrame, events: DataFrame, grids: DataFrame) -> None:
        """Answer the requests still open when both streams have ended; later input is left out."""
        spark = events.sparkSession
        spark.sql("SELECT TIMESTAMP_NTZ '2200-01-01 00:00:00' AS at").write.mode("append").parquet(f"{self.folder}/ends")
        self.run(requests, events, grids)

    def answers(self, spark: SparkSession) -> DataFrame:
        """Events and passengers per answered request and cell."""
        return read_batches(spark, f"{self.folder}/answers", ANSWER_SCHEMA)

    def _write(self, parts: DataFrame, batch_id: int) -> None:
        # All shares answer a request in the same batch, as they share the clocks.
        whole = parts.groupBy("request_id", "x_index", "y_index").agg(F.sum("events").alias("events"), F.sum("value").alias("value"))
        batch_writer(f"{self.folder}/answers")(whole, batch_id)
