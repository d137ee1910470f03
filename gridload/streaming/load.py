"""Live load factors: per-cell pickup and drop-off sums for one request window.

The stream first settles each event on its earliest copy, and only then tests
its type, point and time.  Each micro-batch adds the sums of its new events;
the current load is the total over batches, at most two rows per cell and
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.model import DEFAULT_REQUEST, NYC, Grid, Request
from gridload.operators.trips import seconds_range
from gridload.streaming.dedup import first_copies
from gridload.streaming.feed import batch_writer, located_events, read_batches, run_to_end

CELL = ["action", "x_index", "y_index"]
LOAD_SCHEMA = "action string, x_index int, y_index int, events bigint, value bigint"


def cell_sums(events: DataFrame, grid: Grid, request: Request) -> DataFrame:
    """Events and passengers per action and cell of the events that the request counts."""
    counted = located_events(events, grid).where(
        seconds_range("event_time", request.first_second, request.last_second)
    )
    return counted.groupBy(*CELL).agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("value"),
    )


def run_live_load_factors(
    events: DataFrame, sums_path: str, checkpoint: str, grid: Grid = NYC, request: Request = DEFAULT_REQUEST
) -> None:
    """Add the sums of all available input to the table at ``sums_path``."""
    add = batch_writer(sums_path)
    writer = first_copies(events).writeStream.outputMode("update").foreachBatch(
        lambda new, batch_id: add(cell_sums(new, grid, request), batch_id)
    )
    run_to_end(writer, checkpoint)


def read_live_load_factors(spark: SparkSession, sums_path: str) -> DataFrame:
    sums = read_batches(spark, sums_path, LOAD_SCHEMA)
    return sums.groupBy(*CELL).agg(F.sum("events").alias("events"), F.sum("value").alias("value"))
