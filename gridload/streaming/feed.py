"""Reading the event feed, cleaning event types, and running a query to completion."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridload.functions.grid import in_grid_box, x_index, y_index
from gridload.functions.parsing import trimmed
from gridload.model import EVENT_SCHEMA, NYC, Grid
from gridload.sources.tables import read_if_present


def read_event_feed(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """A stream of the event files (Parquet, ``EVENT_SCHEMA``) in a folder, or of one file.

    Files that arrive in the order of ``received_at`` may be taken a few at a
    time; without a limit all files present form one micro-batch.
    """
    # As a pattern the path may name a file too; it matches that one name only.
    path = path.rstrip("/")
    path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def event_action() -> Column:
    """PICKUP or DROPOFF when the trimmed event type is exactly one of them, else NULL."""
    t = trimmed("event_type")
    return F.when(t.isin("PICKUP", "DROPOFF"), t)


def located_events(events: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Pickup and drop-off events with a point in the grid's closed box, with action and cell."""
    return (
        events.withColumn("action", event_action())
        .where(F.col("action").isNotNull() & in_grid_box("longitude", "latitude", grid))
        .withColumn("x_index", x_index("longitude", grid))
        .withColumn("y_index", y_index("latitude", grid))
    )


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query over everything available now, then stop it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_writer(path: str):
    """foreachBatch function that adds each micro-batch to the table at ``path``.

    Rows go to a new attempt of their batch, and a one-row file that names the
    attempt is committed last.  Readers take one committed attempt per batch,
    so a stop at any point neither loses nor doubles rows.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        df.write.parquet(f"{path}/rows/batch={batch_id}/attempt={attempt}")
        commit = df.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")

    return write


COMMIT_SCHEMA = "batch bigint, attempt string"


def read_batches(spark: SparkSession, path: str, schema, upto: int | None = None) -> DataFrame:
    """The rows of all committed batches, or of those up to a batch number; none when nothing was written."""
    commits = read_if_present(spark, f"{path}/commits", COMMIT_SCHEMA)
    if commits is None:
        return spark.createDataFrame([], schema)
    if upto is not None:
        commits = commits.where(F.col("batch") <= upto)
    chosen = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{path}/rows").join(chosen, ["batch", "attempt"]).drop("batch", "attempt")
