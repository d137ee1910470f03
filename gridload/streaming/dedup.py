"""Landing the feed with every event exactly once: its earliest received copy.

A streaming aggregate keyed by ``event_id`` keeps, in Spark's state store,
the copy with the smallest ``received_at`` and the first and last micro-batch
that saw the id (``current_timestamp()`` is the batch's fixed timestamp in a
streaming query).  In update mode it emits every id touched by a batch; an id
is new when its first and last batch are the same one, and only new ids
reach the sink.  The feed arrives in ``received_at`` order, so the first batch
that sees an id holds its earliest copy.  The sink writes one folder per
micro-batch id and attempt, and readers take one attempt per batch, so a
batch replayed after a restart is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.model import EVENT_SCHEMA
from gridload.streaming.feed import batch_writer, read_batches, run_to_end

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


def first_copies(events: DataFrame) -> DataFrame:
    """Streaming: each event_id's earliest copy, emitted once, in the batch that first sees it."""
    agg = (
        events.withColumn("seen_at", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min_by(F.struct(*EVENT_COLUMNS), "received_at").alias("e"),
            F.min("seen_at").alias("first_batch"),
            F.max("seen_at").alias("last_batch"),
        )
    )
    return agg.where(F.col("first_batch") == F.col("last_batch")).select("e.*")


def land_events(events: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run the dedup stream over all available input into ``table_path``."""
    writer = first_copies(events).writeStream.outputMode("update").foreachBatch(
        batch_writer(table_path)
    )
    run_to_end(writer, checkpoint)


def read_landed_events(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, EVENT_SCHEMA).select(*EVENT_COLUMNS)
