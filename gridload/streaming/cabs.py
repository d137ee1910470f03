"""Per-cab sequences over the landed events: working sessions and trips rebuilt from meter events.

Both need each cab's events in time order, and one cab may hold a large share
of the feed, so neither sorts a cab's whole history in one task.  Events are
cut into time buckets per cab; a window over a (cab, bucket) stays small, and
what crosses a bucket border is settled on per-bucket summaries, of which a
cab has at most one per bucket of its working time.

Sessions: a bucket as wide as the session gap cannot hold a gap, so a bucket
lies in one session, and a session starts at a bucket whose first event comes
a full gap after the previous non-empty bucket's last event.

Trips: an event's successor is the next event in its own bucket or, for a
bucket's last event, the first event of the cab's next non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.functions.parsing import trimmed


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_timestamp(ts) / seconds).cast("bigint")


def _micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def session_buckets(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Counts and first and last time of each cab's time buckets, with the number of the ``session`` they belong to."""
    gap = gap_minutes * 60
    per_bucket = (
        events.select(
            "medallion",
            "event_time",
            (trimmed("event_type") == "PICKUP").alias("is_pickup"),
            _bucket(F.col("event_time"), gap).alias("bucket"),
        )
        .groupBy("medallion", "bucket")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("events"),
            F.sum(F.col("is_pickup").cast("long")).alias("pickups"),
        )
    )
    by_cab = Window.partitionBy("medallion").orderBy("bucket")
    prev_last = F.lag("last_time").over(by_cab)
    return per_bucket.withColumn(
        "starts",
        (prev_last.isNull() | (_micros_between(prev_last, F.col("first_time")) >= gap * 1_000_000)).cast("int"),
    ).withColumn("session", F.sum("starts").over(by_cab.rowsBetween(Window.unboundedPreceding, 0)))


def with_session(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Events with the number of their cab's ``session``."""
    numbered = session_buckets(events, gap_minutes).select("medallion", "bucket", "session")
    return events.withColumn("bucket", _bucket(F.col("event_time"), gap_minutes * 60)).join(numbered, ["medallion", "bucket"]).drop("bucket")


def cab_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per cab session: runs of events with no gap of ``gap_minutes`` or more."""
    return session_buckets(events, gap_minutes).groupBy("medallion", "session").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("pickups").cast("bigint").alias("pickups"),
    ).drop("session")


def assemble_trips(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Pair each cab's PICKUP with the DROPOFF that directly follows it.

    Order per cab: event_time, PICKUP before DROPOFF at equal times, then
    event_id.  Only events whose trimmed type is exactly PICKUP or DROPOFF
    take part.
    """
    typed = events.withColumn("kind", trimmed("event_type")).where(F.col("kind").isin("PICKUP", "DROPOFF"))
    ev = typed.select(
        "medallion",
        _bucket(F.col("event_time"), bucket_seconds).alias("bucket"),
        F.struct(
            F.col("event_time").alias("t"),
            F.when(F.col("kind") == "PICKUP", 0).otherwise(1).alias("o"),
            F.col("event_id").alias("id"),
            F.col("kind").alias("kind"),
            F.col("longitude").alias("lon"),
            F.col("latitude").alias("lat"),
            F.col("passenger_count").alias("p"),
        ).alias("e"),
    )
    in_bucket = Window.partitionBy("medallion", "bucket").orderBy("e")
    with_next = ev.withColumn("nxt", F.lead("e").over(in_bucket))
    firsts = ev.groupBy("medallion", "bucket").agg(F.min("e").alias("first"))
    by_cab = Window.partitionBy("medallion").orderBy("bucket")
    next_first = firsts.select(
        "medallion", "bucket", F.lead("first").over(by_cab).alias("next_bucket_first")
    )
    paired = with_next.join(next_first, ["medallion", "bucket"], "left").select(
        "medallion", "e", F.coalesce("nxt", "next_bucket_first").alias("n")
    )
    trips = paired.where((F.col("e.kind") == "PICKUP") & (F.col("n.kind") == "DROPOFF"))
    return trips.select(
        "medallion",
        F.col("e.id").alias("pickup_event_id"),
        F.col("n.id").alias("dropoff_event_id"),
        F.col("e.t").alias("pickup_time"),
        F.col("n.t").alias("dropoff_time"),
        F.col("e.lon").alias("pickup_longitude"),
        F.col("e.lat").alias("pickup_latitude"),
        F.col("n.lon").alias("dropoff_longitude"),
        F.col("n.lat").alias("dropoff_latitude"),
        F.col("e.p").alias("passenger_count"),
        F.floor(_micros_between(F.col("e.t"), F.col("n.t")) / 1_000_000).cast("bigint").alias("duration_sec"),
    )
