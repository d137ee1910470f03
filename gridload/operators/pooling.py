"""Trips that could have shared a cab: same way, same time, another cab.

This is a join by nearness in five dimensions: pickup time, pickup point and
drop-off point.  Trips that agree in all five form one spot, and a spot knows
only its first and last cab in alphabetical order.  Its trips can be pooled
exactly when the spots near it, itself included, know two different cabs, so
no pairs of trips are ever listed.

Spots meet in buckets four times as wide as they may lie apart.  Each is
looked for in the one bucket that holds it and looks into every bucket that
its reach touches.  A crowded bucket is dealt into shares, each a join key of
its own.  Buckets go by the hash of their numbers: should two have the same,
their spots are compared in vain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import x_index, y_index
from gridload.functions.parsing import epoch_seconds
from gridload.model import Grid
from gridload.operators.graphs import cut
from gridload.operators.trips import both_in_box, cab

REACH_SECONDS = 300

#: Buckets are so many times as wide as the reach.
BUCKET_REACHES = 4

#: Spots of a bucket that one join key holds.
SHARE_SPOTS = 2_000

#: Keeps a neighbour at the very edge of the reach inside it when bucket numbers are rounded.
SLACK = 1e-9

SPOT = ["second", "from_lon", "from_lat", "to_lon", "to_lat"]
NUMBERS = [f"{name}_bucket" for name in SPOT]


def poolable_trips_per_cell(trips: DataFrame, grid: Grid) -> DataFrame:
    """Per pickup cell the trips with a valid pickup time and both points in the box, and how many of them are ``poolable``.

    A trip is poolable if a trip of another cab started within
    :data:`REACH_SECONDS` of it, and the two pickup points and the two drop-off
    points lie at most a cell's width and height apart.
    """
    spots = cut(
        both_in_box(trips.where("pickup_datetime is not null"), grid)
        .select(
            epoch_seconds("pickup_datetime").alias("second"),
            F.col("pickup_longitude").alias("from_lon"),
            F.col("pickup_latitude").alias("from_lat"),
            F.col("dropoff_longitude").alias("to_lon"),
            F.col("dropoff_latitude").alias("to_lat"),
            cab().alias("cab"),
        )
        .groupBy(*SPOT)
        .agg(F.count("*").alias("trips"), F.min("cab").alias("first_cab"), F.max("cab").alias("last_cab"))
    )
    shared = spots_with_company(spots, grid)
    return (
        spots.join(shared, SPOT, "left")
        .groupBy(x_index("from_lon", grid).alias("x_index"), y_index("from_lat", grid).alias("y_index"))
        .agg(F.sum("trips").alias("trips"), F.coalesce(F.sum(F.when(F.col("shared"), F.col("trips"))), F.lit(0)).alias("poolable"))
    )


def spots_with_company(spots: DataFrame, grid: Grid) -> DataFrame:
    """The spots near which two different cabs set out, marked ``shared``."""
    reach = dict(zip(SPOT, (REACH_SECONDS, *(grid.cell_width, grid.cell_height) * 2)))

    def bucket(name: str, offset: float = 0.0) -> Column:
        return F.floor((F.col(name) + offset) / (BUCKET_REACHES * reach[name]))

    placed = spots.withColumn("bucket", F.xxhash64(*(bucket(name) for name in SPOT)))
    # One row for thousands of spots at most, so it is sent to them.
    crowded = F.broadcast(
        placed.groupBy("bucket").agg(F.ceil(F.count("*") / SHARE_SPOTS).cast("int").alias("shares")).where("shares > 1")
    )
    share = F.pmod(F.xxhash64(*SPOT), F.coalesce("shares", F.lit(1))).cast("int")
    found = placed.join(crowded, "bucket", "left").select(
        "bucket", share.alias("share"), *(F.col(name).alias(f"near_{name}") for name in SPOT), "first_cab", "last_cab"
    )
    looking = spots.select(*SPOT)
    for name, b in zip(SPOT, NUMBERS):
        looking = looking.withColumn(b, F.explode(F.sequence(bucket(name, -reach[name] - SLACK), bucket(name, reach[name] + SLACK))))
    looking = (
        looking.select(*SPOT, F.xxhash64(*NUMBERS).alias("bucket"))
        .join(crowded, "bucket", "left")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)))
        .drop("shares")
    )
    near = F.lit(True)
    for name in SPOT:
        near = near & (F.abs(F.col(name) - F.col(f"near_{name}")) <= reach[name])
    return (
        looking.join(found, ["bucket", "share"])
        .where(near)
        .groupBy(*SPOT)
        .agg((F.min("first_cab") != F.max("last_cab")).alias("shared"))
    )
