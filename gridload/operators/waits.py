"""How long a cab waits for its next passenger after a drop-off.

The next fare is a forward as-of join: for every drop-off, the cab's earliest
pickup at or after it.  One cab may hold a large share of all trips, so its
history is cut into days.  Within a day one pass backwards in time carries the
nearest pickup along; only what a day cannot answer is looked up in the first
pickups of the cab's later days.  Trips are sent to their cab's days whole, and
both steps start from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box, x_index, y_index
from gridload.functions.parsing import epoch_seconds
from gridload.model import Grid
from gridload.operators.medians import group_medians
from gridload.operators.trips import cab

DAY_SECONDS = 86_400


def day_of(second: str) -> Column:
    """Days since 1970 of an epoch second."""
    return F.floor(F.col(second) / DAY_SECONDS)


def next_pickups(moments: DataFrame) -> DataFrame:
    """Add ``next_second`` to rows of cab, day, second, pickups and own_pickups.

    A row may stand for a pickup (``pickups`` is 1), a drop-off (0) or both.
    ``own_pickups`` is how many pickups in that very second belong to the
    row's own trip and cannot be its next fare.
    """
    pickup = F.when(F.col("pickups") > 0, F.col("second"))
    backwards = Window.partitionBy("cab", "day").orderBy(F.desc("second"))
    others_now = F.sum("pickups").over(backwards.rangeBetween(0, 0)) - F.col("own_pickups")
    later = F.min(pickup).over(backwards.rangeBetween(Window.unboundedPreceding, -1))

    days = moments.groupBy("cab", "day").agg(F.min(pickup).alias("first_pickup"))
    by_day = Window.partitionBy("cab").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    following = days.select("cab", "day", F.min("first_pickup").over(by_day).alias("later_day"))
    return (
        moments.withColumn("in_day", F.when(others_now > 0, F.col("second")).otherwise(later))
        .join(following, ["cab", "day"])
        .withColumn("next_second", F.coalesce("in_day", "later_day"))
        .drop("day", "in_day", "later_day")
    )


def next_fare_wait(trips: DataFrame, grid: Grid) -> DataFrame:
    """Per drop-off cell and hour: trips, those with a next fare, and the median wait in seconds.

    A trip counts if both its times are valid and in order and its drop-off
    lies in the box.  Any trip of the cab with a valid pickup time can be the
    next fare, but never the trip itself.  The median is the smallest wait
    that at least half of the waits do not exceed.
    """
    start, end = epoch_seconds("pickup_datetime"), epoch_seconds("dropoff_datetime")
    counts = (end >= start) & in_grid_box("dropoff_longitude", "dropoff_latitude", grid)
    ends = trips.select(
        cab().alias("cab"),
        start.alias("start"),
        F.when(counts, end).alias("end"),
        x_index("dropoff_longitude", grid).alias("x_index"),
        y_index("dropoff_latitude", grid).alias("y_index"),
    ).where("cab is not null and start is not null")
    days = F.array_distinct(F.array(day_of("start"), F.coalesce(day_of("end"), day_of("start"))))
    by_day = ends.withColumn("day", F.explode(days)).repartition("cab", "day")

    # The cell is part of a moment, so that both steps of next_pickups read the same columns and trips are sent once.
    def moment(second: str, pickups: int, own: Column) -> Column:
        return F.struct(
            F.col(second).alias("second"),
            F.lit(pickups).alias("pickups"),
            own.cast("int").alias("own_pickups"),
            "x_index",
            "y_index",
        )

    both = F.array(moment("start", 1, F.lit(0)), moment("end", 0, F.col("start") == F.col("end")))
    moments = by_day.select("cab", "day", F.inline(both)).where(day_of("second") == F.col("day"))
    waits = next_pickups(moments).where("pickups = 0")
    waits = waits.withColumn("hour", F.floor(F.pmod("second", F.lit(DAY_SECONDS)) / 3600).cast("int"))
    waits = waits.withColumn("wait", F.col("next_second") - F.col("second"))
    return group_medians(waits, ["x_index", "y_index", "hour"], "wait").withColumnsRenamed(
        {"rows": "trips", "values": "with_next", "median": "median_wait_sec"}
    )
