"""Ride times between places of the map, also where no one rode directly.

Rides become hops between places, and the least total over any chain of hops
follows by repeated joins: every route that has just become shorter is tried
with one more hop.  Places are blocks of map cells, so hops and routes are
bounded by the grid, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import x_index, y_index
from gridload.functions.parsing import epoch_seconds
from gridload.model import Grid
from gridload.operators.graphs import cut
from gridload.operators.medians import group_medians
from gridload.operators.trips import both_in_box

LEAST_RIDES = 3


def hops(trips: DataFrame, grid: Grid, block: int = 4) -> DataFrame:
    """Median ride seconds from one place to another, where enough trips went that way.

    Trips count with both points in the box and the drop-off later than the
    pickup.  The median is the smallest time that at least half of them do not
    exceed.  Places are numbered row by row, see :func:`place_rows`.
    """

    def place(end: str) -> Column:
        column, row = (F.floor(index / block) for index in (x_index(f"{end}_longitude", grid), y_index(f"{end}_latitude", grid)))
        return (column + row * place_rows(grid, block)).cast("int")

    rides = both_in_box(trips, grid).select(
        place("pickup").alias("start"), place("dropoff").alias("end"),
        (epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")).alias("seconds"),
    )
    timed = group_medians(rides.where("seconds > 0 and start != end"), ["start", "end"], "seconds")
    return timed.where(F.col("rows") >= LEAST_RIDES).select("start", "end", F.col("median").alias("seconds"))


def place_rows(grid: Grid, block: int) -> int:
    """How many places lie in a row of the map, one for the closed upper edge included."""
    return grid.width // block + 1


def shortest_routes(edges: DataFrame, most_hops: int) -> DataFrame:
    """The least total ``seconds`` of any route over ``edges``, for every ordered pair of different places.

    Raises an error when routes still become shorter after ``most_hops`` hops.
    """
    edges = cut(edges)
    routes = edges.withColumn("changed", F.lit(True))
    onward = edges.select(F.col("start").alias("via"), "end", "seconds")
    for _ in range(most_hops):
        changed = routes.where("changed")
        if changed.isEmpty():
            return routes.drop("changed")
        longer = (
            changed.select("start", F.col("end").alias("via"), F.col("seconds").alias("so_far"))
            .join(onward, "via")
            .where("start != end")
            .select("start", "end", (F.col("so_far") + F.col("seconds")).alias("seconds"), F.lit(True).alias("changed"))
        )
        # Of equal routes the known one comes first, so nothing changes without becoming shorter.  As one number,
        # seconds and mark are compared where routes are made; Spark would have to sort them all to compare structs.
        known = routes.withColumn("changed", F.lit(False))
        best = F.min(F.col("seconds") * 2 + F.col("changed").cast("int")).alias("best")
        routes = cut(
            known.union(longer).groupBy("start", "end").agg(best)
            .select("start", "end", F.shiftright("best", 1).alias("seconds"), (F.col("best") % 2 == 1).alias("changed"))
        )
    raise RuntimeError(f"routes of more than {most_hops} hops still became shorter")


def travel_times(trips: DataFrame, grid: Grid, block: int = 4) -> DataFrame:
    """Least seconds between any two places that a route joins, with those of the direct hop, if there is one."""
    direct = cut(hops(trips, grid, block))
    rows = place_rows(grid, block)
    routes = shortest_routes(direct, rows * (grid.height // block + 1))
    column, row = (lambda end: F.col(end) % rows), (lambda end: F.floor(F.col(end) / rows).cast("int"))
    return routes.join(direct.withColumnRenamed("seconds", "direct_sec"), ["start", "end"], "left").select(
        column("start").alias("from_x"), row("start").alias("from_y"), column("end").alias("to_x"), row("end").alias("to_y"),
        "seconds", "direct_sec",
    )
