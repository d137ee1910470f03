"""Flows between cells: net flow per cell and origin-destination matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box, x_index, y_index
from gridload.model import NYC, Grid, Request
from gridload.operators.trips import counted_endpoints, seconds_range


def cell_net_flow(trips: DataFrame, grid: Grid, centre_sec: int, window_sec: int) -> DataFrame:
    """Per cell, pickups and drop-offs in a centred window (each end on its own) and their difference.

    One scan splits every trip into its two ends, so both sums come from one
    aggregate and one shuffle rather than a join of two load tables.
    """
    first, last = centre_sec - window_sec // 2, centre_sec + window_sec // 2
    in_window = trips.where(seconds_range("pickup_datetime", first, last) | seconds_range("dropoff_datetime", first, last))
    ends = counted_endpoints(in_window, grid).where(seconds_range("event_time", first, last))
    p = F.col("action") == "PICKUP"
    agg = ends.groupBy("x_index", "y_index").agg(
        F.coalesce(F.sum(F.when(p, F.col("passengers"))), F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce(F.sum(F.when(~p, F.col("passengers"))), F.lit(0)).cast("bigint").alias("dropoffs"),
    )
    return agg.withColumn("net", F.col("dropoffs") - F.col("pickups"))


def od_pairs(trips: DataFrame, grid: Grid = NYC, request: Request | None = None) -> DataFrame:
    """Trips with both ends in the box (and, given a request, pickup in its window) as cell pairs.

    The window test comes first: it is the most selective and the box tests
    then run on few rows.
    """
    cond = in_grid_box("pickup_longitude", "pickup_latitude", grid) & in_grid_box(
        "dropoff_longitude", "dropoff_latitude", grid
    )
    if request is not None:
        cond = seconds_range("pickup_datetime", request.first_second, request.last_second) & cond
    return trips.where(cond).select(
        x_index("pickup_longitude", grid).alias("from_x"),
        y_index("pickup_latitude", grid).alias("from_y"),
        x_index("dropoff_longitude", grid).alias("to_x"),
        y_index("dropoff_latitude", grid).alias("to_y"),
        F.col("passenger_count"),
    )


def od_flow_matrix(trips: DataFrame, grid: Grid = NYC, request: Request | None = None) -> DataFrame:
    """Trips and passengers per (pickup cell, drop-off cell); optionally only pickups in a window."""
    return od_pairs(trips, grid, request).groupBy("from_x", "from_y", "to_x", "to_y").agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
    )
