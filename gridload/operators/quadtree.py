"""Map cells that are small where demand is dense and large where it is thin.

The map is divided like a quadtree.  Pickups are counted once in the smallest
cells; a cell of any coarser level is the sum of those below it.  Which cells
stand in the end follows from these counts alone, without going back to the
trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import cell_index, clamp_index, in_grid_box
from gridload.model import Grid
from gridload.operators.load import passenger_sum

FINEST_LEVEL = 12

#: A cell with more than one in so many pickups is divided.
LARGEST_PART = 1_000


def adaptive_demand_cells(trips: DataFrame, grid: Grid) -> DataFrame:
    """One row per cell left: level, column and row from the south-west, edges, pickups and passengers.

    Cells cover the grid's box once, empty ones included.  Every trip with its
    pickup in the box counts.  Without any, the box is one cell.
    """
    side = 2**FINEST_LEVEL
    place = lambda name, low, high: clamp_index(cell_index(name, low, (high - low) / side), side)
    finest = (
        trips.where(in_grid_box("pickup_longitude", "pickup_latitude", grid))
        .groupBy(
            place("pickup_longitude", grid.left, grid.right).alias("x"), place("pickup_latitude", grid.bottom, grid.top).alias("y")
        )
        .agg(F.count("*").alias("pickups"), passenger_sum("passenger_count").alias("passengers"))
    )
    coarser = lambda name: F.expr(f"shiftright({name}, {FINEST_LEVEL} - level)").alias(name)
    levels = (
        finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))))
        .groupBy("level", coarser("x"), coarser("y"))
        .agg(F.sum("pickups").alias("pickups"), F.sum("passengers").alias("passengers"))
    )
    # Level 0 is one cell, so its count is the total.
    total = F.coalesce(levels.where("level = 0").agg(F.max("pickups").alias("all")).scalar(), F.lit(0))
    full = (F.col("pickups") * LARGEST_PART > total) & (F.col("level") < FINEST_LEVEL)

    quarters = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (0, 1) for dy in (0, 1)))
    divided = levels.where(full).select((F.col("level") + 1).alias("level"), "x", "y", F.inline(quarters))
    root = levels.sparkSession.range(1).select(*(F.lit(0).alias(name) for name in ("level", "x", "y")))
    cells = divided.select("level", (F.col("x") * 2 + F.col("dx")).alias("x"), (F.col("y") * 2 + F.col("dy")).alias("y")).union(root)

    edge = lambda low, high, place: F.lit(low) + place * (F.lit(high - low) / F.pow(F.lit(2.0), F.col("level")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    left = cells.join(levels, ["level", "x", "y"], "left").select("level", "x", "y", count("pickups"), count("passengers")).where(~full)
    return left.select(
        "level", "x", "y",
        edge(grid.left, grid.right, F.col("x")).alias("west"),
        edge(grid.left, grid.right, F.col("x") + 1).alias("east"),
        edge(grid.bottom, grid.top, F.col("y")).alias("south"),
        edge(grid.bottom, grid.top, F.col("y") + 1).alias("north"),
        "pickups", "passengers",
    )
