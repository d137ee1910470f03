"""Top-k reports over load tables: busiest cells, busiest cells per day, busiest routes.

Each ranks a table that the grid bounds (cells, or pairs of cells), after the
trips have been aggregated with a map-side partial step.  A global top-k is
``orderBy().limit()``, which Spark plans as a per-partition top-k merged on
one task; per-group top-k is ``row_number`` over a window partitioned by the
group, which Spark plans with a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridload.model import NYC, Grid


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Number the (at most k) rows of a top-k result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_cells(load: DataFrame, grid: Grid = NYC, k: int = 10) -> DataFrame:
    """The ``k`` cells with the largest value, ties to smaller x then y, with cell centres."""
    order = [F.col("value").desc(), F.col("x_index").asc(), F.col("y_index").asc()]
    top = _ranked(load.orderBy(*order).limit(k), order)
    return top.select(
        "rank",
        "x_index",
        "y_index",
        "value",
        (F.lit(grid.left) + (F.col("x_index") + 0.5) * F.lit(grid.cell_width)).alias("centre_lon"),
        (F.lit(grid.bottom) + (F.col("y_index") + 0.5) * F.lit(grid.cell_height)).alias("centre_lat"),
    )


def top_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered in a ``rank`` column."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def busiest_cells_per_day(counted_ends: DataFrame, k: int = 5) -> DataFrame:
    """Per action and calendar day, the ``k`` cells with the most passengers."""
    daily = (
        counted_ends.withColumn("day", F.to_date("event_time"))
        .groupBy("action", "day", "x_index", "y_index")
        .agg(F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("value"))
    )
    order = [F.col("value").desc(), F.col("x_index").asc(), F.col("y_index").asc()]
    return top_per_group(daily, ["action", "day"], order, k).select(
        "action", "day", "rank", "x_index", "y_index", "value"
    )


def top_od_pairs(flows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (from cell, to cell) pairs by passengers, then trips, then cell order."""
    order = [
        F.col("passengers").desc(),
        F.col("trips").desc(),
        F.col("from_x").asc(),
        F.col("from_y").asc(),
        F.col("to_x").asc(),
        F.col("to_y").asc(),
    ]
    top = _ranked(flows.orderBy(*order).limit(k), order)
    return top.select("rank", "from_x", "from_y", "to_x", "to_y", "trips", "passengers")


def block_rollup(load: DataFrame, block: int = 4) -> DataFrame:
    """Load rolled up into ``block`` x ``block`` cell blocks, with column subtotals and a total.

    Levels: (block_x, block_y), (block_x, NULL) and (NULL, NULL).  The grand
    total comes from a global aggregate, so an empty load still gives one row
    (value 0, cells 0).
    """
    blocks = load.select(
        F.floor(F.col("x_index") / block).cast("int").alias("block_x"),
        F.floor(F.col("y_index") / block).cast("int").alias("block_y"),
        "value",
    )
    levels = (
        blocks.rollup("block_x", "block_y")
        .agg(
            F.sum("value").cast("bigint").alias("value"),
            F.count("*").alias("cells"),
            F.grouping_id().alias("level"),
        )
        .where(F.col("level") < 3)
        .drop("level")
    )
    total = blocks.agg(
        F.lit(None).cast("int").alias("block_x"),
        F.lit(None).cast("int").alias("block_y"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("value"),
        F.count("*").alias("cells"),
    )
    return levels.unionByName(total)
