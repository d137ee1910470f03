"""The heat map: peak load, a dense zero-filled grid, intensities and canvas placement.

These steps turn a sparse load table into what a map view draws.  They only
ever see the load table, whose size the grid bounds (one row per cell), never
the trips.  The peak is a scalar subquery, so no join is needed to divide by
it; the dense grid is ``spark.range`` over the cell count joined to the folded
load, which is broadcast only when the grid is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.grid import clamp_index
from gridload.model import CANVAS_HEIGHT, CANVAS_WIDTH, NYC, Grid



def max_load(load: DataFrame) -> DataFrame:
    """One row: the largest cell value, never below 0 (0 for an empty load table)."""
    return load.agg(F.greatest(F.max("value"), F.lit(0)).cast("bigint").alias("peak"))


def _peak(load: DataFrame):
    return max_load(load).scalar()


def intensity(load: DataFrame) -> DataFrame:
    """Each load row with ``value / peak`` (0.0 when the peak is 0); the peak cells get 1.0."""
    peak = _peak(load)
    return load.select(
        "x_index",
        "y_index",
        "value",
        F.when(peak == 0, F.lit(0.0))
        .otherwise(F.col("value").cast("double") / peak.cast("double"))
        .alias("intensity"),
    )


def fold_edges(load: DataFrame, grid: Grid) -> DataFrame:
    """Fold upper-edge indices (``width``, ``height``) into the last column and row and re-sum."""
    return (
        load.select(
            clamp_index(F.col("x_index"), grid.width).alias("x_index"),
            clamp_index(F.col("y_index"), grid.height).alias("y_index"),
            "value",
        )
        .groupBy("x_index", "y_index")
        .agg(F.sum("value").cast("bigint").alias("value"))
    )


def all_cells(spark: SparkSession, grid: Grid) -> DataFrame:
    """Every cell of ``grid``: x_index 0..width-1, y_index 0..height-1."""
    return spark.range(grid.cells).select(
        (F.col("id") % grid.width).cast("int").alias("x_index"),
        (F.col("id") / grid.width).cast("int").alias("y_index"),
    )


def dense_grid(load: DataFrame, grid: Grid = NYC) -> DataFrame:
    """One row per grid cell with its load, 0 where none; upper-edge rows fold in, keeping the total."""
    folded = fold_edges(load, grid)
    return (
        all_cells(load.sparkSession, grid)
        .join(folded, ["x_index", "y_index"], "left")
        .select("x_index", "y_index", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))
    )


def heatmap_cells(
    load: DataFrame,
    grid: Grid = NYC,
    width: int = CANVAS_WIDTH,
    height: int = CANVAS_HEIGHT,
) -> DataFrame:
    """Dense, normalised heat map placed on a ``width`` x ``height`` canvas, y flipped."""
    dense = dense_grid(load, grid)
    peak = _peak(dense)
    cw = width / grid.width
    ch = height / grid.height
    return dense.select(
        "x_index",
        "y_index",
        "value",
        F.when(peak == 0, F.lit(0.0))
        .otherwise(F.col("value").cast("double") / peak.cast("double"))
        .alias("intensity"),
        (F.lit(cw) * F.col("x_index")).alias("px"),
        (F.lit(float(height)) - F.lit(ch) * (F.col("y_index") + 1)).alias("py"),
        F.lit(cw).alias("width"),
        F.lit(ch).alias("height"),
    )
