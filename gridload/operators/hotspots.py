"""Significant hot spots in space and time: the Getis-Ord Gi* statistic of map cells by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import clamp_index
from gridload.model import Grid


def space_time_hotspots(counted_ends: DataFrame, grid: Grid) -> DataFrame:
    """One row per cell and day with a counted trip end: passengers, neighbourhood and score.

    The space has a cube for every cell on every date with a trip end, empty
    ones included.  A cube's neighbourhood is itself and the cubes at most one
    cell and one calendar day away.  ``score`` is how many standard deviations
    its passengers lie above what the whole space would suggest, null when all
    cubes are equal.  Trip ends are summed per cube first; only those sums are
    sent on to neighbours.
    """
    cubes = counted_ends.groupBy(
        F.to_date("event_time").alias("day"),
        clamp_index(F.col("x_index"), grid.width).alias("x_index"),
        clamp_index(F.col("y_index"), grid.height).alias("y_index"),
    ).agg(F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"))

    near = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    reached = (
        cubes.withColumn("dx", F.explode(near))
        .withColumn("dy", F.explode(near))
        .withColumn("dt", F.explode(near))
        .groupBy(
            F.date_add("day", F.col("dt")).alias("day"),
            (F.col("x_index") + F.col("dx")).alias("x_index"),
            (F.col("y_index") + F.col("dy")).alias("y_index"),
        )
        .agg(F.sum("passengers").alias("neighbourhood"))
    )
    dates = cubes.select("day").distinct()
    near_dates = (
        dates.select(F.explode(F.transform(near, lambda step: F.date_add("day", step))).alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("near_dates"))
    )
    size = dates.agg(F.count("*") * grid.width * grid.height).scalar()
    amount = F.col("passengers").cast("double")
    sums = cubes.agg(F.struct(F.sum(amount).alias("total"), F.sum(amount * amount).alias("squares"))).scalar()

    def cells_near(index: str, cells: int) -> Column:
        return F.least(F.col(index) + 1, F.lit(cells - 1)) - F.greatest(F.col(index) - 1, F.lit(0)) + 1

    n, w = F.col("n"), F.col("w")
    deviation = F.sqrt(F.greatest(F.lit(0.0), F.col("sums.squares") / n - F.col("mean") * F.col("mean")))
    spread = deviation * F.sqrt((n * w - w * w) / F.nullif(n - 1, F.lit(0.0)))
    return (
        cubes.join(reached, ["day", "x_index", "y_index"])
        .join(near_dates, "day")
        .withColumns(
            {
                "n": size.cast("double"),
                "sums": sums,
                "w": (cells_near("x_index", grid.width) * cells_near("y_index", grid.height) * F.col("near_dates")).cast("double"),
            }
        )
        .withColumn("mean", F.col("sums.total") / n)
        .select(
            "day",
            "x_index",
            "y_index",
            "passengers",
            "neighbourhood",
            ((F.col("neighbourhood") - F.col("mean") * w) / F.nullif(spread, F.lit(0.0))).alias("score"),
        )
    )
