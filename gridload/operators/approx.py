"""Approximate and sampled summaries of pickup load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box, x_index, y_index
from gridload.functions.parsing import epoch_seconds
from gridload.model import DEFAULT_REQUEST, NYC, Grid, Request
from gridload.operators.load import load_factors
from gridload.operators.ranking import _ranked


def _pickup_cells(trips: DataFrame, grid: Grid, *extra) -> DataFrame:
    return trips.where(in_grid_box("pickup_longitude", "pickup_latitude", grid)).select(
        x_index("pickup_longitude", grid).alias("x_index"),
        y_index("pickup_latitude", grid).alias("y_index"),
        *extra,
    )


def approx_distinct_cabs_per_cell(trips: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Trips and distinct cabs (exact medallion text) per pickup cell.

    A HyperLogLog sketch undercounts cells with a handful of cabs when two of
    them share a register, which breaks a per-cell error bound.  The distinct
    (cell, cab) pairs are bounded by grid size times fleet size, not by the
    trips, so the count is made exact with two aggregates: pairs first
    (map-side combined, so repeated trips of a cab collapse before the
    shuffle), then cells.
    """
    pairs = _pickup_cells(trips, grid, "medallion").groupBy("x_index", "y_index", "medallion").agg(
        F.count("*").alias("n")
    )
    return pairs.groupBy("x_index", "y_index").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.count("*").cast("bigint").alias("cabs"),
    )


def approx_trip_duration_quantiles(
    trips: DataFrame, grid: Grid = NYC, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of trip duration per pickup cell.

    Durations are whole-second differences of valid, non-reversed trips.  The
    quantile sketch keeps a bounded summary per cell; ``accuracy`` bounds the
    rank error to ``n / accuracy``.
    """
    duration = epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")
    ok = (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") >= F.col("pickup_datetime"))
    )
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    agg = (
        _pickup_cells(trips.where(ok), grid, duration.alias("duration"))
        .groupBy("x_index", "y_index")
        .agg(F.count("*").alias("trips"), q.alias("q"))
    )
    return agg.select(
        "x_index",
        "y_index",
        "trips",
        F.col("q")[0].cast("bigint").alias("median_sec"),
        F.col("q")[1].cast("bigint").alias("p90_sec"),
    )


def approx_busiest_cells(trips: DataFrame, grid: Grid = NYC, k: int = 20) -> DataFrame:
    """The ``k`` cells with most pickup passengers over all time, in one small-memory pass.

    The key space is bounded by the grid, so the map-side partial aggregate
    keeps one counter per cell and task: memory is O(cells), not O(trips), and
    the counters are exact, which is within any error bound.
    """
    totals = _pickup_cells(trips, grid, F.col("passenger_count").alias("value")).groupBy(
        "x_index", "y_index"
    ).agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("est_value"))
    order = [F.col("est_value").desc(), F.col("x_index").asc(), F.col("y_index").asc()]
    return _ranked(totals.orderBy(*order).limit(k), order).select(
        "rank", "x_index", "y_index", "est_value"
    )


def sampled_load_estimate(
    trips: DataFrame,
    grid: Grid = NYC,
    request: Request = DEFAULT_REQUEST,
    fraction: float = 0.1,
    seed: int | None = None,
) -> DataFrame:
    """Load per cell estimated from a Bernoulli sample of trip rows, scaled by ``1 / fraction``."""
    sample = trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    from gridload.operators.load import cell_contributions

    contrib = cell_contributions(sample, grid, request)
    return contrib.groupBy("x_index", "y_index").agg(
        F.count("*").alias("sampled_trips"),
        F.round(F.coalesce(F.sum("value"), F.lit(0)) / F.lit(fraction)).cast("bigint").alias("est_value"),
    )


__all__ = [
    "approx_distinct_cabs_per_cell",
    "approx_trip_duration_quantiles",
    "approx_busiest_cells",
    "sampled_load_estimate",
    "load_factors",
]
