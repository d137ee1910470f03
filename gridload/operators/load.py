"""Load factors: passengers per grid cell around a moment.

``load_factors`` is the core query.  A trip counts when its chosen end's time
lies in the request's closed window and its point (or, with
``containment="both"``, both of its points) lies in the grid's closed box.
The result has one row per cell with a counted trip: ``x_index INT,
y_index INT, value BIGINT``, where value sums passenger counts and a missing
count adds 0.  The plan is a scan, one filter, a projection and a hash
aggregate with a map-side partial step, so hot cells collapse before the
single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import clamp_index, in_grid_box, x_index, y_index
from gridload.functions.parsing import epoch_seconds
from gridload.model import DEFAULT_REQUEST, NYC, Action, Grid, Request
from gridload.operators.trips import end_columns, seconds_range

CONTAINMENTS = ("endpoint", "both")


def passenger_sum(col: Column | str = "value") -> Column:
    """Sum of passenger counts as BIGINT, missing counts adding 0."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _counted(trips: DataFrame, grid: Grid, request: Request, containment: str) -> Column:
    if containment not in CONTAINMENTS:
        raise ValueError(f"containment must be one of {CONTAINMENTS}, not {containment!r}")
    t, x, y = end_columns(request.action)
    cond = seconds_range(t, request.first_second, request.last_second)
    if containment == "both":
        cond = (
            cond
            & in_grid_box("pickup_longitude", "pickup_latitude", grid)
            & in_grid_box("dropoff_longitude", "dropoff_latitude", grid)
        )
    else:
        cond = cond & in_grid_box(x, y, grid)
    return cond


def cell_contributions(
    trips: DataFrame,
    grid: Grid = NYC,
    request: Request = DEFAULT_REQUEST,
    containment: str = "endpoint",
    clamp_edges: bool = False,
) -> DataFrame:
    """One row per counted trip: its cell on the chosen end and its passenger count (NULL kept)."""
    _, x, y = end_columns(request.action)
    xi, yi = x_index(x, grid), y_index(y, grid)
    if clamp_edges:
        xi, yi = clamp_index(xi, grid.width), clamp_index(yi, grid.height)
    return trips.where(_counted(trips, grid, request, containment)).select(
        xi.alias("x_index"), yi.alias("y_index"), F.col("passenger_count").alias("value")
    )


def sum_by_cell(contributions: DataFrame) -> DataFrame:
    """Passengers per cell; cells without contributions are absent."""
    return contributions.groupBy("x_index", "y_index").agg(passenger_sum("value").alias("value"))


def load_factors(
    trips: DataFrame,
    grid: Grid = NYC,
    request: Request = DEFAULT_REQUEST,
    containment: str = "endpoint",
    clamp_edges: bool = False,
) -> DataFrame:
    """Passengers per cell of ``grid`` for ``request`` (see the module docstring)."""
    return sum_by_cell(cell_contributions(trips, grid, request, containment, clamp_edges))


def as_load_factor_records(load: DataFrame) -> DataFrame:
    """Fix a load table to the record shape: INT, INT, BIGINT, none of them NULL."""
    return load.where(F.col("x_index").isNotNull() & F.col("y_index").isNotNull()).select(
        F.col("x_index").cast("int").alias("x_index"),
        F.col("y_index").cast("int").alias("y_index"),
        F.coalesce(F.col("value").cast("bigint"), F.lit(0)).alias("value"),
    )


def load_factors_from_index(index: DataFrame, requests: list[Request]) -> DataFrame:
    """Answer requests from a trip index (see ``operators.trips.index_trips``) alone.

    One scan of the index answers every request: each index row is tested
    against each request's window on that request's end, and the per-request
    rows are tagged with the action.
    """
    rows = []
    for r in requests:
        prefix = "pickup" if r.action is Action.PICKUP else "dropoff"
        s = F.col(f"{prefix}_seconds")
        rows.append(
            F.when(
                s.between(r.first_second, r.last_second),
                F.struct(
                    F.lit(r.action.value).alias("action"),
                    F.col(f"{prefix}_x_index").alias("x_index"),
                    F.col(f"{prefix}_y_index").alias("y_index"),
                    F.col("passenger_count").alias("value"),
                ),
            )
        )
    exploded = index.select(F.explode(F.array(*rows)).alias("r")).where(F.col("r").isNotNull())
    return (
        exploded.select("r.*")
        .groupBy("action", "x_index", "y_index")
        .agg(passenger_sum("value").alias("value"))
    )


def cell_passenger_sum(trips: DataFrame, grid: Grid = NYC) -> DataFrame:
    """All-time pickup passengers per cell: every trip whose pickup lies in the box, any time."""
    return (
        trips.where(in_grid_box("pickup_longitude", "pickup_latitude", grid))
        .select(
            x_index("pickup_longitude", grid).alias("x_index"),
            y_index("pickup_latitude", grid).alias("y_index"),
            F.col("passenger_count").alias("value"),
        )
        .groupBy("x_index", "y_index")
        .agg(passenger_sum("value").alias("value"))
    )


def with_epoch_seconds(trips: DataFrame) -> DataFrame:
    return trips.select(
        epoch_seconds("pickup_datetime").alias("pickup_seconds"),
        epoch_seconds("dropoff_datetime").alias("dropoff_seconds"),
    )
