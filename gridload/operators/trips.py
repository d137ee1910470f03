"""Trip-level operators: choosing a trip end, box and window filters, indexing.

All take a typed trip table (see ``gridload.sources.trips.typed_trips``) and
return a DataFrame.  Filters are plain comparisons on typed columns, so on a
typed Parquet table they reach the scan as pushed filters; the time window is
a timestamp range rather than a comparison of computed seconds for that reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box, x_index, y_index
from gridload.functions.parsing import epoch_seconds
from gridload.model import LOAD_FIELDS, Action, Grid, Request, utc_text

END_COLUMNS = {
    Action.PICKUP: ("pickup_datetime", "pickup_longitude", "pickup_latitude"),
    Action.DROPOFF: ("dropoff_datetime", "dropoff_longitude", "dropoff_latitude"),
}


def end_columns(action: Action | str) -> tuple[str, str, str]:
    """(time, longitude, latitude) column names of the chosen trip end."""
    return END_COLUMNS[Action.of(action)]


def cab(column: Column | str = "medallion") -> Column:
    """A cab's id with the letters a to z as capitals, so that it reads the same in every file."""
    return F.translate(column, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def seconds_range(ts: Column | str, first_second: int, last_second: int) -> Column:
    """True when ``ts`` cut to whole seconds lies in [first_second, last_second].

    Written as ``first <= ts <= last + 0.999999 s`` (timestamps hold
    microseconds) on literals of the column's own zone-less type, which
    Parquet can use to skip row groups; ``between`` reads ``ts`` once.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    lo = F.lit(utc_text(first_second)).cast("timestamp_ntz")
    hi = F.lit(utc_text(last_second) + ".999999").cast("timestamp_ntz")
    return ts.between(lo, hi)


def within_window(trips: DataFrame, request: Request) -> DataFrame:
    """Trips whose chosen end's time lies in the request's closed window of whole seconds."""
    t, _, _ = end_columns(request.action)
    return trips.where(seconds_range(t, request.first_second, request.last_second))


def within_box(trips: DataFrame, grid: Grid, action: Action | str = Action.PICKUP) -> DataFrame:
    """Trips whose chosen end lies in the grid's closed box."""
    _, x, y = end_columns(action)
    return trips.where(in_grid_box(x, y, grid))


def both_in_box(trips: DataFrame, grid: Grid) -> DataFrame:
    """Trips that start and end in the grid's closed box, whatever the action."""
    return trips.where(
        in_grid_box("pickup_longitude", "pickup_latitude", grid)
        & in_grid_box("dropoff_longitude", "dropoff_latitude", grid)
    )


def endpoints(trips: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per trip, one per end: action, event_time, lon, lat, passengers.

    One scan feeds both ends (``inline`` of a two-element array), instead of a
    union that would read the table twice.
    """

    def end(action: Action) -> Column:
        t, x, y = end_columns(action)
        return F.struct(
            F.lit(action.value).alias("action"),
            F.col(t).alias("event_time"),
            F.col(x).alias("lon"),
            F.col(y).alias("lat"),
            F.col("passenger_count").alias("passengers"),
            *[F.col(c) for c in extra],
        )

    return trips.select(F.inline(F.array(end(Action.PICKUP), end(Action.DROPOFF))))


def counted_endpoints(trips: DataFrame, grid: Grid, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trip ends with a valid time and a point in the closed box, with their cell."""
    return (
        endpoints(trips, extra)
        .where(F.col("event_time").isNotNull() & in_grid_box("lon", "lat", grid))
        .withColumn("x_index", x_index("lon", grid))
        .withColumn("y_index", y_index("lat", grid))
    )


def index_trips(trips: DataFrame, grid: Grid) -> DataFrame:
    """Request-independent index: epoch seconds and cell of both ends of trips inside the box."""
    return both_in_box(trips, grid).select(
        epoch_seconds("pickup_datetime").alias("pickup_seconds"),
        epoch_seconds("dropoff_datetime").alias("dropoff_seconds"),
        x_index("pickup_longitude", grid).alias("pickup_x_index"),
        y_index("pickup_latitude", grid).alias("pickup_y_index"),
        x_index("dropoff_longitude", grid).alias("dropoff_x_index"),
        y_index("dropoff_latitude", grid).alias("dropoff_y_index"),
        F.col("passenger_count"),
    )


def load_fields(trips: DataFrame) -> DataFrame:
    return trips.select(*LOAD_FIELDS)
