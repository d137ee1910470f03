"""Logged load requests and the grid catalogue: validation and batch answers.

Requests on one grid and action share a map.  Trip ends are placed on each map
in use once, however many requests there are, listed by cell where they are
read, and dealt out by cell.  A share of a map reads its lists cell by cell and
adds up the passengers between the edges of all windows.  The answer of a
request in a cell is the difference of two running sums, at the end and before
the start of its window.  So the work grows with the trips and with the rows of
the answers, not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.functions.grid import cell_index
from gridload.functions.parsing import epoch_seconds, trimmed
from gridload.functions.timepoint import parse_time_point
from gridload.operators.trips import endpoints
from gridload.operators.windowsums import NO_CELL, lists_by_cell, window_sums_of_lists
from gridload.sinks.documents import document_json, load_factor_entries

#: Parts that the cells of a map are dealt into; each reads all requests on the map.
SHARES = 48
LONGEST = 2**62


def validate_grids(grids: DataFrame) -> DataFrame:
    """Each catalogue grid with the reason it is unusable (or NULL), its cell size and cell count."""
    bounds = ["min_lon", "max_lon", "min_lat", "max_lat"]
    missing = F.lit(False)
    for b in bounds:
        missing = missing | F.col(b).isNull() | F.isnan(b)
    order_ok = (F.col("min_lon") < F.col("max_lon")) & (F.col("min_lat") < F.col("max_lat"))
    count_ok = (F.col("cells_x") > 0) & (F.col("cells_y") > 0)
    reason = (
        F.when(missing, "bounds missing")
        .when(~order_ok, "bounds order")
        .when(~count_ok, "cell count")
    )
    valid = reason.isNull()
    return grids.select(
        "grid_name",
        valid.alias("is_valid"),
        reason.alias("reason"),
        F.when(valid, (F.col("max_lon") - F.col("min_lon")) / F.col("cells_x")).alias("cell_width"),
        F.when(valid, (F.col("max_lat") - F.col("min_lat")) / F.col("cells_y")).alias("cell_height"),
        F.when(valid, F.col("cells_x").cast("bigint") * F.col("cells_y")).alias("cells"),
    )


def valid_grids(grids: DataFrame) -> DataFrame:
    """Usable grids with their box, cell counts and cell sizes."""
    checked = validate_grids(grids).where("is_valid").select("grid_name", "cell_width", "cell_height")
    return grids.join(checked, "grid_name").select(
        "grid_name", "min_lon", "max_lon", "min_lat", "max_lat", "cells_x", "cells_y",
        "cell_width", "cell_height",
    )


def validate_requests(requests: DataFrame, grids: DataFrame, *kept: str) -> DataFrame:
    """Each request with its resolved action, centre, window and grid, and the first reason it fails.

    Columns named in ``kept`` stay beside them.
    """
    action = trimmed("action")
    action = F.when(action.isin("PICKUP", "DROPOFF"), action)
    centre = F.coalesce(F.col("time_sec"), parse_time_point("time_text"))
    window = F.when(F.col("window_in_sec") >= 0, F.col("window_in_sec"))
    names = valid_grids(grids).select(F.col("grid_name").alias("valid_grid"))
    resolved = requests.select(
        "request_id",
        action.alias("action"),
        centre.cast("bigint").alias("centre_sec"),
        window.cast("bigint").alias("window_in_sec"),
        F.col("grid_name").alias("requested_grid"),
        *kept,
    ).join(names, F.col("requested_grid") == F.col("valid_grid"), "left")
    reason = (
        F.when(F.col("action").isNull(), "action")
        .when(F.col("centre_sec").isNull(), "time")
        .when(F.col("window_in_sec").isNull(), "window")
        .when(F.col("valid_grid").isNull(), "grid")
    )
    return resolved.select(
        "request_id",
        "action",
        "centre_sec",
        "window_in_sec",
        F.col("valid_grid").alias("grid_name"),
        reason.alias("reason"),
        *kept,
    )


def _tile(v: Column) -> Column:
    return F.floor(v)


def _tiles(lo: str, hi: str) -> Column:
    return F.sequence(_tile(F.col(lo)), _tile(F.col(hi)))


def answerable_requests(requests: DataFrame, grids: DataFrame, *kept: str) -> DataFrame:
    """Every valid request with the first and last second it asks about (``lo``, ``hi``) and its grid."""
    half = F.least(F.shiftright("window_in_sec", 1), F.lit(LONGEST))
    centre = F.greatest(F.least("centre_sec", F.lit(LONGEST)), F.lit(-LONGEST))
    return (
        validate_requests(requests, grids, *kept)
        .where(F.col("reason").isNull())
        .join(valid_grids(grids), "grid_name")
        .select(
            "request_id", "action", "grid_name", (centre - half).alias("lo"), (centre + half).alias("hi"),
            "min_lon", "max_lon", "min_lat", "max_lat", "cell_width", "cell_height", *kept,
        )
    )


def answer_requests(trips: DataFrame, requests: DataFrame, grids: DataFrame) -> DataFrame:
    """Passengers per (request, cell) for every valid request, in one pass over the trips."""
    asked = answerable_requests(requests, grids)
    grid = ["min_lon", "max_lon", "min_lat", "max_lat", "cell_width", "cell_height"]
    maps = (
        asked.groupBy("grid_name", "action", *grid)
        .agg(F.min("lo").alias("first"), F.max("hi").alias("last"))
        .withColumn("map", F.row_number().over(Window.orderBy("grid_name", "action")))
    )
    windows = asked.join(maps.select("grid_name", "action", "map"), ["grid_name", "action"]).select(
        "map", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"), F.lit(NO_CELL).alias("cell"),
        F.array("lo").alias("second"), F.col("hi").alias("until"), F.array("request_id").alias("amount"),
    )
    # Points beyond every index keep a place of their own.
    x, y = (
        F.coalesce(cell_index(value, F.col(origin), F.col(size)), F.lit(-1)).cast("bigint")
        for value, origin, size in (("lon", "min_lon", "cell_width"), ("lat", "min_lat", "cell_height"))
    )
    points = (
        endpoints(trips)
        .select("action", epoch_seconds("event_time").alias("second"), "lon", "lat", "passengers")
        .join(F.broadcast(maps), "action")
        .where(
            F.col("second").between(F.col("first"), F.col("last"))
            & F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
            & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
        )
        .select("map", (x * 2**32 + y).alias("cell"), "second", F.coalesce("passengers", F.lit(0)).cast("bigint").alias("amount"))
        .mapInArrow(lists_by_cell, "map int, cell bigint, second array<bigint>, amount array<bigint>")
        .select("map", F.pmod(F.hash("cell"), F.lit(SHARES)).alias("share"), "cell", "second", F.lit(0).cast("bigint").alias("until"), "amount")
    )
    answers = (
        windows.union(points)
        .repartition("map", "share")
        .sortWithinPartitions("map", "share", "cell")
        .mapInArrow(window_sums_of_lists, "request_id bigint, cell bigint, value bigint")
    )
    x, y = F.shiftright(F.col("cell") + 1, 32), F.pmod(F.col("cell") + 1, F.lit(2**32)) - 1
    index = lambda number: F.nullif(number.cast("int"), F.lit(-1))
    return answers.select("request_id", index(x).alias("x_index"), index(y).alias("y_index"), "value")


def request_documents(
    trips: DataFrame, requests: DataFrame, grids: DataFrame
) -> DataFrame:
    """One row per request: the JSON response document, or the reason it was refused."""
    checked = validate_requests(requests, grids)
    answers = (
        answer_requests(trips, requests, grids)
        .groupBy("request_id")
        .agg(load_factor_entries().alias("entries"))
    )
    sizes = grids.select("grid_name", "cells_x", "cells_y")
    joined = checked.join(sizes, "grid_name", "left").join(answers, "request_id", "left")
    return joined.select(
        "request_id",
        F.when(
            F.col("reason").isNull(),
            document_json(F.col("cells_x"), F.col("cells_y"), F.col("entries")),
        ).alias("document"),
        F.col("reason").alias("error"),
    )


def load_factors_all_grids(
    trips: DataFrame, grids: DataFrame, centre_sec: int, window_sec: int, action: str = "PICKUP"
) -> DataFrame:
    """One request answered on every valid grid of the catalogue, in one pass over the trips."""
    from gridload.operators.trips import end_columns, seconds_range

    half = window_sec // 2
    t, x, y = end_columns(action)
    g = valid_grids(grids).select(
        "grid_name", "min_lon", "max_lon", "min_lat", "max_lat", "cell_width", "cell_height",
        F.explode(_tiles("min_lon", "max_lon")).alias("tile_x"),
    ).select("*", F.explode(_tiles("min_lat", "max_lat")).alias("tile_y"))
    pts = trips.where(
        seconds_range(t, centre_sec - half, centre_sec + half)
        & F.col(x).isNotNull()
        & F.col(y).isNotNull()
    ).select(
        F.col(x).alias("lon"),
        F.col(y).alias("lat"),
        F.col("passenger_count").alias("value"),
        _tile(F.col(x)).alias("tile_x"),
        _tile(F.col(y)).alias("tile_y"),
    )
    matched = pts.join(g, ["tile_x", "tile_y"]).where(
        F.col("lon").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("lat").between(F.col("min_lat"), F.col("max_lat"))
    )
    return (
        matched.select(
            "grid_name",
            cell_index("lon", F.col("min_lon"), F.col("cell_width")).alias("x_index"),
            cell_index("lat", F.col("min_lat"), F.col("cell_height")).alias("y_index"),
            "value",
        )
        .groupBy("grid_name", "x_index", "y_index")
        .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("value"))
    )
