"""The load-factor jobs and their building blocks, over a folder of tables.

Every job reads the raw ``trip_records`` table, types it with the lenient
readers and runs one operator chain; all of them return a lazy DataFrame.
The defaults are the ``NYC`` grid and the request for pickups
around 2013-01-04 12:00:00 UTC with a window of 345,600 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box, x_index, y_index
from gridload.functions.parsing import epoch_seconds
from gridload.functions.sqlfunctions import register_grid_functions
from gridload.model import DEFAULT_REQUEST, LOAD_FIELDS, NYC, Action, Request
from gridload.operators import heatmap, load, trips as trip_ops
from gridload.session import fresh_dir
from gridload.sinks.documents import load_factors_document
from gridload.sources.trips import prune_columns, read_once, read_trip_records, typed_trips

PICKUP = DEFAULT_REQUEST
DROPOFF = Request(Action.DROPOFF, DEFAULT_REQUEST.centre_sec, DEFAULT_REQUEST.window_sec)


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips of the folder's ``trip_records`` table."""
    return typed_trips(read_trip_records(spark, tables_dir))


def pickup_load_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers picked up per cell around the default moment, pickup inside the map."""
    return load.load_factors(trips(spark, tables_dir), NYC, PICKUP)


def dropoff_load_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers dropped off per cell around the default moment, drop-off inside the map."""
    return load.load_factors(trips(spark, tables_dir), NYC, DROPOFF)


def pickup_load_factors_whole_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup load counting only trips with both ends inside the map."""
    return load.load_factors(trips(spark, tables_dir), NYC, PICKUP, containment="both")


def dropoff_load_factors_whole_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off load counting only trips with both ends inside the map."""
    return load.load_factors(trips(spark, tables_dir), NYC, DROPOFF, containment="both")


def clamped_pickup_load_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup load with upper-edge points folded into the last column and row."""
    return load.load_factors(trips(spark, tables_dir), NYC, PICKUP, clamp_edges=True)


def indexed_load_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the request-independent trip index once, then answer both actions from it alone."""
    index_path = fresh_dir(spark, "trip-index")
    trip_ops.index_trips(read_once(trips(spark, tables_dir), *LOAD_FIELDS), NYC).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    return load.load_factors_from_index(index, [PICKUP, DROPOFF])


def load_factor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup load fixed to the record shape (INT, INT, BIGINT, no NULLs)."""
    return load.as_load_factor_records(pickup_load_factors(spark, tables_dir))


def load_factors_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup load as the JSON response document of the load service."""
    return load_factors_document(pickup_load_factors(spark, tables_dir), NYC.width, NYC.height)


def cell_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip the pickup load counts: its cell and passenger count."""
    return load.cell_contributions(trips(spark, tables_dir), NYC, PICKUP)


def cell_passenger_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time pickup passengers per cell."""
    return load.cell_passenger_sum(trips(spark, tables_dir), NYC)


def max_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heatmap.max_load(pickup_load_factors(spark, tables_dir))


def dense_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heatmap.dense_grid(pickup_load_factors(spark, tables_dir), NYC)


def load_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heatmap.intensity(pickup_load_factors(spark, tables_dir))


def heatmap_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heatmap.heatmap_cells(pickup_load_factors(spark, tables_dir), NYC)


# --- single operators over the whole trip table -------------------------------------


def lenient_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven load fields typed, unreadable text as NULL."""
    return trip_ops.load_fields(trips(spark, tables_dir))


def trip_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    return t.select(
        epoch_seconds("pickup_datetime").alias("pickup_seconds"),
        epoch_seconds("dropoff_datetime").alias("dropoff_seconds"),
    )


def pickup_x_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    return t.select(
        F.col("pickup_longitude").alias("lon"), x_index("pickup_longitude", NYC).alias("x_index")
    )


def pickup_y_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    return t.select(
        F.col("pickup_latitude").alias("lat"), y_index("pickup_latitude", NYC).alias("y_index")
    )


def sql_grid_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register getXIndex/getYIndex for the map grid and call them from SQL text."""
    register_grid_functions(spark, NYC)
    return typed_trips_sql(spark, tables_dir).selectExpr(
        "getXIndex(pickup_longitude) AS x_index", "getYIndex(pickup_latitude) AS y_index"
    )


def typed_trips_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips(spark, tables_dir)


def trips_prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prune_columns(read_trip_records(spark, tables_dir))


def endpoint_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_ops.endpoints(trips(spark, tables_dir))


def pickup_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_ops.load_fields(trip_ops.within_box(trips(spark, tables_dir), NYC, Action.PICKUP))


def both_ends_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that start and end on the map; each field's text is read once, for the filter and the result."""
    fields = read_once(trips(spark, tables_dir), *LOAD_FIELDS)
    return trip_ops.load_fields(trip_ops.both_in_box(fields, NYC))


def pickup_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_ops.load_fields(trip_ops.within_window(trips(spark, tables_dir), PICKUP))


def trips_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_ops.index_trips(trips(spark, tables_dir), NYC)


def pickup_cell_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = trips(spark, tables_dir)
    return t.where(in_grid_box("pickup_longitude", "pickup_latitude", NYC))
