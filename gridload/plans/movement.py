"""Jobs on how cabs and riders move: shared rides, waits, travel times and cells that follow demand.

Each job reads the folder's ``trip_records`` table, or the events of whole
shifts in ``shift_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.model import LOAD_FIELDS, NYC
from gridload.operators import pooling, quadtree, routes, shifts, traveltimes, waits, zones
from gridload.operators.trips import counted_endpoints
from gridload.plans.core import trips
from gridload.sources.tables import read_table
from gridload.sources.trips import read_once, read_trip_records, typed_trips


def recorded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cab and load fields of every row."""
    return read_once(trips(spark, tables_dir), "medallion", *LOAD_FIELDS)


def distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cab and load fields of every trip; rows equal in every field are one trip."""
    return read_once(typed_trips(read_trip_records(spark, tables_dir).distinct()), "medallion", *LOAD_FIELDS)


def poolable_trips_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup cell that could have shared a cab with another going the same way."""
    return pooling.poolable_trips_per_cell(recorded_trips(spark, tables_dir), NYC)


def next_fare_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long cabs wait for the next passenger, by place and hour of the drop-off."""
    return waits.next_fare_wait(distinct_trips(spark, tables_dir), NYC)


def cell_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical ride time between any two places that rides connect."""
    return traveltimes.travel_times(distinct_trips(spark, tables_dir), NYC)


def adaptive_demand_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map divided finely where many trips start and coarsely elsewhere."""
    pickups = read_once(trips(spark, tables_dir), "pickup_longitude", "pickup_latitude", "passenger_count")
    return quadtree.adaptive_demand_cells(pickups, NYC)


def zone_likely_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each named zone and hour, the five zones where most riders go."""
    return zones.likely_destinations(recorded_trips(spark, tables_dir), read_table(spark, tables_dir, "map_zones"))


def demand_shift_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of dates between which the daily pickups of a place moved to a new level."""
    pickups = counted_endpoints(recorded_trips(spark, tables_dir), NYC).where("action = 'PICKUP'")
    return shifts.demand_shifts(pickups)


def frequent_cab_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of pickup places that many working sessions follow."""
    copies = read_table(spark, tables_dir, "shift_events").groupBy("event_id")
    return routes.frequent_routes(copies.agg(F.min_by(F.struct("*"), "received_at").alias("event")).select("event.*"), NYC)
