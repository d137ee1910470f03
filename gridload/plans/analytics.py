"""Analysis jobs over the trip history: rankings, flows, time profiles, quality, graphs.

Each job reads the folder's ``trip_records`` table (and, where named, the
``map_grids`` and ``load_requests`` tables) and returns a lazy DataFrame,
except the graph jobs, which iterate, and the request batches, which look at
the requests first; these run Spark jobs while planning.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box
from gridload.model import NYC
from gridload.operators import approx, bookings, flows, graphs, hotspots, quality, ranking, requests, temporal
from gridload.operators.trips import counted_endpoints
from gridload.plans.core import PICKUP, pickup_load_factors, trips
from gridload.sources.tables import read_table
from gridload.sources.trips import read_trip_records, typed_trips

# First centre (2013-01-04 00:00:00 UTC), step and number of the animation frames.
SERIES_FIRST_CENTRE = 1357257600
SERIES_STEP = 3600
SERIES_FRAMES = 24


def busiest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.busiest_cells(pickup_load_factors(spark, tables_dir), NYC, 10)


def busiest_cells_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.busiest_cells_per_day(counted_endpoints(trips(spark, tables_dir), NYC), 5)


def hourly_cell_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.hourly_cell_load(counted_endpoints(trips(spark, tables_dir), NYC))


def hour_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.hour_of_week_profile(counted_endpoints(trips(spark, tables_dir), NYC))


def cell_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.cell_net_flow(trips(spark, tables_dir), NYC, PICKUP.centre_sec, PICKUP.window_sec)


def od_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.od_flow_matrix(trips(spark, tables_dir), NYC, PICKUP)


def top_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_od_pairs(flows.od_flow_matrix(trips(spark, tables_dir), NYC), 20)


def load_factor_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal.load_time_series(
        trips(spark, tables_dir), NYC, SERIES_FIRST_CENTRE, SERIES_STEP, SERIES_FRAMES, 3600
    )


def reversed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reversed_trips(trips(spark, tables_dir))


def grid_block_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.block_rollup(pickup_load_factors(spark, tables_dir), 4)


def trip_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_dedup(read_trip_records(spark, tables_dir))


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_quality_report(read_trip_records(spark, tables_dir), NYC)


def approx_distinct_cabs_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_cabs_per_cell(trips(spark, tables_dir), NYC)


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_trip_duration_quantiles(trips(spark, tables_dir), NYC)


def approx_busiest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_busiest_cells(trips(spark, tables_dir), NYC, 20)


def sampled_load_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_load_estimate(trips(spark, tables_dir), NYC, PICKUP, 0.1)


def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.hotspot_regions(pickup_load_factors(spark, tables_dir), 10)


def cell_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.flow_rank(flows.od_flow_matrix(trips(spark, tables_dir), NYC))


def pickup_point_clusters(
    spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 7
) -> DataFrame:
    """Cluster pickup points inside the map into ``k`` demand centres with k-means.

    One row per centre: its position, the pickups assigned to it and their
    passengers.  The model is Spark ML's distributed k-means (k-means||
    initialisation), so no sample of the points passes through the driver.
    Without pickups inside the map there are no centres.
    """
    t = trips(spark, tables_dir)
    pts = t.where(in_grid_box("pickup_longitude", "pickup_latitude", NYC)).select(
        "pickup_longitude", "pickup_latitude", "passenger_count"
    )
    if pts.isEmpty():
        return spark.createDataFrame([], "cluster int, centre_lon double, centre_lat double, pickups bigint, passengers bigint")
    assembled = VectorAssembler(
        inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features"
    ).transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_lon double, centre_lat double",
    )
    assigned = model.transform(assembled).groupBy("cluster").agg(
        F.count("*").alias("pickups"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
    )
    return centres.join(assigned, "cluster", "left").select(
        "cluster",
        "centre_lon",
        "centre_lat",
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("passengers", F.lit(0)).cast("bigint").alias("passengers"),
    )


def grid_catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.validate_grids(read_table(spark, tables_dir, "map_grids"))


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.validate_requests(
        read_table(spark, tables_dir, "load_requests"), read_table(spark, tables_dir, "map_grids")
    )


def parse_time_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gridload.functions.timepoint import parse_time_point as parse

    return read_table(spark, tables_dir, "load_requests").select(
        "request_id", parse("time_text").alias("time_point")
    )


def load_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_requests(
        trips(spark, tables_dir),
        read_table(spark, tables_dir, "load_requests"),
        read_table(spark, tables_dir, "map_grids"),
    )


def request_responses_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_documents(
        trips(spark, tables_dir),
        read_table(spark, tables_dir, "load_requests"),
        read_table(spark, tables_dir, "map_grids"),
    )


def load_factors_all_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.load_factors_all_grids(
        trips(spark, tables_dir),
        read_table(spark, tables_dir, "map_grids"),
        PICKUP.centre_sec,
        PICKUP.window_sec,
    )


def double_booked_cabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabs recorded on several trips at once, a sign of cloned or wrong ids; repeated rows count once."""
    return bookings.double_booked_cabs(typed_trips(read_trip_records(spark, tables_dir).distinct()))


def space_time_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and days whose pickups, with those around them, stand out from the whole history."""
    pickups = counted_endpoints(trips(spark, tables_dir), NYC).where("action = 'PICKUP'")
    return hotspots.space_time_hotspots(pickups, NYC)


def cell_demand_forecast(spark: SparkSession, tables_dir: str, hours: int = 168) -> DataFrame:
    """Pickup passengers per cell for each hour of the week after the history ends.

    The history is every counted pickup (valid time, point in the map) between
    its first and last ordinary date; the horizon starts at midnight after it.
    """
    from gridload.operators.forecast import fit_profile, forecast, ordinary_span

    ends = counted_endpoints(trips(spark, tables_dir), NYC).where(F.col("action") == "PICKUP")
    span = ordinary_span(ends)
    first, last = span.select("first").scalar(), span.select("last").scalar()
    return forecast(fit_profile(ends, first, last), F.date_add(last, 1).cast("timestamp_ntz"), hours)
