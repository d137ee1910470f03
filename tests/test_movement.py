"""Shared rides, waits, travel times and adaptive cells against reference SQL, brute force and their own laws."""

import heapq
import os

import pytest
from pyspark.sql import functions as F

from gridload.model import NYC
from gridload.operators import pooling, traveltimes, waits, zones
from gridload.plans import core, movement
from gridload.plans.movement_sql import REFERENCE_SQL
from tests.compare import duckdb_rows, spark_rows

JOBS = {
    "poolable_trips_per_cell": movement.poolable_trips_per_cell,
    "next_fare_wait": movement.next_fare_wait,
    "adaptive_demand_cells": movement.adaptive_demand_cells,
    "zone_likely_destinations": movement.zone_likely_destinations,
}
TRIPS = (
    "medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count long, "
    "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {tables}")
    assert spark_rows(JOBS[name](spark, folder)) == duckdb_rows(folder, REFERENCE_SQL[name])


def test_a_crowded_bucket_is_shared_out(spark, sf0001, monkeypatch):
    whole = spark_rows(movement.poolable_trips_per_cell(spark, sf0001))
    monkeypatch.setattr(pooling, "SHARE_SPOTS", 1)
    assert spark_rows(movement.poolable_trips_per_cell(spark, sf0001)) == whole


def made_up_trips(spark, rows):
    return spark.createDataFrame(rows, "medallion string, start string, end string, lon double, lat double").select(
        "medallion",
        F.col("start").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("end").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.lit(1).alias("passenger_count"),
        *(F.col(c).alias(f"{end}_{name}") for end in ("pickup", "dropoff") for c, name in (("lon", "longitude"), ("lat", "latitude"))),
    )


def test_waits_over_midnight_and_trips_without_length(spark):
    # Made-up trips of one cab: two start and end in the same second, the last has no next fare.
    rows = [
        ("a1", "2013-01-01 23:00:00", "2013-01-01 23:10:00", -73.97, 40.76),
        ("A1", "2013-01-03 00:00:05", "2013-01-03 00:00:05", -73.97, 40.76),
        ("A1", "2013-01-03 00:00:05.5", "2013-01-03 00:00:05.7", -73.97, 40.76),
        ("A1", "2013-01-03 09:00:00", "2013-01-03 09:00:00", -73.97, 40.76),
    ]
    found = waits.next_fare_wait(made_up_trips(spark, rows), NYC)
    assert {(r.hour, r.trips, r.with_next, r.median_wait_sec) for r in found.collect()} == {(23, 1, 1, 86_400 + 3_005), (0, 2, 2, 0), (9, 1, 0, None)}


def test_waits_of_trips_with_missing_or_odd_fields(spark):
    # Made-up trips: one that comes twice, and ones without a cab, a pickup time, a drop-off time, an order or a place on the map.
    rows = [
        ("A1", "2013-01-01 08:00:00", "2013-01-01 08:10:00", -73.97, 40.76),
        ("A1", "2013-01-01 08:00:00", "2013-01-01 08:10:00", -73.97, 40.76),
        (None, "2013-01-01 08:00:00", "2013-01-01 08:10:00", -73.97, 40.76),
        (None, "2013-01-01 08:12:00", "2013-01-01 08:20:00", -73.97, 40.76),
        ("A1", None, "2013-01-01 08:11:00", -73.97, 40.76),
        ("A1", "2013-01-02 10:00:00", None, -73.97, 40.76),
        ("A1", "2013-01-03 11:00:00", "2013-01-01 11:00:00", -73.97, 40.76),
        ("A1", "2013-01-03 12:00:00", "2013-01-04 12:30:00", 0.0, 0.0),
        ("A1", "2013-01-03 13:00:00", "2013-01-05 13:30:00", None, 40.76),
        ("A1", "1969-12-30 22:00:00", "1969-12-31 23:00:00", -73.97, 40.76),
    ]
    found = waits.next_fare_wait(made_up_trips(spark, rows), NYC)
    until_2013 = 15_706 * 86_400 + 9 * 3_600
    assert {(r.hour, r.trips, r.with_next, r.median_wait_sec) for r in found.collect()} == {(8, 2, 2, 93_000), (23, 1, 1, until_2013)}


def test_trips_are_sent_to_their_cabs_days_once(spark):
    found = waits.next_fare_wait(made_up_trips(spark, [("A1", "2013-01-01 23:00:00", "2013-01-02 00:10:00", -73.97, 40.76)]), NYC)
    assert len(found.collect()) == 1
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_adaptive_cells_cover_the_map_and_keep_the_totals(spark, sf001):
    cells = movement.adaptive_demand_cells(spark, sf001)
    area, pickups, passengers = cells.agg(F.sum(F.expr("pow(0.25D, level)")), F.sum("pickups"), F.sum("passengers")).first()
    assert area == 1.0
    assert passengers == core.cell_passenger_sum(spark, sf001).agg(F.sum("value")).first()[0]
    assert cells.where(f"level < 12 and pickups * 1000 > {pickups}").isEmpty()


def dijkstra(hops):
    out = {}
    for start in {a for a, _ in hops}:
        least, queue = {}, [(0, start)]
        while queue:
            seconds, place = heapq.heappop(queue)
            if place not in least:
                least[place] = seconds
                for (a, b), more in hops.items():
                    if a == place:
                        heapq.heappush(queue, (seconds + more, b))
        out |= {(start, end): seconds for end, seconds in least.items() if end != start}
    return out


def test_travel_times_are_the_shortest(spark, sf001):
    rows = traveltimes.place_rows(NYC, 4)
    place = lambda number: (number % rows, number // rows)
    hops = {(place(r.start), place(r.end)): r.seconds for r in traveltimes.hops(movement.distinct_trips(spark, sf001), NYC).collect()}
    found = movement.cell_travel_times(spark, sf001).collect()
    routes = {((r.from_x, r.from_y), (r.to_x, r.to_y)): r.seconds for r in found}
    assert len(found) == len(routes) and routes == dijkstra(hops)
    assert all(r.direct_sec == hops.get(((r.from_x, r.from_y), (r.to_x, r.to_y))) for r in found)


def test_unsettled_routes_are_an_error(spark):
    line = spark.createDataFrame([(i, i + 1, 5) for i in range(6)], "start int, end int, seconds long")
    assert traveltimes.shortest_routes(line, 7).count() == 21
    with pytest.raises(RuntimeError):
        traveltimes.shortest_routes(line, 3)


@pytest.mark.parametrize("job", [pooling.poolable_trips_per_cell, waits.next_fare_wait, traveltimes.travel_times])
def test_no_trips_give_no_rows(spark, job):
    assert job(spark.createDataFrame([], TRIPS), NYC).isEmpty()


def test_routes_are_compared_without_sorting_them(spark, monkeypatch):
    plans, cut = [], traveltimes.cut
    monkeypatch.setattr(traveltimes, "cut", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or cut(rows))
    line = spark.createDataFrame([(i, i + 1, 5) for i in range(3)], "start int, end int, seconds long")
    assert {(r.start, r.end, r.seconds) for r in traveltimes.shortest_routes(line, 4).collect()} == {(a, b, 5 * (b - a)) for a in range(4) for b in range(a + 1, 4)}
    assert len(plans) > 2 and not any("SortAggregate" in plan for plan in plans)


def test_tiles_within_a_zone_have_no_edges_to_test(spark):
    side = 10 * zones.TILE
    corners = [(0.0, 0.0), (side, 0.0), (side, side), (0.0, side)]
    square = spark.createDataFrame([(7, corners)], "zone_id long, boundary array<struct<lon: double, lat: double>>")
    tiles = {(r.tile_x, r.tile_y): (len(r.from_edges), r.from_passed) for r in zones.tiled_zones(square, "from").collect()}
    assert all(tiles[x, y] == (0, 1) for x in range(1, 9) for y in range(1, 9))
    assert tiles[9, 5] == (1, 0)


def test_only_the_meeting_of_spots_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(pooling, "SHARE_SPOTS", 1)
    spots = spark.createDataFrame([(0, -73.97, 40.76, -73.97, 40.76, 1, "A", "A"), (9, -73.97, 40.76, -73.97, 40.76, 1, "B", "B")], [*pooling.SPOT, "trips", "first_cab", "last_cab"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        near = pooling.spots_with_company(spots, NYC)
        assert near._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
        assert [r.shared for r in near.collect()] == [True, True]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
