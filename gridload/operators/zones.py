"""Where riders go from one irregular zone of the city to another.

Zones are polygons.  A point is tested only against the zones that reach into
its tile of the map, with built-in array functions, and only against the edges
that may lie on either side of it.  Most tiles have no such edge: they lie
inside a zone as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.operators.load import passenger_sum

#: Side of a tile in degrees.
TILE = 0.004

#: Keeps points at the border of a tile in it when coordinates are rounded.
SLACK = 1e-9


def usable_zones(zones: DataFrame) -> DataFrame:
    """Zones with at least three corners, all of them finite: zone_id, and ``edges`` as pairs of corners."""
    finite = lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    corners = F.col("boundary")
    known = F.forall(corners, lambda p: F.coalesce(finite(p["lon"]) & finite(p["lat"]), F.lit(False)))
    following = lambda i: F.element_at(corners, ((i + 1) % F.size(corners) + 1).cast("int"))
    edges = F.transform(corners, lambda p, i: F.struct(p.alias("start"), following(i).alias("end")))
    return zones.where((F.size(corners) >= 3) & known).select("zone_id", "boundary", edges.alias("edges"))


def inside(lon: Column, lat: Column, edges: Column, passed: Column) -> Column:
    """Whether a point lies west of an odd number of edges, ``passed`` of them known and the others to be tested."""

    def is_west(edge: Column) -> Column:
        a, b, c, d = edge["start"]["lon"], edge["start"]["lat"], edge["end"]["lon"], edge["end"]["lat"]
        return ((b > lat) != (d > lat)) & (lon < a + (lat - b) * (c - a) / F.nullif(d - b, F.lit(0.0)))

    return (F.size(F.filter(edges, is_west)) + passed) % 2 == 1


def tile(value: Column) -> Column:
    return F.floor(value / TILE)


def tiled_zones(zones: DataFrame, name: str) -> DataFrame:
    """Usable zones once per tile that they reach into, the zone's columns prefixed by ``name``.

    ``edges`` are those to test for points of the tile, and ``passed`` counts
    those that every point of the tile lies west of.
    """
    axis = lambda field: F.transform("boundary", lambda p: p[field])
    span = lambda field: F.explode(F.sequence(tile(F.array_min(axis(field))), tile(F.array_max(axis(field)))))
    west, east = F.col("tile_x") * TILE - SLACK, (F.col("tile_x") + 1) * TILE + SLACK
    south, north = F.col("tile_y") * TILE - SLACK, (F.col("tile_y") + 1) * TILE + SLACK
    least = lambda edge, field: F.least(edge["start"][field], edge["end"][field])
    most = lambda edge, field: F.greatest(edge["start"][field], edge["end"][field])
    is_near = lambda edge: (most(edge, "lat") >= south) & (least(edge, "lat") <= north) & (most(edge, "lon") >= west)
    is_passed = lambda edge: (most(edge, "lat") > north) & (least(edge, "lat") < south) & (least(edge, "lon") > east)
    return (
        usable_zones(zones)
        .select(F.col("zone_id").alias(f"{name}_zone"), "edges", "boundary", span("lon").alias("tile_x"))
        .select(f"{name}_zone", "edges", "tile_x", span("lat").alias("tile_y"))
        .select(
            f"{name}_zone", "tile_x", "tile_y",
            F.filter("edges", lambda edge: is_near(edge) & ~is_passed(edge)).alias(f"{name}_edges"),
            F.size(F.filter("edges", is_passed)).alias(f"{name}_passed"),
        )
        .where((F.size(f"{name}_edges") > 0) | (F.col(f"{name}_passed") % 2 == 1))
    )


def likely_destinations(trips: DataFrame, zones: DataFrame, most: int = 5) -> DataFrame:
    """The zones where most passengers go from each zone and hour: rank, trips, passengers and share.

    A trip counts with a valid pickup time and two readable points, in every
    zone that holds them.  Ties go to more trips, then to the smaller zone.
    ``share`` is of all trips that leave the zone in that hour, wherever they end.
    """
    x, y = F.col("pickup_longitude"), F.col("pickup_latitude")
    to_x, to_y = F.col("dropoff_longitude"), F.col("dropoff_latitude")
    leaving = (
        trips.where(F.col("pickup_datetime").isNotNull() & x.isNotNull() & y.isNotNull() & to_x.isNotNull() & to_y.isNotNull())
        .select(F.hour("pickup_datetime").alias("hour"), x, y, to_x, to_y, "passenger_count", tile(x).alias("tile_x"), tile(y).alias("tile_y"))
        .join(tiled_zones(zones, "from"), ["tile_x", "tile_y"])
        .where(inside(x, y, F.col("from_edges"), F.col("from_passed")))
    )
    # A second copy of each trip, without a tile, counts towards all trips that leave.
    arriving = leaving.select(
        "from_zone", "hour", to_x, to_y, "passenger_count", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_total")
    ).withColumns({"tile_x": F.when(~F.col("is_total"), tile(to_x)), "tile_y": F.when(~F.col("is_total"), tile(to_y))})
    flows = (
        arriving.join(tiled_zones(zones, "to"), ["tile_x", "tile_y"], "left")
        .where(F.col("is_total") | inside(to_x, to_y, F.col("to_edges"), F.col("to_passed")))
        .groupBy("from_zone", "hour", "to_zone")
        .agg(F.count("*").alias("trips"), passenger_sum("passenger_count").alias("passengers"))
    )
    origin = Window.partitionBy("from_zone", "hour")
    order = origin.orderBy(F.col("to_zone").isNull(), F.desc("passengers"), F.desc("trips"), "to_zone")
    total = F.max(F.when(F.col("to_zone").isNull(), F.col("trips"))).over(origin)
    return (
        flows.withColumns({"share": F.col("trips") / total, "rank": F.row_number().over(order)})
        .where((F.col("rank") <= most) & F.col("to_zone").isNotNull())
        .select("from_zone", "hour", "rank", "to_zone", "trips", "passengers", "share")
    )
