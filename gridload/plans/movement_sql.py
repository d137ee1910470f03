"""DuckDB SQL stating what the movement jobs return, used as a reference in tests."""

from __future__ import annotations

from gridload.plans.reference_sql import TYPED_TRIPS_CTE, L, R, B, TOP, W, H, in_box, secs, x_idx, y_idx

DISTINCT_TRIPS_CTE = TYPED_TRIPS_CTE.replace("FROM trip_records", "FROM (SELECT DISTINCT * FROM trip_records)")

POOLABLE_TRIPS_SQL = f"""WITH {TYPED_TRIPS_CTE},
counted AS (
  SELECT row_number() OVER () AS id, upper(medallion) AS cab, {secs('pickup_datetime')} AS s,
         pickup_longitude AS px, pickup_latitude AS py, dropoff_longitude AS dx, dropoff_latitude AS dy
  FROM trips WHERE pickup_datetime IS NOT NULL
    AND {in_box('pickup_longitude', 'pickup_latitude')} AND {in_box('dropoff_longitude', 'dropoff_latitude')}
),
matched AS (
  SELECT DISTINCT a.id FROM counted a JOIN counted b
    ON b.s BETWEEN a.s - 300 AND a.s + 300 AND a.cab <> b.cab
   AND abs(a.px - b.px) <= (CAST({R!r} AS DOUBLE) - CAST({L!r} AS DOUBLE)) / {W} AND abs(a.dx - b.dx) <= (CAST({R!r} AS DOUBLE) - CAST({L!r} AS DOUBLE)) / {W}
   AND abs(a.py - b.py) <= (CAST({TOP!r} AS DOUBLE) - CAST({B!r} AS DOUBLE)) / {H} AND abs(a.dy - b.dy) <= (CAST({TOP!r} AS DOUBLE) - CAST({B!r} AS DOUBLE)) / {H}
)
SELECT {x_idx('px')} AS x_index, {y_idx('py')} AS y_index, count(*) AS trips, count(m.id) AS poolable
FROM counted LEFT JOIN matched m USING (id) GROUP BY 1, 2"""

NEXT_FARE_WAIT_SQL = f"""WITH {DISTINCT_TRIPS_CTE},
numbered AS (
  SELECT row_number() OVER () AS id, upper(medallion) AS cab, {secs('pickup_datetime')} AS s, {secs('dropoff_datetime')} AS e,
         dropoff_datetime, dropoff_longitude, dropoff_latitude
  FROM trips
),
waits AS (
  SELECT a.id, any_value({x_idx('a.dropoff_longitude')}) AS x_index, any_value({y_idx('a.dropoff_latitude')}) AS y_index,
         any_value(hour(a.dropoff_datetime)) AS hour, min(b.s) - any_value(a.e) AS wait
  FROM numbered a LEFT JOIN numbered b ON a.cab = b.cab AND a.id <> b.id AND b.s >= a.e
  WHERE a.e >= a.s AND {in_box('a.dropoff_longitude', 'a.dropoff_latitude')}
  GROUP BY a.id
)
SELECT x_index, y_index, hour, count(*) AS trips, count(wait) AS with_next,
       CAST(quantile_disc(wait, 0.5) AS BIGINT) AS median_wait_sec
FROM waits GROUP BY 1, 2, 3"""

ADAPTIVE_CELLS_SQL = f"""WITH {TYPED_TRIPS_CTE},
points AS (
  SELECT least(CAST(floor((pickup_longitude - CAST({L!r} AS DOUBLE)) / ((CAST({R!r} AS DOUBLE) - CAST({L!r} AS DOUBLE)) / 4096)) AS BIGINT), 4095) AS x,
         least(CAST(floor((pickup_latitude - CAST({B!r} AS DOUBLE)) / ((CAST({TOP!r} AS DOUBLE) - CAST({B!r} AS DOUBLE)) / 4096)) AS BIGINT), 4095) AS y, passenger_count AS p
  FROM trips WHERE {in_box('pickup_longitude', 'pickup_latitude')}
),
counts AS (
  SELECT level, x >> (12 - level) AS x, y >> (12 - level) AS y, count(*) AS n, CAST(coalesce(sum(p), 0) AS BIGINT) AS p
  FROM points, range(13) AS levels(level) GROUP BY 1, 2, 3
),
divided AS (SELECT * FROM counts WHERE level < 12 AND 1000 * n > (SELECT count(*) FROM points)),
cells AS (
  SELECT 0 AS level, 0 AS x, 0 AS y
  UNION ALL SELECT level + 1, 2 * x + dx, 2 * y + dy FROM divided, range(2) AS a(dx), range(2) AS b(dy)
)
SELECT level, x, y,
       CAST({L!r} AS DOUBLE) + x * ((CAST({R!r} AS DOUBLE) - CAST({L!r} AS DOUBLE)) / pow(2, level)) AS west, CAST({L!r} AS DOUBLE) + (x + 1) * ((CAST({R!r} AS DOUBLE) - CAST({L!r} AS DOUBLE)) / pow(2, level)) AS east,
       CAST({B!r} AS DOUBLE) + y * ((CAST({TOP!r} AS DOUBLE) - CAST({B!r} AS DOUBLE)) / pow(2, level)) AS south, CAST({B!r} AS DOUBLE) + (y + 1) * ((CAST({TOP!r} AS DOUBLE) - CAST({B!r} AS DOUBLE)) / pow(2, level)) AS north,
       coalesce(n, 0) AS pickups, coalesce(p, 0) AS passengers
FROM cells LEFT JOIN counts USING (level, x, y) ANTI JOIN divided USING (level, x, y)"""

LIKELY_DESTINATIONS_SQL = f"""WITH {TYPED_TRIPS_CTE},
usable AS (
  SELECT zone_id, boundary FROM map_zones
  WHERE len(boundary) >= 3 AND len(list_filter(boundary, lambda p: p.lon IS NULL OR p.lat IS NULL OR NOT isfinite(p.lon) OR NOT isfinite(p.lat))) = 0
),
edges AS (
  SELECT zone_id, boundary[i].lon AS a, boundary[i].lat AS b, boundary[i % len(boundary) + 1].lon AS c, boundary[i % len(boundary) + 1].lat AS d
  FROM (SELECT *, unnest(range(1, len(boundary) + 1)) AS i FROM usable)
),
counted AS (
  SELECT row_number() OVER () AS id, hour(pickup_datetime) AS hour, passenger_count AS p,
         pickup_longitude AS x1, pickup_latitude AS y1, dropoff_longitude AS x2, dropoff_latitude AS y2
  FROM trips WHERE pickup_datetime IS NOT NULL AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
),
starts AS (
  SELECT id, zone_id FROM counted JOIN edges ON (b > y1) <> (d > y1) AND x1 < a + (y1 - b) * (c - a) / (d - b)
  GROUP BY id, zone_id HAVING count(*) % 2 = 1
),
ends AS (
  SELECT id, zone_id FROM counted JOIN edges ON (b > y2) <> (d > y2) AND x2 < a + (y2 - b) * (c - a) / (d - b)
  GROUP BY id, zone_id HAVING count(*) % 2 = 1
),
leaving AS (SELECT zone_id, hour, count(*) AS n FROM starts JOIN counted USING (id) GROUP BY 1, 2),
flows AS (
  SELECT s.zone_id AS from_zone, hour, e.zone_id AS to_zone, count(*) AS trips, CAST(coalesce(sum(p), 0) AS BIGINT) AS passengers
  FROM starts s JOIN ends e USING (id) JOIN counted USING (id) GROUP BY 1, 2, 3
)
SELECT from_zone, f.hour, row_number() OVER (PARTITION BY from_zone, f.hour ORDER BY passengers DESC, trips DESC, to_zone) AS rank,
       to_zone, trips, passengers, trips / n AS share
FROM flows f JOIN leaving l ON l.zone_id = from_zone AND l.hour = f.hour
QUALIFY rank <= 5"""

REFERENCE_SQL = {
    "zone_likely_destinations": LIKELY_DESTINATIONS_SQL,
    "poolable_trips_per_cell": POOLABLE_TRIPS_SQL,
    "next_fare_wait": NEXT_FARE_WAIT_SQL,
    "adaptive_demand_cells": ADAPTIVE_CELLS_SQL,
}
