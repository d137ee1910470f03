"""DuckDB SQL stating what the live-feed jobs return over the whole ``trip_events`` table."""

from __future__ import annotations

from gridload.plans.reference_sql import REQUEST_VALIDATION_SQL, _d, x_idx, y_idx
from gridload.model import NYC

FIRST_COPIES_SQL = """SELECT event_id, medallion, event_type, event_time, received_at, longitude, latitude, passenger_count
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM trip_events)
WHERE rn = 1"""

_TRIM = "regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')"

LOCATED_CTE = f"""firsts AS ({FIRST_COPIES_SQL}),
located AS (
  SELECT *, {_TRIM} AS action, {x_idx('longitude')} AS x_index, {y_idx('latitude')} AS y_index,
         date_trunc('hour', event_time) + to_minutes(CAST(floor(minute(event_time) / 15) * 15 AS BIGINT)) AS slot
  FROM firsts
  WHERE {_TRIM} IN ('PICKUP', 'DROPOFF') AND NOT isnan(longitude) AND NOT isnan(latitude)
    AND longitude BETWEEN {_d(NYC.left)} AND {_d(NYC.right)} AND latitude BETWEEN {_d(NYC.bottom)} AND {_d(NYC.top)}
)"""

LIVE_PICKUP_DROPOFF_LOAD_SQL = f"""WITH {LOCATED_CTE}
SELECT action, x_index, y_index, count(*) AS events, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS value
FROM located WHERE CAST(floor(epoch(event_time)) AS BIGINT) BETWEEN 1357128000 AND 1357473600
GROUP BY 1, 2, 3"""

TUMBLING_WINDOW_LOAD_SQL = f"""WITH {LOCATED_CTE}
SELECT slot AS window_start, slot + INTERVAL 15 MINUTE AS window_end, action, x_index, y_index,
       count(*) AS events, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
FROM located WHERE received_at <= slot + INTERVAL 75 MINUTE
GROUP BY 1, 2, 3, 4, 5"""

SLIDING_WINDOW_LOAD_SQL = f"""WITH {LOCATED_CTE},
w AS (SELECT l.*, l.slot - to_minutes(15 * k) AS ws FROM located l, range(4) t(k))
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, action, x_index, y_index,
       count(*) AS events, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
FROM w WHERE received_at <= ws + INTERVAL 2 HOUR
GROUP BY 1, 2, 3, 4, 5"""

WINDOW_TOP_CELL_SQL = f"""WITH t AS ({TUMBLING_WINDOW_LOAD_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, action ORDER BY passengers DESC, events DESC, x_index, y_index) AS rn,
         sum(passengers) OVER (PARTITION BY window_start, action) AS total
  FROM t
)
SELECT window_start, action, x_index, y_index, passengers, events,
       CASE WHEN total <> 0 THEN passengers / total END AS share
FROM r WHERE rn = 1"""

LATE_EVENTS_SQL = f"""WITH {LOCATED_CTE}
SELECT event_id, medallion, event_time, received_at, slot + INTERVAL 15 MINUTE AS window_end,
       CAST(floor(epoch(received_at)) AS BIGINT) - CAST(epoch(slot + INTERVAL 15 MINUTE) AS BIGINT) AS lateness_sec
FROM located WHERE received_at > slot + INTERVAL 75 MINUTE"""

CAB_SESSIONS_SQL = f"""WITH firsts AS ({FIRST_COPIES_SQL}),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY medallion ORDER BY event_time) IS NULL
                   OR event_time - lag(event_time) OVER (PARTITION BY medallion ORDER BY event_time) >= INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM firsts
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY medallion ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT medallion, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       CAST(count(*) FILTER (WHERE {_TRIM} = 'PICKUP') AS BIGINT) AS pickups
FROM s GROUP BY medallion, session"""

TRIP_ASSEMBLY_SQL = f"""WITH firsts AS ({FIRST_COPIES_SQL}),
e AS (SELECT *, {_TRIM} AS kind FROM firsts WHERE {_TRIM} IN ('PICKUP', 'DROPOFF')),
o AS (
  SELECT *,
    lead(kind) OVER w AS n_kind, lead(event_id) OVER w AS n_id, lead(event_time) OVER w AS n_time,
    lead(longitude) OVER w AS n_lon, lead(latitude) OVER w AS n_lat
  FROM e
  WINDOW w AS (PARTITION BY medallion ORDER BY event_time, CASE WHEN kind = 'PICKUP' THEN 0 ELSE 1 END, event_id)
)
SELECT medallion, event_id AS pickup_event_id, n_id AS dropoff_event_id, event_time AS pickup_time,
       n_time AS dropoff_time, longitude AS pickup_longitude, latitude AS pickup_latitude,
       n_lon AS dropoff_longitude, n_lat AS dropoff_latitude, passenger_count,
       CAST(floor(epoch_us(n_time) / 1000000 - epoch_us(event_time) / 1000000) AS BIGINT) AS duration_sec
FROM o WHERE kind = 'PICKUP' AND n_kind = 'DROPOFF'"""

LIVE_REQUEST_ANSWERS_SQL = f"""WITH v AS ({REQUEST_VALIDATION_SQL.replace('load_requests', 'live_requests')}),
req AS (
  SELECT v.request_id, v.action, q.requested_at, v.centre_sec - v.window_in_sec // 2 AS lo, v.centre_sec + v.window_in_sec // 2 AS hi,
         g.min_lon, g.max_lon, g.min_lat, g.max_lat, g.cells_x, g.cells_y
  FROM v JOIN live_requests q USING (request_id) JOIN map_grids g ON g.grid_name = v.grid_name WHERE v.reason IS NULL
),
heard AS (
  SELECT r.*, {_TRIM} AS event_action, CAST(floor(epoch(event_time)) AS BIGINT) AS s, longitude AS lon, latitude AS lat, passenger_count AS p,
         row_number() OVER (PARTITION BY request_id, event_id ORDER BY received_at) AS copy
  FROM req r JOIN trip_events e ON e.received_at BETWEEN r.requested_at - INTERVAL 24 HOUR AND r.requested_at
)
SELECT request_id,
       CAST(floor((lon - min_lon) / ((max_lon - min_lon) / cells_x)) AS INTEGER) AS x_index,
       CAST(floor((lat - min_lat) / ((max_lat - min_lat) / cells_y)) AS INTEGER) AS y_index,
       count(*) AS events, CAST(coalesce(sum(p), 0) AS BIGINT) AS value
FROM heard
WHERE copy = 1 AND event_action = action AND s BETWEEN lo AND hi AND NOT isnan(lon) AND NOT isnan(lat)
  AND lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
GROUP BY 1, 2, 3"""

REFERENCE_SQL = {
    "stream_event_dedup": FIRST_COPIES_SQL,
    "load_factors_streaming": LIVE_PICKUP_DROPOFF_LOAD_SQL,
    "stream_tumbling_cell_load": TUMBLING_WINDOW_LOAD_SQL,
    "stream_sliding_cell_load": SLIDING_WINDOW_LOAD_SQL,
    "stream_window_top_cell": WINDOW_TOP_CELL_SQL,
    "stream_late_events": LATE_EVENTS_SQL,
    "stream_cab_sessions": CAB_SESSIONS_SQL,
    "stream_trip_assembly": TRIP_ASSEMBLY_SQL,
    "live_request_answers": LIVE_REQUEST_ANSWERS_SQL,
}
