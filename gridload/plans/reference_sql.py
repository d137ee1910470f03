"""DuckDB SQL stating what the named jobs return, used as a reference in tests.

Each constant is one DuckDB query over the tables registered as views under
their own names (``trip_records``, ``trip_lines``, ``load_requests``,
``map_grids``).  They restate the reading rules independently of Spark: the
same text shapes, the same cell arithmetic with the cell size computed first,
the same closed window in whole seconds.
"""

from __future__ import annotations

from gridload.functions.parsing import DECIMAL_PATTERN, TIMESTAMP_PATTERN, WHOLE_NUMBER_PATTERN
from gridload.model import NYC


def _ts(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{TIMESTAMP_PATTERN}', 1), '') AS TIMESTAMP)"


def _whole(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{WHOLE_NUMBER_PATTERN}', 1), '') AS BIGINT)"


def _dbl(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{DECIMAL_PATTERN}', 1), '') AS DOUBLE)"


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


_DOUBLES = ["trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

TYPED_TRIPS_CTE = f"""
raw_typed AS (
  SELECT medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag,
         {_ts('pickup_datetime')} AS pickup_datetime,
         {_ts('dropoff_datetime')} AS dropoff_datetime,
         {_whole('passenger_count')} AS passenger_count,
         {_whole('trip_time_in_secs')} AS trip_time_in_secs,
         {', '.join(f"{_dbl(c)} AS {c}" for c in _DOUBLES)},
         source_file
  FROM trip_records
),
trips AS (
  SELECT medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag,
         pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs,
         {', '.join(_finite(c) for c in _DOUBLES)},
         source_file
  FROM raw_typed
)"""

L, R, B, TOP, W, H = NYC.left, NYC.right, NYC.bottom, NYC.top, NYC.width, NYC.height


def _d(v: float) -> str:
    return f"CAST({v!r} AS DOUBLE)"


def x_idx(c: str) -> str:
    return f"TRY_CAST(floor(({c} - {_d(L)}) / (({_d(R)} - {_d(L)}) / {W})) AS INTEGER)"


def y_idx(c: str) -> str:
    return f"TRY_CAST(floor(({c} - {_d(B)}) / (({_d(TOP)} - {_d(B)}) / {H})) AS INTEGER)"


def in_box(x: str, y: str) -> str:
    return f"({x} BETWEEN {_d(L)} AND {_d(R)} AND {y} BETWEEN {_d(B)} AND {_d(TOP)})"


def secs(c: str) -> str:
    return f"CAST(floor(epoch({c})) AS BIGINT)"


T0, HALF = 1357300800, 172800
IN_WINDOW_PICKUP = f"{secs('pickup_datetime')} BETWEEN {T0 - HALF} AND {T0 + HALF}"
IN_WINDOW_DROPOFF = f"{secs('dropoff_datetime')} BETWEEN {T0 - HALF} AND {T0 + HALF}"


def _load(cond: str, x: str, y: str) -> str:
    return f"""WITH {TYPED_TRIPS_CTE}
SELECT {x_idx(x)} AS x_index, {y_idx(y)} AS y_index,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS value
FROM trips WHERE {cond}
GROUP BY 1, 2"""


BOTH = f"{in_box('pickup_longitude', 'pickup_latitude')} AND {in_box('dropoff_longitude', 'dropoff_latitude')}"

PICKUP_LOAD_FACTORS_SQL = _load(
    f"{IN_WINDOW_PICKUP} AND {in_box('pickup_longitude', 'pickup_latitude')}",
    "pickup_longitude",
    "pickup_latitude",
)
DROPOFF_LOAD_FACTORS_SQL = _load(
    f"{IN_WINDOW_DROPOFF} AND {in_box('dropoff_longitude', 'dropoff_latitude')}",
    "dropoff_longitude",
    "dropoff_latitude",
)
WHOLE_TRIP_PICKUP_LOAD_FACTORS_SQL = _load(
    f"{IN_WINDOW_PICKUP} AND {BOTH}", "pickup_longitude", "pickup_latitude"
)
WHOLE_TRIP_DROPOFF_LOAD_FACTORS_SQL = _load(
    f"{IN_WINDOW_DROPOFF} AND {BOTH}", "dropoff_longitude", "dropoff_latitude"
)

CLAMPED_PICKUP_LOAD_FACTORS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT least({x_idx('pickup_longitude')}, {W - 1}) AS x_index,
       least({y_idx('pickup_latitude')}, {H - 1}) AS y_index,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS value
FROM trips WHERE {IN_WINDOW_PICKUP} AND {in_box('pickup_longitude', 'pickup_latitude')}
GROUP BY 1, 2"""

INDEXED_LOAD_FACTORS_SQL = f"""SELECT 'PICKUP' AS action, * FROM ({WHOLE_TRIP_PICKUP_LOAD_FACTORS_SQL})
UNION ALL
SELECT 'DROPOFF' AS action, * FROM ({WHOLE_TRIP_DROPOFF_LOAD_FACTORS_SQL})"""

PICKUP_CELL_CONTRIBUTIONS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {x_idx('pickup_longitude')} AS x_index, {y_idx('pickup_latitude')} AS y_index,
       passenger_count AS value
FROM trips WHERE {IN_WINDOW_PICKUP} AND {in_box('pickup_longitude', 'pickup_latitude')}"""

ALL_TIME_PICKUP_PASSENGERS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {x_idx('pickup_longitude')} AS x_index, {y_idx('pickup_latitude')} AS y_index,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS value
FROM trips WHERE {in_box('pickup_longitude', 'pickup_latitude')}
GROUP BY 1, 2"""

PEAK_PICKUP_LOAD_SQL = f"""SELECT CAST(greatest(coalesce(max(value), 0), 0) AS BIGINT) AS peak
FROM ({PICKUP_LOAD_FACTORS_SQL})"""

DENSE_PICKUP_GRID_SQL = f"""WITH load AS ({PICKUP_LOAD_FACTORS_SQL}),
folded AS (
  SELECT least(x_index, {W - 1}) AS x_index, least(y_index, {H - 1}) AS y_index, sum(value) AS value
  FROM load GROUP BY 1, 2
),
cells AS (
  SELECT CAST(i % {W} AS INTEGER) AS x_index, CAST(i // {W} AS INTEGER) AS y_index
  FROM range({W * H}) t(i)
)
SELECT c.x_index, c.y_index, CAST(coalesce(f.value, 0) AS BIGINT) AS value
FROM cells c LEFT JOIN folded f USING (x_index, y_index)"""

PICKUP_INTENSITY_SQL = f"""WITH load AS ({PICKUP_LOAD_FACTORS_SQL}),
peak AS (SELECT greatest(coalesce(max(value), 0), 0) AS m FROM load)
SELECT x_index, y_index, value,
       CASE WHEN m = 0 THEN 0.0 ELSE CAST(value AS DOUBLE) / CAST(m AS DOUBLE) END AS intensity
FROM load, peak"""

PICKUP_HEATMAP_SQL = f"""WITH dense AS ({DENSE_PICKUP_GRID_SQL}),
peak AS (SELECT greatest(coalesce(max(value), 0), 0) AS m FROM dense)
SELECT x_index, y_index, value,
       CASE WHEN m = 0 THEN 0.0 ELSE CAST(value AS DOUBLE) / CAST(m AS DOUBLE) END AS intensity,
       {_d(1480 / W)} * x_index AS px,
       {_d(890.0)} - {_d(890 / H)} * (y_index + 1) AS py,
       {_d(1480 / W)} AS width, {_d(890 / H)} AS height
FROM dense, peak"""

PICKUP_LOAD_JSON_SQL = f"""SELECT '{{"gridWidth":{W},"gridHeight":{H},"loadFactorList":[' ||
  coalesce(string_agg('{{"xindex":' || x_index || ',"yindex":' || y_index || ',"value":' || value || '}}',
                      ',' ORDER BY x_index, y_index), '') || ']}}' AS document
FROM ({PICKUP_LOAD_FACTORS_SQL})"""

TYPED_LOAD_FIELDS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude FROM trips"""

TRIP_EPOCH_SECONDS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {secs('pickup_datetime')} AS pickup_seconds, {secs('dropoff_datetime')} AS dropoff_seconds FROM trips"""

PICKUP_X_INDEX_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT pickup_longitude AS lon, {x_idx('pickup_longitude')} AS x_index FROM trips"""

PICKUP_Y_INDEX_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT pickup_latitude AS lat, {y_idx('pickup_latitude')} AS y_index FROM trips"""

PICKUP_CELLS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {x_idx('pickup_longitude')} AS x_index, {y_idx('pickup_latitude')} AS y_index FROM trips"""

PRUNED_TRIP_FIELDS_SQL = """SELECT pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude FROM trip_records"""

TRIP_ENDS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT 'PICKUP' AS action, pickup_datetime AS event_time, pickup_longitude AS lon,
       pickup_latitude AS lat, passenger_count AS passengers FROM trips
UNION ALL
SELECT 'DROPOFF', dropoff_datetime, dropoff_longitude, dropoff_latitude, passenger_count FROM trips"""

_TYPED7 = """pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude"""

PICKUP_IN_BOX_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {_TYPED7} FROM trips WHERE {in_box('pickup_longitude', 'pickup_latitude')}"""

BOTH_ENDS_IN_BOX_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {_TYPED7} FROM trips WHERE {BOTH}"""

PICKUP_IN_WINDOW_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {_TYPED7} FROM trips WHERE {IN_WINDOW_PICKUP}"""

TRIP_INDEX_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {secs('pickup_datetime')} AS pickup_seconds, {secs('dropoff_datetime')} AS dropoff_seconds,
       {x_idx('pickup_longitude')} AS pickup_x_index, {y_idx('pickup_latitude')} AS pickup_y_index,
       {x_idx('dropoff_longitude')} AS dropoff_x_index, {y_idx('dropoff_latitude')} AS dropoff_y_index,
       passenger_count
FROM trips WHERE {BOTH}"""

BUSIEST_PICKUP_CELLS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY value DESC, x_index, y_index) AS INTEGER) AS rank,
       x_index, y_index, value,
       {_d(L)} + (x_index + 0.5) * (({_d(R)} - {_d(L)}) / {W}) AS centre_lon,
       {_d(B)} + (y_index + 0.5) * (({_d(TOP)} - {_d(B)}) / {H}) AS centre_lat
FROM ({PICKUP_LOAD_FACTORS_SQL})
ORDER BY value DESC, x_index, y_index LIMIT 10"""

COUNTED_ENDS_CTE = f"""counted AS (
  SELECT 'PICKUP' AS action, pickup_datetime AS t, {x_idx('pickup_longitude')} AS x_index,
         {y_idx('pickup_latitude')} AS y_index, passenger_count AS p
  FROM trips WHERE pickup_datetime IS NOT NULL AND {in_box('pickup_longitude', 'pickup_latitude')}
  UNION ALL
  SELECT 'DROPOFF', dropoff_datetime, {x_idx('dropoff_longitude')}, {y_idx('dropoff_latitude')}, passenger_count
  FROM trips WHERE dropoff_datetime IS NOT NULL AND {in_box('dropoff_longitude', 'dropoff_latitude')}
)"""

BUSIEST_CELLS_PER_DAY_SQL = f"""WITH {TYPED_TRIPS_CTE}, {COUNTED_ENDS_CTE},
daily AS (
  SELECT action, CAST(t AS DATE) AS day, x_index, y_index, CAST(coalesce(sum(p), 0) AS BIGINT) AS value
  FROM counted GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY action, day ORDER BY value DESC, x_index, y_index) AS INTEGER) AS rank
  FROM daily
)
SELECT action, day, rank, x_index, y_index, value FROM ranked WHERE rank <= 5"""

HOURLY_CELL_LOAD_SQL = f"""WITH {TYPED_TRIPS_CTE}, {COUNTED_ENDS_CTE}
SELECT action, date_trunc('hour', t) AS hour_start, x_index, y_index, count(*) AS trips,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS passengers
FROM counted GROUP BY 1, 2, 3, 4"""

HOUR_OF_WEEK_PROFILE_SQL = f"""WITH {TYPED_TRIPS_CTE}, {COUNTED_ENDS_CTE},
dates AS (
  SELECT action, CAST(isodow(t) AS INTEGER) AS day_of_week, count(DISTINCT CAST(t AS DATE)) AS dates
  FROM counted GROUP BY 1, 2
),
load AS (
  SELECT action, CAST(isodow(t) AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour,
         x_index, y_index, CAST(coalesce(sum(p), 0) AS BIGINT) AS passengers
  FROM counted GROUP BY 1, 2, 3, 4, 5
)
SELECT l.action, l.day_of_week, l.hour, l.x_index, l.y_index, l.passengers, d.dates,
       CAST(l.passengers AS DOUBLE) / d.dates AS avg_passengers
FROM load l JOIN dates d USING (action, day_of_week)"""

NET_FLOW_SQL = f"""WITH p AS ({PICKUP_LOAD_FACTORS_SQL}), d AS ({DROPOFF_LOAD_FACTORS_SQL})
SELECT coalesce(p.x_index, d.x_index) AS x_index, coalesce(p.y_index, d.y_index) AS y_index,
       coalesce(p.value, 0) AS pickups, coalesce(d.value, 0) AS dropoffs,
       coalesce(d.value, 0) - coalesce(p.value, 0) AS net
FROM p FULL OUTER JOIN d ON p.x_index = d.x_index AND p.y_index = d.y_index"""

OD_FLOWS_IN_WINDOW_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT {x_idx('pickup_longitude')} AS from_x, {y_idx('pickup_latitude')} AS from_y,
       {x_idx('dropoff_longitude')} AS to_x, {y_idx('dropoff_latitude')} AS to_y,
       count(*) AS trips, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
FROM trips WHERE {BOTH} AND {IN_WINDOW_PICKUP}
GROUP BY 1, 2, 3, 4"""

TOP_ROUTES_SQL = f"""WITH {TYPED_TRIPS_CTE},
flows AS (
  SELECT {x_idx('pickup_longitude')} AS from_x, {y_idx('pickup_latitude')} AS from_y,
         {x_idx('dropoff_longitude')} AS to_x, {y_idx('dropoff_latitude')} AS to_y,
         count(*) AS trips, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
  FROM trips WHERE {BOTH} GROUP BY 1, 2, 3, 4
)
SELECT CAST(row_number() OVER (ORDER BY passengers DESC, trips DESC, from_x, from_y, to_x, to_y) AS INTEGER) AS rank,
       from_x, from_y, to_x, to_y, trips, passengers
FROM flows ORDER BY passengers DESC, trips DESC, from_x, from_y, to_x, to_y LIMIT 20"""

PICKUP_LOAD_SERIES_SQL = f"""WITH {TYPED_TRIPS_CTE},
frames AS (SELECT 1357257600 + 3600 * k AS centre_sec FROM range(24) t(k))
SELECT f.centre_sec, {x_idx('pickup_longitude')} AS x_index, {y_idx('pickup_latitude')} AS y_index,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS value
FROM trips JOIN frames f
  ON {secs('pickup_datetime')} BETWEEN f.centre_sec - 1800 AND f.centre_sec + 1800
WHERE {in_box('pickup_longitude', 'pickup_latitude')}
GROUP BY 1, 2, 3"""

REVERSED_TRIPS_SQL = f"""WITH {TYPED_TRIPS_CTE}
SELECT medallion, pickup_datetime, dropoff_datetime,
       {secs('dropoff_datetime')} - {secs('pickup_datetime')} AS duration_sec, source_file
FROM trips WHERE dropoff_datetime < pickup_datetime"""

PICKUP_BLOCK_ROLLUP_SQL = f"""WITH load AS ({PICKUP_LOAD_FACTORS_SQL}),
b AS (SELECT CAST(x_index // 4 AS INTEGER) AS block_x, CAST(y_index // 4 AS INTEGER) AS block_y, value FROM load)
SELECT block_x, block_y, CAST(sum(value) AS BIGINT) AS value, count(*) AS cells FROM b GROUP BY 1, 2
UNION ALL
SELECT block_x, NULL, CAST(sum(value) AS BIGINT), count(*) FROM b GROUP BY 1
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(value), 0) AS BIGINT), count(*) FROM b"""

_RAW15 = """medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime,
         dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude,
         pickup_latitude, dropoff_longitude, dropoff_latitude, source_file"""

DISTINCT_TRIP_ROWS_SQL = f"""SELECT {_RAW15}, count(*) AS copies FROM trip_records GROUP BY ALL"""

TRIP_QUALITY_SQL = f"""WITH {TYPED_TRIPS_CTE},
flags AS (
  SELECT source_file,
         pickup_datetime IS NULL AS bpt, dropoff_datetime IS NULL AS bdt, passenger_count IS NULL AS bp,
         (pickup_longitude IS NULL OR pickup_latitude IS NULL) AS bpp,
         (dropoff_longitude IS NULL OR dropoff_latitude IS NULL) AS bdp,
         (pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
            AND NOT {in_box('pickup_longitude', 'pickup_latitude')}) AS po,
         (dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
            AND NOT {in_box('dropoff_longitude', 'dropoff_latitude')}) AS do_,
         coalesce(dropoff_datetime < pickup_datetime, false) AS rev
  FROM trips
),
distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT {_RAW15} FROM trip_records) GROUP BY 1
)
SELECT f.source_file, count(*) AS rows,
       count(*) FILTER (WHERE bpt) AS bad_pickup_time, count(*) FILTER (WHERE bdt) AS bad_dropoff_time,
       count(*) FILTER (WHERE bp) AS bad_passengers, count(*) FILTER (WHERE bpp) AS bad_pickup_point,
       count(*) FILTER (WHERE bdp) AS bad_dropoff_point, count(*) FILTER (WHERE po) AS pickup_outside,
       count(*) FILTER (WHERE do_) AS dropoff_outside, count(*) FILTER (WHERE rev) AS reversed,
       count(*) - any_value(d.n) AS repeated
FROM flags f JOIN distinct_rows d USING (source_file)
GROUP BY f.source_file"""

GRID_CATALOG_SQL = """SELECT grid_name, reason IS NULL AS is_valid, reason,
       CASE WHEN reason IS NULL THEN (max_lon - min_lon) / cells_x END AS cell_width,
       CASE WHEN reason IS NULL THEN (max_lat - min_lat) / cells_y END AS cell_height,
       CASE WHEN reason IS NULL THEN CAST(cells_x AS BIGINT) * cells_y END AS cells
FROM (
  SELECT *, CASE
    WHEN min_lon IS NULL OR max_lon IS NULL OR min_lat IS NULL OR max_lat IS NULL
      OR isnan(min_lon) OR isnan(max_lon) OR isnan(min_lat) OR isnan(max_lat) THEN 'bounds missing'
    WHEN NOT (min_lon < max_lon AND min_lat < max_lat) THEN 'bounds order'
    WHEN NOT (cells_x > 0 AND cells_y > 0) THEN 'cell count'
  END AS reason
  FROM map_grids
)"""

_TP = "regexp_extract(time_text, '([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})', ['y','mo','d','h','mi','s'])"

TIME_POINT_SQL = f"""WITH parts AS (
  SELECT request_id, {_TP} AS p FROM load_requests
),
n AS (
  SELECT request_id,
         CASE WHEN p.y = '' OR p.y IS NULL THEN NULL ELSE
           (CASE WHEN CAST(p.y AS BIGINT) < 100 THEN CAST(p.y AS BIGINT) + 1900 ELSE CAST(p.y AS BIGINT) END) * 12
           + CAST(p.mo AS BIGINT) - 1 END AS months,
         CAST(NULLIF(p.d, '') AS BIGINT) AS d, CAST(NULLIF(p.h, '') AS BIGINT) AS h,
         CAST(NULLIF(p.mi, '') AS BIGINT) AS mi, CAST(NULLIF(p.s, '') AS BIGINT) AS s
  FROM parts
)
SELECT request_id,
       CAST(epoch(make_date(CAST(floor(months / 12) AS BIGINT), CAST(months - floor(months / 12) * 12 + 1 AS BIGINT), 1)) AS BIGINT)
       + (d - 1) * 86400 + h * 3600 + mi * 60 + s AS time_point
FROM n"""

REQUEST_VALIDATION_SQL = f"""WITH grids AS ({GRID_CATALOG_SQL}),
tp AS ({TIME_POINT_SQL}),
r AS (
  SELECT q.request_id,
         CASE WHEN trim(q.action, ' \t\n\r') IN ('PICKUP', 'DROPOFF') THEN trim(q.action, ' \t\n\r') END AS action,
         coalesce(q.time_sec, tp.time_point) AS centre_sec,
         CASE WHEN q.window_in_sec >= 0 THEN q.window_in_sec END AS window_in_sec,
         g.grid_name
  FROM load_requests q JOIN tp USING (request_id)
  LEFT JOIN grids g ON g.grid_name = q.grid_name AND g.is_valid
)
SELECT request_id, action, centre_sec, window_in_sec, grid_name,
       CASE WHEN action IS NULL THEN 'action' WHEN centre_sec IS NULL THEN 'time'
            WHEN window_in_sec IS NULL THEN 'window' WHEN grid_name IS NULL THEN 'grid' END AS reason
FROM r"""

REQUEST_BATCH_SQL = f"""WITH {TYPED_TRIPS_CTE},
v AS ({REQUEST_VALIDATION_SQL}),
req AS (
  SELECT v.request_id, v.action, v.centre_sec - v.window_in_sec // 2 AS lo, v.centre_sec + v.window_in_sec // 2 AS hi,
         g.min_lon, g.max_lon, g.min_lat, g.max_lat, g.cells_x, g.cells_y
  FROM v JOIN map_grids g USING (grid_name) WHERE v.reason IS NULL
),
ends AS (
  SELECT 'PICKUP' AS action, {secs('pickup_datetime')} AS s, pickup_longitude AS lon, pickup_latitude AS lat, passenger_count AS p FROM trips
  UNION ALL
  SELECT 'DROPOFF', {secs('dropoff_datetime')}, dropoff_longitude, dropoff_latitude, passenger_count FROM trips
)
SELECT r.request_id,
       TRY_CAST(floor((e.lon - r.min_lon) / ((r.max_lon - r.min_lon) / r.cells_x)) AS INTEGER) AS x_index,
       TRY_CAST(floor((e.lat - r.min_lat) / ((r.max_lat - r.min_lat) / r.cells_y)) AS INTEGER) AS y_index,
       CAST(coalesce(sum(e.p), 0) AS BIGINT) AS value
FROM ends e JOIN req r ON e.action = r.action AND e.s BETWEEN r.lo AND r.hi
  AND e.lon BETWEEN r.min_lon AND r.max_lon AND e.lat BETWEEN r.min_lat AND r.max_lat
GROUP BY 1, 2, 3"""

ALL_GRIDS_PICKUP_SQL = f"""WITH {TYPED_TRIPS_CTE},
g AS (
  SELECT m.* FROM map_grids m JOIN ({GRID_CATALOG_SQL}) c USING (grid_name) WHERE c.is_valid
)
SELECT g.grid_name,
       TRY_CAST(floor((pickup_longitude - g.min_lon) / ((g.max_lon - g.min_lon) / g.cells_x)) AS INTEGER) AS x_index,
       TRY_CAST(floor((pickup_latitude - g.min_lat) / ((g.max_lat - g.min_lat) / g.cells_y)) AS INTEGER) AS y_index,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS value
FROM trips JOIN g ON pickup_longitude BETWEEN g.min_lon AND g.max_lon
  AND pickup_latitude BETWEEN g.min_lat AND g.max_lat
WHERE {IN_WINDOW_PICKUP}
GROUP BY 1, 2, 3"""

# Named job -> reference SQL.
DOUBLE_BOOKED_CABS_SQL = f"""WITH {TYPED_TRIPS_CTE.replace("FROM trip_records", "FROM (SELECT DISTINCT * FROM trip_records)")},
spans AS (
  SELECT row_number() OVER () AS id, upper(medallion) AS medallion,
         {secs('pickup_datetime')} AS s, {secs('dropoff_datetime')} AS e
  FROM trips WHERE {secs('pickup_datetime')} < {secs('dropoff_datetime')}
),
pairs AS (
  SELECT a.medallion, a.id, any_value(a.s) AS s, count(*) AS met, count(*) FILTER (b.s <= a.s) AS at_start
  FROM spans a JOIN spans b ON a.medallion = b.medallion AND a.s < b.e AND b.s < a.e
  GROUP BY a.medallion, a.id
)
SELECT medallion, count(*) AS trips, count(*) FILTER (met > 1) AS overlapping, max(at_start) AS peak,
       CAST(make_timestamp(-max({{'n': at_start, 't': -s}}).t * 1000000) AS TIMESTAMP) AS peak_start
FROM pairs GROUP BY medallion HAVING max(at_start) > 1"""

SPACE_TIME_HOTSPOTS_SQL = f"""WITH {TYPED_TRIPS_CTE},
cubes AS (
  SELECT CAST(pickup_datetime AS DATE) AS day, least({x_idx('pickup_longitude')}, {W - 1}) AS x_index,
         least({y_idx('pickup_latitude')}, {H - 1}) AS y_index,
         CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
  FROM trips WHERE pickup_datetime IS NOT NULL AND {in_box('pickup_longitude', 'pickup_latitude')}
  GROUP BY 1, 2, 3
),
days AS (SELECT DISTINCT day FROM cubes),
whole AS (
  SELECT n, total / n AS m, sqrt(squares / n - (total / n) * (total / n)) AS s
  FROM (SELECT sum(passengers) AS total, sum(CAST(passengers AS DOUBLE) * passengers) AS squares FROM cubes),
       (SELECT CAST(count(*) * {W * H} AS DOUBLE) AS n FROM days)
),
near AS (
  SELECT a.day, a.x_index, a.y_index, any_value(a.passengers) AS passengers, CAST(sum(b.passengers) AS BIGINT) AS neighbourhood
  FROM cubes a JOIN cubes b ON b.x_index BETWEEN a.x_index - 1 AND a.x_index + 1
   AND b.y_index BETWEEN a.y_index - 1 AND a.y_index + 1 AND abs(a.day - b.day) <= 1
  GROUP BY 1, 2, 3
),
weighted AS (
  SELECT *, (SELECT count(*) FROM days d WHERE abs(d.day - near.day) <= 1)
            * (CASE WHEN x_index IN (0, {W - 1}) THEN 2 ELSE 3 END)
            * (CASE WHEN y_index IN (0, {H - 1}) THEN 2 ELSE 3 END) AS w
  FROM near
)
SELECT day, x_index, y_index, passengers, neighbourhood,
       (neighbourhood - m * w) / nullif(s * sqrt((n * w - w * w) / (n - 1)), 0) AS score
FROM weighted, whole"""

REFERENCE_SQL = {
    "double_booked_cabs": DOUBLE_BOOKED_CABS_SQL,
    "space_time_hotspots": SPACE_TIME_HOTSPOTS_SQL,
    "load_factors_pickup": PICKUP_LOAD_FACTORS_SQL,
    "load_factors_dropoff": DROPOFF_LOAD_FACTORS_SQL,
    "load_factors_both_pickup": WHOLE_TRIP_PICKUP_LOAD_FACTORS_SQL,
    "load_factors_both_dropoff": WHOLE_TRIP_DROPOFF_LOAD_FACTORS_SQL,
    "load_factors_clamped": CLAMPED_PICKUP_LOAD_FACTORS_SQL,
    "load_factors_indexed": INDEXED_LOAD_FACTORS_SQL,
    "load_factor_records": PICKUP_LOAD_FACTORS_SQL,
    "load_factors_json": PICKUP_LOAD_JSON_SQL,
    "cell_contributions": PICKUP_CELL_CONTRIBUTIONS_SQL,
    "cell_passenger_sum": ALL_TIME_PICKUP_PASSENGERS_SQL,
    "max_load": PEAK_PICKUP_LOAD_SQL,
    "dense_grid": DENSE_PICKUP_GRID_SQL,
    "load_intensity": PICKUP_INTENSITY_SQL,
    "heatmap_cells": PICKUP_HEATMAP_SQL,
    "lenient_casts": TYPED_LOAD_FIELDS_SQL,
    "epoch_seconds": TRIP_EPOCH_SECONDS_SQL,
    "grid_x_index": PICKUP_X_INDEX_SQL,
    "grid_y_index": PICKUP_Y_INDEX_SQL,
    "sql_grid_functions": PICKUP_CELLS_SQL,
    "trips_prune_columns": PRUNED_TRIP_FIELDS_SQL,
    "endpoint_select": TRIP_ENDS_SQL,
    "bbox_filter_endpoint": PICKUP_IN_BOX_SQL,
    "bbox_filter_both": BOTH_ENDS_IN_BOX_SQL,
    "time_window_filter": PICKUP_IN_WINDOW_SQL,
    "trips_indexed": TRIP_INDEX_SQL,
    "busiest_cells": BUSIEST_PICKUP_CELLS_SQL,
    "busiest_cells_per_day": BUSIEST_CELLS_PER_DAY_SQL,
    "hourly_cell_load": HOURLY_CELL_LOAD_SQL,
    "hour_of_week_profile": HOUR_OF_WEEK_PROFILE_SQL,
    "cell_net_flow": NET_FLOW_SQL,
    "od_flow_matrix": OD_FLOWS_IN_WINDOW_SQL,
    "top_od_pairs": TOP_ROUTES_SQL,
    "load_factor_time_series": PICKUP_LOAD_SERIES_SQL,
    "reversed_trips": REVERSED_TRIPS_SQL,
    "grid_block_rollup": PICKUP_BLOCK_ROLLUP_SQL,
    "trip_dedup": DISTINCT_TRIP_ROWS_SQL,
    "trip_quality_report": TRIP_QUALITY_SQL,
    "grid_catalog_validation": GRID_CATALOG_SQL,
    "parse_time_point": TIME_POINT_SQL,
    "request_validation": REQUEST_VALIDATION_SQL,
    "load_request_batch": REQUEST_BATCH_SQL,
    "load_factors_all_grids": ALL_GRIDS_PICKUP_SQL,
}
