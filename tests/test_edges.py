"""Edge cases of the reading, cell, window and result rules."""

import json

import pytest
from pyspark.sql import functions as F

from gridload.functions.grid import x_index, y_index
from gridload.functions.parsing import epoch_seconds, parse_double, parse_timestamp, parse_whole_number
from gridload.functions.timepoint import parse_time_point
from gridload.model import LOAD_FIELDS, NYC, RAW_TRIP_SCHEMA, Grid, Request
from gridload.operators.heatmap import dense_grid, heatmap_cells, intensity, max_load
from gridload.operators.load import load_factors
from gridload.plans.core import both_ends_in_box
from gridload.sinks.documents import load_factors_document
from gridload.sources.trips import typed_trips

GRID4 = Grid(0.0, 4.0, 0.0, 4.0, 4, 4)


def _raw(spark, rows):
    """Trips as raw text rows: (pickup time, count, pickup x, y, drop-off time, drop-off x, y)."""
    full = [("m", "h", "v", "1", "N", pt, dt_, p, "1", "1", px, py, dx, dy, "f.csv") for pt, p, px, py, dt_, dx, dy in rows]
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


def test_parsers_take_only_the_stated_shapes(spark):
    df = spark.createDataFrame(
        [
            (" 2013-01-04 12:00:00 ", "+1", "1e3"),
            ("2013-01-0115:11:48", "1.5", "NaN"),
            ("2013-02-30 08:15:00", "1e0", "-73.97.1"),
            ("NULL", "two", "40,75"),
            ("2013-01-04 12:00:00.5", " 2", ".70"),
            ("2013/01/09 10:00:00", "", "1e400"),
        ],
        "t string, n string, d string",
    )
    got = df.select(
        epoch_seconds(parse_timestamp("t")).alias("s"),
        parse_whole_number("n").alias("n"),
        parse_double("d").alias("d"),
    ).collect()
    assert [r.s for r in got] == [1357300800, None, None, None, 1357300800, None]
    assert [r.n for r in got] == [1, None, None, None, 2, None]
    assert [r.d for r in got] == [1000.0, None, None, None, 0.7, None]


def test_epoch_seconds_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(epoch_seconds(parse_timestamp(F.lit("2013-01-04 12:00:00")))).first()
        assert row[0] == 1357300800
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_cell_arithmetic_keeps_bracketing_and_edges(spark):
    unit = Grid(0.0, 1.0, 0.0, 1.0, 10, 10)
    df = spark.createDataFrame([(0.3,), (-3.0,), (8.0,), (None,), (float("nan"),), (1e300,)], "v double")
    got = [r[0] for r in df.select(x_index("v", GRID4)).collect()]
    assert got == [0, -3, 8, None, None, None]
    assert df.limit(1).select(x_index("v", unit)).first()[0] == 2
    corner = spark.createDataFrame([(NYC.right, NYC.top)], "x double, y double")
    assert tuple(corner.select(x_index("x", NYC), y_index("y", NYC)).first()) == (148, 89)


def test_window_is_closed_in_whole_seconds(spark):
    base = "2013-01-04 12:00:"
    rows = [
        ("2013-01-04 11:59:29", "1", "1", "1", None, None, None),
        ("2013-01-04 11:59:30", "2", "1", "1", None, None, None),
        ("2013-01-04 12:00:30", "4", "1", "1", None, None, None),
        (base + "30.9", "8", "1", "1", None, None, None),
        ("2013-01-04 12:00:31", "16", "1", "1", None, None, None),
    ]
    trips = typed_trips(_raw(spark, rows))
    for width in (60, 61):
        got = load_factors(trips, GRID4, Request("PICKUP", 1357300800, width)).collect()
        assert [(r.x_index, r.y_index, r.value) for r in got] == [(1, 1, 14)]


def test_bad_values_drop_the_trip_or_add_zero(spark):
    rows = [
        ("2013-01-04 12:00:00", "2", "1.5", "1.5", None, "*", "*"),
        ("2013-01-04 12:00:00", None, "1.5", "1.5", None, "*", "*"),
        ("2013-01-04 12:00:00", "3", "*", "1.5", None, None, None),
        ("2013-01-04 12:00:00", "3", "NaN", "1.5", None, None, None),
        ("junk", "3", "1.5", "1.5", None, None, None),
        ("2013-01-04 12:00:00", None, "2.5", "2.5", None, None, None),
    ]
    trips = typed_trips(_raw(spark, rows))
    req = Request("PICKUP", 1357300800, 10)
    assert {(r.x_index, r.y_index, r.value) for r in load_factors(trips, GRID4, req).collect()} == {(1, 1, 2), (2, 2, 0)}
    assert load_factors(trips, GRID4, req, containment="both").count() == 0


def test_sums_are_64_bit(spark):
    rows = [("2013-01-04 12:00:00", "2000000000", "1", "1", None, None, None)] * 2
    got = load_factors(typed_trips(_raw(spark, rows)), GRID4, Request("PICKUP", 1357300800, 0)).first()
    assert got.value == 4_000_000_000


def test_empty_results(spark):
    empty = spark.createDataFrame([], "x_index int, y_index int, value bigint")
    doc = load_factors_document(empty, 4, 4).first().document
    assert doc == '{"gridWidth":4,"gridHeight":4,"loadFactorList":[]}'
    assert max_load(empty).first().peak == 0
    dense = dense_grid(empty, GRID4).collect()
    assert len(dense) == 16 and all(r.value == 0 for r in dense)
    hm = heatmap_cells(empty, GRID4).collect()
    assert len(hm) == 16 and all(r.intensity == 0.0 for r in hm)


def test_peak_gets_exactly_one_and_edges_fold(spark):
    load = spark.createDataFrame([(0, 0, 49), (4, 4, 1), (1, 2, 7)], "x_index int, y_index int, value bigint")
    got = {(r.x_index, r.y_index): r.intensity for r in intensity(load).collect()}
    assert got[(0, 0)] == 1.0
    dense = {(r.x_index, r.y_index): r.value for r in dense_grid(load, GRID4).collect()}
    assert dense[(3, 3)] == 1 and sum(dense.values()) == 57


def test_document_is_sorted_compact_json(spark):
    load = spark.createDataFrame([(2, 1, 3), (0, 5, 1), (0, 2, 4)], "x_index int, y_index int, value bigint")
    doc = load_factors_document(load, 148, 90).first().document
    assert " " not in doc
    parsed = json.loads(doc)
    assert list(parsed) == ["gridWidth", "gridHeight", "loadFactorList"]
    assert [(e["xindex"], e["yindex"], e["value"]) for e in parsed["loadFactorList"]] == [(0, 2, 4), (0, 5, 1), (2, 1, 3)]


def test_form_time_rolls_over(spark):
    df = spark.createDataFrame(
        [("2013-01-04 12:00:00 ",), ("2013-02-31 12:00:00",), ("x 2013-13-01 00:00:00 y",), ("junk",), (None,), ("0013-01-01 00:00:00",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_time_point("t")).collect()]
    assert got == [1357300800, 1362312000, 1388534400, None, None, -1798761600]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Request("PICKUP", 0, -1),
        lambda: Grid(0.0, 1.0, 0.0, 1.0, 0, 4),
        lambda: Grid(1.0, 1.0, 0.0, 1.0, 4, 4),
        lambda: Request("DROP_OFF", 0, 1),
    ],
)
def test_invalid_parameters_raise(make):
    with pytest.raises(ValueError):
        make()


def test_trips_on_the_map_have_four_readable_coordinates_in_the_box(spark, tmp_path):
    inside, east, north = ("-73.97", " 40.76 "), "-73.711999", "40.909601"
    trips = [
        ("2013-01-04 12:00:00", "1", *inside, "2013-01-04 12:10:00", *inside),
        ("2013-01-04 12:00:00", "1", *inside, "2013-01-04 12:10:00", *inside),
        ("not a time", None, "-7.397e1", "40.76", None, east, north),
        ("2013-01-04 12:00:00", "2", *inside, "2013-01-04 12:10:00", "-73.711998", "40.909602"),
        *(("2013-01-04 12:00:00", "3", *inside, "2013-01-04 12:10:00", odd, "40.76") for odd in (None, "", "NaN", "-73.97d", "1e400", "-1e400", "0")),
        *(("2013-01-04 12:00:00", "3", "-73.97", odd, "2013-01-04 12:10:00", *inside) for odd in (None, "", "NaN", "40.76f", "1e400", "-1e400", "0")),
    ]
    _raw(spark, trips).write.parquet(f"{tmp_path}/trip_records.parquet")
    found = both_ends_in_box(spark, str(tmp_path)).select("passenger_count", "pickup_longitude", "dropoff_longitude", "dropoff_latitude")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, -73.97, -73.97, 40.76)] * 2 + [(None, -73.97, float(east), float(north))]


def test_trips_on_the_map_are_found_reading_each_field_once(spark, sf0001):
    plan = both_ends_in_box(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert {field: plan.count(f"regexp_extract({field}#") for field in LOAD_FIELDS} == dict.fromkeys(LOAD_FIELDS, 1)
