"""The nine-trip fixture on a 4 x 4 grid: six requests, whole-trip and chosen-end containment."""

import calendar
import datetime as dt

import pytest

from gridload.model import Grid, Request
from gridload.model import RAW_TRIP_SCHEMA
from gridload.operators.load import load_factors
from gridload.operators.trips import index_trips
from gridload.operators.load import load_factors_from_index
from gridload.sources.trips import typed_trips

GRID = Grid(0.0, 4.0, 0.0, 4.0, 4, 4)

# (passengers, pickup time, pickup x, y, drop-off time, drop-off x, y); the count doubles as a row id.
TRIPS = [
    (1, "2013-01-01 15:00:00", 1.5, 1.5, "2013-01-01 16:30:00", 2.5, 2.5),
    (2, "2013-01-01 15:30:00", 0.5, 0.5, "2013-01-01 16:00:00", 3.5, 0.5),
    (3, "2013-01-02 15:00:00", 1.5, 2.5, "2013-01-02 15:20:00", 3.5, 0.5),
    (4, "2013-01-03 15:10:00", 3.5, 3.5, "2013-01-03 15:30:00", 0.5, 1.5),
    (5, "2013-02-03 15:10:00", 0.3, 3.5, "2013-01-03 15:30:00", 0.5, 1.5),
    (6, "2013-01-03 15:10:00", 1.5, 3.5, "2013-02-03 15:30:00", 2.5, 3.5),
    (7, "2013-01-03 15:10:00", 5, 1, "2013-01-03 15:30:00", 0.5, 1.5),
    (8, "2013-02-03 15:10:00", 1, -3, "2013-01-03 15:30:00", 0.5, 1.5),
    (9, "2013-01-03 15:10:00", 1, 1, "2013-02-03 15:30:00", 8, 1.5),
]


def _epoch(text):
    return calendar.timegm(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").timetuple())


CASES = {
    "G1": ("DROPOFF", "2013-01-02 00:00:00", 345600),
    "G2": ("PICKUP", "2013-01-02 00:00:00", 345600),
    "G3": ("DROPOFF", "2013-01-03 00:00:00", 86400),
    "G4": ("PICKUP", "2013-01-04 00:00:00", 86400),
    "G5": ("DROPOFF", "2013-02-03 15:20:00", 3600),
    "G6": ("PICKUP", "2013-01-04 02:00:00", 3600),
}

BOTH = {
    "G1": {(0, 1, 9), (2, 2, 1), (3, 0, 5)},
    "G2": {(0, 0, 2), (1, 1, 1), (1, 2, 3), (1, 3, 6), (3, 3, 4)},
    "G3": {(3, 0, 3)},
    "G4": {(1, 3, 6), (3, 3, 4)},
    "G5": {(2, 3, 6)},
    "G6": set(),
}

ENDPOINT = dict(BOTH)
ENDPOINT.update(
    {
        "G1": {(0, 1, 24), (2, 2, 1), (3, 0, 5)},
        "G2": {(0, 0, 2), (1, 1, 10), (1, 2, 3), (1, 3, 6), (3, 3, 4)},
        "G4": {(1, 1, 9), (1, 3, 6), (3, 3, 4)},
    }
)


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        ("*", "*", "*", "*", "*", pt, dt_, str(p), "*", "*", str(px), str(py), str(dx), str(dy), "test.csv")
        for p, pt, px, py, dt_, dx, dy in TRIPS
    ]
    return typed_trips(spark.createDataFrame(rows, RAW_TRIP_SCHEMA))


def _rows(df):
    return {(r.x_index, r.y_index, r.value) for r in df.collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_whole_trip_goldens(trips, case):
    action, centre, window = CASES[case]
    req = Request(action, _epoch(centre), window)
    assert _rows(load_factors(trips, GRID, req, containment="both")) == BOTH[case]


@pytest.mark.parametrize("case", sorted(CASES))
def test_chosen_end_goldens(trips, case):
    action, centre, window = CASES[case]
    req = Request(action, _epoch(centre), window)
    assert _rows(load_factors(trips, GRID, req)) == ENDPOINT[case]


@pytest.mark.parametrize("case", sorted(CASES))
def test_index_answers_whole_trip_goldens(trips, case):
    action, centre, window = CASES[case]
    req = Request(action, _epoch(centre), window)
    got = load_factors_from_index(index_trips(trips, GRID), [req])
    assert {(r.x_index, r.y_index, r.value) for r in got.collect()} == BOTH[case]
