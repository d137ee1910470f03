"""Shifts of demand against every division of short series; frequent routes against a full count."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from gridload.model import EVENT_SCHEMA, NYC
from gridload.operators import routes
from gridload.operators.shifts import RUN_COST, level_runs
from gridload.plans import movement
from tests.test_live_sessions import runs


def divisions(n, shortest, start=0):
    yield [start]
    for second in range(start + shortest, n - shortest + 1):
        for rest in divisions(n, shortest, second):
            yield [start, *rest]


def cheapest(series, shortest):
    n = len(series)
    extra = RUN_COST * np.log(n) * np.var(series)

    def key(starts):
        parts = np.split(series, starts[1:])
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + extra * (len(parts) - 1), 6), len(starts), starts

    return min(divisions(n, shortest), key=key)


@pytest.mark.parametrize("seed", range(40))
def test_equals_every_division(seed):
    draw = np.random.default_rng(seed)
    series = draw.integers(0, 4, draw.integers(1, 22))
    series[len(series) // 2 :] += seed % 5
    assert level_runs(series, 3) == cheapest(series, 3)


def test_planted_shifts_and_flat_series():
    assert level_runs(np.repeat([5, 50, 20], [30, 25, 40])) == [0, 30, 55]
    assert level_runs(np.full(60, 7)) == [0]
    assert level_runs(np.repeat([1, 99], [6, 7])) == [0]


def test_runs_of_a_place_add_up(spark, sf001):
    rows = movement.demand_shift_dates(spark, sf001).collect()
    by_hour = movement.counted_endpoints(movement.recorded_trips(spark, sf001), NYC).where("action = 'PICKUP'")
    assert sum(row.pickups for row in rows) == by_hour.count()
    places = {}
    for row in sorted(rows, key=lambda r: (r.block_x, r.block_y, r.first_day)):
        before = places.get((row.block_x, row.block_y))
        assert row.change == (None if before is None else pytest.approx(row.per_day - before.per_day))
        places[row.block_x, row.block_y] = row
    assert len({row.last_day for row in places.values()}) == 1


def follows(visits, route):
    places = iter(visits)
    return all(place in places for place in route)


def test_frequent_routes_equal_a_full_count(spark):
    # Made-up shifts: cabs go round a few places, with events out of the map and of other types between.
    draw, rows = np.random.default_rng(3), []
    for cab in range(60):
        time = dt.datetime(2013, 1, 1)
        for _ in range(12):
            time += dt.timedelta(minutes=int(draw.choice([5, 10, 29, 30, 45], p=[0.4, 0.3, 0.1, 0.1, 0.1])))
            kind = str(draw.choice(["PICKUP", " PICKUP", "DROPOFF", "pickup"], p=[0.6, 0.1, 0.2, 0.1]))
            rows.append((len(rows), f"c{cab}", kind, time, time, -74.1 + 0.05 * int(draw.integers(0, 4)) if draw.random() > 0.05 else None, 40.75, 1))
    sequences = []
    for cab in {row[1] for row in rows}:
        for run in runs([(row[3], True, row[0]) for row in rows if row[1] == cab]):
            own = [rows[event[2]] for event in run]
            cell = lambda lon: f"{int((lon - NYC.left) / NYC.cell_width) // 4}:{int((40.75 - NYC.bottom) / NYC.cell_height) // 4}"
            sequences.append([cell(row[5]) for row in own if row[2].strip() == "PICKUP" and row[5] is not None])
    least, places, level, expected = max(10, -(-len(sequences) // 50)), sorted({p for s in sequences for p in s}), [()], {}
    while level:
        counts = Counter({(*route, place): sum(follows(s, (*route, place)) for s in sequences) for route in level for place in places})
        level = [route for route, n in counts.items() if n >= least]
        expected |= {">".join(route): (len(route), counts[route]) for route in level if len(route) > 1}
    found = routes.frequent_routes(spark.createDataFrame(rows, EVENT_SCHEMA), NYC).collect()
    assert {row.route: (row.places, row.sessions) for row in found} == expected and len(found) == len(expected) > 20


def test_no_events_give_no_routes(spark):
    assert routes.frequent_routes(spark.createDataFrame([], EVENT_SCHEMA), NYC).isEmpty()
